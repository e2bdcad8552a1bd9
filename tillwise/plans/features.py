"""Feature-table jobs: loading, profiling, scaling, splitting, PCA and VIF.

The label is encoded per view: the correlation view maps Vanguard to 1, the
heat-map, PCA and VIF views map it to 0 (Raider 1).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import features as fe
from tillwise.operators import linalg
from tillwise.schemas import FEATURES, LABEL, NEGATIVE, POSITIVE, ROW_ID
from tillwise.sources.files import export_csv, load_features
from tillwise.sources.tables import score_samples, train_samples
from tillwise.session import run_dir

CORRELATION_VIEW = {POSITIVE: 1, NEGATIVE: 0}
MATRIX_VIEW = {POSITIVE: 0, NEGATIVE: 1}
MATRIX_COLUMNS = FEATURES + [LABEL]


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.typed_features(train_samples(spark, tables_dir))


def _score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.typed_features(score_samples(spark, tables_dir), label=None)


def load_feature_files(spark: SparkSession, train_path: str, score_path: str) -> tuple[DataFrame, DataFrame]:
    """Training and scoring rows of two CSV files with header names.

    Fails without a label column or if the files' feature columns differ.
    """
    train, score = load_features(spark, train_path), load_features(spark, score_path)
    fe.validate_feature_tables(train, score)
    return fe.typed_features(train), fe.typed_features(score, label=None)


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.encode_label(_train(spark, tables_dir), mapping=CORRELATION_VIEW).select(ROW_ID, LABEL, "faction_num")


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.histograms(_score(spark, tables_dir), bins=40)


def class_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = _train(spark, tables_dir).where(F.col(LABEL).isin(POSITIVE, NEGATIVE))
    out = fe.histograms(labelled, bins=40, by=[LABEL])
    return out.select("feature", F.col(LABEL).alias("class"), "bin", "lo", "hi", "n")


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded = fe.encode_label(_train(spark, tables_dir), mapping=CORRELATION_VIEW)
    return fe.target_correlation(encoded, FEATURES, "faction_num", LABEL)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of the features and the encoded label (961 rows)."""
    encoded = fe.encode_label(_train(spark, tables_dir), mapping=MATRIX_VIEW, out="_label")
    cols = FEATURES + ["_label"]
    r = linalg.correlation_matrix(encoded, cols)
    rows = [
        (MATRIX_COLUMNS[i], MATRIX_COLUMNS[j], None if np.isnan(r[i, j]) else float(r[i, j]))
        for i in range(len(cols))
        for j in range(len(cols))
    ]
    return linalg.to_frame(spark, rows, "a string, b string, r double")


def feature_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.feature_pairs(_train(spark, tables_dir))


def preview_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.preview(_score(spark, tables_dir), 3)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.standardize(_train(spark, tables_dir))


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.min_max_scale(_train(spark, tables_dir))


def standardize_with_training_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.standardize(_score(spark, tables_dir), fit_on=_train(spark, tables_dir))


def split_and_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Seeded 80/20 split; both parts written as CSV with a header. Returns (row_id, split)."""
    out_dir = out_dir or run_dir(spark, "split")
    train = _train(spark, tables_dir)
    split = fe.hash_split(train, ROW_ID, test_size, seed)
    written = spark.read.parquet(_materialize(split, f"{out_dir}/_split"))
    for part in ("train", "test"):
        export_csv(written.where(F.col("split") == part).drop("split"), f"{out_dir}/{part}.csv")
    return written.select(ROW_ID, "split")


def _materialize(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable training rows with the label encoded for the matrix views."""
    usable = fe.usable_rows(_train(spark, tables_dir))
    return fe.encode_label(usable, mapping=MATRIX_VIEW, out="_label").select(
        ROW_ID, *FEATURES, F.col("_label").cast("double").alias(LABEL)
    )


def _pca(spark: SparkSession, tables_dir: str):
    matrix = _matrix(spark, tables_dir)
    corr, n = linalg.standardized_covariance(matrix, MATRIX_COLUMNS)
    vals, vecs = linalg.principal_components(corr)
    return matrix, vals, vecs


def _variance_rows(vals: np.ndarray):
    total = float(vals.sum())
    return [(c + 1, float(100.0 * v / total)) for c, v in enumerate(vals)]


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, vals, _ = _pca(spark, tables_dir)
    return linalg.to_frame(spark, _variance_rows(vals), "component int, pct double")


def cumulative_variance(spark: SparkSession, tables_dir: str, target: float = 90.0) -> DataFrame:
    _, vals, _ = _pca(spark, tables_dir)
    pct = linalg.to_frame(spark, _variance_rows(vals), "component int, pct double")
    # One row per component: the running sum covers 31 rows.
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pct.withColumn("cumulative_pct", F.sum("pct").over(w)).withColumn(
        "reached", F.col("cumulative_pct") >= F.lit(target)
    )


def pca_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every matrix row on every component, computed on the executors."""
    matrix, vals, vecs = _pca(spark, tables_dir)
    stats = fe.moments(matrix, MATRIX_COLUMNS)
    z = F.array(*fe.zscore_columns(stats, MATRIX_COLUMNS))
    loadings = F.array(*[F.array(*[F.lit(float(x)) for x in vecs[:, c]]) for c in range(vecs.shape[1])])
    scores = F.transform(
        loadings, lambda v: F.aggregate(F.zip_with(F.col("_z"), v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    )
    return (
        matrix.select(ROW_ID, z.alias("_z"))
        .select(ROW_ID, F.posexplode(scores).alias("_pos", "score"))
        .select(ROW_ID, (F.col("_pos") + 1).cast("int").alias("component"), "score")
    )


def vif_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    corr, _ = linalg.standardized_covariance(_matrix(spark, tables_dir), MATRIX_COLUMNS)
    rows = []
    for name, vif in linalg.vif_from_correlation(corr, MATRIX_COLUMNS):
        tol = 0.0 if math.isinf(vif) else (None if math.isnan(vif) else 1.0 / vif)
        rows.append((name, None if math.isnan(vif) else vif, tol))
    return linalg.to_frame(spark, rows, "feature string, vif double, tolerance double")


def select_by_vif(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    corr, _ = linalg.standardized_covariance(_matrix(spark, tables_dir), MATRIX_COLUMNS)
    rows = []
    for name, step, vif in linalg.select_by_vif(corr, MATRIX_COLUMNS, threshold):
        if vif is None or math.isnan(vif):
            rows.append((name, step, None, None))
        else:
            rows.append((name, step, vif, 0.0 if math.isinf(vif) else 1.0 / vif))
    return linalg.to_frame(spark, rows, "feature string, dropped_at_step int, vif double, tolerance double")
