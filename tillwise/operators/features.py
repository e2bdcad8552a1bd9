"""Feature-table operators: validation, label encoding, scaling, histograms, splits.

Per-feature statistics (means, deviations, extremes) are one aggregation whose
result has a fixed size (two numbers per feature); they are applied back to
the rows as literals inside a single projection.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.schemas import CLASSES, FEATURES, LABEL, NEGATIVE, POSITIVE, ROW_ID


def validate_feature_tables(train: DataFrame, score: DataFrame, features=FEATURES, label: str = LABEL) -> None:
    """Fail unless both tables carry the same numeric features and training has the label."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal")

    def feature_columns(df: DataFrame) -> list[str]:
        return [c for c in df.columns if c not in (ROW_ID, label)]

    if label not in train.columns:
        raise ValueError(f"training table has no {label!r} column")
    missing = [c for c in features if c not in train.columns or c not in score.columns]
    if missing:
        raise ValueError(f"feature columns missing: {missing}")
    if feature_columns(train) != feature_columns(score):
        raise ValueError("training and scoring tables have different feature columns")
    for df in (train, score):
        types = dict(df.dtypes)
        bad = [c for c in features if not types[c].startswith(numeric)]
        if bad:
            raise ValueError(f"non-numeric feature columns: {bad}")


def typed_features(df: DataFrame, features=FEATURES, label: str | None = LABEL) -> DataFrame:
    """row_id as long, features as double, and the label when present."""
    cols = [F.col(ROW_ID).cast("long").alias(ROW_ID)] + [F.col(c).cast("double").alias(c) for c in features]
    if label and label in df.columns:
        cols.append(F.col(label).cast("string").alias(label))
    return df.select(*cols)


def all_present(features=FEATURES) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in features])


def usable_rows(train: DataFrame, features=FEATURES, label: str = LABEL, classes=CLASSES) -> DataFrame:
    """Labelled rows with a known class and every feature present."""
    return train.where(F.col(label).isin(*classes) & all_present(features))


def encode_label(df: DataFrame, label: str = LABEL, mapping=None, out: str | None = None) -> DataFrame:
    """Map class names to numbers; NULL and unknown names give NULL."""
    mapping = mapping or {POSITIVE: 1, NEGATIVE: 0}
    expr = None
    for name, value in mapping.items():
        cond = F.col(label) == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(out or f"{label}_num", expr.cast("int"))


def moments(df: DataFrame, features=FEATURES) -> dict[str, tuple]:
    """Per-feature (mean, population deviation, min, max) over non-NULL values."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"l{i}"), F.max(x).alias(f"h{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"a{i}"], row[f"s{i}"], row[f"l{i}"], row[f"h{i}"]) for i, c in enumerate(features)}


def zscore_columns(stats: dict[str, tuple], features=FEATURES) -> list[Column]:
    """(x - mean) / sd per feature; 0 where sd is 0; NULL stays NULL."""
    out = []
    for c in features:
        mean, sd = stats[c][0], stats[c][1]
        x = F.col(c).cast("double")
        z = (x - F.lit(mean)) / F.lit(sd) if sd else F.when(x.isNotNull(), F.lit(0.0))
        out.append(z.alias(c))
    return out


def standardize(df: DataFrame, features=FEATURES, fit_on: DataFrame | None = None, keep=(ROW_ID, LABEL)) -> DataFrame:
    """Z-score every feature with population statistics of `fit_on` (default: `df`)."""
    stats = moments(fit_on if fit_on is not None else df, features)
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept[:1], *zscore_columns(stats, features), *kept[1:])


def min_max_scale(df: DataFrame, features=FEATURES, keep=(ROW_ID, LABEL)) -> DataFrame:
    """Rescale every feature to [0, 1]; a constant feature gives 0."""
    stats = moments(df, features)
    cols = []
    for c in features:
        lo, hi = stats[c][2], stats[c][3]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            v = F.when(x.isNotNull(), F.lit(0.0))
        else:
            v = (x - F.lit(lo)) / F.lit(hi - lo)
        cols.append(v.alias(c))
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept[:1], *cols, *kept[1:])


def feature_pairs(df: DataFrame, pairs=(("agility", "reflex"), ("focus", "stamina")), label: str = LABEL) -> DataFrame:
    """One row per input row and pair: the two values and the class."""
    structs = [
        F.struct(F.lit(a).alias("x_name"), F.lit(b).alias("y_name"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    return df.select(F.col(ROW_ID).cast("long").alias(ROW_ID), F.col(label).alias("class"), F.inline(F.array(*structs))).select(
        ROW_ID, "x_name", "y_name", "x", "y", "class"
    )


def preview(df: DataFrame, n: int = 3, order_col: str = ROW_ID) -> DataFrame:
    """The n rows with the smallest ids (a top-n, not a full sort)."""
    return df.orderBy(order_col).limit(n)


def long_form(df: DataFrame, features=FEATURES, extra=()) -> DataFrame:
    """(extra..., feature, value) with one row per non-NULL feature value."""
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]))
    return df.select(*extra, stack).where(F.col("value").isNotNull())


def histograms(df: DataFrame, features=FEATURES, bins: int = 40, by=()) -> DataFrame:
    """Equal-width histograms per feature (and per `by` group), empty bins included.

    Each series spans its own min..max (a constant v spans v - 0.5..v + 0.5);
    bin b covers [lo + b*w, lo + (b+1)*w) and the last bin holds the maximum.
    The series edges are one row per (group, feature) and are broadcast back;
    counting is a partial aggregation keyed by (group, feature, bin).
    """
    by = list(by)
    values = long_form(df, features, by)
    keys = by + ["feature"]
    edges = (
        values.groupBy(*keys)
        .agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
        .withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
        .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
        .select(*keys, "_lo", "_hi", "_w")
    )
    # Bounded by features x groups rows, so the broadcast is safe.
    joined = values.join(F.broadcast(edges), keys)
    raw = F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    left = F.col("_lo") + b0 * F.col("_w")
    right = F.col("_lo") + (b0 + 1) * F.col("_w")
    fixed = (
        F.when((F.col("value") < left) & (b0 > 0), b0 - 1)
        .when((F.col("value") >= right) & (b0 < bins - 1), b0 + 1)
        .otherwise(b0)
    )
    counts = joined.groupBy(*keys, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select(*keys, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for a constant side."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def target_correlation(df: DataFrame, features=FEATURES, target: str = "faction_num", target_name: str = LABEL) -> DataFrame:
    """Correlation of every feature and the target itself with the target, ranked."""
    cols = list(features) + [target]
    row = df.agg(*[_pearson(F.col(c).cast("double"), F.col(target).cast("double")).alias(f"r{i}") for i, c in enumerate(cols)])
    names = list(features) + [target_name]
    stacked = row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"r{i}").alias("r")) for i, n in enumerate(names)]))
    )
    # One row per feature: the ranking window covers 31 rows.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return stacked.withColumn("rank", F.row_number().over(w).cast("int"))


#: Rows of the cell around the cut that are ranked in one task.
CUT_ROWS = 10_000


def hash_split(df: DataFrame, id_col: str = ROW_ID, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `split` ('train' or 'test'): exactly ceil(test_size * n) rows are 'test'.

    Rows are ordered by the MD5 of `seed:id`, which depends on nothing else. They are
    counted per prefix of the digest, and the prefix that holds the cut is lengthened
    until few rows share it; only those are ranked.
    """
    digests = df.withColumn("_h", F.md5(F.concat_ws(":", F.lit(seed), F.col(id_col)).cast("binary")))
    cut, need = "", None
    while need is None or (n_cut > CUT_ROWS and len(cut) < 32):
        width = min(len(cut) + 3, 32)
        cells = digests.where(F.col("_h").startswith(cut)).groupBy(F.substring("_h", 1, width).alias("p"))
        counts = sorted(cells.agg(F.count(F.lit(1))).collect())
        if need is None:
            need = math.ceil(test_size * sum(n for _, n in counts) - 1e-9)
        for cut, n_cut in counts:
            if need <= n_cut:
                break
            need -= n_cut
        if not counts:
            return df.withColumn("split", F.lit("train"))
    cell = F.substring("_h", 1, len(cut))
    place = F.row_number().over(Window.partitionBy(cell).orderBy("_h"))
    ranked = digests.where(cell == cut).withColumn("split", F.when(place <= need, "test").otherwise("train"))
    others = digests.where(cell != cut).withColumn("split", F.when(cell < cut, "test").otherwise("train"))
    return others.unionByName(ranked).drop("_h")
