"""Principal components and variance inflation from one distributed Gram pass.

`pairwise_moments` accumulates, for every pair of columns (a, b), the count,
sums, sums of squares and cross products over rows where both are present.
Each Arrow batch contributes a d x d block computed with NumPy inside its
task; Spark sums the blocks with a keyed aggregation, so only d x d numbers
(d = number of columns) reach the driver. Everything after that (eigen
decomposition of a 31 x 31 matrix, its inverse) is small and runs on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _shift(df: DataFrame, cols: list[str]) -> list[float]:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]


def pairwise_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete moments of `cols`, centred on the column means.

    Returns d x d arrays `n`, `sa` (sum of a where b present), `saa`, `sab`, and `shift`, the means.
    Centring first keeps the sums small, so correlations do not lose digits
    to cancellation.
    """
    d = len(cols)
    shift = np.array(_shift(df, cols))
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])

    def block(batches):
        n = np.zeros((d, d))
        sa = np.zeros((d, d))
        saa = np.zeros((d, d))
        sab = np.zeros((d, d))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
        ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame(
            {
                "i": ii.ravel(),
                "j": jj.ravel(),
                "n": n.ravel(),
                "sa": sa.ravel(),
                "saa": saa.ravel(),
                "sab": sab.ravel(),
            }
        )

    schema = "i int, j int, n double, sa double, saa double, sab double"
    rows = (
        data.mapInPandas(block, schema)
        .groupBy("i", "j")
        .agg(*[F.sum(c).alias(c) for c in ["n", "sa", "saa", "sab"]])
        .collect()
    )
    out = {k: np.zeros((d, d)) for k in ["n", "sa", "saa", "sab"]}
    for r in rows:
        for k in out:
            out[k][r["i"], r["j"]] = r[k]
    return out | {"shift": shift}


def correlation_from_moments(m: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson r for each pair over rows where both are present; NaN when undefined."""
    n, sa, saa, sab = m["n"], m["sa"], m["saa"], m["sab"]
    sb = sa.T  # sum of b where a present
    sbb = saa.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        r = cov / np.sqrt(va * vb)
    # A constant column's spread is rounding error only: of its sums, and of centring it on its mean.
    flat = va <= 1e-12 * saa + n * (1e-14 * m["shift"][:, None]) ** 2
    bad = (n < 2) | flat | flat.T | ~np.isfinite(r)
    r = np.clip(r, -1.0, 1.0)
    r[bad] = np.nan
    return r


def correlation_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    return correlation_from_moments(pairwise_moments(df, cols))


def covariance_of_complete(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    """Population covariance over rows with every column present."""
    complete = df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0) if len(cols) > 1 else df
    m = pairwise_moments(complete, cols)
    n = m["n"][0, 0] if len(cols) else 0
    if n == 0:
        return np.full((len(cols), len(cols)), np.nan), 0
    sa = m["sa"]
    cov = (m["sab"] - np.outer(np.diag(sa), np.diag(sa)) / n) / n
    return cov, int(n)


def standardized_covariance(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    """Covariance of the columns after standardizing each (population deviation):
    the correlation matrix, with 0 rows and columns for constant columns."""
    cov, n = covariance_of_complete(df, cols)
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    scale = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    return cov * np.outer(scale, scale), n


def principal_components(corr: np.ndarray):
    """Eigenvalues (descending) and unit eigenvectors as columns, each with its
    largest-magnitude loading positive."""
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals, kind="stable")
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    for c in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, c])))
        if vecs[k, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vals, vecs


def vif_from_correlation(corr: np.ndarray, names: list[str]) -> list[tuple[str, float]]:
    """1 / (1 - R^2) of each column regressed on the others (centred data).

    R^2 comes from a least-squares solve on the correlation matrix, so an exact
    linear dependency gives R^2 = 1 and an infinite VIF instead of an error.
    """
    d = len(names)
    out = []
    for i in range(d):
        others = [j for j in range(d) if j != i]
        if corr[i, i] == 0 or np.isnan(corr[i, i]):
            out.append((names[i], float("nan")))
            continue
        a = corr[np.ix_(others, others)]
        b = corr[others, i]
        beta, *_ = np.linalg.lstsq(a, b, rcond=1e-12)
        r2 = float(b @ beta)
        resid = 1.0 - r2
        vif = float("inf") if resid <= 1e-10 else 1.0 / resid
        out.append((names[i], vif))
    return out


def select_by_vif(corr: np.ndarray, names: list[str], threshold: float = 5.0):
    """Drop the highest-VIF column (first on a tie) until all are below threshold.

    Returns `[(feature, dropped_at_step or None, vif)]` in input order.
    """
    keep = list(range(len(names)))
    dropped: dict[int, tuple[int, float]] = {}
    step = 0
    final: dict[int, float] = {}
    while keep:
        sub = corr[np.ix_(keep, keep)]
        vifs = [v for _, v in vif_from_correlation(sub, [names[i] for i in keep])]
        if all(v < threshold for v in vifs):
            final = dict(zip(keep, vifs))
            break
        step += 1
        worst = max(range(len(keep)), key=lambda p: (vifs[p], -p))
        dropped[keep[worst]] = (step, vifs[worst])
        del keep[worst]
    out = []
    for i, name in enumerate(names):
        if i in dropped:
            out.append((name, dropped[i][0], dropped[i][1]))
        else:
            out.append((name, None, final.get(i)))
    return out


def to_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small result (one row per column or component) as a DataFrame."""
    return spark.createDataFrame(rows, schema)
