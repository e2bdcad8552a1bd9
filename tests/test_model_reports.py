"""Reports on features, customer segments and classifiers, recomputed plainly with NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tillwise.plans import  features
from tillwise.schemas import FEATURES

CLASSES = ["Raider", "Vanguard"]


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def samples(folder: str, name: str = "train_samples") -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def usable(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[rows.faction.isin(CLASSES) & rows[FEATURES].notna().all(axis=1)]


def matrix(rows: pd.DataFrame) -> np.ndarray:
    """Usable rows, standardized, the encoded class last."""
    x = np.column_stack([rows[FEATURES].to_numpy(float), rows.faction == "Raider"]).astype(float)
    return (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)


def test_class_histograms_equal_a_plain_count(spark, folder):
    found = features.class_histograms(spark, folder).toPandas()
    rows, series = samples(folder), 0
    for name in CLASSES:
        for feature in FEATURES:
            values = rows.loc[rows.faction == name, feature].dropna().to_numpy(float)
            if not len(values):
                continue
            series += 1
            lo, hi = values.min(), values.max()
            lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
            edges = lo + np.arange(41) * ((hi - lo) / 40)
            bins = np.minimum(np.searchsorted(edges, values, side="right") - 1, 39)
            got = found[(found["class"] == name) & (found.feature == feature)].sort_values("bin")
            assert got.bin.tolist() == list(range(40))
            assert got.n.tolist() == np.bincount(bins, minlength=40).tolist()
            assert got.lo.to_numpy() == pytest.approx(edges[:-1]) and got.hi.to_numpy() == pytest.approx(edges[1:])
    assert len(found) == 40 * series


def test_target_correlation_is_ranked(spark, folder):
    rows = samples(folder)
    label = rows.faction.map({"Vanguard": 1.0, "Raider": 0.0})
    want = {}
    for name in FEATURES:
        both = rows[name].notna() & label.notna()
        want[name] = np.corrcoef(rows.loc[both, name].astype(float), label[both])[0, 1]
    want["faction"] = 1.0
    found = features.target_correlation(spark, folder).orderBy("rank").collect()
    assert [r.feature for r in found] == sorted(want, key=lambda name: (-want[name], name))
    assert [r["rank"] for r in found] == list(range(1, 32))
    assert [r.r for r in found] == pytest.approx([want[r.feature] for r in found], abs=1e-9)


def test_component_scores_and_running_variance(spark, folder):
    rows = usable(samples(folder))
    z = matrix(rows)
    values, vectors = np.linalg.eigh(z.T @ z / len(z))
    values, vectors = values[::-1], vectors[:, ::-1]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), range(31)])
    running = features.cumulative_variance(spark, folder).orderBy("component").collect()
    want = 100 * np.cumsum(values) / values.sum()
    assert [r.cumulative_pct for r in running] == pytest.approx(want.tolist(), abs=1e-6)
    assert [r.reached for r in running[:-1]] == (want[:-1] >= 90).tolist()

    scores = features.pca_scores(spark, folder).toPandas()
    assert len(scores) == 31 * len(rows)
    by_component = scores.groupby("component").score
    assert by_component.mean().abs().max() < 1e-9
    assert by_component.var(ddof=0).to_numpy() == pytest.approx(values, abs=1e-8)
    if rows.row_id.is_unique:
        apart = [c for c in range(31) if np.delete(np.abs(values - values[c]), c).min() > 1e-6]  # others may turn within their plane
        got = scores.pivot(index="row_id", columns="component", values="score").loc[rows.row_id].to_numpy()
        assert got[:, apart] == pytest.approx((z @ vectors)[:, apart], abs=1e-6)


def test_columns_leave_by_their_inflation(spark, folder):
    z = matrix(usable(samples(folder)))
    names, keep, want = FEATURES + ["faction"], list(range(31)), {}
    while keep:
        inflation = []
        for c in keep:
            others = z[:, [o for o in keep if o != c]]
            rest = z[:, c] - others @ np.linalg.lstsq(others, z[:, c], rcond=None)[0]
            inflation.append((z[:, c] @ z[:, c]) / (rest @ rest))
        worst = int(np.argmax(inflation))
        if inflation[worst] < 5:
            want.update({names[c]: (None, v) for c, v in zip(keep, inflation)})
            break
        want[names[keep[worst]]] = (32 - len(keep), inflation[worst])
        del keep[worst]
    found = {r.feature: r for r in features.select_by_vif(spark, folder).collect()}
    assert {name: r.dropped_at_step for name, r in found.items()} == {name: step for name, (step, _) in want.items()}
    for name, (_, value) in want.items():
        assert (found[name].vif, found[name].tolerance) == pytest.approx((value, 1 / value), rel=1e-5)


def nearest_votes(train: pd.DataFrame, rows: pd.DataFrame, k: int) -> list[str]:
    """Majority class of the k nearest training rows; distance ties go to the smaller id, vote ties to Raider."""
    train = train.sort_values("row_id")
    x = train[FEATURES].to_numpy(float)
    spread = np.where(x.std(0) > 0, x.std(0), 1)
    distances = (((rows[FEATURES].to_numpy(float)[:, None] - x) / spread) ** 2).sum(2)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    vanguards = (train.faction.to_numpy() == "Vanguard")[nearest].sum(1)
    return [CLASSES[int(2 * v > nearest.shape[1])] for v in vanguards]


def measures(truth: np.ndarray, said: np.ndarray) -> tuple[float, float, float]:
    tp, said_n, true_n = (truth & said).sum(), said.sum(), truth.sum()
    return (truth == said).mean(), tp / max(said_n, 1), 2 * tp / max(said_n + true_n, 1)
