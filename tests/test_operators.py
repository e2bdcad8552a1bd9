"""Edge cases of the operators on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from tillwise.functions.dates import micros_of, rounded_age_months, with_calendar_age
from tillwise.operators import  features, linalg, sales, stats
from tillwise.operators.events import count_distinct, dedupe_events
from tillwise.schemas import EVENT_SCHEMA

T0 = dt.datetime(2022, 11, 1, 12, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _burst(times, session="s", user=1):
    return [
        (None if t is None else T0 + dt.timedelta(seconds=t), "cart", 10, 5.0, user, session) for t in times
    ]


@pytest.mark.parametrize(
    "times,kept",
    [
        ([0, 0], [0]),
        ([0, 1], [1]),
        ([0, 1, 2, 3], [3]),
        ([0, 1.000001], [0, 1.000001]),
        ([0, 1, 5, 6], [1, 6]),
        ([0, None], [0, None]),
        ([3599.5, 3600.2], [3600.2]),
    ],
)
def test_dedupe_cases(spark, times, kept):
    out = dedupe_events(_events(spark, _burst(times)), bucket_seconds=3600).collect()
    got = sorted((r.event_time - T0).total_seconds() if r.event_time else -1 for r in out)
    assert got == sorted(-1 if t is None else t for t in kept)


def test_dedupe_null_keys_and_idempotence(spark):
    rows = _burst([0, 1], session=None, user=None) + _burst([0, 5], session=None, user=None)
    df = _events(spark, rows)
    once = dedupe_events(df)
    assert once.count() == 2
    assert dedupe_events(once).exceptAll(once).count() == 0


@pytest.mark.parametrize(
    "when,months",
    [
        ("2022-10-01 00:00:00", "4.90"),
        ("2022-11-30 00:00:00", "2.93"),
        ("2023-01-31 12:00:00", "0.92"),
        ("2022-02-28 00:00:00", "12.18"),
        ("2023-02-28 12:00:00", "-0.02"),
    ],
)
def test_calendar_age(spark, when, months):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(when),)], "t timestamp")
    aged = with_calendar_age(df, "t", micros_of("2023-02-28"), "age")
    assert aged.select(rounded_age_months("age").alias("m")).first().m == Decimal(months)


def _values(spark, xs, name="v"):
    return spark.createDataFrame([(float(x),) for x in xs], f"{name} double")


def test_quantiles_and_box(spark):
    n, qs = stats.exact_quantiles(_values(spark, [1, 2, 3, 10]), "v", [0.25, 0.5, 0.75])
    assert n == 4 and qs == pytest.approx([1.75, 2.5, 4.75])
    box = stats.box_statistics(_values(spark, [1, 2, 3, 10]), "v", 1.5).first()
    assert (box.lower_whisker, box.upper_whisker, box.n_outliers) == (1.0, 4.75, 1)


def test_quantiles_many_values_match_numpy(spark):
    rng = np.random.default_rng(7)
    xs = np.round(rng.normal(50, 20, 5000), 2).tolist() + [3.0] * 2000
    _, qs = stats.exact_quantiles(_values(spark, xs).repartition(7), "v", [0.1, 0.25, 0.5, 0.75, 0.9])
    assert qs == pytest.approx(np.quantile(xs, [0.1, 0.25, 0.5, 0.75, 0.9]).tolist())


def test_net_basket_and_spend_buckets(spark):
    rows = []
    for user, basket in enumerate([-5, 0, 40, 100, 100.01]):
        rows.append((T0, "cart", 1, float(basket), user, "s"))
    rows.append((T0, "cart", 1, None, 9, "s"))
    got = sorted(r.basket for r in sales.net_basket(_events(spark, rows)).collect())
    assert got == [40.0, 100.0]
    spends = [0, 24.99, 25, 224.99, 225, 225.01]
    buys = [(T0, "purchase", 1, float(s), u, "s") for u, s in enumerate(spends)]
    hist = {r.bucket: r.customers for r in sales.spend_histogram(_events(spark, buys)).collect()}
    assert hist == {0: 2, 1: 1, 4: 1, 5: 1}


def test_standardize_and_scale(spark):
    df = spark.createDataFrame([(i, float(i), 7.0) for i in (1, 2, 3)], "row_id long, a double, c double")
    z = features.standardize(df, ["a", "c"], keep=("row_id",)).orderBy("row_id").collect()
    assert [r.a for r in z] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert [r.c for r in z] == [0.0, 0.0, 0.0]
    mm = features.min_max_scale(df, ["a", "c"], keep=("row_id",)).orderBy("row_id").collect()
    assert [r.a for r in mm] == [0.0, 0.5, 1.0] and [r.c for r in mm] == [0.0, 0.0, 0.0]


def test_hash_split_sizes(spark):
    for n in (11, 100, 1001):
        df = spark.range(n).withColumnRenamed("id", "row_id")
        split = features.hash_split(df, "row_id", 0.2, 42)
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        assert counts["test"] == math.ceil(0.2 * n) and sum(counts.values()) == n
        again = features.hash_split(df.repartition(5), "row_id", 0.2, 42)
        assert split.exceptAll(again).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, 10.0, 5.0), (3, 2.5, 5.0)], "row_id long, a double, c double")
    h = features.histograms(df, ["a", "c"], bins=4).collect()
    a = {r.bin: r.n for r in h if r.feature == "a"}
    assert a == {0: 1, 1: 1, 2: 0, 3: 1}
    c = [r for r in h if r.feature == "c"]
    assert min(r.lo for r in c) == 4.5 and max(r.hi for r in c) == 5.5 and sum(r.n for r in c) == 3


def test_vif_of_two_correlated_columns():
    corr = np.array([[1.0, 0.9], [0.9, 1.0]])
    vifs = linalg.vif_from_correlation(corr, ["a", "b"])
    assert [v for _, v in vifs] == pytest.approx([5.263158, 5.263158], rel=1e-6)


def test_pairwise_correlation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    x[:, 2] = x[:, 0] * 2 + rng.normal(size=300) * 0.1
    rows = [(int(i), *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double")
    r = linalg.correlation_matrix(df, ["a", "b", "c"])
    assert r == pytest.approx(np.corrcoef(x.T), abs=1e-9)


def test_correlation_of_columns_of_very_different_scale(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(size=300)
    rows = [(float(v * 1e-3), float((v + e) * 1e6), 0.1) for v, e in zip(a, rng.normal(size=300) * 0.1)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = linalg.correlation_matrix(df, ["a", "b", "c"])
    x = np.array(rows)
    assert r[0, 1] == pytest.approx(np.corrcoef(x[:, 0], x[:, 1])[0, 1], abs=1e-9)
    assert np.isnan(r[0, 2]) and np.isnan(r[2, 1])


def test_counting_different_rows_shuffles_no_text(spark):
    rows = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), (None, None, None), (None, None, None)], "a string, b string, c double")
    assert count_distinct(rows) == rows.distinct().count() == 3


def test_totals_keep_fractions_of_a_cent(spark):
    rows = [("purchase", 7, 0.125)] * 3 + [("purchase", 7, -0.0625), ("purchase", None, None)]
    totals = sales.purchase_totals(spark.createDataFrame(rows, "event_type string, user_id long, price double")).first()
    assert tuple(totals) == (0.3125, 5, 4)
