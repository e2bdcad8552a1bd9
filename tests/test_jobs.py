"""Whole jobs on small files and tables: loads, replacement, reruns after a stop, streams (all rows made up)."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import uuid

import numpy as np
import pytest
from conftest import  rows_of_spark
from pyspark.sql import functions as F

from tillwise.operators import features as feature_ops
from tillwise.operators import journeys
from tillwise.operators.events import dedupe_events
from tillwise.schemas import EVENT_SCHEMA
from tillwise.streaming import jobs

HEADER = "event_time,event_type,product_id,price,user_id,user_session\n"
ITEMS = "product_id,category_id,category_code,brand\n1,1234567890123456789,a.b,x\n1,,z,y\n2,5,,\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def _line(second, kind="cart", product=1, price="2.50", user=7, session="s"):
    when = f"2022-10-01 00:00:{second:02d} UTC" if second is not None else ""
    return f"{when},{kind},{product},{price},{user},{session}\n"


@pytest.fixture
def named(spark, tmp_path):
    """Makes a database in the test's folder and returns its name."""

    def make(name: str = "given") -> str:
        full = f"{name}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {full} LOCATION '{tmp_path / full}'")
        return full

    return make


def _tables(spark, name: str) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables(name))


def test_streams_take_late_rows_restarts_and_repeated_batches(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first = [_line(5), _line(5), _line(30), _line(None), _line(None), _line(8, "purchase", user=1), _line(9, "purchase", user=2, price="")]
    late = [_line(6), _line(29), _line(None), _line(3, "purchase", user=1, price="4.00"), _line(8, "purchase", user=1)]
    _write(f"{landing}/data_2022_oct.csv", HEADER + "".join(first))
    _write(f"{landing}/side.csv", HEADER + _line(50))
    items = spark.createDataFrame([(1, 9, "a", "x")], "product_id int, category_id long, category_code string, brand string")

    def results():
        return {
            "fact": jobs.run_monthly_ingest(spark, landing, f"{work}/fact"),
            "kept": jobs.run_dedupe_events(spark, landing, f"{work}/kept"),
            "enriched": jobs.run_enrich_events(spark, landing, items, f"{work}/enriched"),
            "types": jobs.run_event_type_counts(spark, landing, f"{work}/types"),
            "daily": jobs.run_daily_sales(spark, landing, f"{work}/daily"),
        }

    results()
    _write(f"{landing}/data_2022_nov.csv/part-0.csv", HEADER + "".join(late))
    results()
    found = results()  # nothing new has landed
    assert found["fact"].count() == len(first + late)
    assert rows_of_spark(found["kept"]) == rows_of_spark(dedupe_events(found["fact"]))
    assert found["kept"].where("event_type = 'cart' AND event_time IS NOT NULL").count() == 2
    assert [tuple(r) for r in found["enriched"].select("category_id", "category_code", "brand").distinct().collect()] == [("9", "a", "x")]
    assert found["enriched"].count() == len(first + late)
    counts = {(r.source_file, r.event_type): r.n for r in found["types"].collect()}
    assert counts == {
        ("data_2022_oct.csv", "cart"): 5, ("data_2022_oct.csv", "purchase"): 2, ("side.csv", "cart"): 1,
        ("data_2022_nov.csv", "cart"): 3, ("data_2022_nov.csv", "purchase"): 2,
    }
    assert [tuple(r) for r in found["daily"].collect()] == [(dt.date(2022, 10, 1), 4, 9.0, 2, 4.5)]

    assert not (tmp_path / "work/kept/_checkpoint_hours/state").exists()  # the log alone remembers events
    hours = spark.read.parquet(f"{work}/kept/hours")
    last = hours.where(F.col("batch") == hours.agg(F.max("batch")).first()[0]).collect()
    spark.createDataFrame(last, hours.schema).write.mode("append").parquet(f"{work}/kept/hours")
    assert rows_of_spark(jobs.run_dedupe_events(spark, landing, f"{work}/kept")) == rows_of_spark(dedupe_events(found["fact"]))


def test_folded_log_reads_as_a_whole_one(spark, tmp_path):
    path, read = str(tmp_path / "log"), []
    keys, want = [1, 2, None, 4], {}
    for batch, changed in enumerate([keys, keys[:1], keys[1:3], keys, keys[:2]]):
        rows = [(k, 10 * batch + i, batch) for i, k in enumerate(changed)]
        want.update({k: v for k, v, _ in rows})
        spark.createDataFrame(rows, "k int, v int, batch long").write.mode("append").parquet(path)
        for _ in range(2):  # the second time nothing is new
            found = jobs.folded(spark, path, "k")
            assert sorted(map(tuple, found.collect()), key=str) == sorted(want.items(), key=str)
        read.append(len(jobs._folds(spark, path)))
    assert read == [1, 1, 1, 2, 2]  # a fold of four entries lasts until more than four are newer
    spark.createDataFrame([(9, 9)], "k int, v int").write.parquet(f"{path}_folded/stopped")  # an unfinished fold
    assert jobs.folded(spark, path, "k").count() == 4


def test_split_takes_the_smallest_digests(spark, monkeypatch):
    monkeypatch.setattr(feature_ops, "CUT_ROWS", 2)
    ids = list(range(3000))
    by_digest = sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    split = feature_ops.hash_split(spark.createDataFrame([(i,) for i in ids], "row_id long"))
    assert {r.row_id for r in split.where("split = 'test'").collect()} == set(by_digest[:600])
    same = spark.createDataFrame([(1,)] * 10, "row_id long")
    assert feature_ops.hash_split(same).where("split = 'test'").count() == 2
    assert feature_ops.hash_split(same.limit(0)).count() == 0


def test_forecast_ranks_returning_buyers_first_and_ignores_later_events(spark):
    months = ["2022-12-01", "2023-01-01", "2023-02-01", "2023-03-01"]
    rows = []
    for user in range(60):
        for month in range(5) if user % 2 else [0]:
            rows.append((dt.datetime(2022, 10, 5) + dt.timedelta(days=30 * month), "purchase", 1, 5.0, user, "s"))
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = journeys.repurchase_forecast(events, months).collect()
    assert len(got) == 60 and all(r.purchased == bool(r.user_id % 2) for r in got)
    assert min(r.score for r in got if r.purchased) > max(r.score for r in got if not r.purchased)
    before = journeys.repurchase_forecast(events.where("event_time < '2023-02-01'"), months).collect()
    assert {r.user_id: round(r.score, 6) for r in before} == {r.user_id: round(r.score, 6) for r in got}
    assert {r.score for r in journeys.repurchase_forecast(events.limit(1), months).collect()} <= {0.5}


ENRICHED_REVENUE = """
WITH fact AS (
  SELECT DISTINCT event_type, product_id, price, user_id, user_session, event_time FROM shop_events
  WHERE source_file LIKE 'data\\_20%' ESCAPE '\\' AND event_type = 'purchase' AND event_time IS NOT NULL),
kept AS (SELECT *, lead(event_time) OVER (PARTITION BY product_id, price, user_id, user_session ORDER BY event_time) AS later FROM fact),
codes AS (SELECT product_id, string_agg(DISTINCT category_code, ', ' ORDER BY category_code) AS category_code FROM item_catalog
          WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT strftime(event_time, '%Y-%m'), category_code, count(*), CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE)
FROM kept LEFT JOIN codes USING (product_id) WHERE later IS NULL OR later - event_time > INTERVAL 1 SECOND GROUP BY ALL
"""
