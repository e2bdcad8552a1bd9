"""Streaming jobs: monthly ingest, repeat removal, daily sales, enrichment, type counts.

Each `run_*` function starts the query with an available-now trigger (process
what has landed, then stop) and returns the job's current result. Run it
again after more files land, or after a stop, with the same `work_dir`: the
checkpoint resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date
from tillwise.functions.money import price_sum
from tillwise.operators.events import PURCHASE, event_times, surviving_events
from tillwise.operators.items import collapse_items
from tillwise.schemas import EVENT_COLUMNS, EVENT_KEYS, EVENT_SCHEMA, MONTHLY_PREFIX
from tillwise.sources.files import CSV_OPTIONS


def event_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Event CSV files of a landing folder as a stream, with `source_file`.

    A landed file may also be a folder of part files with the file's name.
    """
    raw = (
        spark.readStream.schema(EVENT_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing_dir)
    )
    folders = F.split(F.col("_metadata.file_path"), "/")
    parent = F.element_at(folders, -2)
    name = F.when(parent.endswith(".csv"), parent).otherwise(F.element_at(folders, -1))
    return raw.select(*EVENT_COLUMNS, name.alias("source_file"))


def monthly_rows(stream: DataFrame) -> DataFrame:
    """Rows of monthly files (name starts with `data_20` and ends in `.csv`)."""
    name = F.col("source_file")
    return stream.where(name.startswith(MONTHLY_PREFIX) & name.endswith(".csv"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_monthly_ingest(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Append each landed monthly file to the fact table exactly once."""
    rows = monthly_rows(event_file_stream(spark, landing_dir)).select(*EVENT_COLUMNS)
    _run(rows.writeStream.format("parquet").option("path", f"{work_dir}/fact").outputMode("append"), f"{work_dir}/_checkpoint_fact")
    return spark.read.parquet(f"{work_dir}/fact")


def run_enrich_events(spark: SparkSession, landing_dir: str, items: DataFrame, work_dir: str) -> DataFrame:
    """Append each arriving fact row with its product's collapsed attributes.

    A stream-static left join: the collapsed item table is small per product
    and is broadcast or shuffled as its size dictates.
    """
    rows = monthly_rows(event_file_stream(spark, landing_dir)).select(*EVENT_COLUMNS)
    dim = collapse_items(items)
    enriched = rows.join(dim, "product_id", "left").select(*EVENT_COLUMNS, "category_id", "category_code", "brand")
    _run(enriched.writeStream.format("parquet").option("path", f"{work_dir}/enriched").outputMode("append"), f"{work_dir}/_checkpoint_enriched")
    return spark.read.parquet(f"{work_dir}/enriched")


def _logger(path: str, partition: str | None = None):
    """Appends each micro-batch's rows to a log, with its number: a batch run twice only repeats its entries."""

    def log(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append")
        (writer.partitionBy(partition) if partition else writer).parquet(path)

    return log


def latest(log: DataFrame, *keys: str) -> DataFrame:
    """The last entry of each key of a log."""
    values = [c for c in log.columns if c not in {*keys, "batch"}]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*keys, "last.*")


def _folds(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """The finished folds of a log: up to which batch, how many entries, and where."""
    try:
        return [tuple(r) for r in spark.read.parquet(f"{path}_folds").select("batch", "n", "folder").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def folded(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """The last entry of each key of a log, as `latest`, without reading the whole log each time.

    A fold is a table of the last entries up to some batch; only later entries are read
    beside it. Once these outnumber it, a new fold is written. So a run reads less than
    twice what the newest fold holds, and all folds take no more room than the log. A
    fold counts only when it is complete, so a stopped run leaves nothing half done.
    """
    log = spark.read.parquet(path)
    upto, size, folder = max(_folds(spark, path), default=(-1, 0, None))
    newer = log.where(F.col("batch") > upto)
    n, last = newer.agg(F.count(F.lit(1)), F.max("batch")).first()
    if folder:
        newer = newer.unionByName(spark.read.schema(log.schema).parquet(folder))
    entries = latest(newer, *keys)
    if n <= size:
        return entries
    folder = f"{path}_folded/{uuid.uuid4().hex}"
    entries.withColumn("batch", F.lit(last)).write.parquet(folder)
    whole = spark.read.schema(log.schema).parquet(folder)
    spark.createDataFrame([(last, whole.count(), folder)], "batch long, n long, folder string").write.mode("append").parquet(f"{path}_folds")
    return whole.drop("batch")


def run_event_type_counts(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Running rows per (source file, exact event type); NULL types are not counted.

    The state holds one count per (file, type), and each micro-batch logs those it changed.
    """
    stream = event_file_stream(spark, landing_dir).where(F.col("event_type").isNotNull())
    counts = stream.groupBy("source_file", "event_type").agg(F.count(F.lit(1)).alias("n"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_logger(f"{work_dir}/type_counts")), f"{work_dir}/_checkpoint_types")
    return latest(spark.read.parquet(f"{work_dir}/type_counts"), "source_file", "event_type")


def run_daily_sales(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Per UTC day: purchases, revenue, distinct buyers and spend per buyer.

    The streaming state is one row per (day, buyer) with its purchase count
    and exact revenue, so late rows update their own day and distinct buyers
    stay exact. Each micro-batch logs the buyers it changed in partitions by day, and
    sums up anew only the days that it touched.
    """
    stream = event_file_stream(spark, landing_dir)
    buys = stream.where((F.col("event_type") == PURCHASE) & F.col("event_time").isNotNull())
    per_buyer = buys.groupBy(utc_date("event_time").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), price_sum("price").alias("revenue")
    )
    log_buyers, log_days = _logger(f"{work_dir}/buyers", "event_date"), _logger(f"{work_dir}/days")

    def sum_up(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log_buyers(batch, batch_id)
        touched = [r.event_date for r in batch.select("event_date").distinct().collect()]
        batch.unpersist()
        buyers = spark.read.parquet(f"{work_dir}/buyers").where(F.col("event_date").isin(touched))
        daily = latest(buyers, "event_date", "user_id").groupBy("event_date").agg(
            F.sum("n").cast("long").alias("n_purchases"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.count("user_id").cast("long").alias("buyers"),
        )
        log_days(daily, batch_id)

    _run(per_buyer.writeStream.outputMode("update").foreachBatch(sum_up), f"{work_dir}/_checkpoint_daily")
    days = latest(spark.read.parquet(f"{work_dir}/days"), "event_date")
    return days.withColumn("average_spent", F.try_divide(F.col("revenue"), F.col("buyers")))


def run_dedupe_events(spark: SparkSession, landing_dir: str, work_dir: str, tolerance_seconds: float = 1.0) -> DataFrame:
    """Remove repeats and server-lag copies from arriving fact rows, late rows included.

    Each micro-batch logs the distinct times of its equal events, one small row per event
    and hour; the log stays for as long as late rows may come, which is always. Entries of
    an event and hour are united when the result is read, so a repeated batch changes
    nothing. Rows without a time are all kept: a batch logs how many of each it had.
    """
    log = _logger(f"{work_dir}/hours")
    rows = monthly_rows(event_file_stream(spark, landing_dir)).select(*EVENT_COLUMNS)

    def log_hours(batch: DataFrame, batch_id: int) -> None:
        log(event_times(batch, tolerance_seconds=tolerance_seconds), batch_id)

    _run(rows.writeStream.foreachBatch(log_hours), f"{work_dir}/_checkpoint_hours")

    logged = spark.read.parquet(f"{work_dir}/hours")
    timed = F.col("bucket").isNotNull()
    hours = logged.where(timed).groupBy(*EVENT_KEYS, "bucket").agg(
        F.array_distinct(F.flatten(F.collect_list("times"))).alias("times"), F.min("later").alias("later")
    )
    untimed = logged.where(~timed).groupBy(*EVENT_KEYS, "batch").agg(F.max("n").alias("n"))
    untimed = untimed.select(F.lit(None).cast("timestamp").alias("event_time"), *EVENT_KEYS, F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("i"))
    kept = surviving_events(hours, tolerance_seconds=tolerance_seconds)
    return kept.select(*EVENT_COLUMNS).unionByName(untimed.select(*EVENT_COLUMNS))
