"""Fixed schemas and column lists of the two workloads."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns of a monthly event file, in file order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

# Columns that identify "the same event" for repeat removal (everything but the time).
EVENT_KEYS = ["event_type", "product_id", "price", "user_id", "user_session"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

ITEM_COLUMNS = ["product_id", "category_id", "category_code", "brand"]

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

# Column order of the enriched event table.
ENRICHED_COLUMNS = [
    "product_id",
    "event_type",
    "event_time",
    "price",
    "user_id",
    "user_session",
    "category_id",
    "category_code",
    "brand",
]

# The 30 numeric features of the classifier, in file order.
FEATURES = [
    "agility", "reflex", "focus", "stamina", "grip", "balance", "reach", "tempo",
    "poise", "insight", "vigor", "resolve", "acuity", "endurance", "drive", "guard",
    "parry", "lunge", "feint", "recovery", "spirit", "clarity", "presence", "timing",
    "leverage", "footwork", "composure", "momentum", "precision", "instinct",
]

LABEL = "faction"
ROW_ID = "row_id"

# The two classes; sorted order is the tie-break order of a vote.
POSITIVE = "Vanguard"
NEGATIVE = "Raider"
CLASSES = (NEGATIVE, POSITIVE)

# Monthly event tables are the ones whose name starts with this prefix.
MONTHLY_PREFIX = "data_20"
