"""Fixed schemas of the traffic tables and readers that never infer types.

Every table is read with its declared schema, so a file with a drifted type
fails loudly instead of silently changing a query's result type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PASSES = T.StructType([
    T.StructField("pass_id", T.LongType()),
    T.StructField("action_time", T.LongType()),      # event time, epoch seconds
    T.StructField("monitor_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("car", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),  # processing time
])

# The seven fields a camera sends, in message order.
PASS_FIELDS = ["action_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id"]
PASS_RECORD = T.StructType([f for f in PASSES.fields if f.name in PASS_FIELDS])

PASS_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MONITORS = T.StructType([
    T.StructField("monitor_id", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("area_id", T.StringType()),
])

AREAS = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("area_name", T.StringType()),
])

VIOLATIONS = T.StructType([
    T.StructField("violation_id", T.LongType()),
    T.StructField("car", T.StringType()),
    T.StructField("violation", T.StringType()),
    T.StructField("create_time", T.LongType()),     # epoch milliseconds
])

SPEEDING_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("car", T.StringType()),
    T.StructField("monitor_id", T.StringType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("real_speed", T.DoubleType()),
    T.StructField("limit_speed", T.IntegerType()),
    T.StructField("action_time", T.LongType()),
])

CARD_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("action", T.StringType()),
])

USER_ACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ts_ms", T.LongType()),           # epoch milliseconds
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "passes": PASSES,
    "pass_messages": PASS_MESSAGES,
    "monitors": MONITORS,
    "areas": AREAS,
    "violations": VIOLATIONS,
    "speeding_history": SPEEDING_HISTORY,
    "card_events": CARD_EVENTS,
    "user_actions": USER_ACTIONS,
    "documents": DOCUMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def integer_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Bounded table of the integers ``first`` .. ``last`` (inclusive), column ``id``."""
    return spark.range(first, last + 1, numPartitions=partitions)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan of a database table through Spark's JDBC source (filters and columns are pushed down)."""
    return spark.read.jdbc(url, table, properties=properties or {})
