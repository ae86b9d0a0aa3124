"""Typed ingestion of sighting messages (CSV and JSON) and their rendering.

The parsers are column expressions over a message table with Kafka's
columns (``topic, partition, offset, timestamp, key, value``), so the same
code runs on a batch table and on ``readStream.format("kafka")``. Every
message yields one row with an ``ok`` flag; a bad message keeps its raw
value for quarantine and null parsed columns, instead of failing the job or
silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.tables import PASS_FIELDS

CSV_TOPIC = "car_pass_csv"
JSON_TOPIC = "car_pass_json"

PARSED_COLUMNS = ["action_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id"]
PARSED_TYPES = {"action_time": "bigint", "speed": "double"}

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# JSON keys of each field: camelCase first, then the snake_case spelling
# some producers send.
JSON_KEYS = {
    "action_time": ("actionTime", "action_time"),
    "monitor_id": ("monitorId", "monitor_id"),
    "camera_id": ("cameraId", "camera_id"),
    "car": ("car", None),
    "speed": ("speed", None),
    "road_id": ("roadId", "road_id"),
    "area_id": ("areaId", "area_id"),
}


def _null_parsed() -> list[Column]:
    return [F.lit(None).cast(PARSED_TYPES.get(c, "string")).alias(c) for c in PARSED_COLUMNS]


def parse_csv_value(value: Column) -> Column:
    """Struct ``ok`` + the seven pass fields from one comma-separated message.

    Split on every comma; an 8th, empty field (a trailing comma) is dropped.
    The message is ok with exactly 7 fields, an integer time that fits a
    bigint and an empty or decimal speed. Fields are not trimmed; an empty
    field is null.
    """
    raw = F.split(value, ",", -1)
    fields = F.when((F.size(raw) == 8) & (F.try_element_at(raw, F.lit(8)) == ""), F.slice(raw, 1, 7)).otherwise(raw)

    def field(i: int) -> Column:
        f = F.try_element_at(fields, F.lit(i))
        return F.when(f != "", f)

    time_txt = F.try_element_at(fields, F.lit(1))
    speed_txt = F.try_element_at(fields, F.lit(5))
    action_time = time_txt.try_cast("bigint")
    ok = (value.isNotNull() & (F.size(fields) == 7) & time_txt.rlike(INTEGER_TEXT) & action_time.isNotNull()
          & ((speed_txt == "") | speed_txt.rlike(DECIMAL_TEXT)))
    ok = F.coalesce(ok, F.lit(False))
    parsed = {
        "action_time": action_time,
        "monitor_id": field(2), "camera_id": field(3), "car": field(4),
        "speed": field(5).try_cast("double"),
        "road_id": field(6), "area_id": field(7),
    }
    return F.struct(ok.alias("ok"), *[F.when(ok, parsed[c]).alias(c) for c in PARSED_COLUMNS])


_JSON_SCHEMA = T.StructType([
    T.StructField("message", T.StructType([
        T.StructField(k, T.LongType() if f == "action_time" else T.DoubleType() if f == "speed" else T.StringType())
        for f, keys in JSON_KEYS.items() for k in keys if k])),
    T.StructField("_corrupt", T.StringType())])
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}


def parse_json_value(value: Column) -> Column:
    """Struct ``ok`` + the seven pass fields from one JSON message.

    Ok when the value is one complete JSON object (nothing before or after
    it), its action time is a JSON integer that fits a bigint and its speed
    is a number or null. Keys match case-sensitively; the snake_case spelling
    of a key is read when the camelCase key is absent. Extra keys are ignored.
    """
    # Spark reads the first value of a text and ignores the rest. So the message is put into an object that ends
    # with a key made from its checksum: only a message that is one value leaves exactly these two keys.
    last = F.concat(F.lit("end "), F.xxhash64(value).cast("string"))
    enclosed = F.concat(F.lit('{"message":'), value, F.lit(',"'), last, F.lit('":1}'))
    alone = F.json_object_keys(enclosed) == F.array(F.lit("message"), last)
    j = F.from_json(enclosed, _JSON_SCHEMA, _STRICT_JSON)
    message, keys = j["message"], F.json_object_keys(value)

    def pick(field: str) -> Column:
        camel, snake = JSON_KEYS[field]
        return F.when(F.array_contains(keys, camel), message[camel]).otherwise(message[snake]) if snake else message[camel]

    ok = F.coalesce(alone & message.isNotNull() & j["_corrupt"].isNull() & pick("action_time").isNotNull(), F.lit(False))
    return F.struct(ok.alias("ok"), *[F.when(ok, pick(c)).alias(c) for c in PARSED_COLUMNS])


def _expand(df: DataFrame, parsed: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, parsed.alias("_p")).select(*keep, "_p.ok", *[f"_p.{c}" for c in PARSED_COLUMNS])


def parse_csv_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return _expand(messages, parse_csv_value(F.col("value")), keep or ["partition", "offset"])


def parse_json_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return _expand(messages, parse_json_value(F.col("value")), keep or ["partition", "offset"])


def parse_by_topic(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One scan of all topics; each topic's rows go through its own parser.

    A topic without a parser gives ok false. The parsers are plain column
    expressions, so the routing happens inside one projection of one scan.
    """
    keep = keep or ["topic", "partition", "offset"]
    topic = F.col("topic")
    is_csv, is_json = topic == CSV_TOPIC, topic == JSON_TOPIC
    # Both parsers run on every row and the topic picks the result. Guarding
    # each parser with its topic would be cheaper per row in principle, but
    # inside a conditional Spark does not share the parsed JSON between
    # fields and parses it once per field, which is several times slower.
    both = messages.select(*keep, parse_csv_value(F.col("value")).alias("_csv"),
                           parse_json_value(F.col("value")).alias("_json"))
    return both.select(
        *keep,
        F.when(is_csv, F.col("_csv.ok")).when(is_json, F.col("_json.ok")).otherwise(F.lit(False)).alias("ok"),
        *[F.when(is_csv, F.col(f"_csv.{c}")).when(is_json, F.col(f"_json.{c}")).alias(c) for c in PARSED_COLUMNS])


def _speed_text(speed: Column) -> Column:
    """Speed as plain decimal text that reads back to the same double."""
    plain = speed.cast("string")
    wide = F.regexp_replace(speed.cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.when(plain.rlike(DECIMAL_TEXT), plain).otherwise(wide)


def render_csv_value(df: DataFrame) -> Column:
    """The seven pass fields joined by commas, a null as an empty field."""
    parts = []
    for c in PASS_FIELDS:
        text = _speed_text(F.col(c)) if c == "speed" else F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def read_topics(spark, servers: str, topics: str, starting_offsets: str = "latest", stream: bool = True):
    """Messages from a broker with Kafka's columns (topic, partition, offset, timestamp, key, value).

    Positions are kept in the streaming checkpoint, not as consumer-group
    offsets. Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
          .option("startingOffsets", starting_offsets).load())
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def write_topic(messages, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` rows to ``topic``; a stream needs a checkpoint folder."""
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
