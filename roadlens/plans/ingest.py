"""Ingestion, validation, merging and formatting of sighting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import WHITESPACE_CLASS
from roadlens.functions.time import format_utc
from roadlens.operators.dedup import deduplicate_sightings, distinct_records
from roadlens.operators.routing import write_tagged
from roadlens.session import new_work_dir
from roadlens.sources import sinks
from roadlens.sources.messages import (
    CSV_TOPIC,
    JSON_TOPIC,
    PARSED_COLUMNS,
    parse_by_topic,
    parse_csv_messages,
    parse_json_messages,
    render_csv_value,
)
from roadlens.sources.tables import PASS_FIELDS, read_table
from roadlens.streaming import ingestion, jobs


def ingest_pass_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-separated messages to typed passes; malformed ones flagged ok=false."""
    m = read_table(spark, base_dir, "pass_messages").where(F.col("topic") == CSV_TOPIC)
    return parse_csv_messages(m)


def ingest_pass_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON messages (camelCase or snake_case keys) to typed passes."""
    m = read_table(spark, base_dir, "pass_messages").where(F.col("topic") == JSON_TOPIC)
    return parse_json_messages(m)


def ingest_per_topic(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every topic in one scan, each parsed with its own format and written to a folder of its own."""
    passes = parse_by_topic(read_table(spark, base_dir, "pass_messages"))
    return write_tagged(passes, f"{out or new_work_dir(spark, 'topics')}/passes", "topic")


def ingest_passes_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sighting of the message topics once, with its first position and its number of deliveries.

    The topics are read as a stream; malformed messages go to a quarantine
    table beside the clean one.
    """
    work = new_work_dir(spark, "sightings")
    messages = jobs.read_table_stream(spark, base_dir, "pass_messages")
    jobs.run_available(ingestion.sightings_stream(messages, f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoint"))
    return ingestion.read_sightings(spark, f"{work}/clean")


def pass_messages_of(passes: DataFrame) -> DataFrame:
    """Each distinct pass as an outgoing message: key = plate, value = CSV line."""
    p = distinct_records(passes)
    return p.select("pass_id", F.col("car").alias("key"), render_csv_value(p).alias("value"))


def publish_passes_to_topic(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Each pass as a message in the table ``messages``; ``write_topic`` sends such rows to a broker."""
    messages = pass_messages_of(read_table(spark, base_dir, "passes"))
    return sinks.stored(messages, f"{out or new_work_dir(spark, 'topic')}/messages")


def union_feeds(passes: DataFrame, messages: DataFrame) -> DataFrame:
    """The pass table and all well-formed topic messages as one feed; duplicates kept."""
    table = passes.select(F.lit("table").alias("source"), *PASS_FIELDS)
    topic = (parse_by_topic(messages).where(F.col("ok"))
             .select(F.lit("topic").alias("source"), *PARSED_COLUMNS))
    return table.unionByName(topic)


def union_pass_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_feeds(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "pass_messages"))


def connect_records(passes: DataFrame, violations: DataFrame) -> DataFrame:
    """Sightings and violation records, two record types, mapped to one event log."""
    a = passes.select(F.lit("pass").alias("kind"), "car", (F.col("action_time") * 1000).alias("event_ms"),
                      F.col("monitor_id").alias("detail"))
    b = violations.select(F.lit("violation").alias("kind"), "car", F.col("create_time").alias("event_ms"),
                          F.col("violation").alias("detail"))
    return a.unionByName(b)


def connect_passes_and_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return connect_records(read_table(spark, base_dir, "passes"), read_table(spark, base_dir, "violations"))


def validation_reason() -> F.Column:
    """The first failed rule of a pass, or null when it is valid."""
    blank_car = F.col("car").isNull() | F.col("car").rlike(f"^{WHITESPACE_CLASS}*$")
    return (F.when(blank_car, F.lit("car_missing"))
            .when(F.col("speed").isNull(), F.lit("speed_missing"))
            .when(F.col("speed") < 0, F.lit("speed_negative")))


def validated_passes(passes: DataFrame) -> DataFrame:
    """Distinct passes with ``valid`` and ``reason``; filter on ``valid`` to route them."""
    p = distinct_records(passes).withColumn("reason", validation_reason())
    return p.withColumn("valid", F.col("reason").isNull())


def validate_passes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Valid passes in one folder of the table ``passes``, the others in a second one with their reason."""
    out = f"{out or new_work_dir(spark, 'validated')}/passes"
    return write_tagged(validated_passes(read_table(spark, base_dir, "passes")), out, "valid").select("pass_id", "valid", "reason")


def deduplicate_passes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The pass log without re-delivered rows and double camera reads, as a table ``passes``."""
    passes = deduplicate_sightings(read_table(spark, base_dir, "passes"))
    return sinks.stored(passes, f"{out or new_work_dir(spark, 'distinct')}/passes")


def formatted_times(passes: DataFrame) -> DataFrame:
    p = distinct_records(passes)
    return p.select("pass_id",
                    format_utc(F.timestamp_seconds("action_time")).alias("action_text"),
                    (F.col("action_time") * 1000).alias("action_ms"),
                    format_utc(F.col("arrival_time")).alias("arrival_text"),
                    F.unix_millis("arrival_time").alias("arrival_ms"))


def format_pass_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass times as epoch numbers and as yyyy-MM-dd HH:mm:ss text in UTC."""
    return formatted_times(read_table(spark, base_dir, "passes"))


# --- reference SQL (DuckDB) ------------------------------------------------

_CSV_PARSED = r"""
SELECT topic, partition, "offset",
       coalesce(ok, false) AS ok,
       CASE WHEN ok THEN CAST(f[1] AS BIGINT) END AS action_time,
       CASE WHEN ok THEN nullif(f[2], '') END AS monitor_id,
       CASE WHEN ok THEN nullif(f[3], '') END AS camera_id,
       CASE WHEN ok THEN nullif(f[4], '') END AS car,
       CASE WHEN ok THEN TRY_CAST(nullif(f[5], '') AS DOUBLE) END AS speed,
       CASE WHEN ok THEN nullif(f[6], '') END AS road_id,
       CASE WHEN ok THEN nullif(f[7], '') END AS area_id
FROM (SELECT *, value IS NOT NULL AND len(f) = 7 AND regexp_full_match(f[1], '-?[0-9]+')
                AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                AND (f[5] = '' OR regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')) AS ok
      FROM (SELECT *, CASE WHEN len(string_split(value, ',')) = 8 AND string_split(value, ',')[8] = ''
                           THEN string_split(value, ',')[1:7] ELSE string_split(value, ',') END AS f
            FROM pass_messages WHERE topic = 'car_pass_csv'))
"""


def _json_field(camel: str, snake: str | None, kind: str) -> str:
    if snake is None:
        return f"json_{kind}(jv, '$.{camel}')"
    return (f"CASE WHEN json_exists(jv, '$.{camel}') THEN json_{kind}(jv, '$.{camel}') "
            f"ELSE json_{kind}(jv, '$.{snake}') END")


_JSON_PARSED = f"""
SELECT topic, partition, "offset", coalesce(ok, false) AS ok,
       CASE WHEN ok THEN TRY_CAST(at_text AS BIGINT) END AS action_time,
       CASE WHEN ok THEN {_json_field('monitorId', 'monitor_id', 'extract_string')} END AS monitor_id,
       CASE WHEN ok THEN {_json_field('cameraId', 'camera_id', 'extract_string')} END AS camera_id,
       CASE WHEN ok THEN {_json_field('car', None, 'extract_string')} END AS car,
       CASE WHEN ok THEN TRY_CAST({_json_field('speed', None, 'extract_string')} AS DOUBLE) END AS speed,
       CASE WHEN ok THEN {_json_field('roadId', 'road_id', 'extract_string')} END AS road_id,
       CASE WHEN ok THEN {_json_field('areaId', 'area_id', 'extract_string')} END AS area_id
FROM (SELECT *, jv IS NOT NULL AND at_type IN ('UBIGINT', 'BIGINT') AND TRY_CAST(at_text AS BIGINT) IS NOT NULL
                AND (speed_type IS NULL OR speed_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')) AS ok
      FROM (SELECT *,
                   {_json_field('actionTime', 'action_time', 'type')} AS at_type,
                   {_json_field('actionTime', 'action_time', 'extract_string')} AS at_text,
                   {_json_field('speed', None, 'type')} AS speed_type
            FROM (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                                                                  THEN value END END AS jv
                  FROM pass_messages WHERE topic = 'car_pass_json')))
"""

INGEST_PASS_CSV_SQL = f"SELECT * EXCLUDE (topic) FROM ({_CSV_PARSED})"
INGEST_PASS_JSON_SQL = f"SELECT * EXCLUDE (topic) FROM ({_JSON_PARSED})"
INGEST_PER_TOPIC_SQL = f"""
{_CSV_PARSED} UNION ALL {_JSON_PARSED}
UNION ALL
SELECT topic, partition, "offset", false, NULL::BIGINT, NULL, NULL, NULL, NULL::DOUBLE, NULL, NULL
FROM pass_messages WHERE topic NOT IN ('car_pass_csv', 'car_pass_json')
"""

INGEST_PASSES_ONCE_SQL = f"""
WITH ok AS (SELECT m.*, p.* EXCLUDE (topic, partition, "offset", ok)
            FROM pass_messages m JOIN ({INGEST_PER_TOPIC_SQL}) p USING (topic, partition, "offset") WHERE p.ok)
SELECT topic, partition, "offset", action_time, monitor_id, camera_id, car, speed, road_id, area_id, deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY topic, key, value) AS deliveries,
             row_number() OVER (PARTITION BY topic, key, value ORDER BY timestamp, partition, "offset") AS n FROM ok)
WHERE n = 1
"""

PUBLISH_PASSES_SQL = """
SELECT pass_id, car AS key,
       concat_ws(',', coalesce(CAST(action_time AS VARCHAR), ''), coalesce(monitor_id, ''), coalesce(camera_id, ''),
                 coalesce(car, ''), coalesce(CAST(speed AS VARCHAR), ''), coalesce(road_id, ''),
                 coalesce(area_id, '')) AS value
FROM (SELECT DISTINCT ON (pass_id) * FROM passes)
"""

UNION_PASS_FEEDS_SQL = f"""
SELECT 'table' AS source, action_time, monitor_id, camera_id, car, speed, road_id, area_id FROM passes
UNION ALL
SELECT 'topic', action_time, monitor_id, camera_id, car, speed, road_id, area_id
FROM ({INGEST_PER_TOPIC_SQL}) WHERE ok
"""

CONNECT_PASSES_AND_VIOLATIONS_SQL = """
SELECT 'pass' AS kind, car, action_time * 1000 AS event_ms, monitor_id AS detail FROM passes
UNION ALL
SELECT 'violation', car, create_time, violation FROM violations
"""

VALIDATE_PASSES_SQL = r"""
SELECT pass_id, reason IS NULL AS valid, reason
FROM (SELECT pass_id,
             CASE WHEN car IS NULL OR regexp_full_match(car, '[\p{Z}\t\n\x{0B}\f\r\x{85}]*') THEN 'car_missing'
                  WHEN speed IS NULL THEN 'speed_missing'
                  WHEN speed < 0 THEN 'speed_negative' END AS reason
      FROM (SELECT DISTINCT ON (pass_id) * FROM passes))
"""

DEDUPLICATE_PASSES_SQL = """
WITH p AS (SELECT DISTINCT ON (pass_id) * FROM passes),
a AS (SELECT *, row_number() OVER (PARTITION BY car, monitor_id, action_time ORDER BY arrival_time, pass_id) AS rn
      FROM p WHERE car IS NOT NULL)
SELECT pass_id, action_time, monitor_id, camera_id, car, speed, road_id, area_id, arrival_time FROM a WHERE rn = 1
UNION ALL
SELECT pass_id, action_time, monitor_id, camera_id, car, speed, road_id, area_id, arrival_time FROM p
WHERE car IS NULL
"""

FORMAT_PASS_TIMES_SQL = """
SELECT pass_id, strftime(make_timestamp(action_time * 1000000), '%Y-%m-%d %H:%M:%S') AS action_text,
       action_time * 1000 AS action_ms,
       strftime(make_timestamp(epoch_us(arrival_time)), '%Y-%m-%d %H:%M:%S') AS arrival_text,
       CAST(floor(epoch_us(arrival_time) / 1000.0) AS BIGINT) AS arrival_ms
FROM (SELECT DISTINCT ON (pass_id) * FROM passes)
"""
