"""Topic ingest reports and jobs: bronze ingest, quarantine, replay encoding, silver upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.session import run_folder
from churnflow.sources.events import decode_messages, encode_rows, rejected_rows
from churnflow.sources.tables import read_table
from churnflow.streaming import ingest as stream
from churnflow.streaming import silver


def ingest_events_to_bronze(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Drain the topic into bronze (and quarantine) under ``root`` with a checkpointed stream; return bronze."""
    root = root or run_folder(spark, "ingest")
    stream.ingest(spark, stream.topic_stream(spark, tables_dir), root)
    return stream.ingested(spark, root)


def quarantine_bad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record that ingest rejects, with the first reason."""
    return rejected_rows(decode_messages(read_table(spark, tables_dir, "event_messages")))


def publish_bronze_as_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows encoded as keyed JSON topic records."""
    return encode_rows(read_table(spark, tables_dir, "bronze_events"))


def write_events(records: DataFrame, path: str) -> str:
    """Write encoded records as JSON lines (a text sink a stream can replay)."""
    records.write.mode("errorifexists").json(path)
    return path


def silver_incremental_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver seeded from bronze, then upserted with the topic stream, batch by batch."""
    root = root or run_folder(spark, "silver_merge")
    silver.merge_rows(read_table(spark, tables_dir, "bronze_events"), root)
    silver.upsert_stream(stream.topic_stream(spark, tables_dir), root)
    return silver.read_silver(spark, root)


# ---------------------------------------------------------------- reference SQL

_LONGS = ["customer_id", "age", "tenure", "usage_frequency", "support_calls", "payment_delay",
          "last_interaction", "churn"]
_ORDER = ["customer_id", "age", "gender", "tenure", "usage_frequency", "support_calls", "payment_delay",
          "subscription_type", "contract_length", "total_spend", "last_interaction", "churn", "ingest_date",
          "created_at"]


def _t(f: str) -> str:
    return f"(CASE WHEN obj THEN json_type(j, '$.{f}') END)"


def _s(f: str) -> str:
    return f"json_extract_string(j, '$.{f}')"


def _value_sql(f: str) -> str:
    t, s = _t(f), _s(f)
    if f in _LONGS:
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST({s} AS BIGINT) "
                f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END")
    if f == "total_spend":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(trim({s}) AS DOUBLE) END::FLOAT")
    if f == "ingest_date":
        return f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END"
    if f == "created_at":
        return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:"
                f"[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN TRY_CAST({s} AS TIMESTAMPTZ) END")
    return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"


def _bad_sql(f: str) -> str:
    return f"({_t(f)} IS NOT NULL AND {_t(f)} <> 'NULL' AND ({_value_sql(f)}) IS NULL)"


_DECODED_SQL = (
    "WITH m0 AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM event_messages), "
    "m AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM m0), d AS (SELECT topic, msg_partition, msg_offset, msg_key, msg_value, "
    + ", ".join(f"{_value_sql(f)} AS {f}" for f in _ORDER)
    + ", CASE WHEN msg_value IS NULL THEN 'null_value' WHEN NOT obj THEN 'not_json' "
    + " ".join(f"WHEN {_bad_sql(f)} THEN 'bad_type:{f}'" for f in _ORDER)
    + f" WHEN ({_value_sql('customer_id')}) IS NULL THEN 'missing_customer_id'"
    + f" WHEN ({_value_sql('created_at')}) IS NULL THEN 'missing_created_at' END AS reason FROM m) ")

QUARANTINE_BAD_EVENTS_SQL = _DECODED_SQL + (
    "SELECT topic, msg_partition, msg_offset, msg_key, msg_value, reason FROM d WHERE reason IS NOT NULL")

INGEST_EVENTS_TO_BRONZE_SQL = _DECODED_SQL + (
    "SELECT " + ", ".join(_ORDER) + ", msg_partition AS src_partition, msg_offset AS src_offset "
    "FROM d WHERE reason IS NULL")

SILVER_INCREMENTAL_MERGE_SQL = _DECODED_SQL + """,
 allrows AS (
   SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type,
          contract_length, total_spend, last_interaction, churn, ingest_date, created_at, src_partition, src_offset
   FROM bronze_events
   UNION ALL
   SELECT customer_id, age, gender, tenure, usage_frequency, support_calls, payment_delay, subscription_type,
          contract_length, total_spend, last_interaction, churn, ingest_date, created_at,
          msg_partition, msg_offset FROM d WHERE reason IS NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY created_at DESC NULLS FIRST, src_offset DESC, src_partition DESC) AS rn FROM allrows)
WHERE rn = 1 AND age BETWEEN 18 AND 100 AND tenure BETWEEN 0 AND 120
  AND total_spend > 0 AND NOT isnan(total_spend) AND churn IS NOT NULL
"""
