"""Topic records <-> typed bronze rows.

Decoding parses each record once into a VARIANT (``try_parse_json``) and
reads every field with its JSON type, so a number, a numeric string and a
fractional number can be told apart without a Python parser. Records that
do not decode are kept with the first reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.layout import spread_for_cpu
from churnflow.schemas import BRONZE_FIELDS, EVENT_FIELDS

LONG_FIELDS = {n for n, t in BRONZE_FIELDS if t.simpleString() == "bigint"}
TEXT_FIELDS = {"gender", "subscription_type", "contract_length"}
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Casts to double also take a Java type suffix such as 500d, which is no number here.
TYPE_SUFFIX = r"[dDfF]\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
MESSAGE_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_key", "msg_value"]


NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT"]


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")


def _value(name: str) -> Column:
    """Typed value of one field from its staged parts (kind, text, number)."""
    kind, text = F.col(f"__k_{name}"), F.col(f"__t_{name}")
    number = F.col(f"__d_{name}")
    if name in LONG_FIELDS:
        from_num = F.coalesce(F.col(f"__x_{name}").try_cast("bigint"),
                              F.when(~F.isnan(number) & (F.abs(number) < F.lit(9.2e18)), number.try_cast("bigint")))
        from_text = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
        return F.when(_is_number(kind), from_num).when(kind == "STRING", from_text)
    if name == "total_spend":
        return F.when(_is_number(kind), number).when(
            (kind == "STRING") & ~text.rlike(TYPE_SUFFIX), text.try_cast("double")).cast("float")
    if name in TEXT_FIELDS:
        return F.when(kind == "STRING", text)
    if name == "ingest_date":
        return F.when((kind == "STRING") & text.rlike(ISO_DATE), F.try_to_date(text))
    return F.when((kind == "STRING") & text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every topic record with its decoded bronze fields and ``reason`` (null when valid).

    Parsing is staged in separate projections (parse once, read each field
    once, type it once) so no expensive expression is evaluated twice per row.
    """
    parsed = spread_for_cpu(messages).select(*MESSAGE_COLUMNS, F.try_parse_json(F.col("msg_value")).alias("__v"))
    parsed = parsed.select(*MESSAGE_COLUMNS, "__v", F.coalesce(
        F.schema_of_variant(F.col("__v")).startswith("OBJECT<"), F.lit(False)).alias("__obj"),
        *[F.try_variant_get(F.col("__v"), f"$.{n}", "variant").alias(f"__s_{n}") for n in EVENT_FIELDS])
    parts = []
    for n in EVENT_FIELDS:
        sub = F.col(f"__s_{n}")
        parts += [F.schema_of_variant(sub).alias(f"__k_{n}"), F.try_variant_get(sub, "$", "string").alias(f"__t_{n}"),
                  (sub.isNull() | F.is_variant_null(sub)).alias(f"__a_{n}")]
        if n in LONG_FIELDS or n == "total_spend":
            parts.append(F.try_variant_get(sub, "$", "double").alias(f"__d_{n}"))
        if n in LONG_FIELDS:
            parts.append(F.try_variant_get(sub, "$", "decimal(38,18)").alias(f"__x_{n}"))
    staged = parsed.select(*MESSAGE_COLUMNS, "__obj", *parts)
    typed = staged.select(*MESSAGE_COLUMNS, "__obj", *[
        F.when(~F.col(f"__a_{n}"), _value(n)).alias(n) for n in EVENT_FIELDS], *[
        (~F.col(f"__a_{n}") & _value(n).isNull()).alias(f"__bad_{n}") for n in EVENT_FIELDS])
    r = F.when(F.col("msg_value").isNull(), F.lit("null_value")).when(~F.col("__obj"), F.lit("not_json"))
    for n in EVENT_FIELDS:
        r = r.when(F.col(f"__bad_{n}"), F.lit(f"bad_type:{n}"))
    r = (r.when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
         .when(F.col("created_at").isNull(), F.lit("missing_created_at")))
    # ``__pid`` is non-deterministic, so Catalyst keeps filters on ``reason`` above this
    # projection instead of pushing them down and re-running the parsing inline.
    return typed.select(*MESSAGE_COLUMNS, *EVENT_FIELDS, r.alias("reason"), F.spark_partition_id().alias("__pid"))


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """The decodable records as typed bronze rows with their topic position."""
    return decoded.where(F.col("reason").isNull() & (F.col("__pid") >= 0)).select(
        *EVENT_FIELDS, F.col("msg_partition").cast("int").alias("src_partition"),
        F.col("msg_offset").cast("bigint").alias("src_offset"))


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """The records ingest rejects, unchanged, with the first reason."""
    return decoded.where(F.col("reason").isNotNull() & (F.col("__pid") >= 0)).select(*MESSAGE_COLUMNS, "reason")


def encode_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows as keyed JSON records carrying exactly the fourteen event fields."""
    payload = F.struct(*[F.col(n) for n in EVENT_FIELDS])
    value = F.to_json(payload, {"ignoreNullFields": "false",
                                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
                                "dateFormat": "yyyy-MM-dd"})
    return bronze.select("src_partition", "src_offset",
                         F.col("customer_id").cast("string").alias("msg_key"), value.alias("msg_value"))


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the topic-record layout used here."""
    return raw.select("topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_timestamp"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))
