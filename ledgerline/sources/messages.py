"""Decoding of change messages: one JSON envelope per row change, bare or wrapped.

A message value is UTF-8 JSON, either `{"before", "after", "source", "op", "ts_ms"}` or the
same object under `"payload"` (optionally beside a `"schema"` field). One declared schema
parses both shapes and `coalesce` picks whichever is present. Money is parsed straight to
decimal from the JSON number text, never through a double. Everything here is a built-in
expression, so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas as S
from ledgerline.functions.columns import instant

TOPIC_PREFIX = "banking"
SOURCE_SCHEMA = "public"


def table_topics(prefix: str = TOPIC_PREFIX, schema: str = SOURCE_SCHEMA) -> list[str]:
    """The change topics of the three source tables."""
    return [f"{prefix}.{schema}.{t}" for t in S.TABLES]


# After- and before-images of all three tables in one struct; a field that a table lacks
# stays null. JSON money lands in a wide decimal first and is narrowed with try_cast.
IMAGE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("balance", T.DecimalType(38, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("related_account_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
SOURCE = T.StructType([T.StructField("lsn", T.LongType()), T.StructField("table", T.StringType())])
ENVELOPE_FIELDS = [
    T.StructField("before", IMAGE), T.StructField("after", IMAGE), T.StructField("source", SOURCE),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
]
MESSAGE = T.StructType([T.StructField("payload", T.StructType(ENVELOPE_FIELDS)), *ENVELOPE_FIELDS])

COORDINATES = ["topic", "partition", "offset"]


def for_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Messages of the given topics only."""
    return messages.where(F.col("topic").isin(list(topics)))


def table_filter(messages: DataFrame, include: Sequence[str], prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Messages whose topic is `<prefix>.` followed by a listed `schema.table` name, exactly.
    Repeated deliveries of one (topic, partition, offset) are kept once."""
    return for_topics(messages, [f"{prefix}.{name}" for name in include]).dropDuplicates(COORDINATES)


def _field(parsed: Column, name: str) -> Column:
    return F.coalesce(parsed.getField("payload").getField(name), parsed.getField(name))


def classify(messages: DataFrame) -> DataFrame:
    """Add `text` (the value as UTF-8), `env` (the parsed envelope) and `reason`:
    null for a decodable message, 'not_utf8' or 'bad_json' otherwise. Null values are dropped.

    A decodable message is one JSON object, and nothing after it, holding, bare or under
    payload, an op text and a ts_ms integer.
    """
    m = messages.where(F.col("value").isNotNull())
    utf8 = F.is_valid_utf8("value")
    text = F.when(utf8, F.col("value").cast("string"))
    m = m.withColumn("_text", text).withColumn("_parsed", F.from_json("_text", MESSAGE))
    env = F.struct(*[_field(F.col("_parsed"), f.name).alias(f.name) for f in ENVELOPE_FIELDS])
    m = m.withColumn("env", env)
    # Read as the only element of a list, text after the object is not valid JSON.
    strict = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")))
    at = lambda path: F.try_variant_get(strict, path, "variant")
    op = F.coalesce(at("$[0].payload.op"), at("$[0].op"))
    ok = (F.col("env.op").isNotNull() & F.col("env.ts_ms").isNotNull() & at("$[1]").isNull()
          & F.coalesce(F.schema_of_variant(op) == "STRING", F.lit(False)))
    reason = F.when(~utf8, "not_utf8").when(~ok, "bad_json")
    return m.withColumn("reason", reason).drop("_parsed")


def quarantine(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Undecodable messages on the table topics, once per (topic, partition, offset)."""
    m = classify(for_topics(messages, topics or table_topics()))
    return (m.where(F.col("reason").isNotNull()).select(*COORDINATES, "reason")
            .dropDuplicates(COORDINATES))


def _key_of(table: Column) -> Column:
    out = None
    for t in S.TABLES:
        pk = S.PRIMARY_KEY[t]
        k = F.coalesce(F.col(f"env.after.{pk}"), F.col(f"env.before.{pk}"))
        out = F.when(table == t, k) if out is None else out.when(table == t, k)
    return out


def decode(messages: DataFrame, topics: Sequence[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Decodable change messages of the table topics, routed by the last part of the topic.

    Columns: the coordinates and broker timestamp, table_name, op, ts_ms, key_id (from the
    after-image, or the before-image for a delete), seq (source.lsn), event_time (ts_ms as
    a UTC instant) and `image` (after, or before for a delete). With `dedupe`, repeated
    deliveries of one (topic, partition, offset) count once; a change redelivered under a
    new offset stays, as the broker delivered it twice.
    """
    m = classify(for_topics(messages, topics or table_topics())).where(F.col("reason").isNull())
    table = F.substring_index("topic", ".", -1)
    out = m.select(
        *COORDINATES, "timestamp", table.alias("table_name"),
        F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
        _key_of(table).alias("key_id"), F.col("env.source.lsn").alias("seq"),
        instant(F.col("env.ts_ms")).alias("event_time"),
        F.coalesce(F.col("env.after"), F.col("env.before")).alias("image"))
    return out.dropDuplicates(COORDINATES) if dedupe else out


def rows_of(decoded: DataFrame, table: str, with_coordinates: bool = False) -> DataFrame:
    """The decoded changes of one table, typed like its raw change log."""
    schema = S.RAW_SCHEMA[table]
    cols = []
    for f in schema.fields:
        if f.name in ("op", "ts_ms", "event_time", "seq"):
            cols.append(F.col(f.name))
        elif f.name == "created_at":
            cols.append(F.try_to_timestamp(F.col("image.created_at")).alias("created_at"))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f"image.{f.name}").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"image.{f.name}").cast(f.dataType).alias(f.name))
    extra = [*COORDINATES] if with_coordinates else []
    return decoded.where(F.col("table_name") == table).select(*extra, *cols)


def capture_lag(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of broker time minus capture time (ms) per topic, exact count."""
    lag = (F.unix_millis("timestamp") - F.col("ts_ms")).alias("lag_ms")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (decoded.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("topic", "messages", *(F.col("_q")[i].cast("bigint").alias(n)
                                           for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms")))))
