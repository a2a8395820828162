"""Broker trade messages: decoding, validation and the dead-letter split.

A message has ``msg_id``, ``publish_ts``, a routing ``key`` (the sender's
``trade_id`` attribute) and ``value``, the UTF-8 JSON bytes of one trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import encode, trade_json
from ..schema import TRADE_COLUMNS


def value_text(messages: DataFrame) -> F.Column:
    return F.col("value").cast("string")


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with typed trade columns and a quarantine ``reason`` (null when valid)."""
    return trade_json.decode_trades(messages.withColumn("value_text", value_text(messages)), F.col("value_text"))


def normalize(messages: DataFrame) -> DataFrame:
    """Valid messages as typed trades: msg_id, publish_ts and the 11 trade columns."""
    return decoded(messages).where(F.col("reason").isNull()).select("msg_id", "publish_ts", *TRADE_COLUMNS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not valid trades, with the untrimmed text and the reason."""
    return decoded(messages).where(F.col("reason").isNotNull()).select(
        "msg_id", "publish_ts", "key", "value_text", "reason"
    )


def raw(messages: DataFrame) -> DataFrame:
    """Each message's JSON fields as raw text, untyped and unvalidated."""
    out = trade_json.raw_fields(messages.withColumn("_text", value_text(messages)), F.col("_text"))
    return out.select("msg_id", "publish_ts", "parse_ok", *TRADE_COLUMNS)


def strict_dates(messages: DataFrame) -> DataFrame:
    """The date and time fields of every JSON-object message, parsed strictly (null on failure).

    Only JSON strings can hold a date: a number in a date field is not one.
    """
    parsed = trade_json.parse_object(messages, value_text(messages))
    out = trade_json.with_raw_fields(parsed.where(F.col("parse_ok")))
    def is_str(c):
        return F.col(f"_t_{c}") == "STRING"

    return out.select(
        "msg_id",
        F.when(is_str("trade_date"), trade_json.strict_date(F.col("_s_trade_date"))).alias("trade_date"),
        F.when(is_str("maturity_date"), trade_json.strict_date(F.col("_s_maturity_date"))).alias("maturity_date"),
        F.when(is_str("updated_at"), trade_json.strict_timestamp(F.col("_s_updated_at"))).alias("updated_at"),
    )


def unknown_keys(messages: DataFrame) -> DataFrame:
    """Top-level keys outside the trade schema, with message counts and first/last sighting."""
    keyed = trade_json.object_keys(messages.withColumn("_text", value_text(messages)), F.col("_text"))
    exploded = keyed.where(F.col("parse_ok")).select(
        "publish_ts", F.explode(F.array_distinct("keys")).alias("key_name")
    )
    unknown = exploded.where(~F.col("key_name").isin(*TRADE_COLUMNS))
    return unknown.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("publish_ts").alias("first_seen"),
        F.max("publish_ts").alias("last_seen"),
    )


def key_mismatch(messages: DataFrame) -> DataFrame:
    """Valid messages whose routing key is null or names another trade than the payload."""
    valid = decoded(messages).where(F.col("reason").isNull())
    return valid.where(F.col("key").isNull() | (F.col("key") != F.col("trade_id"))).select(
        "msg_id", "publish_ts", "key", "trade_id"
    )


def numeric_ids(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Valid messages whose trade id was a JSON integer, and whether a stored trade has its text."""
    valid = decoded(messages).where(F.col("reason").isNull() & F.col("trade_id_is_int"))
    stored_ids = snapshot.select("trade_id").distinct().withColumn("in_snapshot", F.lit(True))
    return valid.select("msg_id", "trade_id").join(stored_ids, "trade_id", "left").select(
        "msg_id", "trade_id", F.coalesce(F.col("in_snapshot"), F.lit(False)).alias("in_snapshot")
    )


def keyed(trades: DataFrame) -> DataFrame:
    """Trades as keyed messages: key = trade_id, value = JSON text (status defaulted)."""
    return trades.select(F.col("trade_id").alias("key"), encode.trade_json(default_status=True).alias("value"))
