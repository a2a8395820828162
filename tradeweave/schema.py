"""Record shapes, reason codes and wire formats shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven trade columns, in the order every output uses them.
TRADE_COLUMNS = [
    "trade_id",
    "portfolio",
    "counterparty",
    "instrument",
    "quantity",
    "price",
    "version",
    "trade_date",
    "maturity_date",
    "updated_at",
    "status",
]

# Mandatory keys of a trade record; status is optional and defaults to VALID.
MANDATORY_COLUMNS = TRADE_COLUMNS[:-1]

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType(), True),
        T.StructField("portfolio", T.StringType(), True),
        T.StructField("counterparty", T.StringType(), True),
        T.StructField("instrument", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("maturity_date", T.DateType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Curated and valid-output tables require the key.
TABLE_TRADE_SCHEMA = T.StructType(
    [T.StructField("trade_id", T.StringType(), False)] + TRADE_SCHEMA.fields[1:]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("rejected_at", T.TimestampType(), True),
        T.StructField("payload", TRADE_SCHEMA, True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("publish_ts", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

EVENT_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), True)]
    + TRADE_SCHEMA.fields
    + [T.StructField("publish_ts", T.TimestampType(), True)]
)

# Status values written by the rules.
VALID = "VALID"
EXPIRED = "EXPIRED"

# Rejection reasons of the audit log.
INVALID_MATURITY_DATE = "INVALID_MATURITY_DATE"
LOWER_VERSION = "LOWER_VERSION"

# Decision labels for accepted events: first version seen, same version again,
# higher version than the one in force.
NEW = "NEW"
REPLACE = "REPLACE"
UPGRADE = "UPGRADE"
ACCEPTED = (NEW, REPLACE, UPGRADE)

# Quarantine reasons for input that is not a valid trade, in precedence order.
BAD_JSON = "BAD_JSON"
MISSING_FIELD = "MISSING_FIELD"
BAD_VALUE = "BAD_VALUE"

# Wire formats: dates as yyyy-MM-dd, times as UTC whole seconds with a Z suffix.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Streaming windows are five minutes long, aligned to the epoch.
WINDOW_SECONDS = 300
