"""JSON encoding of trades and audit rows in the wire formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DATE_FORMAT, TIMESTAMP_FORMAT, TRADE_COLUMNS, VALID

# Options for JSON text: UTC whole-second times with a Z suffix, padded dates,
# and nulls written as JSON null rather than dropped.
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def trade_json(default_status: bool = False) -> Column:
    """One trade as a JSON object with the 11 keys."""
    cols = [
        F.coalesce(F.col(c), F.lit(VALID)).alias(c) if (c == "status" and default_status) else F.col(c)
        for c in TRADE_COLUMNS
    ]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)
