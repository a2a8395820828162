"""A plain-Python statement of the trade record rules, used to check the Spark decoder.

It follows the documented rules line by line with ``json.loads`` and ``datetime``
and is meant for small inputs only.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MANDATORY = ["trade_id", "portfolio", "counterparty", "instrument", "quantity", "price", "version",
             "trade_date", "maturity_date", "updated_at"]
WS = " \t\n\r\f\v"


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _ts(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


def parse_object(text: str):
    s = text.strip(WS)
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(text: str):
    """(reason, typed record) for one record text; reason is None for a valid trade."""
    obj = parse_object(text)
    if obj is None:
        return "BAD_JSON", None
    if any(obj.get(k) is None for k in MANDATORY):
        return "MISSING_FIELD", None
    tid = obj["trade_id"]
    if isinstance(tid, bool) or not isinstance(tid, (str, int)):
        return "BAD_VALUE", None
    rec = {
        "trade_id": tid if isinstance(tid, str) else str(tid),
        "portfolio": obj["portfolio"] if isinstance(obj["portfolio"], str) else None,
        "counterparty": obj["counterparty"] if isinstance(obj["counterparty"], str) else None,
        "instrument": obj["instrument"] if isinstance(obj["instrument"], str) else None,
        "quantity": _int(obj["quantity"]),
        "price": _num(obj["price"]),
        "version": _int(obj["version"]),
        "trade_date": _date(obj["trade_date"]),
        "maturity_date": _date(obj["maturity_date"]),
        "updated_at": _ts(obj["updated_at"]),
    }
    st = obj.get("status")
    rec["status"] = "VALID" if st is None else (st if isinstance(st, str) else None)
    if any(v is None for v in rec.values()):
        return "BAD_VALUE", None
    return None, rec
