"""Hand-written record texts (made up for the test) through the Spark decoder and the plain model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import trade_record_model as model
from tradeweave.functions import trade_json

BASE = ('"trade_id":"T1","portfolio":"FX-EMEA","counterparty":"NORDBANK","instrument":"FXFWD","quantity":250,'
        '"price":100.5,"version":3,"trade_date":"2026-05-01","maturity_date":"2026-05-20",'
        '"updated_at":"2026-05-02T09:00:00Z"')


def rec(**changes):
    text = "{" + BASE
    for k, v in changes.items():
        text = text.replace(f'"{k}":' + _current(k), f'"{k}":{v}') if v is not None else text.replace(
            f'"{k}":' + _current(k) + ",", "").replace("," + f'"{k}":' + _current(k), "")
    return text + "}"


def _current(k):
    for part in BASE.split(","):
        key, _, value = part.partition(":")
        if key.strip('"') == k:
            return value
    raise KeyError(k)


TEXTS = [
    rec(),
    "  " + rec() + "\r",
    "﻿" + rec(),
    rec()[:-5],
    rec() + " trailing",
    "",
    "[1, 2]",
    rec(trade_id="7"),
    rec(trade_id="7.0"),
    rec(trade_id="123456789012345678901234567890"),
    rec(trade_id="true"),
    rec(quantity='"12"'),
    rec(quantity='"+12"'),
    rec(quantity="12.0"),
    rec(quantity="12.5"),
    rec(quantity='"12.5"'),
    rec(version='"3"'),
    rec(version="null"),
    rec(version=None),
    rec(price='"99.5"'),
    rec(price="1e3"),
    rec(price='"abc"'),
    rec(price="7"),
    rec(trade_date='"2026-5-1"'),
    rec(trade_date='"2026-02-30"'),
    rec(trade_date='"20260315"'),
    rec(trade_date="20260315"),
    rec(updated_at='"2026-05-02T09:00:00.123Z"'),
    rec(updated_at='"2026-05-02T09:00:00+01:00"'),
    rec(updated_at='"2026-05-02 09:00:00Z"'),
    rec(updated_at='"2026-05-02T24:00:00Z"'),
    rec(portfolio="5"),
    rec(portfolio='" rates "'),
    rec(counterparty='"Soci\\u00e9t\\u00e9 G\\u00e9n\\u00e9rale"'),
    rec(counterparty='"Société Générale"'),
    "{" + BASE + ',"status":null}',
    "{" + BASE + ',"status":"PENDING"}',
    "{" + BASE + ',"status":1}',
    "{" + BASE + ',"desk":"LDN","comment":"say \\"price\\": 5"}',
    "{" + BASE + ',"meta":{"a":[1,2]}}',
    rec() + rec(trade_id='"T2"'),
    rec() + "," + rec(),
    rec() + ',"#end",' + rec(),
    rec() + " xx }",
    "{" + BASE + ',"version":4}',
    rec(quantity='"12\\n"'),
    rec(trade_date='"2026-05-01\\n"'),
]


@pytest.mark.parametrize("text", TEXTS)
def test_decoder_agrees_with_model(spark, text):
    df = spark.createDataFrame([(text,)], "line string")
    out = trade_json.decode_trades(df, F.col("line")).collect()[0]
    reason, expected = model.decode(text)
    assert out.reason == reason
    if reason is None:
        assert {k: out[k] for k in expected} == expected


def test_nested_number_is_not_taken_for_the_field(spark):
    text = '{"meta":{"price":1.25},' + BASE + "}"
    df = spark.createDataFrame([(text,)], "line string")
    assert trade_json.raw_fields(df, F.col("line")).first().price == "100.5"
