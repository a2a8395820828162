"""Decoding and validating JSON trade records with built-in column expressions.

A record is one JSON object per message value or landed line. The text is
trimmed of white space (a byte-order mark is not white space) and parsed once
into a ``VARIANT``; each field's JSON type and text come from the variant, so
decoding stays inside the JVM and whole-stage code generation.

A record is a valid trade when it is a JSON object whose ten mandatory keys
are present and non-null and typed as follows:

* ``trade_id``: a string, or an integer (kept as its decimal text);
* ``portfolio``, ``counterparty``, ``instrument``: strings, kept exactly;
* ``quantity``, ``version``: JSON integers or integer text;
* ``price``: a JSON number or numeric text;
* ``trade_date``, ``maturity_date``: strings holding a real calendar date
  ``yyyy-M-d`` (zero padding optional, four-digit year);
* ``updated_at``: a string exactly ``yyyy-MM-ddTHH:mm:ssZ``, read as UTC;
* ``status`` (optional): a string; ``VALID`` when absent or null.

Unknown keys are ignored. Invalid records get a reason, in precedence order:
``BAD_JSON`` (not a JSON object), ``MISSING_FIELD`` (a mandatory key absent or
null), ``BAD_VALUE`` (any other violation).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import BAD_JSON, BAD_VALUE, MANDATORY_COLUMNS, MISSING_FIELD, TRADE_COLUMNS, VALID

# Patterns of the accepted text forms.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
OFFSET_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_INTEGER_TYPE = r"^(BIGINT|DECIMAL\([0-9]+,0\))$"
_NUMBER_TYPE = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))$"


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_date(text: Column) -> Column:
    """A real calendar date written year-month-day with a four-digit year, else null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def strict_timestamp(text: Column) -> Column:
    """A UTC time written exactly ``yyyy-MM-ddTHH:mm:ssZ``, else null."""
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def offset_timestamp(text: Column) -> Column:
    """A time with an optional fraction and ``Z`` or an offset ``+hh:mm``, as whole UTC seconds, else null."""
    whole = F.regexp_replace(text, r"[.][0-9]+", "")
    return F.when(text.rlike(OFFSET_TIMESTAMP_TEXT), F.try_to_timestamp(whole, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def parse_object(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_trimmed``, ``_json`` (variant, null unless a JSON object) and ``parse_ok``."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last value counts
    trimmed = trim_ws(text)
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    out = df.withColumn("_trimmed", trimmed)
    # Parsed as the first of two array elements: text after the object, such as a
    # second object, would otherwise be passed over.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("_trimmed"), F.lit(',"#end"]')))
    out = out.withColumn("_pair", F.when(looks_like_object, pair))
    alone = (F.try_variant_get("_pair", "$[1]", "string") == "#end") & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    out = out.withColumn("_json", F.when(alone, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")
    return out.withColumn("parse_ok", F.col("_json").isNotNull())


def _field_type(name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col("_json"), f"$.{name}", "variant"))


def _field_text(name: str) -> Column:
    return F.try_variant_get(F.col("_json"), f"$.{name}", "string")


def with_raw_fields(df: DataFrame) -> DataFrame:
    """Add ``_t_<key>`` (JSON type name) and ``_s_<key>`` (text) for the 11 trade keys."""
    cols = []
    for c in TRADE_COLUMNS:
        cols.append(_field_type(c).alias(f"_t_{c}"))
        cols.append(_field_text(c).alias(f"_s_{c}"))
    return df.select("*", *cols)


def _json_integer(c: str) -> Column:
    """True when the field is a JSON integer.

    A variant stores ``7`` as BIGINT but both a huge integer and ``7.0`` as a
    scale-0 DECIMAL, so the written token tells those two apart.
    """
    t = F.col(f"_t_{c}")
    token = _number_token(c)
    return (t == "BIGINT") | (t.rlike(_INTEGER_TYPE) & token.rlike(INTEGER_TEXT) & _same_number(token, F.col(f"_s_{c}")))


def _typed_columns(timestamp: Callable[[Column], Column]) -> dict[str, Column]:
    def t(c: str) -> Column:
        return F.col(f"_t_{c}")

    def s(c: str) -> Column:
        return F.col(f"_s_{c}")

    def is_string(c: str) -> Column:
        return t(c) == "STRING"

    def integer(c: str) -> Column:
        return F.when(t(c) == "BIGINT", s(c).cast("long")).when(
            is_string(c) & s(c).rlike(INTEGER_TEXT), s(c).try_cast("long")
        )

    def number(c: str) -> Column:
        numeric = t(c).rlike(_NUMBER_TYPE) | (is_string(c) & s(c).rlike(NUMBER_TEXT))
        return F.when(numeric, s(c).try_cast("double"))

    return {
        "trade_id": F.when(is_string("trade_id") | _json_integer("trade_id"), s("trade_id")),
        "portfolio": F.when(is_string("portfolio"), s("portfolio")),
        "counterparty": F.when(is_string("counterparty"), s("counterparty")),
        "instrument": F.when(is_string("instrument"), s("instrument")),
        "quantity": integer("quantity"),
        "price": number("price"),
        "version": integer("version"),
        "trade_date": F.when(is_string("trade_date"), strict_date(s("trade_date"))),
        "maturity_date": F.when(is_string("maturity_date"), strict_date(s("maturity_date"))),
        "updated_at": F.when(is_string("updated_at"), timestamp(s("updated_at"))),
        "status": F.when(t("status").isNull() | (t("status") == "VOID"), F.lit(VALID)).when(
            is_string("status"), s("status")
        ),
    }


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly before the per-row decode, over every core at least.

    The partitions of a file scan say little about its rows: a Parquet row group is read
    whole by one task, however many splits the file has.
    """
    if df.isStreaming:
        return df
    try:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's partitioning.
        return df
    return df.repartition(parts)


def decode_trades(df: DataFrame, text: Column, timestamp: Callable[[Column], Column] = strict_timestamp) -> DataFrame:
    """Add the 11 typed trade columns, ``reason`` (null for a valid trade) and
    ``trade_id_is_int`` to ``df``; the input columns are kept. ``timestamp`` reads ``updated_at``.

    The work is staged in three projections (raw fields, typed values, reason)
    so that each expression is generated once and stays small enough for
    whole-stage code generation.
    """
    parsed = with_raw_fields(parse_object(spread(df), text))
    missing = F.lit(False)
    for c in MANDATORY_COLUMNS:
        missing = missing | F.col(f"_t_{c}").isNull() | (F.col(f"_t_{c}") == "VOID")
    typed = parsed.select(
        *[c for c in df.columns if c not in TRADE_COLUMNS],
        "parse_ok",
        "_trimmed",
        missing.alias("_missing"),
        _json_integer("trade_id").alias("trade_id_is_int"),
        *[expr.alias(f"_v_{c}") for c, expr in _typed_columns(timestamp).items()],
    )
    bad = F.lit(False)
    for c in TRADE_COLUMNS:
        bad = bad | F.col(f"_v_{c}").isNull()
    reason = (
        F.when(~F.col("parse_ok"), F.lit(BAD_JSON))
        .when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(bad, F.lit(BAD_VALUE))
    )
    keep = [c for c in df.columns if c not in TRADE_COLUMNS]
    record = F.struct(
        reason.alias("reason"),
        F.col("trade_id_is_int"),
        *[F.col(f"_v_{c}").alias(c) for c in TRADE_COLUMNS],
    )
    return fence(typed.select(*keep, "parse_ok", "_trimmed", record.alias("_d")), "_d").select(
        *keep, "parse_ok", "_trimmed", "_d.*"
    )


def for_outputs(decoded: DataFrame, valid: Sequence[str], invalid: Sequence[str]) -> DataFrame:
    """Decoded rows with ``reason`` and only what the two outputs hold of them.

    ``valid`` and ``invalid`` are the outputs' columns. A column of one output is null in
    the other's rows, so a frame kept for both writes holds no text of valid trades.
    """
    bad = F.col("reason").isNotNull()
    shared = [c for c in valid if c in invalid]
    return decoded.select(
        *shared,
        "reason",
        *[F.when(~bad, F.col(c)).alias(c) for c in valid if c not in shared],
        *[F.when(bad, F.col(c)).alias(c) for c in invalid if c not in shared and c != "reason"],
    )


def fence(df: DataFrame, column: str) -> DataFrame:
    """Evaluate ``column`` exactly once per row.

    Filters on decoded fields (``reason IS NULL``) would otherwise be pushed
    below the projections with every field expression inlined, re-parsing the
    JSON for each use of a field and outgrowing code generation. Exploding a
    one-element array is a Generate node, which predicates on its output cannot
    cross, so the decode runs once per row inside whole-stage code generation.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def _number_token(key: str) -> Column:
    """The number written after a top-level ``"key":`` exactly as sent.

    A variant keeps a number's value, not its spelling (``103.0`` reads back
    as ``103``), so fractional numbers are taken from the text. An escaped
    key inside a string value cannot match, because its quotes are escaped.
    """
    pattern = '"' + key + r'"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'
    return F.regexp_extract(F.col("_trimmed"), pattern, 1)


def _same_number(token: Column, text: Column) -> Column:
    """Whether a number found in the text is the parsed one, not a nested field's."""
    return F.coalesce(token.try_cast("double") == text.try_cast("double"), F.lit(False))


def raw_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add ``parse_ok`` and the 11 trade keys as raw text (null when absent, null or unparsed).

    Strings come without quotes, integers and booleans as written, fractional
    numbers as written, objects and arrays as JSON text.
    """
    parsed = with_raw_fields(parse_object(spread(df), text))
    keep = [c for c in df.columns if c not in TRADE_COLUMNS]

    def raw(c: str) -> Column:
        fractional = F.col(f"_t_{c}").rlike(r"^(DOUBLE|FLOAT|DECIMAL\(.*)$")
        token = _number_token(c)
        text_form = F.when(fractional & _same_number(token, F.col(f"_s_{c}")), token).otherwise(F.col(f"_s_{c}"))
        return F.when(F.col("parse_ok"), text_form).alias(c)

    return parsed.select(*keep, "parse_ok", *[raw(c) for c in TRADE_COLUMNS])


def object_keys(df: DataFrame, text: Column) -> DataFrame:
    """Add ``keys``: the top-level keys of a JSON object, null when not one."""
    parsed = parse_object(df, text)
    return parsed.withColumn("keys", F.when(F.col("parse_ok"), F.json_object_keys(F.col("_trimmed")))).drop(
        "_trimmed", "_json"
    )
