"""Decoding of exchange ticker JSON messages.

A message is parsed once into a VARIANT (inside a generator, so the optimizer cannot
copy the parse into every filter and projection that reads a field); fields are then
type-checked the way the signal consumer needs them: ``symbol`` must be a JSON string
and ``close`` a JSON number (integers count; strings, booleans and null do not). Closes
are also kept as exact decimals so that buy/sell decisions are never flipped by binary
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact decimal type of a close: 20 integer digits, 18 fractional digits.
CLOSE_DECIMAL = "decimal(38,18)"

_NUMERIC_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_number(field: Column) -> Column:
    """True when a VARIANT field holds a JSON number."""
    kind = F.schema_of_variant(field)
    return kind.isin(*_NUMERIC_SCHEMAS) | kind.startswith("DECIMAL")


def is_string(field: Column) -> Column:
    """True when a VARIANT field holds a JSON string."""
    return F.schema_of_variant(field) == F.lit("STRING")


def with_parsed_json(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``_v`` (the message parsed as VARIANT, NULL when not valid JSON) and
    ``_is_obj`` (the text starts with an object), evaluating the parse once per row.

    The parser stops at the end of the first value. So the text is parsed as the first
    element of an array, and counts only if the mark put behind it is the second and last.
    """
    text = F.col(value_col).cast("string")
    framed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end-of-text"]'))))
    item = lambda array, i, kind: F.try_variant_get(array, f"$[{i}]", kind)
    whole = lambda array: (item(array, 1, "string") == "end-of-text") & item(array, 2, "variant").isNull()
    is_object = F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))
    parsed = F.transform(F.array(framed), lambda array: F.struct(F.when(whole(array), item(array, 0, "variant")).alias("_v"), is_object.alias("_is_obj")))
    return df.select("*", F.inline(parsed))


def parse_ticker(df: DataFrame, value_col: str, out: str = "t") -> DataFrame:
    """Add struct column ``out`` with the typed ticker fields of a JSON message column."""
    return with_parsed_json(df, value_col).withColumn(out, ticker_fields(F.col("_v"), F.col("_is_obj"))).drop("_v", "_is_obj")


def ticker_fields(v: Column, starts_as_object: Column) -> Column:
    """Struct of the typed ticker fields of a parsed (VARIANT) JSON message.

    Fields: ``ok_json`` (valid JSON), ``is_object``, ``symbol`` (string or NULL),
    ``symbol_is_string``, ``close`` (double), ``close_dec`` (exact), ``close_is_number``,
    ``percentage`` (number or NULL), ``datetime`` (string or NULL), ``exchange_ms``
    (number or NULL), and the raw ``close_v`` / ``percentage_v`` VARIANT values.
    """
    sym = F.variant_get(v, "$.symbol", "variant")
    close = F.variant_get(v, "$.close", "variant")
    pct = F.variant_get(v, "$.percentage", "variant")
    dt = F.variant_get(v, "$.datetime", "variant")
    ems = F.variant_get(v, "$.timestamp", "variant")
    close_num = is_number(close)
    pct_num = is_number(pct)
    return F.struct(
        v.isNotNull().alias("ok_json"),
        (v.isNotNull() & starts_as_object).alias("is_object"),
        F.when(is_string(sym), F.variant_get(sym, "$", "string")).alias("symbol"),
        F.coalesce(is_string(sym), F.lit(False)).alias("symbol_is_string"),
        F.when(close_num, F.variant_get(close, "$", "double")).alias("close"),
        F.when(close_num, F.try_variant_get(close, "$", CLOSE_DECIMAL)).alias("close_dec"),
        F.coalesce(close_num, F.lit(False)).alias("close_is_number"),
        F.when(close_num, close).alias("close_v"),
        F.when(pct_num, F.variant_get(pct, "$", "double")).alias("percentage"),
        F.when(pct_num, pct).alias("percentage_v"),
        F.when(is_string(dt), F.variant_get(dt, "$", "string")).alias("datetime"),
        F.when(is_number(ems), F.try_variant_get(ems, "$", "long")).alias("exchange_ms"),
    )


def usable(parsed: Column) -> Column:
    """A message the signal consumer can use: a string symbol and a numeric close."""
    return F.coalesce(parsed["is_object"] & parsed["symbol_is_string"] & parsed["close_is_number"], F.lit(False))


def market_of_symbol(symbol: Column) -> Column:
    """Topic form of a market: the symbol with every '/' removed."""
    return F.replace(symbol, F.lit("/"), F.lit(""))


def topic_of(provider: Column, symbol: Column) -> Column:
    """Broker topic of a provider and market: ``{provider}_{symbol without /}``."""
    return F.concat(provider, F.lit("_"), market_of_symbol(symbol))


def provider_of_topic(topic: Column) -> Column:
    """Provider part of a topic: the text before the first '_'."""
    return F.substring_index(topic, "_", 1)


def market_of_topic(topic: Column) -> Column:
    """Market part of a topic: the text after the first '_'."""
    return F.regexp_extract(topic, r"^[^_]*_(.*)$", 1)
