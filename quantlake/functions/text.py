"""Text rendering of numbers for report lines."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shortest_plain(x: float) -> str | None:
    if x is None or pd.isna(x):
        return None
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    if "." not in text:
        text += ".0"
    return text


@F.pandas_udf(T.StringType())
def shortest_plain_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double, never with an exponent."""
    return values.map(_shortest_plain)


@F.pandas_udf(T.StringType())
def shortest_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double (exponent allowed)."""
    return values.map(lambda x: None if x is None or pd.isna(x) else repr(float(x)))


def or_none(text: Column) -> Column:
    """The text, or the word None where it is NULL (how the reports print a missing value)."""
    return F.coalesce(text, F.lit("None"))
