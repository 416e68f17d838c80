"""Aggregate expressions with the numeric guarantees the analyses rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_mean(c: Column) -> Column:
    """Mean of the non-null values that is exact when they are all equal.

    A plain double average of identical prices can drift by an ulp, which turns a
    constant series into a tiny non-zero deviation and a meaningless correlation.
    """
    return F.when(F.max(c) == F.min(c), F.max(c)).otherwise(F.avg(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never raises under ANSI)."""
    return F.when(den != 0, num / den)


def relative_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev, NULL when undefined."""
    return safe_ratio(cur - prev, prev)


def pearson(n: Column, cov: Column, sd_a: Column, sd_b: Column) -> Column:
    """Correlation from population moments, clamped to [-1, 1].

    NULL for fewer than two observations or a zero deviation.
    """
    r = cov / (sd_a * sd_b)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (sd_a > 0) & (sd_b > 0), clamped)


def arg_extreme(value: Column, date: Column, *, largest: bool) -> tuple[Column, Column]:
    """(date, value) of the greatest or least value in a group; ties go to the earliest date.

    Rows with a NULL value never win, and a group without values gives (NULL, NULL).
    """
    day = F.unix_date(date)
    if largest:
        key = F.when(value.isNotNull(), F.struct(value.alias("v"), (-day).alias("d")))
        return F.max_by(date, key), F.max(value)
    key = F.when(value.isNotNull(), F.struct(value.alias("v"), day.alias("d")))
    return F.min_by(date, key), F.min(value)
