"""Numeric column helpers with the exact semantics the features need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def round2(c: Column) -> Column:
    """Round to 2 decimals: 100x rounded half to even on the double, divided by 100.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; ``rint`` on the scaled double gives 0.125 -> 0.12, 1.015 -> 1.01,
    0.545 -> 0.55.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` when ``den > 0``, else 0 (a null ``num`` stays null)."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def finite_or_zero(c: Column) -> Column:
    """Infinities, NaN and null become 0."""
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF)), c).otherwise(F.lit(0.0))


def entropy_term(p: Column) -> Column:
    """``-p ln p`` for ``p > 0``, else 0."""
    return F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def months_since_epoch_utc(ts: Column) -> Column:
    """12 * year + month of a timestamp read in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day)


def cluster_label(cluster: Column) -> Column:
    """Readable label: ``NOISE (-1)`` or ``CLUSTER <id>``."""
    return F.when(cluster == -1, F.lit("NOISE (-1)")).otherwise(
        F.format_string("CLUSTER %d", cluster))
