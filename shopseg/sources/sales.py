"""Validation of sales rows: what can be used, and what is quarantined with a reason.

A row is usable when shop_id, year and month are present and month lies in
1..12. Nothing else is checked: null products, zero, negative or huge
quantities, odd years, late and repeated rows are all kept. A NaN quantity is
normalised to null in the usable rows and kept as it is in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions import nan_to_null

SALES_COLUMNS = ["shop_id", "product_id", "year", "month", "sales_qty", "loaded_at", "source_file"]


def valid_condition(shop: str = "shop_id", year: str = "year", month: str = "month") -> Column:
    """True exactly for usable rows (never null, so it splits the input in two)."""
    return (F.col(shop).isNotNull() & F.col(year).isNotNull() & F.col(month).isNotNull()
            & F.col(month).between(1, 12))


def reject_reason(shop: str = "shop_id", year: str = "year", month: str = "month") -> Column:
    """The first failing check, in the order null_shop_id, null_year, null_month, bad_month."""
    return (F.when(F.col(shop).isNull(), F.lit("null_shop_id"))
            .when(F.col(year).isNull(), F.lit("null_year"))
            .when(F.col(month).isNull(), F.lit("null_month"))
            .when(~F.col(month).between(1, 12), F.lit("bad_month")))


def valid_sales(sales: DataFrame) -> DataFrame:
    """Usable rows, repeated rows kept, NaN quantities turned into null.

    The predicate is a plain column filter, so Catalyst pushes it into the
    Parquet scan.
    """
    return (sales.filter(valid_condition())
            .withColumn("sales_qty", nan_to_null(F.col("sales_qty"))))


def sales_rejects(sales: DataFrame) -> DataFrame:
    """Unusable rows with all columns unchanged and the reason they were set aside."""
    return (sales.filter(~valid_condition())
            .withColumn("reason", reject_reason()))
