"""Feature values worked out by hand."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from shopseg.functions import round2
from shopseg.operators import features
from shopseg.operators.features import monthly_rollup, monthly_snapshots, shop_features, yoy_growth
from shopseg.schemas import SALES_SCHEMA


def features_of(spark, months):
    rows = [(1, 1, year, month, qty, dt.datetime(2025, 1, 1), "f") for year, month, qty in months]
    (row,) = shop_features(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    return row


def test_rounding_is_half_to_even_on_the_double(spark):
    values = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 0.545: 0.55}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round2(F.col("v")).alias("r")).collect()
    assert {r["v"]: r["r"] for r in rows} == values
    assert features_of(spark, [(2024, 3, 0.125)])["avg_sales_qty_month_3"] == 0.12


def test_variation_and_entropy(spark):
    row = features_of(spark, [(2024, 1, 10.0), (2024, 2, -5.0)])
    assert row["cv_monthly_sales_qty"] == pytest.approx(4.242641, abs=1e-6)
    assert row["monthly_sales_entropy"] == pytest.approx(-2 * math.log(2) / math.log(2))
    even = features_of(spark, [(year, month, 1.0) for year in (2023, 2024) for month in range(1, 13)])
    assert even["monthly_sales_entropy"] == pytest.approx(1.278943, abs=1e-6)


def test_growth_through_a_year_of_zero(spark):
    yearly = spark.createDataFrame([(1, 2019, 5.0, 1.0), (1, 2020, 0.0, 1.0), (1, 2022, 4.0, 1.0), (1, 2023, 8.0, 1.0)],
                                   "shop_id long, year int, yearly_sales_qty double, yearly_avg_unique_products double")
    rates = [r["yoy_sales_growth"] for r in yoy_growth(yearly).orderBy("year").collect()]
    assert rates == [None, -1.0, math.inf, 1.0]
    assert features_of(spark, [(2019, 1, 5.0), (2020, 1, 0.0), (2022, 1, 4.0), (2023, 1, 8.0)])[
        "median_yoy_sales_growth"] == 1.0
    assert features_of(spark, [(2019, 1, 5.0), (2020, 1, 0.0), (2022, 1, 4.0)])["median_yoy_sales_growth"] == 0.0


def test_products_are_counted_once_a_month(spark):
    rows = [(1, product, 2024, 1, qty, dt.datetime(2025, 1, 1), "f")
            for product, qty in [(None, 1.0), (7, 2.0), (7, None), (8, 3.0), (7, 4.0), (None, None)]]
    (month,) = monthly_rollup(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert (month["monthly_sales_qty"], month["monthly_unique_products"]) == (10.0, 2)


def test_a_longer_history_is_divided_among_more_tasks(spark, monkeypatch):
    rows = [(shop, 1, 2024, month, 1.0, dt.datetime(2025, 1, 1), "f") for shop in range(20) for month in range(1, 13)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    monkeypatch.setattr(features, "ROWS_PER_TASK", 12)
    assert monthly_rollup(sales).rdd.getNumPartitions() == 20
    assert shop_features(sales).count() == 20
    # With very many rows tasks get more of them first, and then their number grows again.
    monkeypatch.setattr(features, "DIRECT_TASKS", 5)
    monkeypatch.setattr(features, "MOST_ROWS_PER_TASK", 60)
    assert features.tasks_for(sales) == 5
    assert features.tasks_for(sales.union(sales)) == 8


def test_a_task_of_the_feature_job_holds_one_sort(spark):
    sales = spark.createDataFrame([], SALES_SCHEMA)
    plan = shop_features(sales)._jdf.queryExecution().executedPlan().toString()
    stages = re.split(r"Exchange hashpartitioning", plan)
    assert [len(re.findall(r"\bSort \[", stage)) for stage in stages] == [1, 1, 0]
    # Nothing is gathered before the first exchange: there, nearly every row would be a group.
    assert "Aggregate" not in stages[-1]


def test_snapshots_know_the_rows_loaded_before(spark):
    rows = [(1, product, 2020, 1, qty, dt.datetime(loaded, 6, 1), "f")
            for product, qty, loaded in [(7, 2.0, 2020), (8, None, 2022), (7, 4.0, 2022), (9, 1.0, 2024), (None, 1.0, 2020)]]
    months = monthly_snapshots(spark.createDataFrame(rows, SALES_SCHEMA), 2020, 2024)
    # Sales rows and their counts move once, not once for each count and snapshot.
    assert months._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r["as_of"].year: (r["monthly_sales_qty"], r["monthly_unique_products"]) for r in months.collect()}
    assert got == {2021: (3.0, 1), 2022: (3.0, 1), 2023: (7.0, 2), 2024: (7.0, 2)}
