"""Streaming jobs over several arriving files, with a stop and restart in the middle."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopseg.operators import activity, features
from shopseg.sources import sales as sales_source
from shopseg.sources import upsert
from shopseg.streaming import sales_stream as st
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The odd sales table split into four files by load time (earliest first)."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sales = spark.read.parquet(f"{base}/shop_sales.parquet")
    order = Window.orderBy("loaded_at", "source_file", "shop_id", "product_id", "year", "month", "sales_qty")
    ordered = sales.withColumn("_q", F.ntile(4).over(order))
    root = tmp_path_factory.mktemp("landing")
    parts = []
    for q in range(1, 5):
        path = str(root / f"part{q}")
        ordered.filter(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(path)
        parts.append(path)
    return sales, parts


def _stage(parts, upto, dest):
    """Expose the first ``upto`` files in one folder, as an arriving landing zone."""
    import glob
    import shutil
    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{dest}/part{i}.parquet")


def _run_twice(spark, parts, tmp_path, job):
    landing_dir = str(tmp_path / f"land-{uuid.uuid4().hex}")
    store = str(tmp_path / f"store-{uuid.uuid4().hex}")
    _stage(parts, 2, landing_dir)
    job(spark, st.read_sales_stream(spark, landing_dir, max_files_per_trigger=1), store)
    _stage(parts, 4, landing_dir)
    job(spark, st.read_sales_stream(spark, landing_dir, max_files_per_trigger=1), store)
    return store


def test_stream_validation_restart(spark, landing, tmp_path):
    sales, parts = landing
    store = _run_twice(spark, parts, tmp_path, st.validate_stream)
    clean = spark.read.parquet(f"{store}/clean").drop("batch_id")
    assert_same_rows(rows_of_spark(clean), rows_of_spark(sales_source.valid_sales(sales)))
    rej = spark.read.parquet(f"{store}/quarantine").drop("batch_id")
    assert rej.count() == sales_source.sales_rejects(sales).count()


def test_stream_rollup_restart(spark, landing, tmp_path):
    sales, parts = landing
    store = _run_twice(spark, parts, tmp_path, st.rollup_stream)
    got = upsert.read_keyed(spark, f"{store}/rollup")
    want = features.monthly_rollup(sales_source.valid_sales(sales))
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want), tol=1e-9)


def test_stream_activity_and_eligibility_restart(spark, landing, tmp_path):
    sales, parts = landing
    store = _run_twice(spark, parts, tmp_path, st.activity_stream)
    valid = sales_source.valid_sales(sales)
    metrics = activity.activity_metrics(activity.yearly_activity(activity.active_periods(valid)))
    got = upsert.read_keyed(spark, f"{store}/activity")
    assert_same_rows(rows_of_spark(got.select(*metrics.columns)), rows_of_spark(metrics), tol=1e-12)
    elig = upsert.read_keyed(spark, f"{store}/eligible")
    assert_same_rows(rows_of_spark(elig), rows_of_spark(activity.eligible_shops(metrics)))


def test_stream_features_restart(spark, landing, tmp_path):
    sales, parts = landing
    store = _run_twice(spark, parts, tmp_path, st.features_stream)
    got = upsert.read_keyed(spark, f"{store}/features")
    want = features.shop_features(sales_source.valid_sales(sales), eligible_only=True)
    from tests.compare import ROUNDED
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want), tol=1e-9,
                     columns=want.columns, rounded=ROUNDED)


def test_stream_lag_histogram_restart(spark, landing, tmp_path):
    from shopseg.operators import quality
    sales, parts = landing
    store = _run_twice(spark, parts, tmp_path, st.lag_histogram_stream)
    got = upsert.read_keyed(spark, f"{store}/histogram")
    want = quality.arrival_lag_histogram(sales_source.valid_sales(sales))
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_stream_eligibility_enter_and_leave(spark, tmp_path):
    import datetime as dt
    # made-up sales rows: shop 1 is active every month of 2020, then sparse months in 2021 and 2022
    schema = ("shop_id long, product_id long, year int, month int, sales_qty double, "
              "loaded_at timestamp, source_file string")
    first = [(1, 10, 2020, m, 5.0, dt.datetime(2021, 1, 5), "f1") for m in range(1, 13)]
    second = [(1, 10, 2021, 1, 5.0, dt.datetime(2022, 2, 5), "f2"), (1, 10, 2022, 1, 5.0, dt.datetime(2022, 2, 5), "f2")]
    landing = str(tmp_path / "landing")
    store = str(tmp_path / "store")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/a")
    st.activity_stream(spark, st.read_sales_stream(spark, f"{landing}/*"), store)
    assert [r["shop_id"] for r in upsert.read_keyed(spark, f"{store}/eligible").collect()] == [1]
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{landing}/b")
    st.activity_stream(spark, st.read_sales_stream(spark, f"{landing}/*"), store)
    assert upsert.read_keyed(spark, f"{store}/eligible").count() == 0
    events = [(r["event"], r["batch_id"]) for r in spark.read.parquet(f"{store}/events").orderBy("batch_id").collect()]
    assert [e for e, _ in events] == ["enter", "leave"]
    metrics = upsert.read_keyed(spark, f"{store}/activity").collect()[0]
    assert metrics["total_active_months"] == 14 and abs(metrics["avg_active_months_per_year"] - 14 / 3) < 1e-12


def test_repeated_batch_finds_the_same_entries(spark, tmp_path):
    """A batch whose commit was lost runs again after its tables were written."""
    import datetime as dt
    import glob
    # made-up sales rows: two shops, active every month of a year
    rows = [(shop, 10, 2020, m, 5.0, dt.datetime(2021, 1, 5), "f1") for shop in (1, 2) for m in range(1, 13)]
    schema = ("shop_id long, product_id long, year int, month int, sales_qty double, "
              "loaded_at timestamp, source_file string")
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    spark.createDataFrame(rows + rows, schema).coalesce(1).write.parquet(f"{landing}/a")
    st.activity_stream(spark, st.read_sales_stream(spark, f"{landing}/*"), store)
    for path in glob.glob(f"{store}/checkpoint/commits/*") + glob.glob(f"{store}/checkpoint/commits/.*"):
        os.remove(path)
    st.activity_stream(spark, st.read_sales_stream(spark, f"{landing}/*"), store)
    events = spark.read.parquet(f"{store}/events").collect()
    assert sorted((r["shop_id"], r["event"], r["batch_id"]) for r in events) == [(1, "enter", 0), (2, "enter", 0)]
    assert sorted(r["shop_id"] for r in upsert.read_keyed(spark, f"{store}/eligible").collect()) == [1, 2]
    assert upsert.read_keyed(spark, f"{store}/periods").count() == 24


def test_stream_divides_months_among_tasks_by_their_number(spark, tmp_path, monkeypatch):
    from shopseg.schemas import SALES_SCHEMA
    monkeypatch.setattr(features, "ROWS_PER_TASK", 100)
    rows = spark.range(600).select(
        (F.col("id") % 25).alias("shop_id"), F.lit(1).alias("product_id"), (F.floor(F.col("id") / 300) + 2020).alias("year"),
        (F.floor(F.col("id") / 25) % 12 + 1).alias("month"), F.lit(2.0).alias("sales_qty"),
        F.lit("2023-01-01").alias("loaded_at"), F.lit("made_up.csv").alias("source_file"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA]).coalesce(1).write.parquet(str(tmp_path / "sales"))
    tasks, build = [], features.behaviour_from_monthly

    def counted(monthly):
        tasks.append(monthly.rdd.getNumPartitions())
        return build(monthly)

    monkeypatch.setattr(features, "behaviour_from_monthly", counted)
    st.features_stream(spark, st.read_sales_stream(spark, str(tmp_path / "sales")), str(tmp_path / "store"))
    assert tasks == [6]
    assert upsert.read_keyed(spark, f"{tmp_path}/store/features").count() == 25
