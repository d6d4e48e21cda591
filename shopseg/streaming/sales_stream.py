"""Structured Streaming jobs over arriving sales rows and delivered CSV lines.

Sources are file streams; every job runs with a checkpoint location, so a
restarted query resumes from its committed offsets and state. Sinks are
``foreachBatch`` writers that are idempotent per batch id: appends land in
partitions keyed by the batch id and are written with dynamic partition
overwrite, and keyed tables are updated with bucket-level upserts. Replaying a
batch after a failure therefore rewrites the same files instead of adding
copies.

Running sums and distinct-product sets use Spark's streaming aggregation
state, and new shop-months its deduplication state; what follows from them
is counted from keyed tables. Late rows simply update the state of their key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import activity as activity_ops
from shopseg.operators import features as feature_ops
from shopseg.operators import quality
from shopseg.schemas import FEATURES_SCHEMA, FEED_LINES_SCHEMA, SALES_SCHEMA
from shopseg.sources import feed, upsert
from shopseg.sources import sales as sales_source
from shopseg.sources.sales import SALES_COLUMNS

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def single_file_glob(base_dir: str, name: str) -> str:
    """A glob naming one Parquet table file; the file stream source needs a folder or a glob."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ validation

def validate_stream(spark: SparkSession, source: DataFrame, store: str) -> None:
    """Append usable rows to ``{store}/clean`` and rejects to ``{store}/quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        (sales_source.valid_sales(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(f"{store}/clean"))
        (sales_source.sales_rejects(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(f"{store}/quarantine"))

    run_until_caught_up(source, f"{store}/checkpoint", sink)


def stream_valid_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-valid")
    validate_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return spark.read.parquet(f"{store}/clean").select(*SALES_COLUMNS)


# ------------------------------------------------------------------ monthly rollup

def rollup_stream(spark: SparkSession, source: DataFrame, store: str) -> None:
    """Keep ``{store}/rollup`` (keyed by shop, year, month) equal to the rollup of all rows so far.

    A built-in streaming aggregation keeps, per shop-month, the running sum
    and the set of distinct products in Spark's state store (JVM side); each
    batch emits the touched shop-months, which are upserted.
    """
    table = f"{store}/rollup"
    updates = (sales_source.valid_sales(source)
               .groupBy("shop_id", "year", "month")
               .agg(F.sum("sales_qty").alias("_qty"), F.collect_set("product_id").alias("_products")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        keys = ["shop_id", "year", "month"]
        rows = batch.select(*keys, F.coalesce(F.col("_qty"), F.lit(0.0)).alias("monthly_sales_qty"),
                            F.size("_products").cast("bigint").alias("monthly_unique_products")).persist()
        upsert.upsert(spark, table, rows.select(*keys), rows, keys, f"{store}/staging")
        rows.unpersist()

    run_until_caught_up(updates, f"{store}/checkpoint", sink, output_mode="update")


def stream_monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-rollup")
    rollup_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return upsert.read_keyed(spark, f"{store}/rollup")


# ------------------------------------------------------------------ activity and eligibility

def new_periods(source: DataFrame) -> DataFrame:
    """Each (shop_id, year, month) with a usable row, once: in the batch where it first appears.

    Spark's deduplication state has one small row for each shop-month, however many sales rows a shop sends.
    """
    return sales_source.valid_sales(source).select("shop_id", "year", "month").dropDuplicates()


def activity_stream(spark: SparkSession, source: DataFrame, store: str, min_tenure_years: float = 1,
                    min_avg: float = 6) -> None:
    """Keep ``{store}/activity`` and ``{store}/eligible`` current; log entries and exits to ``{store}/events``.

    New shop-months go to the keyed table ``{store}/periods``, from which the touched shops are counted again.
    ``{store}/status`` has each shop's eligibility before and after the batch that last touched it, so a batch
    that is repeated after a failure finds the same entries and exits.
    """
    periods_table, status_table = f"{store}/periods", f"{store}/status"
    status_schema = "shop_id long, eligible boolean, was_eligible boolean, batch_id long"
    keys = ["shop_id", "year", "month"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = batch.select("shop_id").distinct()
        upsert.upsert(spark, periods_table, batch, batch, keys, f"{store}/staging")
        periods = upsert.rows_of_keys(spark, periods_table, batch.schema, touched, "shop_id")
        metrics = activity_ops.activity_metrics(activity_ops.yearly_activity(periods)).persist()
        last = upsert.rows_of_keys(spark, status_table, status_schema, touched, "shop_id")
        before = F.when(F.col("batch_id") == batch_id, F.col("was_eligible")).otherwise(F.col("eligible"))
        status = (metrics.join(last.select("shop_id", before.alias("before")), "shop_id", "left")
                  .select("shop_id", activity_ops.eligibility_condition(min_tenure_years, min_avg).alias("eligible"),
                          F.coalesce("before", F.lit(False)).alias("was_eligible"), F.lit(batch_id).cast("long").alias("batch_id"))
                  .persist())
        changed = status.filter("eligible <> was_eligible")
        (changed.select("shop_id", F.when(F.col("eligible"), F.lit("enter")).otherwise(F.lit("leave")).alias("event"), "batch_id")
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(f"{store}/events"))
        upsert.upsert(spark, f"{store}/activity", touched, metrics, "shop_id", f"{store}/staging")
        upsert.upsert(spark, f"{store}/eligible", changed.select("shop_id"), changed.filter("eligible").select("shop_id"),
                      "shop_id", f"{store}/staging")
        upsert.upsert(spark, status_table, touched, status, "shop_id", f"{store}/staging")
        for table in (status, metrics, batch):
            table.unpersist()

    run_until_caught_up(new_periods(source), f"{store}/checkpoint", sink)


def stream_activity_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-activity")
    activity_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return upsert.read_keyed(spark, f"{store}/activity")


def stream_eligible_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-eligible")
    activity_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return upsert.read_keyed(spark, f"{store}/eligible")


# ------------------------------------------------------------------ features

def features_stream(spark: SparkSession, source: DataFrame, store: str, n_buckets: int = upsert.DEFAULT_BUCKETS,
                    min_tenure_years: float = 1, min_avg: float = 6) -> None:
    """Keep ``{store}/features`` equal to the eligible shops' features over all rows so far.

    The exact monthly rollup is kept by a streaming aggregation (running sums
    and distinct-product sets in Spark's state store). Each batch upserts the
    shop-months it changed into ``{store}/monthly`` and recomputes only the
    shops it touched, from their monthly rows (read from their buckets only),
    upserting shops that are eligible and deleting the others.
    """
    table, monthly_table = f"{store}/features", f"{store}/monthly"
    keys = ["shop_id", "year", "month"]
    updates = (sales_source.valid_sales(source).groupBy(*keys)
               .agg(F.sum("sales_qty").alias("_qty"), F.collect_set("product_id").alias("_products")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keys, F.coalesce(F.col("_qty"), F.lit(0.0)).alias("monthly_sales_qty"),
                            F.size("_products").cast("bigint").alias("monthly_unique_products")).persist()
        upsert.upsert(spark, monthly_table, rows.select(*keys), rows, keys, f"{store}/staging", n_buckets)
        changed = rows.select("shop_id").distinct().withColumn("bucket", upsert.bucket_of("shop_id", n_buckets))
        buckets = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        if buckets:
            monthly = upsert.live_rows(spark.read.parquet(monthly_table).filter(F.col("bucket").isin(buckets))
                                       .join(changed.select("shop_id"), "shop_id", "left_semi"))
            fresh = feature_ops.select_features(
                feature_ops.behaviour_from_monthly(feature_ops.by_shop(monthly, feature_ops.tasks_for(monthly))), eligible_only=True,
                min_tenure_years=min_tenure_years, min_avg_active_months_per_year=min_avg)
            upsert.upsert(spark, table, changed.select("shop_id"), fresh, "shop_id", f"{store}/staging", n_buckets)
        rows.unpersist()

    run_until_caught_up(updates, f"{store}/checkpoint", sink, output_mode="update")


def stream_shop_features(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-features")
    features_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return upsert.read_keyed(spark, f"{store}/features").select(*FEATURES_SCHEMA.fieldNames())


# ------------------------------------------------------------------ feed lines

def feed_stream(spark: SparkSession, source: DataFrame, store: str,
                on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Parse arriving lines; append accepted rows and quarantine rejects, once per batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(batch).withColumn("file_key", feed.file_key()).withColumn(
            "batch_id", F.lit(batch_id)).persist()
        (feed.accepted_rows(parsed).withColumn("file_key", feed.file_key()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("file_key", "batch_id")
         .parquet(f"{store}/accepted"))
        (feed.as_sales_rows(parsed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(f"{store}/history"))
        (feed.quarantined_lines(parsed).withColumn("file_key", feed.file_key()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").options(**DYNAMIC).partitionBy("file_key", "batch_id")
         .parquet(f"{store}/quarantine"))
        if on_batch is not None:
            on_batch(feed.as_sales_rows(parsed), batch_id)
        parsed.unpersist()

    run_until_caught_up(source, f"{store}/checkpoint", sink)


def stream_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-feed")
    feed_stream(spark, read_lines_stream(spark, single_file_glob(base_dir, "sales_feed_lines")), store)
    return spark.read.parquet(f"{store}/accepted").select(*feed.ACCEPTED_COLUMNS)


# ------------------------------------------------------------------ arrival lag

def lag_histogram_stream(spark: SparkSession, source: DataFrame, store: str) -> None:
    """Row counts by period and months of delay, kept by Spark's streaming aggregation state."""
    counts = (quality.with_lag_months(sales_source.valid_sales(source))
              .groupBy("year", "month", "lag_months").agg(F.count(F.lit(1)).alias("n_rows")))
    table = f"{store}/histogram"

    def sink(batch: DataFrame, batch_id: int) -> None:
        keys = ["year", "month", "lag_months"]
        batch = batch.persist()
        upsert.upsert(spark, table, batch.select(*keys), batch, keys, f"{store}/staging", n_buckets=8)
        batch.unpersist()

    run_until_caught_up(counts, f"{store}/checkpoint", sink, output_mode="update")


def stream_arrival_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    from shopseg.session import new_run_dir

    store = new_run_dir(spark, "stream-lag")
    lag_histogram_stream(spark, read_sales_stream(spark, single_file_glob(base_dir, "shop_sales")), store)
    return upsert.read_keyed(spark, f"{store}/histogram")
