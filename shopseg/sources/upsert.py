"""Keyed upserts into Parquet tables bucketed by key.

A keyed table is stored with a ``bucket`` partition column derived from the key
hash. An upsert rewrites only the buckets that hold changed keys: the new
content of those buckets is first materialised in a staging folder and then
swapped in with dynamic partition overwrite, so the table is never read and
overwritten by the same job, and a rerun produces the same files.

Every rewritten bucket also gets one ``_tombstone`` row: dynamic overwrite
replaces only partitions that receive rows, so a bucket whose last key was
deleted would otherwise keep its old files. Readers drop tombstone rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64


def bucket_of(key: str, n_buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def write_keyed(df: DataFrame, path: str, key: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the whole table."""
    (df.withColumn("_tombstone", F.lit(False)).withColumn("bucket", bucket_of(key, n_buckets))
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path))


def live_rows(table: DataFrame) -> DataFrame:
    """Rows of a keyed table without tombstones and without the storage columns."""
    return table.filter(~F.coalesce(F.col("_tombstone"), F.lit(False))).drop("_tombstone", "bucket")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return live_rows(spark.read.parquet(path))


def _storage_schema(data_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(data_fields + [T.StructField("_tombstone", T.BooleanType()), T.StructField("bucket", T.IntegerType())])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A keyed table with its storage columns; empty if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def rows_of_keys(spark: SparkSession, path: str, schema, keys: DataFrame, key: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The rows of a keyed table whose ``key`` is in ``keys``, read from the buckets of these keys only.

    ``schema`` is that of the data columns, as a StructType or as text; a missing table has no rows.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    wanted = keys.select(key).distinct().withColumn("bucket", bucket_of(key, n_buckets))
    return live_rows(_stored(spark, path, _storage_schema(fields)).join(F.broadcast(wanted.select("bucket").distinct()), "bucket", "left_semi")
                     .join(wanted.select(key), key, "left_semi"))


def upsert(spark: SparkSession, path: str, changed_keys: DataFrame, new_rows: DataFrame, key, staging_root: str,
           n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Rows of ``changed_keys`` are replaced by ``new_rows`` (keys absent there are deleted).

    ``key`` is a column name or a list of names; the bucket hashes the first one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    lead = keys[0]
    changed = changed_keys.select(*keys).distinct().withColumn("bucket", bucket_of(lead, n_buckets))
    buckets = changed.select("bucket").distinct()
    data_fields = [f for f in new_rows.schema.fields if f.name not in ("bucket", "_tombstone")]
    schema = _storage_schema(data_fields)
    current = _stored(spark, path, schema)
    current = current.filter(~F.coalesce(F.col("_tombstone"), F.lit(False)))
    kept = (current.join(F.broadcast(buckets), "bucket", "left_semi")
            .join(changed.drop("bucket"), keys, "left_anti"))
    fresh = (new_rows.select(*[f.name for f in data_fields]).withColumn("_tombstone", F.lit(False))
             .withColumn("bucket", bucket_of(lead, n_buckets)))
    markers = buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in data_fields],
                             F.lit(True).alias("_tombstone"), "bucket")
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    (kept.select(*schema.fieldNames()).unionByName(fresh.select(*schema.fieldNames()))
     .unionByName(markers.select(*schema.fieldNames())).write.mode("overwrite").parquet(staging))
    staged = spark.read.parquet(staging)
    (staged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
