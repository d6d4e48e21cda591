"""Reading the input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopseg import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw monthly sales history, typed by the declared schema (no inference)."""
    return read_table(spark, base_dir, "shop_sales", schemas.SALES_SCHEMA)


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_feed_lines", schemas.FEED_LINES_SCHEMA)


def read_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_embeddings", schemas.EMBEDDINGS_SCHEMA)


def read_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_segments", schemas.SEGMENTS_SCHEMA)


def read_scaler_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scaler_params", schemas.SCALER_SCHEMA)


def read_encoder_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "encoder_weights", schemas.WEIGHTS_SCHEMA)


def read_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_attributes", schemas.ATTRIBUTES_SCHEMA)


# Stands for a missing value while reading, so that a quoted empty text stays an empty text.
MISSING = "\u0000"


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header, found by name and cast.

    Their order in the file and further columns make no difference; a missing
    column raises ``ValueError``, and so does a file whose header differs from the
    first one's when its rows are read. Values that do not parse become null. Set
    ``multi_line`` where texts may hold line breaks; such files are not split
    between tasks.
    """
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", multi_line)
           .option("escape", '"').option("nullValue", MISSING).csv(path))
    missing = [name for name in schema.fieldNames() if name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A full sales history written by :func:`write_csv`."""
    return read_csv_by_name(spark, path, schemas.SALES_SCHEMA, multi_line=True)


def read_partner_sales(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales as partners export them: five columns, ids kept as text, an empty field a null."""
    return read_csv_by_name(spark, path, schemas.PARTNER_SALES_SCHEMA)


#: Files whose texts may hold line breaks are read by one task each, so no file gets more rows than this.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header, replacing earlier output; texts, doubles and timestamps keep every character and digit.

    Nulls are empty fields, empty texts are quoted. No file has more than ``ROWS_PER_FILE`` rows.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
