"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shopseg.session import checkpoint_root


def shared_path(spark, label: str) -> str:
    """A path for one new table or folder below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpus/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table; later steps start from the files."""
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
