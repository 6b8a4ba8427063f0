"""Shared pieces of the corpus operators: table access, column naming and materialised steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import config


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def materialised(df: DataFrame) -> DataFrame:
    """``df`` saved in the session's shared checkpoint folder, so later steps never recompute it.

    The copy survives the loss of any executor.
    """
    config.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
