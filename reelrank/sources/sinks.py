"""Sinks: written tables that later steps read back, and the downloadable CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier run, and return the table
    read back.  Reading back cuts the lineage, so later steps start from stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header: quotes doubled, nulls as empty unquoted fields and
    empty strings as quoted empty fields (Spark's default for empty values), surrounding spaces
    kept."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
       .option("escapeQuotes", "true").csv(path))


# When reading, an unquoted empty field is reported as this marker (text never holds a NUL) and
# so becomes null, while a quoted empty field stays an empty string.
READ_NULL_MARKER = "\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``: null and empty
    text stay apart."""
    options = dict(CSV_OPTIONS, nullValue=READ_NULL_MARKER)
    return spark.read.options(**options).schema(schema).csv(path)
