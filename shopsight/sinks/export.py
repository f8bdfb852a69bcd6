"""Report export as tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_report(df: DataFrame, path: str) -> int:
    """Write a report as tab-separated text with a header line and ``NULL`` for missing values.

    The report's folder is replaced; Spark's committer writes ``_SUCCESS`` only once every file
    is in place. Returns the number of rows written, counted from the written files.
    """
    (df.write.mode("overwrite")
     .options(sep="\t", header=True, nullValue="NULL", emptyValue="")
     .csv(path))
    return read_report(df.sparkSession, path, df.schema).count()


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported report back with its schema."""
    return (spark.read.schema(schema)
            .options(sep="\t", header=True, nullValue="NULL", emptyValue="")
            .csv(path))
