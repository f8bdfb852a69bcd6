"""Reading the shop tables.

``load_tables`` returns a :class:`ShopTables` bundle whose DataFrames are lazy scans with declared
schemas, so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.schemas import PEOPLE_SCHEMAS, SCHEMAS

COMPLETED = "Completed"


@dataclass(frozen=True)
class ShopTables:
    """The seven shop tables plus the status value that marks a completed order."""

    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    order_status_log: DataFrame
    marketing_campaigns: DataFrame
    customer_acquisition: DataFrame
    completed_status: str = COMPLETED
    # Completed lines already de-duplicated and joined to their orders, when a job has written
    # them once for many reports (see ``facts.materialize_completed_lines``).
    completed_lines: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "ShopTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return ShopTables(**values)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table below ``location``: ``<location>/<name>.<fmt>`` (a file or a folder)."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one shop table with its declared schema."""
    reader = spark.read.schema((SCHEMAS | PEOPLE_SCHEMAS)[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(table_path(location, name, fmt))


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                completed_status: str = COMPLETED,
                optional: tuple[str, ...] = ()) -> ShopTables:
    """Scan the seven shop tables stored below ``location``.

    ``fmt`` is any file format Spark reads (parquet, orc, json, csv with a header). Nothing is read
    until an analysis runs. Tables named in ``optional`` may be absent and then load empty.
    """
    frames = {}
    for name in SCHEMAS:
        try:
            frames[name] = read_table(spark, location, name, fmt)
        except AnalysisException:
            if name not in optional:
                raise
            frames[name] = spark.createDataFrame([], SCHEMAS[name])
    return ShopTables(completed_status=completed_status, **frames)


def tables_from_catalog(spark: SparkSession, database: str,
                        completed_status: str = COMPLETED) -> ShopTables:
    """Bind the seven shop tables registered in a catalog database (e.g. written by ``ingest``)."""
    frames = {name: spark.table(f"{database}.{name}") for name in SCHEMAS}
    return ShopTables(completed_status=completed_status, **frames)


def tables_from_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                     partitions: dict[str, tuple[int, int, int]] | None = None,
                     completed_status: str = COMPLETED) -> ShopTables:
    """Read the seven tables from a database over JDBC and cast them to the declared schemas.

    ``partitions`` maps a table name to ``(lower key, upper key, parts)`` for a parallel read
    split on the table's key column; other tables are read in one query.
    """
    from shopsight.sources.schemas import KEYS

    frames = {}
    for name, schema in SCHEMAS.items():
        if partitions and name in partitions:
            lower, upper, parts = partitions[name]
            raw = spark.read.jdbc(url, name, column=KEYS[name], lowerBound=lower,
                                  upperBound=upper, numPartitions=parts, properties=properties)
        else:
            raw = spark.read.jdbc(url, name, properties=properties)
        frames[name] = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name)
                                    for f in schema.fields])
    return ShopTables(completed_status=completed_status, **frames)
