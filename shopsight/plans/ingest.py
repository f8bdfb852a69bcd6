"""Load raw shop tables into typed tables.

Each raw table is read as stored (Parquet keeps its own schema; text formats are read as strings,
never inferred), then conformed to the declared schema: values are cast to the declared types
(``try_cast``, so unparseable text becomes NULL instead of failing the load), floating NaN becomes
NULL, and a column missing from the source gets its default (``discount_amount`` 0, ``created_at``
the load time). An explicit NULL in the source stays NULL. No row is dropped, merged or added.
Each typed table replaces the previous load of the same name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.quality import CHECKED_TABLES, validate_constraints
from shopsight.session import table_dir
from shopsight.sinks.versioned import commit, last_commit, read_version
from shopsight.sources.schemas import DEFAULTS, SCHEMAS, TABLE_NAMES
from shopsight.sources.tables import ShopTables, table_path

COUNT_SCHEMA = "table_name string, record_count bigint"
VIOLATION_SCHEMA = "table_name string, check_name string, violations bigint"


def read_raw(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw table as stored; text formats come in as strings with a header line."""
    reader = spark.read.format(fmt)
    if fmt in ("csv", "text"):
        reader = reader.options(header=True, inferSchema=False)
    return reader.load(table_path(location, name, fmt))


def _default(name: str, field: T.StructField, loaded_at: dt.datetime) -> Column:
    kind = DEFAULTS.get(name, {}).get(field.name)
    if kind == "zero":
        return F.lit(0).cast(field.dataType)
    if kind == "load_time":
        return F.lit(loaded_at).cast(field.dataType)
    return F.lit(None).cast(field.dataType)


def conform_table(df: DataFrame, name: str, loaded_at: dt.datetime) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name not in present:
            cols.append(_default(name, field, loaded_at).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(present[field.name], (T.FloatType, T.DoubleType)):
            c = F.nanvl(c, F.lit(None).cast(present[field.name]))
        if present[field.name] != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def ingest_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                  loaded_at: dt.datetime | None = None,
                  names: tuple[str, ...] = TABLE_NAMES, fail_on_violation: bool = False
                  ) -> DataFrame:
    """Load, conform and store each table below ``target``; return row counts.

    Each load is a new committed version, so a stopped load leaves the previous one readable. The
    schema's rules are checked first: broken ones are stored as ``<target>/violations``, or, with
    ``fail_on_violation``, raise an error before anything is stored. The counts are those of the
    written files.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    typed = {name: conform_table(read_raw(spark, source, name, fmt), name, loaded_at)
             for name in names}
    checked = tuple(name for name in CHECKED_TABLES if name in typed)
    if checked:
        tables = ShopTables(**{name: typed.get(name) for name in TABLE_NAMES})
        # One row per rule at most.
        broken = validate_constraints(tables, checked).filter("violations > 0").collect()
        if broken and fail_on_violation:
            raise ValueError("load refused: " + ", ".join(
                f"{r.table_name}.{r.check_name} ({r.violations})" for r in broken))
        commit(spark.createDataFrame(broken, VIOLATION_SCHEMA), f"{target}/violations")
    for name in names:
        commit(typed[name], f"{target}/{name}")
    counts = [(name, last_commit(spark, f"{target}/{name}")["rows"]) for name in names]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table as the latest complete load stored it, or None before the first."""
    return read_version(spark, f"{target}/{name}", SCHEMAS.get(name))


def ingest_shop_tables_job(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the shop tables found at ``location``, replacing the previous load of them."""
    return ingest_tables(spark, location, table_dir(spark, "ingest", location))
