"""Writing typed tables: bulk append or truncate-and-reload, to files, a catalog or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, mode: str = "append",
                partition_by: tuple[str, ...] = (), fmt: str = "parquet",
                as_table: bool = False) -> None:
    """Append ``df`` to, or replace (``mode="overwrite"``), the table at ``target``.

    ``target`` is a path, or a catalog table name with ``as_table=True``. ``partition_by``
    lays the files out by column (e.g. an order month) so date filters prune whole folders.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def database_options(url: str, table: str, reload: bool = False, connections: int = 8,
                     batch_rows: int = 10_000, **properties: str) -> dict[str, str]:
    """Options with which Spark writes to ``table`` of the database at ``url``.

    At most ``connections`` are open at once. A ``reload`` empties the table and keeps its columns,
    keys and indexes. ``properties`` go to the driver (``user``, ``password``, ``driver``).
    """
    return {"url": url, "dbtable": table, "numPartitions": str(connections),
            "batchsize": str(batch_rows), "truncate": str(reload).lower(), **properties}


def write_to_database(df: DataFrame, url: str, table: str, reload: bool = False,
                      **settings) -> None:
    """Append ``df`` to a database table, or empty the table and load it anew.

    Settings are those of :func:`database_options`. A task that is run again repeats its rows
    unless the table's key refuses them, so tables should have their keys.
    """
    (df.write.format("jdbc").options(**database_options(url, table, reload, **settings))
     .mode("overwrite" if reload else "append").save())
