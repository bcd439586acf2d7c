"""Replacing some partitions of a zone so that a stopped run can be finished.

Spark's overwrite removes a partition's old files just before it moves the new ones
in. A run that stops in between would leave a partition empty. The new contents are
therefore completed beside the zone first, with a note of what they replace; until a
second note says that the replacement is done, it can be repeated from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import file_exists, list_folders, remove_folder

_CHANGE = "zone string, partition_column string, partition_values array<string>, file_format string, max_records long, compression string, grouped boolean"
#: Lays out completed rows that are grouped by partition; not part of them.
_GROUP = "_replaced_partition"


def _journal(zone: str) -> str:
    """The folder beside a zone that holds its replacements; readers of the parent folder skip it."""
    parent, _, name = zone.rstrip("/").rpartition("/")
    return f"{parent}/_{name}_replacements"


def has_value(column: str, values: list[str | None]) -> Column:
    """Whether a partition column has one of the values, null included."""
    own = F.col(column).cast("string")
    return F.coalesce(own.isin([v for v in values if v is not None]), F.lit(None in values))


def _apply(spark: SparkSession, folder: str) -> None:
    change = spark.read.schema(_CHANGE).json(f"{folder}/change").first()
    rows, column = spark.read.parquet(f"{folder}/rows").drop(_GROUP), change["partition_column"]
    options = {"compression": change["compression"]} if change["compression"] else {}
    if column is None:
        rows.write.mode("overwrite").options(**options).format(change["file_format"]).save(change["zone"])
    else:
        rows = rows.withColumn(column, F.col(column).cast("string"))
        held = {row[0] for row in rows.select(column).distinct().collect()}
        spread = rows if change["grouped"] else rows.hint("rebalance", column)
        writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
        writer = writer.option("maxRecordsPerFile", change["max_records"]).partitionBy(column)
        writer.format(change["file_format"]).save(change["zone"])
        for value in set(change["partition_values"]) - held:
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            empty = rows.drop(column).limit(0).write.mode("overwrite").format(change["file_format"])
            empty.save(f"{change['zone'].rstrip('/')}/{column}={name}")
    spark.range(1).write.json(f"{folder}/done")


def finish_replacements(spark: SparkSession, zone: str) -> int:
    """Repeat the replacements in a zone that were noted but not finished; returns their number."""
    open_ones = [
        folder
        for folder in (list_folders(spark, _journal(zone)) if file_exists(spark, _journal(zone)) else [])
        if file_exists(spark, f"{folder}/change/_SUCCESS") and not file_exists(spark, f"{folder}/done/_SUCCESS")
    ]
    for folder in open_ones:
        _apply(spark, folder)
    return len(open_ones)


def replace_partitions(
    rows: DataFrame,
    zone: str,
    column: str | None,
    values: list[str | None],
    file_format: str = "parquet",
    max_records: int = 1_000_000,
    compression: str | None = None,
    grouped: bool = False,
) -> None:
    """Make ``rows`` the whole contents of the given partitions of a zone; all others keep their files.

    ``rows`` may be read from the zone itself. A value without rows leaves an
    empty partition. Without a ``column`` the whole table is replaced. Only one
    run may change a zone at a time.

    Rows are shuffled, so that a partition gets few files. ``grouped`` saves that
    for rows that come straight from the zone: they lie together by partition
    already, and a partition gets no more files than it was read in.
    """
    spark = rows.sparkSession
    folder = f"{_journal(zone)}/{uuid.uuid4().hex}"
    grouped = grouped and column is not None
    completed = (rows.withColumn(_GROUP, F.col(column)).write.partitionBy(_GROUP) if grouped else rows.write).option("compression", "zstd")
    completed.parquet(f"{folder}/rows")
    spark.createDataFrame([(zone, column, values, file_format, max_records, compression, grouped)], _CHANGE).write.json(f"{folder}/change")
    _apply(spark, folder)
    remove_folder(spark, f"{folder}/rows")
