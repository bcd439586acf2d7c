"""Reading the input tables and the zones, and writing the zones.

Every table is one Parquet dataset under a root folder. Readers select only the
columns a job needs, so Parquet column (and nested-field) pruning reaches the
scan; filters written on the returned DataFrame are pushed into the scan by
Catalyst.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a data folder, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def order_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw order records with their landing file and time."""
    return read_table(spark, root, "order_landing")


def order_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw documents, one row per file."""
    return read_table(spark, root, "order_files")


def read_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Parquet from a zone root or a glob; ``base_path`` keeps partition columns under a glob."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema=ORDER_SCHEMA,
    multiline: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Raw-zone JSON under a path or glob.

    With the declared order schema no inference pass is made over the files.
    ``multiline`` reads pretty-printed documents and top-level arrays (one row
    per element). Malformed documents become rows of NULLs, which the not-null
    check on ``order_id`` then rejects, instead of failing the read.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("multiLine", str(multiline).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    max_records_per_file: int = 1_000_000,
    rebalance: bool = True,
) -> None:
    """Replace a Parquet table, one folder per partition value when ``partition_by`` is given.

    Partitioned writes are rebalanced on the partition columns first. With
    adaptive execution the rebalance splits a large partition value into several
    tasks of the advisory size, so one busy day does not become one huge task,
    while small days still end up in one file each. Without ``rebalance`` no row is
    moved, and each task writes a file for every value it meets. The overwrite is static:
    days absent from ``df`` are removed, as in a full refresh.
    """
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    writer = (
        writer_df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _folders(spark: SparkSession, root: str):
    """The file system of ``root`` and the folders in it, without hidden ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in system.listStatus(path) if status.isDirectory()]
    return system, [folder for folder in found if not folder.getName().startswith(("_", "."))]


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders right under ``root``, from the file system alone."""
    return sorted(folder.toString() for folder in _folders(spark, root)[1])


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all files in it; only for folders that the caller has written itself."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def name_bare_folders(spark: SparkSession, root: str, column: str) -> None:
    """Rename the partition folders ``<column>=<value>`` just written under ``root`` to ``<value>``."""
    system, folders = _folders(spark, root)
    for folder in folders:
        name = folder.getName()
        if name.startswith(f"{column}="):
            system.rename(folder, spark._jvm.org.apache.hadoop.fs.Path(folder.getParent(), name.partition("=")[2]))


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``, or else its warehouse.

    On a cluster both name storage every executor can reach; a machine-local
    folder would lose data with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) rely on the setting
            base = None
    return (base or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet to ``path`` (a new folder in shared storage) and read it back.

    This cuts the lineage like a checkpoint: later steps, and the recovery of a
    lost executor, start from the written files instead of recomputing the
    plan. The data is computed exactly once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def uuid_like(c) -> F.Column:
    """Format a 32-hex-digit string as 8-4-4-4-12 UUID text."""
    return F.concat_ws(
        "-", F.substring(c, 1, 8), F.substring(c, 9, 4), F.substring(c, 13, 4), F.substring(c, 17, 4), F.substring(c, 21, 12)
    )
