"""Catalog registration of the zones, schema drift and evolution, and partition housekeeping.

The zones are exposed as external tables in one Spark database so SQL users
can query them by name. Partitions of the JSON raw zone are registered with
explicit locations, which also covers bare day folders (``raw/orders/<day>/``)
that partition discovery would not recognise. Schema differences between what
the catalog records and what the files hold are found with one distributed
pass over the documents (see :func:`orderlake.sources.documents.found_schema`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.keys import duckdb_folder_day, folder_day
from orderlake.functions.timeparse import creation_day, duckdb_creation_day
from orderlake.sources.documents import FOUND_SCHEMA_SQL
from orderlake.sources.tables import list_folders


DEFAULT_DATABASE = "order_zones"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def new_database(spark: SparkSession) -> str:
    """A fresh database for one run, so that runs over different data never share a table."""
    return create_database(spark, f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}")


def create_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the zones' database; names use underscores (hyphens are not valid identifiers)."""
    if "-" in database:
        raise ValueError(f"database names may not contain '-': {database!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    return database


def register_parquet_table(
    spark: SparkSession, database: str, table: str, path: str, schema: T.StructType | None = None, partition_by: list[str] | None = None
) -> str:
    """Register a Parquet folder as an external table and recover its partitions."""
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # drops the definition only; external files stay
    if schema is None:
        schema = spark.read.parquet(path).schema
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"


def register_json_table(
    spark: SparkSession,
    database: str,
    table: str,
    root: str,
    schema: T.StructType | None = None,
    partition_column: str = "day",
) -> str:
    """Register a JSON zone with one partition per day folder.

    Without a schema, one distributed inference pass over every file gives
    the table schema. Day folders are listed by the file system and added in
    one statement with explicit locations, so both ``day=<day>`` and bare ``<day>`` folders work.
    """
    if schema is None:
        schema = spark.read.option("recursiveFileLookup", "true").json(root).schema
    schema = T.StructType([f for f in schema.fields if f.name.lower() != partition_column.lower()])
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, {_quote(partition_column)} string) USING json "
        f"PARTITIONED BY ({_quote(partition_column)}) LOCATION '{root}'"
    )
    parts = []
    for folder in list_folders(spark, root):
        day = folder.rpartition("/")[2].rpartition("=")[2]
        parts.append(f"PARTITION ({_quote(partition_column)}='{day}') LOCATION '{folder}'")
    if parts:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(parts)}")
    return f"{database}.{table}"


def table_ddl(spark: SparkSession, qualified_name: str) -> str:
    """The table's ``CREATE TABLE`` statement, as the catalog would rebuild it."""
    return spark.sql(f"SHOW CREATE TABLE {qualified_name}").first()[0]


def partition_counts(spark: SparkSession, qualified_name: str, partition_column: str | None) -> DataFrame:
    """Rows per partition (or in total) of a registered table, read through its name."""
    df = spark.table(qualified_name)
    label = F.lit(qualified_name.split(".")[-1]).alias("table_name")
    if partition_column is None:
        return df.agg(F.count("*").alias("row_count")).select(label, F.lit(None).cast("string").alias("partition_value"), "row_count")
    return df.groupBy(F.col(partition_column).cast("string").alias("partition_value")).agg(
        F.count("*").alias("row_count")
    ).select(label, "partition_value", "row_count")


def schema_drift(found: DataFrame, registered: DataFrame, table: str = "raw_orders") -> DataFrame:
    """Fields added, removed or retyped in the documents against the registered schema.

    ``found`` has (field_path, found_type); ``registered`` is the catalog's
    field list (table_name, field_path, data_type, ...). Equal fields give no row.
    """
    reg = registered.filter(F.col("table_name") == table).select(
        "field_path", F.col("data_type").alias("registered_type")
    ).distinct()
    j = found.join(reg, "field_path", "full")
    change = (
        F.when(F.col("registered_type").isNull(), "added")
        .when(F.col("found_type").isNull(), "removed")
        .when(F.col("registered_type") != F.col("found_type"), "retyped")
    )
    return j.select("field_path", change.alias("change"), "registered_type", "found_type").filter(
        F.col("change").isNotNull()
    )


def merged_fields(found: DataFrame, registered: DataFrame, table: str = "raw_orders") -> DataFrame:
    """The registered schema updated with the documents' fields: (field_path, data_type, origin).

    A field in both keeps its type when the types agree and widens to string
    otherwise; registered-only fields keep theirs; new fields take the found type.
    """
    reg = registered.filter(F.col("table_name") == table).select(
        "field_path", F.col("data_type").alias("registered_type")
    ).distinct()
    j = found.join(reg, "field_path", "full")
    origin = (
        F.when(F.col("registered_type").isNull(), "found")
        .when(F.col("found_type").isNull(), "registered")
        .otherwise("both")
    )
    data_type = (
        F.when(F.col("registered_type").isNull(), F.col("found_type"))
        .when(F.col("found_type").isNull(), F.col("registered_type"))
        .when(F.col("registered_type") == F.col("found_type"), F.col("registered_type"))
        .otherwise(F.lit("string"))
    )
    return j.select("field_path", data_type.alias("data_type"), origin.alias("origin"))


def fields_to_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """Nest dotted (path, type) pairs into a StructType, keeping first-seen order.

    Of a path that is both a value and an object, the first seen is kept. Read as
    text, objects stay readable; read as an object, other values are NULL. Table
    columns do not differ by case alone, so of several spellings the first is kept.
    """
    root: dict = {}
    for path, dtype in fields:
        node, parts = root, path.split(".")
        for part in parts[:-1]:
            if any(name != part and name.lower() == part.lower() for name in node):
                node = None
            else:
                node = node.setdefault(part, {})
            if not isinstance(node, dict):
                break
        else:
            if not any(name.lower() == parts[-1].lower() for name in node):
                node[parts[-1]] = dtype

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(k, build(v) if isinstance(v, dict) else T._parse_datatype_string(v))
                for k, v in node.items()
            ]
        )

    return build(root)


def evolved_schema(merged: DataFrame, registered: DataFrame, table: str = "raw_orders") -> T.StructType:
    """The table schema from merged (field_path, data_type) rows: registered fields in their
    ordinal order, then new fields by path. One row per field reaches the driver."""
    order = registered.filter(F.col("table_name") == table).groupBy("field_path").agg(F.min("ordinal").alias("ordinal"))
    rows = (
        merged.join(order, "field_path", "left")
        .orderBy(F.col("ordinal").asc_nulls_last(), F.col("field_path"))
        .select("field_path", "data_type")
        .collect()
    )
    return fields_to_schema([(r["field_path"], r["data_type"]) for r in rows])


def missing_partitions(registered: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered trusted and raw partitions whose day has no data left; the catalog is not changed.

    One pass over the orders emits each row's creation day (trusted zone) and
    folder day (raw zone); their distinct values, one row per zone and day,
    are anti-joined with the registered partitions.
    """
    days = F.array(
        F.struct(F.lit("trusted_orders").alias("table_name"), creation_day("order_created_at").alias("day")),
        F.struct(F.lit("raw_orders").alias("table_name"), folder_day("source_file").alias("day")),
    )
    present = orders.select(F.explode(days).alias("d")).select("d.table_name", "d.day").filter(F.col("day").isNotNull()).distinct()
    regs = registered.filter(F.col("table_name").isin("trusted_orders", "raw_orders")).select(
        "table_name", "partition_spec", "location", F.substring_index("partition_spec", "=", -1).alias("day")
    )
    return regs.join(present, ["table_name", "day"], "left_anti").select("table_name", "partition_spec", "location").distinct()


def registered_ddl(registered: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """A ``CREATE TABLE`` statement per registered table, built from the catalog's field list.

    Leaves are nested back into structs by their dotted paths, in ordinal
    order; the partition key goes into ``PARTITIONED BY``. Everything is done
    with grouped aggregates, one row per table in the end.
    """
    fields = registered.select(
        "table_name",
        "ordinal",
        "data_type",
        "is_partition_key",
        F.substring_index("field_path", ".", 1).alias("top"),
        F.when(F.instr("field_path", ".") > 0, F.expr("substr(field_path, instr(field_path, '.') + 1)")).alias("leaf"),
    ).distinct()
    tops = fields.groupBy("table_name", "top").agg(
        F.min("ordinal").alias("ordinal"),
        F.max(F.col("is_partition_key").cast("int")).alias("is_partition_key"),
        F.array_sort(F.collect_list(F.struct("ordinal", "leaf", "data_type"))).alias("members"),
    )
    struct_text = F.concat(
        F.lit("STRUCT<"),
        F.array_join(F.transform("members", lambda m: F.concat(F.lit("`"), m["leaf"], F.lit("`: "), F.upper(m["data_type"]))), ", "),
        F.lit(">"),
    )
    col_type = F.when(F.element_at("members", 1)["leaf"].isNull(), F.upper(F.element_at("members", 1)["data_type"])).otherwise(struct_text)
    col_def = F.concat(F.lit("`"), F.col("top"), F.lit("` "), col_type)
    per_table = tops.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", col_def.alias("def"), "is_partition_key", F.col("top")))).alias("cols")
    )
    fmt = F.when(F.col("table_name").startswith("raw"), "JSON").otherwise("PARQUET")
    parts = F.filter("cols", lambda c: c["is_partition_key"] == 1)
    ddl = F.concat(
        F.lit(f"CREATE TABLE `{database}`.`"),
        F.col("table_name"),
        F.lit("` (\n  "),
        F.array_join(F.transform("cols", lambda c: c["def"]), ",\n  "),
        F.lit("\n) USING "),
        fmt,
        F.when(F.size(parts) > 0, F.concat(F.lit("\nPARTITIONED BY ("), F.array_join(F.transform(parts, lambda c: F.concat(F.lit("`"), c["top"], F.lit("`"))), ", "), F.lit(")"))).otherwise(F.lit("")),
    )
    return per_table.select("table_name", F.size("cols").alias("columns"), ddl.alias("ddl"))




# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the job built on the functions above,
# over the input tables registered as views under their names; tests compare the two.

_FOUND = FOUND_SCHEMA_SQL
_REGISTERED_RAW = "SELECT DISTINCT field_path, data_type AS registered_type FROM registered_fields WHERE table_name = 'raw_orders'"

SCHEMA_DRIFT_SQL = f"""
WITH f AS ({_FOUND}), r AS ({_REGISTERED_RAW})
SELECT coalesce(f.field_path, r.field_path) AS field_path,
       CASE WHEN r.registered_type IS NULL THEN 'added' WHEN f.found_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       r.registered_type, f.found_type
FROM f FULL OUTER JOIN r ON f.field_path = r.field_path
WHERE r.registered_type IS DISTINCT FROM f.found_type
"""

SCHEMA_EVOLVE_SQL = f"""
WITH f AS ({_FOUND}), r AS ({_REGISTERED_RAW})
SELECT coalesce(f.field_path, r.field_path) AS field_path,
       CASE WHEN r.registered_type IS NULL THEN f.found_type WHEN f.found_type IS NULL THEN r.registered_type
            WHEN r.registered_type = f.found_type THEN r.registered_type ELSE 'string' END AS data_type,
       CASE WHEN r.registered_type IS NULL THEN 'found' WHEN f.found_type IS NULL THEN 'registered' ELSE 'both' END AS origin
FROM f FULL OUTER JOIN r ON f.field_path = r.field_path
"""

MISSING_PARTITIONS_SQL = f"""
WITH present AS (
  SELECT DISTINCT 'trusted_orders' AS table_name, {duckdb_creation_day("order_created_at")} AS day FROM order_landing
  UNION SELECT DISTINCT 'raw_orders', {duckdb_folder_day("source_file")} FROM order_landing)
SELECT DISTINCT p.table_name, p.partition_spec, p.location
FROM registered_partitions p
WHERE p.table_name IN ('trusted_orders', 'raw_orders')
  AND NOT EXISTS (SELECT 1 FROM present x WHERE x.table_name = p.table_name
                  AND x.day = split_part(p.partition_spec, '=', -1))
"""

REGISTERED_COUNTS_SQL = f"""
SELECT 'raw_orders' AS table_name, {duckdb_folder_day("source_file")} AS partition_value, count(*) AS row_count
FROM order_landing GROUP BY 2
UNION ALL
SELECT 'trusted_orders', {duckdb_creation_day("order_created_at")}, count(*) FROM order_landing GROUP BY 2
UNION ALL
SELECT 'business_customers', NULL, count(*) FROM (
  SELECT DISTINCT customer_info.customer_id, customer_info.customer_name, customer_info.customer_phone_number
  FROM order_landing)
"""
