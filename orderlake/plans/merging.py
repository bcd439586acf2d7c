"""Orders from both landing areas, parsed rows and raw documents, in one trusted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timeparse import duckdb_creation_day
from orderlake.operators.orders import with_date_partition
from orderlake.plans.catalog import fields_to_schema
from orderlake.schemas import ORDER_SCHEMA, leaf_paths
from orderlake.sources import documents
from orderlake.sources.tables import materialize, new_run_folder, write_parquet


#: Columns of the trusted table that a document's fields cannot take.
_TAKEN = ("source_file", "landed_at", "date_partition")


def extended_schema(found: DataFrame, declared: T.StructType = ORDER_SCHEMA) -> T.StructType:
    """The declared record schema with the fields that only documents have, as (field_path, found_type) rows.

    Declared fields keep their types. One row per field reaches the driver.
    """
    known = [(path, data_type.simpleString()) for path, data_type in leaf_paths(declared)]
    new = found.filter(~F.lower(F.substring_index("field_path", ".", 1)).isin(*_TAKEN)).orderBy("field_path").collect()
    return fields_to_schema([*known, *(tuple(row) for row in new)])


def _as_type(value: Column, own: T.DataType, wanted: T.DataType) -> Column:
    """A value under an extended type: fields that it lacks are NULL, and so is a NULL struct."""
    if not isinstance(wanted, T.StructType):
        return value.cast(wanted)
    types = {field.name: field.dataType for field in own.fields}
    fields = [
        (_as_type(value[f.name], types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in wanted.fields
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def merge_areas(landed: DataFrame, files: DataFrame, trusted_path: str, quarantine_path: str) -> None:
    """Write every landed order and every order in readable documents to the trusted zone, by creation day.

    The table has all fields of the declared record and those that only newer
    documents carry; where a record lacks a field, it is NULL. In documents an amount
    may be an integer or text of only digits. Of bodies that are equal to the
    byte only the first landed one is loaded (ties: the smallest path); all other
    repeats are kept. Documents that are not an object or an array of objects
    are copied to ``quarantine_path`` with a reason.
    """
    work = new_run_folder(files.sparkSession, "merging")
    classified = materialize(documents.classify_bodies(files), f"{work}/files")
    classified.filter("reason is not null").write.parquet(quarantine_path)

    first = F.min(F.struct("landed_at", "file_path")).alias("first")
    readable = classified.filter("reason is null").groupBy("body").agg(first).select("body", "first.file_path", "first.landed_at")
    readable = materialize(readable, f"{work}/readable")
    schema = extended_schema(documents.found_schema(readable))

    records = documents.explode_records(documents.parse_bodies(readable), ["file_path", "landed_at"])
    loaded = records.select(
        *documents.record_columns(F.col("element"), schema, quoted_numbers=True), F.col("file_path").alias("source_file"), "landed_at"
    )
    types = {field.name: field.dataType for field in landed.schema.fields}
    typed = [
        (_as_type(F.col(f.name), types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    merged = landed.select(*typed, "source_file", "landed_at").unionByName(loaded)
    write_parquet(with_date_partition(merged), trusted_path, partition_by=["date_partition"])


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _text(path: str) -> str:
    return f"CASE WHEN json_type(el, '{path}') = 'VARCHAR' THEN json_extract_string(el, '{path}') END"


_TOTAL = "json_extract_string(el, '$.order_total')"

MERGED_AREAS_SQL = f"""
WITH firsts AS (SELECT body, first(file_path ORDER BY landed_at, file_path) AS file_path FROM order_files
                WHERE json_valid(body) GROUP BY body),
a AS (SELECT file_path, CASE WHEN json_type(body) = 'OBJECT' THEN [CAST(body AS JSON)]
                             WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS els FROM firsts),
e AS (SELECT file_path, unnest(els) AS el FROM a WHERE list_bool_and(list_transform(els, lambda x: json_type(x) = 'OBJECT'))),
r AS (SELECT file_path, {_text("$.order_id")} AS order_id, {_text("$.order_created_at")} AS created,
             CASE WHEN json_type(el, '$.order_total') IN ('BIGINT', 'UBIGINT')
                       OR (json_type(el, '$.order_total') = 'VARCHAR' AND regexp_full_match({_TOTAL}, '[0-9]+'))
                  THEN TRY_CAST({_TOTAL} AS BIGINT) END AS order_total,
             {_text("$.channel")} AS channel, {_text("$.customer_info.email")} AS email FROM e)
SELECT source_file, order_id, {duckdb_creation_day("order_created_at")} AS date_partition, order_total,
       NULL AS channel, NULL AS email FROM order_landing
UNION ALL
SELECT file_path, order_id, {duckdb_creation_day("created")}, order_total, channel, email FROM r
"""
