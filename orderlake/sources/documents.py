"""Raw JSON documents held as text, one row per landed file.

A landed file may hold one order object, a pretty-printed object, a top-level
array of orders, or broken text. Bodies are parsed with ``try_parse_json`` into
a VARIANT, which never fails: broken text gives NULL.
Records are then taken out of the variant with strict JSON types, so a quoted
number stays out of the integer ``order_total`` and a number never becomes
text. All of it runs as JVM expressions, row by row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_SCHEMA

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _member(v: Column, key: str) -> Column:
    quote = '"' if "'" in key else "'"
    return F.try_variant_get(v, f"$[{quote}{key}{quote}]", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(_json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(_json_type(v).startswith("ARRAY"), F.lit(False))


def text_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(_json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_value(v: Column) -> Column:
    """The value when it is a JSON integer that fits a BIGINT, else NULL."""
    return F.when(_json_type(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def typed_value(v: Column, data_type: T.DataType, quoted_numbers: bool = False) -> Column:
    """A JSON value as the declared type, else NULL; ``quoted_numbers`` lets text of only digits pass as an integer."""
    if isinstance(data_type, T.StructType):
        members = [typed_value(_member(v, f.name), f.dataType, quoted_numbers).alias(f.name) for f in data_type.fields]
        return F.when(is_object(v), F.struct(*members))
    if isinstance(data_type, T.LongType):
        digits = text_value(v)
        return F.coalesce(integer_value(v), F.when(digits.rlike("^[0-9]+\\z"), digits.try_cast("long"))) if quoted_numbers else integer_value(v)
    return text_value(v)


def record_columns(element: Column, schema: T.StructType = ORDER_SCHEMA, quoted_numbers: bool = False) -> list[Column]:
    """The declared record fields of one JSON object, strictly typed; unknown fields are ignored."""
    return [typed_value(_member(element, f.name), f.dataType, quoted_numbers).alias(f.name) for f in schema.fields]


def parse_bodies(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (VARIANT, NULL when the text is not valid JSON) and ``layout``.

    ``layout`` is 'object', 'array', 'scalar' or 'invalid'. The parser stops
    after the first JSON value, so a body counts as valid only if it can stand
    both in an array and in an object: text after the value breaks one of them.
    Of a key that an object repeats, the last value counts.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    single = F.get(F.try_variant_get(in_array, "$", "array<variant>"), F.lit(0))
    parsed = files.withColumn("doc", F.when(in_object.isNotNull(), single))
    layout = (
        F.when(F.col("doc").isNull(), F.lit("invalid"))
        .when(is_object(F.col("doc")), F.lit("object"))
        .when(is_array(F.col("doc")), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )
    return parsed.withColumn("layout", layout)


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each parsed body: an object is one record, an array one per element.

    ``position`` is the element's index for arrays and NULL for a single object.
    Bodies that are invalid or hold a bare scalar give one row with a NULL
    element, and an empty array gives none.
    """
    elements = (
        F.when(F.col("layout") == "array", F.try_variant_get("doc", "$", "array<variant>"))
        .when(F.col("layout") == "object", F.array(F.col("doc")))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    exploded = parsed.select(*keep, "layout", F.posexplode(elements).alias("position", "element"))
    return exploded.withColumn(
        "position", F.when(F.col("layout") == "array", F.col("position").cast("int"))
    )


def scan_documents(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Order records of every landed document, with ``corrupt`` marking unreadable ones."""
    keep = keep or ["file_path"]
    records = explode_records(parse_bodies(files), keep)
    corrupt = ~is_object(F.col("element"))
    return records.select(*keep, *record_columns(F.col("element")), corrupt.alias("corrupt"))


def scan_arrays(files: DataFrame) -> DataFrame:
    """One row per element of documents whose top level is a JSON array."""
    parsed = parse_bodies(files).filter(F.col("layout") == "array")
    elems = parsed.select(
        "file_path", F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("position", "element")
    )
    e = F.col("element")
    customer = _member(e, "customer_info")
    return elems.select(
        "file_path",
        F.col("position").cast("int").alias("position"),
        text_value(_member(e, "order_id")).alias("order_id"),
        F.when(is_object(customer), text_value(_member(customer, "customer_id"))).alias("customer_id"),
        integer_value(_member(e, "order_total")).alias("order_total"),
        text_value(_member(e, "order_created_at")).alias("order_created_at"),
    )


def classify_bodies(files: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a readable record set, else 'empty', 'invalid_json' or 'not_a_record'."""
    parsed = parse_bodies(files)
    elements = F.try_variant_get("doc", "$", "array<variant>")
    all_objects = F.forall(elements, lambda x: is_object(x))
    reason = (
        F.when(F.trim(F.regexp_replace(F.col("body"), r"(?U)\s", " ")) == "", F.lit("empty"))
        .when(F.col("layout") == "invalid", F.lit("invalid_json"))
        .when(F.col("layout") == "object", F.lit(None).cast("string"))
        .when((F.col("layout") == "array") & all_objects, F.lit(None).cast("string"))
        .otherwise(F.lit("not_a_record"))
    )
    return parsed.withColumn("reason", reason).drop("doc", "layout")


def record_lines(files: DataFrame) -> DataFrame:
    """Every object record of readable bodies as one compact JSON line, with the ``day`` folder
    of its file (``.../<day>/<file>``). Pretty-printed and array bodies become JSON lines."""
    parsed = parse_bodies(files).filter(F.col("layout").isin("object", "array"))
    records = explode_records(parsed, ["file_path"]).filter(is_object(F.col("element")))
    day = F.regexp_extract("file_path", r"/([^/]+)/[^/]*$", 1)
    return records.select(F.to_json(F.col("element")).alias("value"), day.alias("day"))


def _members(v: Column) -> Column:
    """(key, value) entries of a JSON object; an empty array for anything else."""
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    empty = F.array().cast("array<struct<key:string,value:variant>>")
    return F.coalesce(entries, empty)


def _levels(records: DataFrame) -> int:
    """How deep objects are nested in the records: the most brackets open at once in a record's own schema.

    A schema merged over all records would not do, as it drops what lies below a
    path that is an object in some records and text in others.
    """
    brackets = F.split(F.regexp_replace(_json_type(F.col("element")), "`(?:[^`]|``)*`|[^<>]", ""), "")
    start = F.struct(F.lit(0).alias("open"), F.lit(1).alias("most"))

    def step(state: Column, bracket: Column) -> Column:
        now = state["open"] + F.when(bracket == "<", 1).when(bracket == ">", -1).otherwise(0)
        return F.struct(now.alias("open"), F.greatest(state["most"], now).alias("most"))

    return records.agg(F.max(F.aggregate(brackets, start, step, lambda state: state["most"]))).first()[0] or 1


def member_types(files: DataFrame) -> DataFrame:
    """Every member path found in the records of readable bodies, with the JSON type of each value.

    Returns (field_path, value_type) rows, one per occurrence, where
    ``value_type`` is 'object', 'integer', 'string', 'null' or 'other'. Objects
    are walked as deep as they go: one pass finds the depth, and another builds
    all levels as one array per record. Broken bodies contribute nothing.
    """
    parsed = parse_bodies(files).filter(F.col("layout").isin("object", "array"))
    records = explode_records(parsed, []).filter(is_object(F.col("element")))
    level = F.transform(
        _members(F.col("element")), lambda e: F.struct(e["key"].alias("path"), e["value"].alias("value"))
    )
    levels = [level]
    for _ in range(_levels(records) - 1):
        level = F.flatten(
            F.transform(
                level,
                lambda m: F.transform(
                    _members(m["value"]),
                    lambda e: F.struct(F.concat(m["path"], F.lit("."), e["key"]).alias("path"), e["value"].alias("value")),
                ),
            )
        )
        levels.append(level)
    members = records.select(F.explode(F.concat(*levels)).alias("m"))
    t = _json_type(F.col("m.value"))
    value_type = (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.isin(*INTEGER_TYPES), "integer")
        .when(t == "STRING", "string")
        .when(t == "VOID", "null")
        .otherwise("other")
    )
    return members.select(F.col("m.path").alias("field_path"), value_type.alias("value_type"))


def found_schema(files: DataFrame) -> DataFrame:
    """Leaf path and found type ('bigint' or 'string') of every leaf in readable bodies.

    A leaf is 'bigint' when every non-null value is a JSON integer, and 'string'
    when values are text, mixed, or only nulls. A path that holds an object in
    some records is a leaf only if others hold a value there, which mixes it; a
    null struct adds no leaf. The
    per-path counters are combined map-side, so only one small row per path
    and task is shuffled.
    """
    per_path = member_types(files).groupBy("field_path").agg(
        F.count_if(F.col("value_type") == "object").alias("objects"),
        F.count_if(~F.col("value_type").isin("null", "object")).alias("values"),
        F.count_if(F.col("value_type") == "integer").alias("integers"),
    )
    leaves = per_path.filter((F.col("objects") == 0) | (F.col("values") > 0))
    found_type = F.when((F.col("objects") == 0) & (F.col("values") > 0) & (F.col("values") == F.col("integers")), "bigint").otherwise("string")
    return leaves.select("field_path", found_type.alias("found_type"))


def repeated_bodies(files: DataFrame) -> DataFrame:
    """Bodies stored under two or more paths, compared exactly.

    Bodies are first grouped by a SHA-256 digest, which shuffles 32 bytes per
    file instead of its text; only files whose digest repeats are then grouped
    by their full text, which keeps the comparison exact.
    """
    hashed = files.select("file_path", "landed_at", "body", F.sha2(F.col("body"), 256).alias("digest"))
    repeated_digests = hashed.groupBy("digest").count().filter(F.col("count") >= 2).select("digest")
    candidates = hashed.join(repeated_digests, "digest", "left_semi")
    first = F.min(F.struct(F.col("landed_at"), F.col("file_path")))
    grouped = candidates.groupBy("digest", "body").agg(
        F.count("*").alias("copies"),
        first.getField("file_path").alias("first_path"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.filter(F.col("copies") >= 2).select("first_path", "copies", "last_landed_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the function above it over the
# order_files table registered as a view; tests compare the two.


def _duck_text(el: str, path: str) -> str:
    return f"CASE WHEN json_type({el}, '{path}') = 'VARCHAR' THEN json_extract_string({el}, '{path}') END"


def _duck_integer(el: str, path: str) -> str:
    return f"CASE WHEN json_type({el}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({el}, '{path}') AS BIGINT) END"


def _duck_value(el: str, path: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.StructType):
        members = ", ".join(f"{f.name} := {_duck_value(el, f'{path}.{f.name}', f.dataType)}" for f in data_type.fields)
        return f"CASE WHEN json_type({el}, '{path}') = 'OBJECT' THEN struct_pack({members}) END"
    if isinstance(data_type, T.LongType):
        return _duck_integer(el, path)
    return _duck_text(el, path)


_DUCK_LAYOUT = "CASE WHEN json_valid(body) THEN json_type(body) ELSE 'INVALID' END"

SCAN_DOCUMENTS_SQL = f"""
WITH d AS (SELECT file_path, body, {_DUCK_LAYOUT} AS layout FROM order_files),
recs AS (
  SELECT file_path, CASE WHEN layout = 'OBJECT' THEN CAST(body AS JSON) END AS el FROM d WHERE layout = 'OBJECT'
  UNION ALL
  SELECT file_path, unnest(CASE WHEN layout = 'ARRAY' THEN json_extract(body, '$[*]') END) FROM d WHERE layout = 'ARRAY'
  UNION ALL
  SELECT file_path, NULL FROM d WHERE layout NOT IN ('OBJECT', 'ARRAY'))
SELECT file_path,
       {", ".join(f"{_duck_value('el', f'$.{f.name}', f.dataType)} AS {f.name}" for f in ORDER_SCHEMA.fields)},
       el IS NULL OR json_type(el) <> 'OBJECT' AS corrupt
FROM recs
"""

SCAN_ARRAYS_SQL = f"""
WITH a AS (SELECT file_path, json_extract(body, '$[*]') AS els FROM order_files
           WHERE ({_DUCK_LAYOUT}) = 'ARRAY'),
e AS (SELECT file_path, unnest(els) AS el, unnest(range(len(els))) AS position FROM a)
SELECT file_path, CAST(position AS INTEGER) AS position,
       {_duck_text('el', '$.order_id')} AS order_id,
       CASE WHEN json_type(el, '$.customer_info') = 'OBJECT' THEN {_duck_text('el', '$.customer_info.customer_id')} END AS customer_id,
       {_duck_integer('el', '$.order_total')} AS order_total,
       {_duck_text('el', '$.order_created_at')} AS order_created_at
FROM e
"""

MALFORMED_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT file_path, landed_at, body,
         CASE WHEN trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) = 'OBJECT' THEN NULL
              WHEN json_type(body) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
                   THEN NULL
              ELSE 'not_a_record' END AS reason
  FROM order_files)
SELECT file_path, landed_at, CAST(length(body) AS INTEGER) AS body_chars, reason FROM d WHERE reason IS NOT NULL
"""

REPEATED_BODIES_SQL = """
SELECT first(file_path ORDER BY landed_at, file_path) AS first_path, count(*) AS copies,
       max(landed_at) AS last_landed_at
FROM order_files GROUP BY body HAVING count(*) >= 2
"""

# Leaf paths and found types of readable bodies, two levels deep as in the order record.
FOUND_SCHEMA_SQL = f"""
WITH d AS (SELECT body, {_DUCK_LAYOUT} AS layout FROM order_files),
recs AS (
  SELECT CAST(body AS JSON) AS el FROM d WHERE layout = 'OBJECT'
  UNION ALL SELECT unnest(json_extract(body, '$[*]')) FROM d WHERE layout = 'ARRAY'),
objs AS (SELECT el FROM recs WHERE json_type(el) = 'OBJECT'),
l1 AS (SELECT unnest(json_keys(el)) AS k, el FROM objs),
m1 AS (SELECT k AS field_path, json_extract(el, '$."' || k || '"') AS v FROM l1),
l2 AS (SELECT field_path AS parent, unnest(json_keys(v)) AS k, v FROM m1 WHERE json_type(v) = 'OBJECT'),
m2 AS (SELECT parent || '.' || k AS field_path, json_extract(v, '$."' || k || '"') AS v FROM l2),
occ AS (SELECT field_path, json_type(v) AS t FROM m1 UNION ALL SELECT field_path, json_type(v) FROM m2),
agg AS (SELECT field_path,
               count(*) FILTER (WHERE t = 'OBJECT') AS objects,
               count(*) FILTER (WHERE t NOT IN ('NULL', 'OBJECT')) AS vals,
               count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS ints
        FROM occ GROUP BY 1)
SELECT field_path, CASE WHEN vals > 0 AND vals = ints THEN 'bigint' ELSE 'string' END AS found_type
FROM agg WHERE objects = 0
"""
