"""Structured Streaming jobs over landed order files.

Landed files arrive in a landing folder as Parquet with the landing schema
(the seven record fields plus ``source_file`` and ``landed_at``). A stream
reads them in arrival order; a micro-batch may hold many landed files, and
every job below gives the same result however the files are grouped into
micro-batches, as long as batches follow arrival order. Within a batch the
arrival order is taken from ``(landed_at, source_file)``.

Restart safety comes from Spark's checkpoints: file sinks commit each batch
exactly once through their metadata log, keyed state lives in the state
store, and ``foreachBatch`` steps write each batch's output to a folder named
by the batch id with overwrite, so a batch that is replayed after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_day, creation_micros, utc_date
from orderlake.plans.replacement import finish_replacements, replace_partitions
from orderlake.schemas import LANDING_SCHEMA

DAY_MICROS = 86_400_000_000


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Landed order rows as a stream, oldest files first, at most ``max_files_per_trigger`` files
    per micro-batch so a backlog is worked off in bounded batches."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- raw to trusted


def ingest_to_trusted(
    stream: DataFrame, trusted_dir: str, quarantine_dir: str, checkpoint_root: str, available_now: bool = True
) -> list:
    """Route every streamed row to the trusted zone by creation day, or to quarantine with a reason.

    Two file-sink queries share the source, each with its own checkpoint:
    trusted rows are appended into ``date_partition`` folders, quarantined
    rows (NULL ``order_id`` or unreadable creation time) into ``reason``
    folders. The sinks' metadata logs commit each landed file's rows exactly
    once, so stopping and restarting at any point gives the same outputs.
    """
    staged = stream.withColumn("date_partition", creation_day("order_created_at"))
    reason = F.when(F.col("order_id").isNull(), "null_order_id").when(
        F.col("date_partition").isNull(), "unreadable_created_at"
    )
    routed = staged.withColumn("reason", reason)
    trusted = routed.filter(F.col("reason").isNull()).drop("reason")
    rejected = routed.filter(F.col("reason").isNotNull())

    def start(df: DataFrame, path: str, part: str, name: str):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .partitionBy(part)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    return [start(trusted, trusted_dir, "date_partition", "trusted"), start(rejected, quarantine_dir, "reason", "quarantine")]


def trusted_day_summary(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Rows and contributing landed files per day of a streamed trusted zone."""
    df = spark.read.parquet(trusted_dir).withColumn("date_partition", F.col("date_partition").cast("string"))
    return df.groupBy("date_partition").agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("files"))


# ---------------------------------------------------------------- first arrivals


def first_arrivals(stream: DataFrame) -> DataFrame:
    """The earliest landed copy of each non-null order id, kept per id in the state store."""
    keyed = stream.filter(F.col("order_id").isNotNull())
    return keyed.groupBy("order_id").agg(F.min(F.struct("landed_at", "source_file")).alias("first"))


def dedupe_to_sink(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Write each micro-batch's ids with their first arrival to ``out_dir/batch_id=<n>`` (idempotent per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("order_id", "first").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (
        first_arrivals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def deduped_orders(spark: SparkSession, first_dir: str) -> DataFrame:
    """(order_id, source_file, landed_at) of the first copy of every id seen so far.

    A file that reaches the stream late with an earlier landing time still counts as the first.
    """
    seen = spark.read.parquet(first_dir).groupBy("order_id").agg(F.min("first").alias("first"))
    return seen.select("order_id", "first.source_file", "first.landed_at")


# ---------------------------------------------------------------- customer upsert


def customer_changes(stream: DataFrame) -> DataFrame:
    """Running per-customer state: the last non-null name and phone applied, and the last file's landing time.

    Rows apply in arrival order: landing time, file, then creation text, name
    and phone (NULL first). "Last applied" is therefore a max over that order,
    which the streaming aggregation keeps per customer in the state store.
    """
    order_key = F.struct(
        F.col("landed_at"),
        F.col("source_file"),
        F.col("order_created_at").isNotNull().alias("k1"),
        F.col("order_created_at").alias("k2"),
        F.col("customer_info.customer_name").isNotNull().alias("k3"),
        F.col("customer_info.customer_name").alias("k4"),
        F.col("customer_info.customer_phone_number").isNotNull().alias("k5"),
        F.col("customer_info.customer_phone_number").alias("k6"),
    )
    rows = stream.filter(F.col("customer_info.customer_id").isNotNull()).select(
        F.col("customer_info.customer_id").alias("customer_id"),
        order_key.alias("k"),
        F.col("customer_info.customer_name").alias("name"),
        F.col("customer_info.customer_phone_number").alias("phone"),
        "landed_at",
    )
    return rows.groupBy("customer_id").agg(
        F.max(F.when(F.col("name").isNotNull(), F.struct(F.col("k"), F.col("name")))).alias("last_name"),
        F.max(F.when(F.col("phone").isNotNull(), F.struct(F.col("k"), F.col("phone")))).alias("last_phone"),
        F.max("landed_at").alias("updated_at"),
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def write_customer_table(customers: DataFrame, path: str, buckets: int = 16) -> None:
    """Write (customer_id, customer_name, customer_phone_number, updated_at) as a table that a stream can keep current.

    Customers are dealt to ``buckets`` folders by id; a merge rewrites only those
    with changes.
    """
    customers.withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def merge_customers(changes: DataFrame, path: str, buckets: int = 16) -> None:
    """Apply the customers' latest state to the table at ``path``; a NULL name or phone keeps the stored one.

    Applying the same changes again leaves the table as it is, and a merge that was
    stopped half-way is finished first.
    """
    spark = changes.sparkSession
    finish_replacements(spark, path)
    changes = changes.withColumn("bucket", _bucket(buckets)).persist()
    changed = [row[0] for row in changes.select("bucket").distinct().collect()]
    if changed:
        stored = spark.read.parquet(path).filter(F.col("bucket").isin(changed))
        merged = stored.alias("old").join(changes.alias("new"), ["customer_id", "bucket"], "full")
        newest = [F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in ("customer_name", "customer_phone_number", "updated_at")]
        replace_partitions(merged.select("customer_id", *newest, "bucket"), path, "bucket", [str(bucket) for bucket in changed])
    changes.unpersist()


def upsert_customers(stream: DataFrame, path: str, checkpoint_dir: str, buckets: int = 16, available_now: bool = True):
    """Merge each micro-batch's customers into the table that ``write_customer_table`` started.

    The checkpoint remembers the files read and each customer's state, so a batch
    that is replayed after a failure brings the same changes again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            "customer_id",
            F.col("last_name.name").alias("customer_name"),
            F.col("last_phone.phone").alias("customer_phone_number"),
            "updated_at",
        )
        merge_customers(changes, path, buckets)

    writer = customer_changes(stream).writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- daily counts with a watermark


def _latest_state(spark: SparkSession, state_dir: str, before: int) -> DataFrame | None:
    try:
        states = spark.read.parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no batch committed yet
    prior = states.filter(F.col("batch_id") < before)
    last = prior.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return prior.filter(F.col("batch_id") == last).drop("batch_id")


def daily_counts_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, closed_dir: str, delay_hours: int = 48
) -> None:
    """Fold one micro-batch into the per-day counts.

    The watermark seen by a landed file is the greatest creation time of all
    earlier files minus ``delay_hours``. Within the batch it is a running max
    over the batch's files in arrival order, seeded with the state's max; only
    one small row per file takes part in that running max. A row is late when
    its creation day ends at or before its file's watermark. The new state
    (cumulative counts per day and the max creation time) is written under
    ``batch_id``; each day is emitted to ``closed_dir`` once, when the watermark has passed it.
    """
    rows = batch.select(
        "source_file", "landed_at", creation_micros("order_created_at").alias("t")
    ).filter(F.col("t").isNotNull())
    prev = _latest_state(spark, state_dir, batch_id)
    prev_max = None
    if prev is not None:
        prev_max = prev.agg(F.max("max_t")).first()[0]
    per_file = rows.groupBy("landed_at", "source_file").agg(F.max("t").alias("file_max"))
    # a running max over the files in arrival order: within each landing hour, after the max of all earlier hours
    per_file = per_file.withColumn("hour", F.date_trunc("hour", "landed_at"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = per_file.groupBy("hour").agg(F.max("file_max").alias("hour_max"))
    hours = hours.select("hour", F.max("hour_max").over(before).alias("hours_max"))
    order = Window.partitionBy("hour").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    seed = F.lit(prev_max).cast("long")
    earlier = F.greatest(F.max("file_max").over(order), F.col("hours_max"))
    wm = per_file.join(hours, "hour").select(
        "landed_at",
        "source_file",
        (F.greatest(earlier, seed) - F.lit(delay_hours * 3_600_000_000)).alias("wm"),
    )
    # one row per landed file; adaptive execution broadcasts it only while it is small
    flagged = rows.join(wm, ["landed_at", "source_file"]).select(
        F.floor(F.col("t") / DAY_MICROS).cast("long").alias("d"),
        (F.col("wm").isNotNull() & ((F.floor(F.col("t") / DAY_MICROS) + 1) * DAY_MICROS <= F.col("wm"))).alias("late"),
    )
    counts = flagged.groupBy("d").agg(
        F.count_if(~F.col("late")).alias("counted"), F.count_if(F.col("late")).alias("late")
    )
    batch_max = rows.agg(F.max("t")).first()[0]
    new_max = max(x for x in (prev_max, batch_max) if x is not None) if (prev_max is not None or batch_max is not None) else None
    merged = counts
    if prev is not None:
        merged = (
            prev.select("d", "counted", "late")
            .unionByName(counts)
            .groupBy("d")
            .agg(F.sum("counted").alias("counted"), F.sum("late").alias("late"))
        )
    state = merged.select("d", F.col("counted").cast("long"), F.col("late").cast("long"), F.lit(new_max).cast("long").alias("max_t"))
    state.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
    if new_max is not None:
        delay = delay_hours * 3_600_000_000
        day_end = (F.col("d") + 1) * DAY_MICROS
        closed = spark.read.parquet(f"{state_dir}/batch_id={batch_id}").filter(day_end <= F.lit(new_max - delay))
        if prev is not None:
            # a day that an earlier batch closed was emitted then; one first seen afterwards is emitted now
            emitted = prev.filter(day_end <= F.lit(prev_max - delay)) if prev_max is not None else prev.limit(0)
            closed = closed.join(emitted.select("d"), "d", "left_anti")
        closed.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "counted", "late").write.mode(
            "overwrite"
        ).parquet(f"{closed_dir}/batch_id={batch_id}")


def daily_counts_stream(
    spark: SparkSession, stream: DataFrame, state_dir: str, closed_dir: str, checkpoint_dir: str, available_now: bool = True
):
    writer = stream.writeStream.foreachBatch(
        lambda b, i: daily_counts_batch(spark, b, i, state_dir, closed_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Final per-day counts: the state of the last committed batch."""
    last = spark.read.parquet(state_dir).agg(F.max("batch_id")).first()[0]
    state = spark.read.parquet(state_dir).filter(F.col("batch_id") == last)
    return state.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "counted", "late")


# ---------------------------------------------------------------- quality counters


def quality_counters(stream: DataFrame, counters_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Per landing day and micro-batch: rows, null ids, unreadable creation times, non-null-id rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.groupBy(utc_date("landed_at").alias("landing_day")).agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
            F.count_if(creation_micros("order_created_at").isNull()).alias("unreadable_created_at"),
            F.count_if(F.col("order_id").isNotNull()).alias("id_rows"),
        )
        out.write.mode("overwrite").parquet(f"{counters_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quality_metrics_result(spark: SparkSession, counters_dir: str, first_arrivals_dir: str) -> DataFrame:
    """Per landing day: rows, null ids, unreadable creation times, and repeated-id rows
    (non-null-id rows minus ids whose first arrival lands that day)."""
    counters = spark.read.parquet(counters_dir).groupBy("landing_day").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_order_ids").alias("null_order_ids"),
        F.sum("unreadable_created_at").alias("unreadable_created_at"),
        F.sum("id_rows").alias("id_rows"),
    )
    firsts = (
        deduped_orders(spark, first_arrivals_dir)
        .groupBy(utc_date("landed_at").alias("landing_day"))
        .agg(F.count("*").alias("first_ids"))
    )
    j = counters.join(firsts, "landing_day", "left")
    return j.select(
        "landing_day",
        F.col("rows").cast("long"),
        F.col("null_order_ids").cast("long"),
        F.col("unreadable_created_at").cast("long"),
        (F.col("id_rows") - F.coalesce(F.col("first_ids"), F.lit(0))).cast("long").alias("repeated_id_rows"),
    )
