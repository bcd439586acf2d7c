"""Physical plans: pruning reaches the scan, partitions are pruned, no Python runs in batch jobs."""

from __future__ import annotations

import pytest

from orderlake import jobs
from orderlake.operators.orders import with_date_partition
from orderlake.operators.quality import orders_suite, validate
from orderlake.sources.tables import order_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_columns_are_pruned_at_the_scan(spark, sf001):
    plan = _plan(jobs.distinct_customers(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "customer_info" in read and "payment_info" not in read and "order_total" not in read


def test_suite_reads_the_table_once(spark, sf001):
    plan = _plan(validate(with_date_partition(order_landing(spark, sf001)), orders_suite()))
    assert plan.count("FileScan parquet") == 1


def test_registered_table_query_reads_one_partition(spark, sf001):
    df = jobs.query_registered_tables(spark, sf001)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date_partition" in plan and "2023-05-15" in plan


def test_batch_jobs_stay_on_the_jvm(spark, sf001):
    for job in (jobs.daily_order_summary, jobs.customer_history_scd2, jobs.quarantine_invalid_orders, jobs.json_scan):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_command_line_runs_a_job(spark, sf001, work, capsys):
    from orderlake.__main__ import available_jobs, main

    assert "quality_suite" in available_jobs() and "raw_to_trusted" in available_jobs()
    assert main(["--list"], spark=spark) == 0
    assert "quality_suite:" in capsys.readouterr().out
    assert main(["check_not_null", sf001, "--output", f"{work}/out"], spark=spark) == 0
    assert spark.read.parquet(f"{work}/out").columns[:2] == ["check_name", "column_name"]


def test_command_line_rejects_unknown_job(spark, sf001):
    from orderlake.__main__ import main

    with pytest.raises(SystemExit):
        main(["no_such_job", sf001], spark=spark)
