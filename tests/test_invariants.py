"""Relations that must hold between jobs, and properties of their plans (sf0.01)."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from compare import rows_of_spark
from shopstream.plans import activity, alerts, catalog

DAYS = ["2025-12-02", "2025-12-10", "2025-12-14"]


def test_first_arrival_and_earliest_share_keys(spark, sf01):
    a = activity.dau_first_arrival(spark, sf01).select("log_date", "uid")
    b = activity.dau_job(spark, sf01).select("log_date", "uid")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_of_the_input_changes_nothing(spark, sf01, scratch_dir):
    # The same posts rewritten as 13 files in a scrambled order.
    copy = os.path.join(scratch_dir, "tables")
    spark.read.parquet(os.path.join(sf01, "log_posts.parquet")).repartition(13).write.parquet(os.path.join(copy, "log_posts.parquet"))
    for job in (alerts.coupon_alert_job, activity.dau_job, activity.dau_hour_map):
        one = sorted(rows_of_spark(job(spark, sf01))[1], key=repr)
        many = sorted(rows_of_spark(job(spark, copy))[1], key=repr)
        assert one == many


def test_plans_run_no_python_and_prune_days(spark, sf01):
    for name, job in catalog.JOBS.items():
        plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        activity.dau_total(spark, sf01).explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(received_at" in line and "LessThan(received_at" in line for line in pushed)
