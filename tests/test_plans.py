"""Plan properties the jobs rely on at scale."""

from eventide.operators.alerts import alerts
from eventide.operators.records import keyed_transactions
from eventide.operators.windows import flagged_windows
from eventide.plans.splitter import split_records
from eventide.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_job_is_pruned_and_jvm_only(spark, data_root):
    # The job returns its written table, so the plan is that of the rows it writes.
    data = f"{data_root}/sf0.01"
    plan = _plan(alerts(tables.txn_log(spark, data), tables.user_log(spark, data)))
    assert "EvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "txn_log" in line]
    assert scans and all("amount" not in s and "outgoing" not in s for s in scans)


def test_window_flags_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(flagged_windows(keyed_transactions(tables.txn_log(spark, f"{data_root}/sf0.01"))))
    exchange = plan.index("Exchange")
    assert "partial_min" in plan[exchange:] and "partial_max" in plan[exchange:]


def test_split_is_narrow(spark, data_root):
    plan = _plan(split_records(tables.text_lines(spark, f"{data_root}/sf0.01")))
    assert "Exchange" not in plan and "EvalPython" not in plan
