"""Batch-by-batch loads and merges: stop, resume, rerun, compare with reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopscope.operators import sales
from shopscope.plans import dashboard, incremental, incremental_sql, reports_sql, segmentation
from shopscope.plans.reports import clean_lines, raw_lines
from shopscope.sources.commit_log import CommitLog
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_clean_by_batch_resumes_without_loss_or_duplicates(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/clean"
    first = incremental.incremental_clean_by_batch(spark, small_dir, target, batches_per_commit=7, max_steps=2)
    partial = first.count()
    log = CommitLog(spark, target)
    committed = {r["batch"] for r in log.committed_batches().collect()}
    assert len(committed) == 14
    full = incremental.incremental_clean_by_batch(spark, small_dir, target, batches_per_commit=40)
    expected = duck_rows(duck(small_dir), reports_sql.CLEAN_LINES_SQL)
    assert 0 < partial < len(expected)
    assert_same_rows(spark_rows(full), expected)
    steps = log.last_step()
    again = incremental.incremental_clean_by_batch(spark, small_dir, target, batches_per_commit=40)
    assert log.last_step() == steps
    assert again.count() == len(expected)
    per_batch = log.entries().groupBy("batch").count().filter(F.col("count") > 1).count()
    assert per_batch == 0


def test_customer_totals_merge_exactly_once(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/totals"
    incremental.upsert_customer_rfm(spark, small_dir, target, batches_per_commit=5, max_steps=3)
    done = incremental.upsert_customer_rfm(spark, small_dir, target, batches_per_commit=25)
    assert_same_rows(spark_rows(done), duck_rows(duck(small_dir), incremental_sql.CUSTOMER_TOTALS_SQL))


def test_write_by_month_round_trips(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/by_month"
    manifest = incremental.write_clean_by_month(spark, small_dir, path)
    assert_same_rows(spark_rows(manifest), duck_rows(duck(small_dir), incremental_sql.CLEAN_LINES_BY_MONTH_SQL))
    again = incremental.write_clean_by_month(spark, small_dir, path)
    assert_same_rows(spark_rows(again), spark_rows(manifest))
    table = incremental.read_clean_by_month(spark, path)
    assert_same_rows(spark_rows(table), duck_rows(duck(small_dir), reports_sql.CLEAN_LINES_SQL))


def test_segment_upsert_rerun_is_noop(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/segs"
    first = spark_rows(incremental.upsert_customer_segments(spark, small_dir, target, run_id="r1"))
    steps = CommitLog(spark, target).last_step()
    second = spark_rows(incremental.upsert_customer_segments(spark, small_dir, target, run_id="r1"))
    assert CommitLog(spark, target).last_step() == steps
    assert sorted(first) == sorted(second)
    rfm = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in segmentation.rfm_table(spark, small_dir).collect()}
    assert {r[0]: r[1:4] for r in first} == rfm
    assert len({r[0] for r in first}) == len(first)


def test_dashboard_refresh_returns_headline_figures(spark, small_dir, scratch_dir):
    out = dashboard.dashboard_refresh(spark, small_dir, target=f"{scratch_dir}/dash")
    assert_same_rows(spark_rows(out), duck_rows(duck(small_dir), reports_sql.SALES_KPIS_SQL))
    for name in ["monthly_revenue", "weekday_hour_revenue", "preview", "correlation_matrix", "segment_summary"]:
        assert spark.read.parquet(f"{scratch_dir}/dash/reports/{name}").count() > 0
    lines = clean_lines(spark, small_dir).where("invoice_no IS NOT NULL")
    for report in (sales.monthly_revenue, sales.top_countries, sales.weekday_revenue, sales.hourly_revenue, sales.weekday_hour_revenue):
        written = spark.read.parquet(f"{scratch_dir}/dash/reports/{report.__name__}")
        assert_same_rows(spark_rows(written), spark_rows(report(lines)))


def test_segment_changes_month_after_month(spark, small_dir, scratch_dir):
    """The second call sees one month more and merges only that."""
    raw = raw_lines(spark, small_dir)
    latest = clean_lines(spark, small_dir).agg(F.max("invoice_month")).first()[0]
    before = raw.where(~F.coalesce(F.col("InvoiceDate") >= str(latest), F.lit(False)) | F.col("InvoiceDate").contains("/"))
    before.write.parquet(f"{scratch_dir}/first/invoice_lines.parquet")
    target = f"{scratch_dir}/segments"
    incremental.segment_changes(spark, f"{scratch_dir}/first", target).count()
    first = {r["batch"] for r in CommitLog(spark, target).committed_batches().collect()}
    incremental.segment_changes(spark, small_dir, target).count()
    both = {r["batch"] for r in CommitLog(spark, target).committed_batches().collect()}
    assert f"until {latest}" in both and first <= both


def test_dashboard_of_few_customers_has_all_other_reports(spark, small_dir, scratch_dir, caplog):
    from shopscope.operators.filters import Filters

    few = Filters(country="Norway")
    kpis = dashboard.dashboard_refresh(spark, small_dir, few, use_filtered=True, target=scratch_dir).first()
    assert 0 < kpis["customers"] < 5
    assert "no segments" in caplog.text
    assert spark.read.parquet(f"{scratch_dir}/reports/correlation_matrix").count() > 0


def test_a_merge_writes_only_the_buckets_it_changes(spark, scratch_dir):
    from shopscope.operators.incremental import merge_by_key, read_merged

    log, schema = CommitLog(spark, scratch_dir), "customer_id bigint, segment string"
    merge_by_key(log, spark.range(500).selectExpr("id AS customer_id", "'old' AS segment"), "customer_id", "a", schema)
    before = log.latest()[2]["versions"]
    merge_by_key(log, spark.createDataFrame([(7, "new"), (None, "new")], schema), "customer_id", "b", schema)
    after = log.latest()[2]["versions"]
    assert len(before) == len(after) == 16
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    rows = {r["customer_id"]: r["segment"] for r in read_merged(log, schema).collect()}
    assert rows == {**dict.fromkeys(range(500), "old"), 7: "new", None: "new"}


def test_commit_log_finds_its_latest_step(spark, scratch_dir):
    import os

    log = CommitLog(spark, scratch_dir)
    assert log.last_step() == -1 and log.latest() == (-1, None, {}) and not log.is_committed("run 0")
    for step in range(8):
        log.commit(step, [f"run {step}"], f"folder {step}", {"n": step})
        assert log.latest() == (step, f"folder {step}", {"n": step})
    os.makedirs(f"{log.log_dir}/00000008/_temporary")  # a commit that was interrupted
    assert log.last_step() == 7
    assert log.is_committed("run 3") and log.is_committed("run 7", in_order=True)
    assert not log.is_committed("run 8") and not log.is_committed("run 3", in_order=True)
