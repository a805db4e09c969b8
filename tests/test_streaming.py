import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.sources.store import Transaction, VersionedStore
from weirline.streaming import cleaning, conflicts, summaries
from weirline.streaming.runner import StreamJob, read_download_stream


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, landing, tmp_path):
    """Return a helper that writes a batch to the landing directory, resumes the job and returns the published view."""
    store = VersionedStore(spark, str(tmp_path / "store"))

    def run_job(job: StreamJob, batch_df=None):
        if batch_df is not None:
            batch_df.write.mode("append").parquet(landing)
        job.start(store).awaitTermination()
        return store.published()

    return run_job


@pytest.mark.parametrize("after_commit", [False, True])
def test_records_are_written_exactly_once_after_crash(
    spark, landing, deliver, monkeypatch, after_commit
):
    job = cleaning.clean_downloads(read_download_stream(spark, landing))
    original_commit = Transaction.commit

    def crash_on_commit(txn: Transaction) -> None:
        if after_commit:
            original_commit(txn)
        raise InterruptedError

    first_batch_df = rows.api(
        spark,
        {"row_id": 11, "record_id": "x", "source_file": "z.csv"},
        {"row_id": 12, "record_id": "x"},
        {"row_id": 13, "record_id": "y", "raw_result": "lost"},
        {"row_id": 14, "record_id": " "},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", crash_on_commit)
        deliver(job, first_batch_df)
    published = deliver(
        job,
        rows.api(spark, {"record_id": "x"}, {"record_id": "y", "source_file": "b.csv"}),
    )
    assert_rows_equal(
        published.read("records").select("record_id", "source_file"),
        [("x", "z.csv"), ("y", "b.csv")],
    )
    quarantined_df = published.read("quarantine").select("row_id", "reason")
    assert_rows_equal(
        quarantined_df, [(13, "non_numeric_results"), (14, "blank_record_id")]
    )


def test_late_reading_merges_two_episodes(spark, landing, deliver):
    def make_flagged_row(row_id, day, **overrides):
        return {
            "row_id": row_id,
            "record_id": str(row_id),
            "sample_time": f"2026-01-{day}",
            "raw_result": "99",
            **overrides,
        }

    def read_episode_spans(view):
        episodes_df = summaries.read_episodes(view)
        return episodes_df.selectExpr(
            "day(first_at)", "day(last_at)", "flagged_rows", "test_count"
        )

    job = summaries.track_plausibility_alerts(read_download_stream(spark, landing))
    assert_rows_equal(read_episode_spans(deliver(job, rows.api(spark, {}))), [])
    before_merge = deliver(
        job, rows.api(spark, make_flagged_row(2, "01"), make_flagged_row(3, "15"))
    )
    assert_rows_equal(read_episode_spans(before_merge), [(1, 1, 1, 1), (15, 15, 1, 1)])
    late_row = make_flagged_row(
        4, "08", test_name="Temperature of Water", raw_unit="CELSIUS"
    )
    assert_rows_equal(
        read_episode_spans(deliver(job, rows.api(spark, late_row))), [(1, 15, 3, 2)]
    )


def test_out_of_order_reading_does_not_overwrite_latest(spark, landing, deliver):
    job = summaries.track_latest_readings(read_download_stream(spark, landing))
    deliver(
        job,
        rows.api(
            spark,
            {"record_id": "new", "sample_time": "2026-05-01"},
            {"sample_time": "2052-01-01"},
        ),
    )
    late_df = rows.api(
        spark,
        {"row_id": 3, "record_id": "old"},
        {"row_id": 4, "record_id": "other", "point_code": "P2"},
    )
    assert_rows_equal(
        summaries.read_latest_readings(deliver(job, late_df)).select("record_id"),
        [("new",), ("other",)],
    )


def test_late_records_are_counted_once_in_event_time_month(spark, landing, deliver):
    job = summaries.monthly_statistics(read_download_stream(spark, landing))
    deliver(
        job,
        rows.api(
            spark,
            {"raw_result": "2"},
            {"raw_result": "<4"},
            {"sample_time": "2026-07-01"},
        ),
    )
    late_df = rows.api(
        spark,
        {"row_id": 4, "raw_result": "2"},
        {"row_id": 5, "record_id": "late", "raw_result": "15"},
    )
    monthly_stats_df = (
        deliver(job, late_df).read("monthly_statistics").drop(*summaries.MONTH_KEY)
    )
    assert_rows_equal(
        monthly_stats_df, [(3, 1, 1, 7.0, 2.0, 15.0), (1, 0, 0, 7.4, 7.4, 7.4)]
    )


def test_streaming_audit_accounts_for_every_row(spark, landing, deliver):
    job = cleaning.audit_downloads(read_download_stream(spark, landing))
    deliver(job, rows.api(spark, {}, {"sample_time": None}))
    outcomes_df = deliver(job, rows.api(spark, {"row_id": 3}, {"row_id": 4})).read(
        "outcomes"
    )
    assert_rows_equal(
        outcomes_df,
        [
            ("a.csv", "published", 2),
            ("a.csv", "duplicate", 1),
            ("a.csv", "invalid_dates", 1),
        ],
    )


def test_conflict_with_first_version_alerts_once_per_record(spark, landing, deliver):
    def make_record_version(row_id, result):
        return {
            "row_id": row_id,
            "record_id": "x",
            "source_file": f"{row_id}.csv",
            "raw_result": result,
        }

    job = conflicts.monitor_conflicts([read_download_stream(spark, landing)])
    assert (
        deliver(
            job,
            rows.api(spark, make_record_version(1, "1"), make_record_version(2, " 1")),
        )
        .read("alerts")
        .isEmpty()
    )
    deliver(
        job,
        rows.api(
            spark,
            make_record_version(3, "1"),
            make_record_version(5, "2"),
            make_record_version(4, "3"),
        ),
    )
    alerts_df = deliver(job, rows.api(spark, make_record_version(6, "4"))).read(
        "alerts"
    )
    assert_rows_equal(alerts_df, [("x", "1.csv", "1", "4.csv", "3")])


def test_conflict_monitor_uses_rocksdb_and_alerts_on_lower_row_id(
    spark, landing, tmp_path
):
    job = conflicts.monitor_conflicts([read_download_stream(spark, landing)])
    store = VersionedStore(spark, str(tmp_path / "store"))
    for row_id, result in ((9, "1"), (2, "5")):
        rows.api(spark, {"row_id": row_id, "raw_result": result}).write.mode(
            "append"
        ).parquet(landing)
        query = job.start(store)
        query.awaitTermination()
    assert store.published().read("alerts").count() == 1
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert list((tmp_path / "store/stream/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
