"""Verify that streaming results match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.queries import streams
from footfall.sources import versions
from footfall.sources.inputs import read_input, read_sessions
from footfall.streaming.jobs import read_parquet_stream
from footfall.streaming.sessions import (
    PastActivity,
    SessionEnrichmentJob,
    VisitorTotals,
)
from footfall.streaming.tables import MicroBatchTable
from tests import by_hand, shop
from tests.comparing import assert_same_table, run_sql


def generate_edge_case_deliveries():
    """Return many shuffled versions of a few sessions, with timestamp ties, retries and invalid rows."""
    rng = random.Random(9)
    rows = [
        shop.make_delivery(
            i,
            visitor=rng.choice("abcdef"),
            at=rng.choice([0, shop.DAY - 1, shop.DAY, 40 * shop.DAY]),
            sent=rng.randrange(4),
            channel_grouping=rng.choice([None, "(not set)", "", "Search", f"Rare {i}"]),
            totals={
                "hits": rng.choice(["1", "2", "30", "many"]),
                "transactionRevenue": rng.choice([None, "0", "7000000", "free"]),
            },
        )
        for i in range(90)
    ]
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def run_with_interruption(
    spark,
    monkeypatch,
    landing_dir: Path,
    make_job,
    input_name,
    rows,
    failing_table,
    fail_after_publish,
):
    """Stream ``rows`` in three batches, failing the second before or after publishing ``failing_table``."""
    landing_dir.mkdir()
    schema = shop.frame(spark, input_name, []).schema
    original_publish = versions.publish

    def ingest_batch(index):
        pq.write_table(
            shop.table(input_name, rows[index::3]),
            landing_dir / f"part-{index}.parquet",
        )
        job = make_job()
        job.start(
            read_parquet_stream(spark, str(landing_dir), schema, 1)
        ).awaitTermination()
        return job

    def publish_with_failure(folder, **metadata):
        should_fail = Path(folder.path).parent.name == failing_table
        if fail_after_publish or not should_fail:
            original_publish(folder, **metadata)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(versions, "publish", publish_with_failure)
        ingest_batch(1)
    return ingest_batch(2)


@pytest.mark.parametrize(
    ("job_class", "statement", "table", "published"),
    [
        (VisitorTotals, streams.STREAM_VISITOR_TOTALS_SQL, "totals", True),
        (PastActivity, streams.STREAM_PAST_ACTIVITY_SQL, "sessions", False),
    ],
    ids=["visitor totals", "past activity"],
)
def test_session_jobs_resume_after_failure(
    spark,
    monkeypatch,
    tmp_path,
    folder,
    odd_data,
    job_class,
    statement,
    table,
    published,
):
    args = "web_sessions", by_hand.read(odd_data, "web_sessions"), table, published
    job = run_with_interruption(
        spark, monkeypatch, tmp_path / "in", lambda: job_class(folder), *args
    )
    assert_same_table(job.result(), run_sql(odd_data, statement))


def test_enrichment_resumes_with_persisted_encodings(
    spark, monkeypatch, tmp_path, folder, odd_data
):
    sessions_df = read_sessions(spark, odd_data)
    history_dfs = iter([sessions_df, sessions_df.limit(0), sessions_df.limit(0)])

    def make_job():
        return SessionEnrichmentJob(
            folder, next(history_dfs), read_input(spark, odd_data, "place_zones")
        )

    test_rows = [
        row for row in by_hand.read(odd_data, "web_sessions") if row["split"] == "test"
    ]
    args = "web_sessions", test_rows, "sessions", True
    job = run_with_interruption(spark, monkeypatch, tmp_path / "in", make_job, *args)
    assert_same_table(
        job.result(), run_sql(odd_data, streams.STREAM_ENRICH_SESSIONS_SQL)
    )


def test_backfill_runs_multiple_batches_and_preserves_spark_conf(
    spark, folder, odd_data
):
    original_conf = spark.conf.getAll
    VisitorTotals(folder).backfill(read_sessions(spark, odd_data))
    assert versions.get_current_version(folder / "totals").facts["batch_id"] == 2
    assert list(Path(folder.path, "progress/state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query", [streams.stream_daily_activity, streams.stream_past_activity]
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, shop.write_tables(tmp_path, [])).collect() == []


@pytest.mark.parametrize("key", [["id"], []], ids=["upserts", "appends"])
def test_compaction_preserves_table_contents(spark, folder, key):
    table = MicroBatchTable(folder, key, max_parts=2)
    written_rows = []
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        table.commit(batch_id, lambda df=batch_df: df)
        written_rows += batch_df.collect()
    assert sorted(table.read().collect()) == sorted(
        dict(written_rows).items() if key else written_rows
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == (
        1 if key else 5
    )


def test_upserts_do_not_read_or_rewrite_unaffected_partitions(spark, folder):
    table = MicroBatchTable(folder, ["id"], "id div 10", max_parts=3)
    table.commit(0, lambda: spark.range(30).selectExpr("id", "0 AS count"))
    unaffected_files = {
        file for file in table.read().inputFiles() if "section=1" not in file
    }
    for batch_id in range(1, 9):
        matched_df = table.matching(spark.range(12, 14), "id")
        assert (
            not unaffected_files & set(matched_df.inputFiles())
            and len(matched_df.inputFiles()) <= 3
        )
        table.commit(
            batch_id, lambda df=matched_df: df.selectExpr("id", "count + 1 AS count")
        )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )
    assert dict(table.read().collect()) == {**dict.fromkeys(range(30), 0), 12: 8, 13: 8}
    with pytest.raises(ValueError, match="another layout"):
        MicroBatchTable(folder, ["id"], "id div 5").commit(9, table.read)
