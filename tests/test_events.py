import pytest

from tests import rows
from tests.compare import assert_same_rows
from tests.rows import event
from tripmill.jobs.following import follow_job
from tripmill.operators.audit import JobNotFoundError
from tripmill.operators.events import get_current_events, sequence_events
from tripmill.plans.monitoring import look_up_job
from tripmill.schemas import COUNTER_COLUMNS, INGESTION_JOBS
from tripmill.sources.tables import read_events


def test_first_terminal_status_takes_precedence_regardless_of_timestamps(spark):
    events = [
        event(9, "a", "failed", 0),
        event(5, "a", "completed", 50),
        event(7, "a", "processing", 99),
    ]
    events += [event(-2, "b", "queued", 9), event(3, "b", "processing", 1)]
    current_df = get_current_events(rows.events(spark, events)).select(
        "job_id", "event_no", "status"
    )
    assert_same_rows(current_df, [("a", 5, "completed"), ("b", 3, "processing")])


@pytest.mark.parametrize("block_size", [1, 20_000])
def test_event_sequencing_is_independent_of_block_size(spark, odd_dir, block_size):
    events_df = read_events(spark, odd_dir)
    assert_same_rows(
        sequence_events(events_df, block_size), sequence_events(events_df, 2**62)
    )


def test_job_lookup_by_id(spark, odd_dir):
    assert look_up_job(spark, odd_dir, "job-1")["status"] == "failed"
    with pytest.raises(JobNotFoundError):
        look_up_job(spark, odd_dir, "job-16")


def test_follow_job_yields_snapshot_heartbeats_and_events_until_terminal_status(
    spark, warehouse
):
    log = warehouse.log
    jobs_df = rows.create_dataframe(spark, map(rows.job, "ab"), INGESTION_JOBS)
    log.queue(jobs_df)
    feed = follow_job(log, "a", poll_seconds=0.01, heartbeat_seconds=0.05)
    assert [
        (message["event"], message.get("status"))
        for message in (next(feed), next(feed))
    ] == [
        ("snapshot", "queued"),
        ("heartbeat", None),
    ]
    assert next(feed)["timestamp"] > log.records().first().updated_at
    attempt = log.new_attempt(jobs_df)
    log.start(attempt)
    log.finish(
        attempt,
        jobs_df.selectExpr(
            "job_id", *(f"2L as {counter}" for counter in COUNTER_COLUMNS)
        ),
    )
    assert [(message["event"], message["rows_total"]) for message in feed] == [
        ("processing", 0),
        ("completed", 2),
    ]
    assert [message["status"] for message in follow_job(log, "a")] == ["completed"]


def test_payloads_with_trailing_text_after_json_are_dropped(spark):
    payload = rows.event(0, "a", "queued")["payload"]
    suffixes = ["", " \n", "] junk", "]", ",{}", ',{"rows_total":0}] junk', " junk"]
    messages = [
        {"event_no": event_no, "payload": payload + suffix}
        for event_no, suffix in enumerate(suffixes)
    ]
    assert sorted(row.event_no for row in rows.events(spark, messages).collect()) == [
        0,
        1,
    ]
