"""Polling the job log for the progress events of a running load job."""

import time
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tripmill.operators.audit import HEARTBEAT_SECONDS, find_job
from tripmill.schemas import FINAL_STATUSES, JOB_STATE
from tripmill.sources.warehouse import JobLog


def follow_job(
    log: JobLog,
    job_id: str,
    poll_seconds: float = 1,
    heartbeat_seconds: float = HEARTBEAT_SECONDS,
) -> Iterator[dict]:
    """Yield a snapshot of the job, then its new events until it reaches a final status, with heartbeats while idle.

    Raises ``JobNotFoundError`` for an unknown id.
    """
    job = find_job(log.records(), job_id)
    status = job["status"]
    snapshot_ts = job["updated_at"]
    yield {
        "event": "snapshot",
        "job_id": job_id,
        **{name: job[name] for name in JOB_STATE},
        "timestamp": snapshot_ts,
    }

    # Each read scans every daily partition since the snapshot, so that late-arriving events are not missed.
    last_version = 0
    last_event_no = -1
    last_sent_at = time.monotonic()
    is_newer = (F.col("job_id") == job_id) & F.expr(
        f"event_ts > timestamp_ntz'{snapshot_ts}'"
    )
    while status not in FINAL_STATUSES:
        if (current_version := log.states.version()).number > last_version:
            events = log.events(
                day
                for day in current_version.partitions
                if day >= str(snapshot_ts.date())
            )
            for event in (
                events.filter(is_newer & (F.col("event_no") > last_event_no))
                .orderBy("event_no")
                .toLocalIterator()
            ):
                if status not in FINAL_STATUSES:
                    status = event.status
                    last_event_no = event.event_no
                    last_sent_at = time.monotonic()
                    yield {
                        key: event[key] for key in ("event", "job_id", *JOB_STATE)
                    } | {"timestamp": event.event_ts}
            last_version = current_version.number
        elif time.monotonic() - last_sent_at >= heartbeat_seconds:
            last_sent_at = time.monotonic()
            yield {
                "event": "heartbeat",
                "job_id": job_id,
                "timestamp": datetime.now(UTC).replace(tzinfo=None),
            }
        else:
            time.sleep(poll_seconds)
