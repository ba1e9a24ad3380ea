"""Job status events: reading and writing their JSON, and what they say about each job.

Messages may come twice, late or out of order, so only ``event_no`` orders them. A job's *history* is its events up
to and including the first with a final status, and its *current event* is the last of those.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.frames import first_per_key, with_computed
from tripmill.schemas import (
    COUNTER_COLUMNS,
    FINAL_STATUSES,
    JOB_RECORDS,
    JOB_STATE,
    STATUSES,
    TYPED_EVENTS,
    to_ddl,
)

# No window holds more than this many events of a job, however many the job has.
EVENTS_PER_BLOCK = 1 << 16

# A string field would take any JSON value as text. The variant keeps its type, so that the number 7 is no job id.
PAYLOAD_SCHEMA = {
    "event": "string",
    "job_id": "variant",
    "status": "string",
    **dict.fromkeys(COUNTER_COLUMNS, "bigint"),
    "error_message": "string",
    "timestamp": "string",
}

# Publishers write UTC either as 2025-01-02T03:04:05.678+00:00 or as 2025-01-02 03:04:05.678+00.
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN}\+00:00| {_TIME_PATTERN}\+00)\z"
)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the typed event columns, which are all null for a message that is no event."""
    decoded = with_computed(messages, _decoded_payload())
    typed = with_computed(decoded, _typed_event())
    return typed.select(
        *messages.columns, F.isnotnull("_event").alias("readable"), "_event.*"
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """The events among the messages of the status channel. Redelivered ones are still repeated."""
    return parse_payloads(messages).filter("readable").select(*TYPED_EVENTS)


def with_payload(events: DataFrame) -> DataFrame:
    """Add the JSON message for each typed event. It always has all eight keys."""
    timestamp = F.expr("concat(replace(string(event_ts), ' ', 'T'), '+00:00')").alias(
        "timestamp"
    )
    message = F.struct("event", "job_id", *JOB_STATE, timestamp)
    return events.withColumn(
        "payload", F.to_json(message, {"ignoreNullFields": "false"})
    )


def is_final() -> Column:
    """Whether a row's ``status`` ends its job."""
    return F.col("status").isin(*FINAL_STATUSES)


def event_precedence() -> Column:
    """Sorts a job's current event first: the earliest final one or, failing that, the latest."""
    order = F.when(is_final(), F.col("event_no")).otherwise(F.bitwise_not("event_no"))
    return F.struct((~is_final()).alias("unfinished"), order.alias("order"))


def state_or_queued(event: str) -> list[Column]:
    """The status, counters and error in the struct column ``event``. Where it is null, the job is still queued."""
    defaults = {
        "status": "'queued'",
        **dict.fromkeys(COUNTER_COLUMNS, "0L"),
        "error_message": "null",
    }
    return [
        F.expr(f"coalesce({event}.{name}, {default}) as {name}")
        for name, default in defaults.items()
    ]


def get_current_events(events: DataFrame) -> DataFrame:
    """The current event of each job. A report after a final status never replaces it."""
    return first_per_key(events, ["job_id"], [event_precedence()])


def build_job_records(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Each registered job with its current status, counters and times. Events of unknown jobs are ignored."""
    reported = events.groupBy("job_id").agg(
        F.min_by(
            F.struct("event_no", "event_ts", *JOB_STATE), event_precedence()
        ).alias("latest"),
        F.expr(
            "min(if(status = 'processing', struct(event_no, event_ts), null)) as start"
        ),
    )
    times = {
        "started_at": F.expr(
            "if(start.event_no <= latest.event_no, start.event_ts, null)"
        ),
        "finished_at": F.when(is_final(), F.col("latest.event_ts")),
        "updated_at": F.coalesce("latest.event_ts", "created_at"),
    }
    described = jobs.join(reported, "job_id", "left").select(
        "*", *state_or_queued("latest")
    )
    return described.withColumns(times).select(*JOB_RECORDS)


def sequence_events(events: DataFrame, block_size: int = EVENTS_PER_BLOCK) -> DataFrame:
    """Each event once, with ``previous``, a struct of the job's event before it, and the flag ``after_final``.

    A job's events are ordered in blocks of consecutive event numbers. Only one summary per block is ordered across
    the whole job, so a job that floods the channel is still spread over many tasks.
    """
    details = [
        "event_no",
        *(name for name in events.columns if name not in ("event_no", "job_id")),
    ]
    block = F.expr(f"event_no div {block_size} as block")
    packed = events.distinct().select("job_id", block, F.struct(*details).alias("this"))
    # Both uses of ``blocked`` read its whole struct under the same filter, so they share its scan and shuffles.
    blocked = packed.filter("job_id is not null and block is not null").repartition(
        "job_id", "block"
    )

    final_no = F.min(
        F.when(F.col("this.status").isin(*FINAL_STATUSES), F.col("this.event_no"))
    )
    summaries = blocked.groupBy("job_id", "block").agg(
        F.max("this").alias("tail"), final_no.alias("final_no")
    )
    up_to_block = Window.partitionBy("job_id").orderBy("block")
    carried = summaries.select(
        "job_id",
        "block",
        F.lag("tail").over(up_to_block).alias("carried"),
        F.min("final_no").over(up_to_block).alias("final_no"),
    )

    before = F.lag("this").over(
        Window.partitionBy("job_id", "block").orderBy("this.event_no")
    )
    ordered = blocked.join(carried.hint("merge"), ["job_id", "block"])
    linked = ordered.withColumn("previous", F.coalesce(before, "carried"))
    return linked.selectExpr(
        "job_id",
        "this.*",
        "previous",
        "(this.event_no > final_no) is true as after_final",
    )


def build_job_histories(events: DataFrame) -> DataFrame:
    """The history of each job, with the ``previous`` event beside each one."""
    return sequence_events(events).filter("not after_final").drop("after_final")


@cache
def _decoded_payload() -> dict[str, Column]:
    # Text after the object makes the parser fail, or ends the array before the seal, which no payload can foresee.
    bracketed = F.concat(
        F.lit("["),
        F.col("payload"),
        F.lit(',{"rows_total":'),
        F.xxhash64("payload"),
        F.lit("}]"),
    )
    return {
        "_decoded": F.from_json(
            bracketed,
            f"array<struct<{to_ddl(PAYLOAD_SCHEMA)}>>",
            {"allowSingleQuotes": "false"},
        )
    }


@cache
def _typed_event() -> dict[str, Column]:
    message = F.get("_decoded", 0)
    job_id = message["job_id"]
    time = F.substring_index(message["timestamp"], "+", 1).try_cast("timestamp_ntz")
    is_event = (
        (F.get("_decoded", 1)["rows_total"] == F.xxhash64("payload"))
        & message["status"].isin(*STATUSES)
        & message["timestamp"].rlike(_TIMESTAMP_PATTERN)
        & (F.schema_of_variant(job_id) == "STRING")
        & time.isNotNull()
    )
    event = F.struct(
        job_id.cast("string").alias("job_id"),
        message["event"].alias("event"),
        message["status"].alias("status"),
        *(
            F.coalesce(message[counter], F.lit(0)).alias(counter)
            for counter in COUNTER_COLUMNS
        ),
        message["error_message"].alias("error_message"),
        time.alias("event_ts"),
    )
    return {"_event": F.when(is_event, event)}
