"""Match calls with their return calls, as input for one-ring scam detection.

Call history is stored in a narrow table instead of stream-stream join state. As a result, each
message is decoded once, batches can arrive in any order, and hot caller/callee pairs can be salted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airtally.config import FEED_START
from airtally.functions.records import is_type, null_if_unknown
from airtally.functions.utc import (
    DAY,
    MICROS,
    MINUTE,
    micros_between,
    time_bucket,
    utc_date,
)
from airtally.operators.mediation import mediate
from airtally.operators.messages import decode_messages
from airtally.operators.skew import join_lookup
from airtally.schemas import DATE, TIMESTAMP, INT, LONG, STRING, build_schema
from airtally.scratch import cached, new_scratch_path
from airtally.sources.journal import Journal
from airtally.sources.table import ParquetTable
from airtally.streaming.lateness import filter_on_time
from airtally.streaming.replay import replay_messages
from airtally.streaming.runner import StreamRun, with_cached_batch

_CALL_SCHEMA = build_schema(
    message_id=LONG,
    caller_id=STRING,
    callee_id=STRING,
    event_ts=TIMESTAMP,
    duration_sec=INT,
)
RETURNED_CALL_SCHEMA = build_schema(
    message_id=LONG,
    return_message_id=LONG,
    caller_id=STRING,
    callee_id=STRING,
    event_ts=TIMESTAMP,
    duration_sec=INT,
    return_ts=TIMESTAMP,
    return_duration_sec=INT,
)
_DIRECTION_KEYS = ["caller_id", "callee_id"]


def _swap_caller_and_callee(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"caller_id": col("callee_id"), "callee_id": col("caller_id")}
    )


def match_returned_calls(calls: DataFrame, within_sec: int) -> DataFrame:
    """Pair each call with every return call within ``within_sec``, where at least one has ``is_new`` set.

    For each pair of numbers, the direction with more calls is joined to the other across three adjacent
    time buckets. For a hot pair, it is therefore always the larger side that is spread across tasks.
    """
    counts_df = calls.groupBy(_DIRECTION_KEYS).count()
    pair_counts_df = counts_df.join(
        _swap_caller_and_callee(counts_df.withColumnRenamed("count", "back")),
        _DIRECTION_KEYS,
    )
    tiebreaker = when(col("count") == col("back"), col("caller_id") < col("callee_id"))
    directions_df = pair_counts_df.select(
        *_DIRECTION_KEYS,
        tiebreaker.otherwise(col("count") > col("back")).alias("busier"),
    )
    reciprocal_df = join_lookup(
        calls, directions_df, _DIRECTION_KEYS, sized_like=counts_df
    )

    call_struct = struct(*_CALL_SCHEMA.names, "is_new")
    bucket = time_bucket("event_ts", within_sec)
    larger_df = reciprocal_df.where("busier").select(
        *_DIRECTION_KEYS, bucket.alias("slot"), call_struct.alias("one")
    )
    adjacent_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("slot")
    smaller_df = _swap_caller_and_callee(
        reciprocal_df.where(~col("busier")).select(
            *_DIRECTION_KEYS, adjacent_buckets, call_struct.alias("other")
        )
    )
    profile_df = calls.withColumn("slot", bucket)
    joined_df = join_lookup(
        larger_df,
        smaller_df,
        [*_DIRECTION_KEYS, "slot"],
        sized_like=calls,
        profile=profile_df,
    )

    gap_micros = micros_between("one.event_ts", "other.event_ts")
    ordered_pair = when(gap_micros > 0, array("one", "other")).otherwise(
        array("other", "one")
    )
    is_new_match = F.abs(gap_micros).between(1, within_sec * MICROS) & (
        col("one.is_new") | col("other.is_new")
    )
    return (
        joined_df.where(is_new_match)
        .select(ordered_pair[0].alias("first"), ordered_pair[1].alias("back"))
        .select(
            "first.*",
            col("back.message_id").alias("return_message_id"),
            col("back.event_ts").alias("return_ts"),
            col("back.duration_sec").alias("return_duration_sec"),
        )
        .select(RETURNED_CALL_SCHEMA.names)
    )


def _find_candidate_calls(
    history_df: DataFrame, new: DataFrame, within_sec: int
) -> DataFrame:
    """Return stored calls in the reverse direction of a ``new`` call, on dates the match windows cover."""
    first_day, last_day = (
        floor((unix_seconds("event_ts") + offset) / DAY)
        for offset in (-within_sec, within_sec)
    )
    days_df = new.select(explode(sequence(first_day, last_day)).alias("day")).distinct()
    dates = [
        day
        for (day,) in days_df.select(
            date_from_unix_date(col("day").cast("int"))
        ).collect()
    ]
    reverse_keys_df = _swap_caller_and_callee(new.select(_DIRECTION_KEYS)).distinct()
    return join_lookup(
        history_df.where(col("call_date").isin(dates)),
        reverse_keys_df,
        _DIRECTION_KEYS,
        "semi",
    )


def start_returned_calls(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    cutoff: date | None = None,
    within_sec: int = 15 * MINUTE,
) -> StreamingQuery:
    """Append each call paired with every return call that starts at most ``within_sec`` after it.

    Either call may arrive first. A batch writes its pairs before adding its calls to the history, so a
    replay either finds the same pairs or skips both steps.
    """
    spark = messages.sparkSession
    pairs_table = ParquetTable(spark, path, RETURNED_CALL_SCHEMA)
    calls_table = ParquetTable(
        spark,
        f"{run.checkpoint}/calls",
        build_schema(_CALL_SCHEMA, call_date=DATE),
        ["call_date"],
    )
    call_history = Journal(calls_table, combine=lambda calls: calls)

    def process_batch(new: DataFrame, batch_id: str) -> None:
        if calls_table.needs(batch_id):
            candidates_df = _find_candidate_calls(
                call_history.read(), new, within_sec
            ).select(*_CALL_SCHEMA.names, lit(False))
            with cached(
                new.withColumn("is_new", lit(True)).union(candidates_df)
            ) as calls:
                # Materialize the cache so the join strategy is chosen from its actual size.
                calls.count()
                pairs_table.append(match_returned_calls(calls, within_sec), batch_id)
            call_history.add(new.withColumn("call_date", utc_date()), batch_id)

    voice_df = mediate(decode_messages(messages).where(is_type("voice")), cutoff)
    on_time_df = filter_on_time(
        voice_df.where(null_if_unknown(col("callee_id")) != col("caller_id"))
    )
    return run.for_each_batch(
        on_time_df.select(_CALL_SCHEMA.names), with_cached_batch(process_batch)
    )


def stream_returned_calls(
    spark: SparkSession, data_dir: str, cutoff: date = FEED_START
) -> DataFrame:
    """Replay the dataset's messages and find the calls that were returned within 15 minutes."""
    path = new_scratch_path(spark, "returned-calls")
    replay_messages(
        spark,
        data_dir,
        lambda stream, run: start_returned_calls(stream, path, run, cutoff),
    )
    return ParquetTable(spark, path, RETURNED_CALL_SCHEMA).read()
