"""Stateful streaming operators. All state is kept in Spark's state store.

Each operator requires update output mode and reduces the rows of hot keys before the shuffle.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wardledger.sources.shipping import ship_library

# The batch timestamp, which Spark preserves on replay, distinguishes new rows from earlier ones.
SEEN_AT = "seen_at"
# Keys are hashed into this many state entries, since the Python call for each entry costs as much
# as processing hundreds of keys. This value must not change when resuming from a checkpoint.
STATE_BUCKETS = 1 << 16
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_TIME_CHARS, _ORDER_CHARS = 26, 42
_FOLLOWED = ("key", "previous", "first", "last")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, regardless of how far apart its duplicates arrive.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    """
    flagged_df = (
        _with_processing_time(stream)
        .groupBy(*stream.columns)
        .agg(_is_new().alias("_is_new"))
    )
    return flagged_df.where("_is_new").drop("_is_new")


def running_min_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a row whenever it is the new minimum for its key, comparing non-key columns in order."""
    value_columns = [name for name in stream.columns if name not in keys]
    min_record = F.min(F.struct(*value_columns, SEEN_AT)).alias("least")
    aggregated_df = (
        _with_processing_time(stream)
        .groupBy(*keys)
        .agg(min_record, F.max(SEEN_AT).alias("now"))
    )
    is_new = F.col("least")[SEEN_AT] == F.col("now")
    return aggregated_df.where(is_new).select(*keys, "least.*").drop(SEEN_AT)


def correlate_streams(
    cases: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    reference_aggs: Mapping[str, Column],
) -> DataFrame:
    """Combine the event stream `cases` with running per-key aggregates of a reference stream.

    Use `split_batch` to separate the two in each batch. The state holds one row per event and one
    row of `reference_aggs` per key, so entry size stays constant even for hot keys.
    """
    event_rows = cases.select(*keys, F.struct(*cases.columns).alias("case"))
    key_markers = cases.select(*keys, F.lit(True).alias("is_enquiry"))
    combined_df = event_rows.unionByName(key_markers, True).unionByName(
        reference_df, True
    )
    aggregates = {
        "is_new": _is_new(),
        SEEN_AT: F.max(SEEN_AT),
        "first_case_at": F.min(F.when(F.col("is_enquiry"), F.col(SEEN_AT))),
        **reference_aggs,
    }
    aggregated_df = (
        _with_processing_time(combined_df)
        .groupBy(*keys, "case")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return aggregated_df.where(
        "`case` IS NOT NULL AND is_new OR first_case_at IS NOT NULL"
    )


def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return new events with their `seen_at`, and aggregates for updated keys that have events."""
    is_event = F.col("case").isNotNull()
    return batch_df.where(is_event).select("case.*", SEEN_AT), batch_df.where(
        ~is_event
    ).drop("case")


def filter_saved_events(stored_events: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the stored events recent enough to match the given keys from `split_batch`.

    The timestamp filter is pushed down to the scan, so files of older events are skipped.
    """
    keys_with_prior_events = keys_df.where(F.col("first_case_at") < F.col(SEEN_AT))
    (earliest_micros,) = keys_with_prior_events.agg(
        F.unix_micros(F.min("first_case_at"))
    ).first()
    return stored_events.where(
        F.col(SEEN_AT) >= F.timestamp_micros(F.lit(earliest_micros).cast("long"))
    )


def track_latest_changes(messages: DataFrame, key: str) -> DataFrame:
    """Emit the `old` (null if none) and `new` records for each key whose latest message changes."""
    history_df = _track_message_history(messages, key, F.lit(True))
    return history_df.select(
        key, F.col("previous").alias("old"), F.col("last").alias("new")
    )


def closing_runs(messages: DataFrame, key: str, run_condition: Column) -> DataFrame:
    """Emit each key's `last` message and the `first` of its trailing run (null if none).

    A run is a sequence of consecutive messages satisfying `run_condition`. A row is emitted
    whenever either value may have changed. The whole run is kept in state, since a late message
    may split it at any point.
    """
    return _track_message_history(messages, key, ~run_condition).select(
        key, "first", "last"
    )


def _with_processing_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn(SEEN_AT, F.current_timestamp())


def _is_new() -> Column:
    return F.min(SEEN_AT) == F.max(SEEN_AT)


def _track_message_history(
    messages: DataFrame, key: str, is_boundary: Column
) -> DataFrame:
    """Retain each key's messages from its latest boundary onward; earlier ones are superseded.

    Each message is serialized as a string of its sort key, boundary flag and JSON payload. Keys
    are hashed into buckets, and a bucket's state is the compressed list of all its keys' messages.
    """
    ship_library(messages.sparkSession)
    record_schema = StructType(
        [field for field in messages.schema if field.name != key]
    )
    sort_key_parts = (
        F.rpad(F.col("changed_at").cast("string"), _TIME_CHARS, " "),
        F.lpad(
            F.hex(F.col("change_id").bitwiseXOR(-(2**63))),
            _ORDER_CHARS - _TIME_CHARS,
            "0",
        ),
    )
    payload = F.to_json(F.struct(*record_schema.names), _EXACT_JSON)
    serialized_message = F.concat(
        *sort_key_parts, F.when(is_boundary, "1").otherwise("0"), payload
    )
    serialized_df = messages.select(
        F.col(key).alias("key"), serialized_message.alias("message")
    )
    history_df = (
        serialized_df.mapInPandas(_drop_superseded_messages, serialized_df.schema)
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(STATE_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            ", ".join(f"{name} string" for name in _FOLLOWED),
            "messages binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    payloads = {name: F.substr(name, F.lit(_ORDER_CHARS + 2)) for name in _FOLLOWED[1:]}
    records = [
        F.from_json(expr, record_schema, _EXACT_JSON).alias(name)
        for name, expr in payloads.items()
    ]
    return history_df.select(F.col("key").alias(key), *records)


def _drop_superseded_messages(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sorted_pdf = pdf.drop_duplicates().sort_values("message", ascending=False)
        is_boundary = sorted_pdf["message"].str[_ORDER_CHARS] == "1"
        yield sorted_pdf[
            is_boundary.groupby(sorted_pdf["key"], dropna=False).cumsum() == is_boundary
        ]


def _update_bucket_state(
    bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator:
    history_by_key = (
        dict(json.loads(zlib.decompress(state.get[0]))) if state.exists else {}
    )
    incoming_by_key, rows = defaultdict(set), []
    for pdf in batches:
        for key, message in zip(
            pdf["key"].tolist(), pdf["message"].tolist(), strict=True
        ):
            incoming_by_key[key].add(message)
    for key, messages in incoming_by_key.items():
        old_history = history_by_key.get(key, [])
        history = sorted(messages.union(old_history))
        boundary_indices = [
            i for i, message in enumerate(history) if message[_ORDER_CHARS] == "1"
        ]
        history = history[boundary_indices[-1] :] if boundary_indices else history
        if history != old_history:
            history_by_key[key] = history
            run = history[1:] if boundary_indices else history
            rows.append(
                (
                    key,
                    old_history[-1] if old_history else None,
                    run[0] if run else None,
                    history[-1],
                )
            )
    if rows:
        state.update(
            (
                zlib.compress(
                    json.dumps([*history_by_key.items()]).encode(), zlib.Z_BEST_SPEED
                ),
            )
        )
        yield pd.DataFrame(rows, columns=_FOLLOWED, dtype=object)
