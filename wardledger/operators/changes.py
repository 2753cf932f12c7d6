"""Apply change data capture (CDC) messages by key, handling late, duplicate or unordered arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.operators.joins import find_hot_keys, filter_by_keys
from wardledger.operators.ordering import number_rows
from wardledger.schemas import MESSAGE_ORDER_COLUMNS


def _ordered_value_columns(df: DataFrame, key: str, order: Sequence[str]) -> list[str]:
    """Return the non-key columns with `order` first, so that a struct of them sorts by `order`."""
    return [*order, *[name for name in df.columns if name != key and name not in order]]


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str] = MESSAGE_ORDER_COLUMNS
) -> DataFrame:
    """Return the latest row per key. Unlike a window, aggregation reduces hot keys pre-shuffle."""
    record = F.struct(*_ordered_value_columns(df, key, order))
    latest_df = df.groupBy(key).agg(F.max(record).alias("_row"))
    return latest_df.select(key, "_row.*").select(*df.columns)


def earliest_per_key(
    df: DataFrame, key: str, order: Sequence[str] = MESSAGE_ORDER_COLUMNS
) -> DataFrame:
    """Return the earliest row per key."""
    record = F.struct(*_ordered_value_columns(df, key, order))
    earliest_df = df.groupBy(key).agg(F.min(record).alias("_row"))
    return earliest_df.select(key, "_row.*").select(*df.columns)


def get_state_transitions(
    state_df: DataFrame, messages: DataFrame, key: str
) -> DataFrame:
    """Return the `old` record (or null) and the `new` record for each key with a newer message.

    `state_df` holds at most a few prior states per key, in a subset of the message columns. A state
    with missing or null order columns is treated as older than every message. Duplicate and stale
    messages produce no rows, so applying transitions is idempotent.
    """
    affected_states = filter_by_keys(state_df, messages, key).withColumn(
        "_known", F.lit(True)
    )
    combined_df = messages.unionByName(affected_states, allowMissingColumns=True)
    record = F.struct(*_ordered_value_columns(messages, key, MESSAGE_ORDER_COLUMNS))
    return (
        combined_df.groupBy(key)
        .agg(
            F.max(F.when(F.col("_known"), record)).alias("old"),
            F.max(record).alias("new"),
        )
        .where(~F.col("new.change_id").eqNullSafe(F.col("old.change_id")))
    )


def replace_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing rows with matching keys and adding the rest.

    Keys must be unique on both sides. If the updates are small, the target is not shuffled.
    """
    unchanged_df = target_df.join(updates_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(updates_df.select(*target_df.columns)).select(
        *target_df.columns
    )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert like `replace_rows`, adding an `action` of 'inserted', 'updated' or 'unchanged'."""
    record = F.struct(*[name for name in target_df.columns if name != key])
    action = F.when(F.col("_new") != record, "updated").otherwise("unchanged")
    existing_df = (
        target_df.join(updates_df.select(key, record.alias("_new")), key, "left")
        .select(key, F.coalesce("_new", record).alias("_row"), action.alias("action"))
        .select(key, "_row.*", "action")
    )
    inserted_df = updates_df.join(
        filter_by_keys(target_df, updates_df, key), key, "left_anti"
    )
    merged_df = existing_df.unionByName(
        inserted_df.withColumn("action", F.lit("inserted"))
    )
    return merged_df.select(*target_df.columns, "action")


def value_periods(messages: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collapse each key's consecutive equal values into validity periods, using null-safe equality.

    Each period has a 1-based `period_no` and a `message_count`, and runs from `valid_from` to the
    next period's start, `valid_to`. Duplicate messages count once.

    Regular keys use window functions. Hot keys, which have too many messages for one task, use
    distributed row numbering and self-joins to find adjacent rows.
    """
    projected_df = messages.select(key, *MESSAGE_ORDER_COLUMNS, value_col)
    hot_keys = find_hot_keys(projected_df, [key])
    if hot_keys is None:
        return _periods_by_window(projected_df, key, value_col)
    regular_df = projected_df.join(F.broadcast(hot_keys), key, "left_anti")
    skewed_df = projected_df.join(F.broadcast(hot_keys), key, "left_semi")
    return _periods_by_window(regular_df, key, value_col).union(
        _periods_by_join(skewed_df, key, value_col)
    )


def _period_columns(key: str, value_col: str) -> list:
    return [
        key,
        F.col("period_no").cast("int"),
        value_col,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (F.col("next_start") - F.col("position")).cast("long").alias("message_count"),
    ]


def _periods_by_window(messages: DataFrame, key: str, value_col: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*MESSAGE_ORDER_COLUMNS)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.lag("change_id").over(window).eqNullSafe(F.col("change_id"))
    numbered_df = (
        messages.withColumn("is_repeat", is_duplicate)
        .where(~F.col("is_repeat"))
        .withColumns(
            {
                "position": F.row_number().over(window),
                "previous": F.lag(value_col).over(window),
                "end": F.count("*").over(unbounded_window) + 1,
            }
        )
    )
    period_starts = numbered_df.where(
        (F.col("position") == 1) | ~F.col(value_col).eqNullSafe(F.col("previous"))
    )
    return period_starts.withColumns(
        {
            "period_no": F.row_number().over(window),
            "valid_to": F.lead("changed_at").over(window),
            "next_start": F.coalesce(F.lead("position").over(window), "end"),
        }
    ).select(*_period_columns(key, value_col))


def _periods_by_join(messages: DataFrame, key: str, value_col: str) -> DataFrame:
    numbered_df = number_rows(
        messages.distinct(), MESSAGE_ORDER_COLUMNS, "position", within=[key]
    )
    end_positions = numbered_df.groupBy(key).agg((F.max("position") + 1).alias("end"))
    previous_values = numbered_df.select(
        key,
        (F.col("position") + 1).alias("position"),
        F.col(value_col).alias("previous"),
    )
    period_starts = numbered_df.join(previous_values, [key, "position"], "left").where(
        (F.col("position") == 1) | ~F.col(value_col).eqNullSafe(F.col("previous"))
    )
    periods = number_rows(period_starts, ["position"], "period_no", within=[key])
    next_periods = periods.select(
        key,
        (F.col("period_no") - 1).alias("period_no"),
        F.col("changed_at").alias("valid_to"),
        F.col("position").alias("next_start"),
    )
    # `end_positions` is safe to broadcast: one row per hot key, bounded by `find_hot_keys`.
    return (
        periods.join(next_periods, [key, "period_no"], "left")
        .join(F.broadcast(end_positions), key)
        .withColumn("next_start", F.coalesce("next_start", "end"))
        .select(*_period_columns(key, value_col))
    )
