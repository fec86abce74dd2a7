"""Stream-stream interval joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, unix_seconds

from tocsin.functions.nulls import all_not_null
from tocsin.functions.times import window_start
from tocsin.streaming.windows import EVENT_TIME, watched


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    seconds: int,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Join on `keys` where the `later_df` row occurs 0 to `seconds` after the `earlier_df` row.

    The result has the join keys, both sides' other columns except `time_col`, and `gap_seconds`.
    Either side may arrive first. A row is evicted from state once the watermark rules out a match.

    The join key includes a time bucket, which spreads hot keys across tasks and limits comparisons
    to rows that are close in time. Each `later_df` row is replicated into two buckets.
    """
    bucket_seconds = seconds + 1

    def prepare_join_side(df: DataFrame, side: str, num_buckets: int) -> DataFrame:
        event_seconds = unix_seconds(time_col)
        buckets = array(
            *(
                window_start(event_seconds, bucket_seconds) - i * bucket_seconds
                for i in range(num_buckets)
            )
        )
        return df.filter(all_not_null(*keys, time_col)).select(
            *(column for column in df.columns if column != time_col),
            event_seconds.alias(f"_{side}_seconds"),
            watched(df, time_col, event_seconds, f"_{side}_time"),
            explode(buckets).alias("_slot"),
        )

    right_key_names = {key: f"_later_{key}" for key in (*keys, "_slot")}
    left_df = prepare_join_side(earlier_df, "earlier", num_buckets=1)
    right_df = prepare_join_side(later_df, "later", num_buckets=2).withColumnsRenamed(
        right_key_names
    )
    gap_sql = "_later_seconds - _earlier_seconds"
    join_conditions = [
        *(
            f"{left_key} = {right_key}"
            for left_key, right_key in right_key_names.items()
        ),
        "_later_time >= _earlier_time",
        f"_later_time <= _earlier_time + INTERVAL {seconds} SECONDS",
        f"{gap_sql} >= 0 AND {gap_sql} <= {seconds}",
    ]
    output_cols = [
        *earlier_df.columns,
        *(column for column in later_df.columns if column not in keys),
    ]
    return left_df.join(right_df, expr(" AND ".join(join_conditions))).select(
        *(column for column in output_cols if column != time_col),
        expr(gap_sql).alias("gap_seconds"),
    )
