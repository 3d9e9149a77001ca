"""Sessionize events by merging those close in time into spans."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import times


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_micros: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge spans that share a key and are at most `max_gap_micros` apart.

    A span runs from `started_at` to `ended_at`; for a single event both are equal. `aggregations`
    maps each additional column to its aggregate function. The output is also valid input, so
    stored spans can be merged incrementally with later events, in any order.

    Spans that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window then processes only one row per key and bucket, even for hot keys.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {
            "started_at": F.min,
            "ended_at": F.max,
            **aggregations,
        }.items()
    ]
    time_bucket = times.floor_div(F.unix_micros("started_at"), max_gap_micros + 1)
    bucketed = spans.groupBy(*keys, time_bucket.alias("slot")).agg(*agg_exprs)

    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = bucketed.withColumn(
        "after_gap", times.elapsed(max_previous_end, "started_at") > max_gap_micros
    )
    with_span_ids = with_gap_flags.withColumn(
        "span_no", F.count_if("after_gap").over(key_window)
    )
    return with_span_ids.groupBy(*keys, "span_no").agg(*agg_exprs).drop("span_no")
