"""Count the events in each interval without a range join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.ranking import split_into_ranges, with_carried

# Tie-break order for equal timestamps: interval start, event, interval end.
OPENS, HAPPENS, CLOSES = 0, 1, 2


def count_events_in_intervals(
    df: DataFrame, key: str, is_interval: Column, duration: Column
) -> DataFrame:
    """Return the interval rows with a summary of their events (other rows with the same ``key``).

    ``df`` must not contain duplicates. An interval spans ``moment`` to ``moment + duration``,
    inclusive. Adds ``event_count`` and ``first_event``, the earliest ``moment`` among the events
    in the interval, or null if there are none.

    A range join would emit every interval-event pair of a hot key. Instead, interval bounds and
    events are merged into one timeline, split into equal-sized ranges, and annotated with the
    running event count and the next event time. An interval's count is the difference between
    the running counts at its two bounds.
    """
    timestamp, kind = F.col("moment"), F.col("kind")

    def make_marker(marker_time: Column, marker_kind: int) -> Column:
        return F.struct(marker_time.alias("at"), F.lit(marker_kind).alias("kind"))

    bounds = F.array(
        make_marker(timestamp, OPENS), make_marker(timestamp + duration, CLOSES)
    )
    markers = F.when(is_interval, bounds).otherwise(
        F.array(make_marker(timestamp, HAPPENS))
    )
    timeline = split_into_ranges(
        df.select("*", F.inline(markers)), key, "at", "kind", *df.columns
    )

    event_time = F.when(kind == HAPPENS, timestamp)
    key_window = Window.partitionBy(key).rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        timeline.groupBy(key, "stretch")
        .agg(F.count(event_time).alias("events"), F.min(event_time).alias("earliest"))
        .select(
            key,
            "stretch",
            F.sum("events").over(key_window.orderBy("stretch")).alias("seen"),
            F.min("earliest")
            .over(key_window.orderBy(F.desc("stretch")))
            .alias("upcoming"),
        )
    )
    range_window = Window.partitionBy(key, "stretch")
    running_count = F.count(event_time).over(range_window.orderBy("at", "kind"))
    next_event_time = F.min(event_time).over(
        range_window.orderBy(F.desc("at"), F.desc("kind"))
    )
    event_count = F.max("seen") - F.min("seen")
    return (
        timeline.withColumns({"seen": running_count, "upcoming": next_event_time})
        .filter(kind != HAPPENS)
        .transform(with_carried, carryover, [key])
        .withColumn("seen", F.col("seen") + F.coalesce("carried.seen", F.lit(0)))
        .withColumn("upcoming", F.coalesce("upcoming", "carried.upcoming"))
        .groupBy(df.columns)
        .agg(
            event_count.alias("event_count"),
            F.when(event_count > 0, F.min("upcoming")).alias("first_event"),
        )
    )
