"""Streaming jobs that monitor the collector: new activities, fetch delays and rate limiting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.challenge import Challenge
from clubstats.operators import feed
from clubstats.operators.activities import filter_loaded_pages
from clubstats.operators.audits import page_outcomes
from clubstats.operators.relational import filter_not_null
from clubstats.schemas import (
    ACTIVITIES,
    ACTIVITY_SCHEMA,
    LONG,
    TIMESTAMP,
    select_fields,
    schema,
)
from clubstats.sources.storage import stage
from clubstats.sources.store import Store
from clubstats.streaming.jobs import (
    StreamJob,
    deduplicate_stream,
    get_live_table,
    build_foreach_batch_writer,
)

ANNOUNCEMENT_KEY = (*ACTIVITIES.key, "announced_at")
FETCH_DELAY_SCHEMA = schema(
    select_fields(ACTIVITY_SCHEMA, *ACTIVITIES.key),
    announced_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
    delay_seconds=LONG,
)
SECONDS_PER_HOUR = 3600
# Time bucket size as a multiple of the maximum delay. One in this many fetches can also match the previous bucket.
LIMITS_PER_PERIOD = 4


def stream_new_activity_ids(
    feed_df: DataFrame, store: Store, challenge: Challenge
) -> StreamJob:
    """Append each club's announced activities to a folder exactly once, deduplicating repeated feed entries."""
    folder = store.path("live/announced_activities")
    ids_df = deduplicate_stream(
        feed.get_announced_activities(
            challenge.own_rows(feed_df), challenge.window, challenge.time_zone
        )
    )
    writer = ids_df.writeStream.format("parquet").options(
        path=folder, checkpointLocation=f"{folder}/_progress"
    )
    return StreamJob(
        writer, lambda: store.spark.read.schema(ids_df.schema).parquet(folder)
    )


def stream_fetch_delays(
    feed_df: DataFrame, pages_df: DataFrame, store: Store, within_hours: int = 6
) -> StreamJob:
    """Maintain a table matching each announcement to the first successful fetch up to ``within_hours`` after it.

    An announcement is inserted immediately and updated when its page arrives. Without a watermark, Spark's state
    would retain both streams indefinitely, so announcements are stored in the result table and fetch times in an
    append-only side table. Each batch reads back only the rows relevant to its own time range.
    """
    key = ACTIVITIES.key
    max_delay = F.make_dt_interval(hours=F.lit(within_hours))
    announced_df = feed.explode_activity_links(feed_df).select(
        *key, F.col("captured_at").alias("announced_at")
    )
    loaded_df = filter_not_null(
        filter_loaded_pages(pages_df), *key, "captured_at"
    ).select(*key, F.col("captured_at").alias("loaded_at"))
    table = get_live_table(
        store, "fetch_delays", FETCH_DELAY_SCHEMA, ANNOUNCEMENT_KEY, "announced_at"
    )
    fetch_log = store.journal(f"{table.name}/_fetches", loaded_df.schema, "club_id")

    def process_batch(batch_df: DataFrame) -> None:
        staged_df = stage(batch_df.distinct())
        fetch_log.add(filter_not_null(staged_df, "loaded_at"))
        min_ts, max_ts = (
            staged_df.agg(agg_fn(F.coalesce("announced_at", "loaded_at"))).scalar()
            for agg_fn in (F.min, F.max)
        )
        existing_df = table.rows_of(staged_df).filter(
            F.col("announced_at").between(min_ts - max_delay, max_ts)
        )
        fetches_df = fetch_log.read(near=staged_df).filter(
            F.col("loaded_at").between(min_ts - max_delay, max_ts + max_delay)
        )
        new_df = staged_df.filter(F.col("loaded_at").isNull())
        table.upsert(
            stage(_compute_delay_updates(existing_df, new_df, fetches_df, within_hours))
        )

    events_df = announced_df.unionByName(loaded_df, allowMissingColumns=True)
    return StreamJob(
        build_foreach_batch_writer(
            table.versions.path, events_df, process_batch
        ).outputMode("append"),
        table.read,
    )


def stream_refusal_counts(
    pages_df: DataFrame,
    store: Store,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Maintain counts of fetches, rate-limited requests and other errors per sliding window of capture time."""
    counts_df = (
        deduplicate_stream(pages_df.select("capture_id", "captured_at", "page_error"))
        .groupBy(F.window("captured_at", window_duration, slide_duration))
        .agg(*page_outcomes())
        .select(
            F.col("window.start").alias("window_start"),
            "pages",
            "rate_limited",
            "other_errors",
        )
        .withColumn("refusal_share", F.col("rate_limited") / F.col("pages"))
    )
    table = get_live_table(
        store, "refusal_windows", counts_df.schema, ["window_start"], "window_start"
    )
    return StreamJob(
        build_foreach_batch_writer(
            table.versions.path, counts_df, lambda df: table.upsert(stage(df))
        ),
        table.read,
    )


def _compute_delay_updates(
    existing_df: DataFrame, new_df: DataFrame, fetches_df: DataFrame, within_hours: int
) -> DataFrame:
    """Compute fetch delays for new announcements and for existing ones whose matching fetch has changed.

    A single window pass over each activity's events, latest first, avoids joining announcements to fetches.
    """
    fetch_type, existing_type, new_type = range(3)
    event_time = F.col("moment")
    event_type = F.col("kind")
    max_delay = F.make_dt_interval(hours=F.lit(within_hours))
    events_df = (
        existing_df.select(*ANNOUNCEMENT_KEY, F.lit(existing_type), "fetched_at")
        .union(new_df.select(*ANNOUNCEMENT_KEY, F.lit(new_type), F.lit(None)))
        .union(
            fetches_df.select(
                *ACTIVITIES.key, "loaded_at", F.lit(fetch_type), F.lit(None)
            )
        )
        .toDF(*ACTIVITIES.key, "moment", "kind", "held_answer")
    )

    def to_bucket(timestamp: Column) -> Column:
        epoch_seconds = (timestamp - F.lit("1970-01-01").cast(TIMESTAMP)).cast(LONG)
        return F.floor(
            epoch_seconds / (LIMITS_PER_PERIOD * within_hours * SECONDS_PER_HOUR)
        )

    # Time buckets reduce skew from activities that stay in the feed for weeks.
    # A fetch is also copied to the previous bucket if it could match an announcement there.
    buckets = F.array_distinct(
        F.array(
            to_bucket(event_time),
            to_bucket(
                F.when(event_type == fetch_type, event_time - max_delay).otherwise(
                    event_time
                )
            ),
        )
    )
    desc_window = Window.partitionBy("activity_id", "club_id", "period").orderBy(
        event_time.desc(), event_type
    )
    next_fetch_time = F.min(F.when(event_type == fetch_type, event_time)).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_duplicate = (
        F.lag(event_type, default=fetch_type).over(desc_window) != fetch_type
    ) & F.lag(event_time).over(desc_window).eqNullSafe(event_time)
    matched_df = events_df.withColumn("period", F.explode_outer(buckets)).withColumns(
        {
            "announced_at": event_time,
            "fetched_at": F.when(
                next_fetch_time <= event_time + max_delay, next_fetch_time
            ),
            "repeated": is_duplicate,
        }
    )
    is_changed = (event_type == new_type) | (
        (event_type == existing_type)
        & ~F.col("fetched_at").eqNullSafe(F.col("held_answer"))
    )
    delay = (F.col("fetched_at") - event_time).cast(LONG).alias("delay_seconds")
    return matched_df.filter(is_changed & ~F.col("repeated")).select(
        *ANNOUNCEMENT_KEY, "fetched_at", delay
    )
