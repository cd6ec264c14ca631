"""Tests for joining feed entries to activity pages without in-memory streaming state. All rows are synthetic."""

import random
from datetime import timedelta

from clubstats.streaming.collection import stream_fetch_delays
from clubstats.streaming.jobs import StreamingFileSource
from tests.samples import (
    add_file,
    parse_timestamp,
    to_multiset,
    make_feed_entry,
    make_activity_page,
)


def test_out_of_order_batches_match_brute_force_join_without_state(
    spark, store, tmp_path, configure
):
    def generate_events(min_hour: int, max_hour: int) -> list[tuple]:
        times = (
            parse_timestamp("2023-06-29")
            + timedelta(hours=rng.randint(min_hour, max_hour))
            for _ in range(60)
        )
        return [
            (rng.choice([None, "1", "2"]), rng.choice("78"), time) for time in times
        ]

    def find_first_fetch_time(club_id, activity_id, announced_at):
        fetch_times = (
            fetch[2]
            for fetch in fetch_events
            if club_id and fetch[:2] == (club_id, activity_id)
        )
        return min(
            (
                fetched_at
                for fetched_at in fetch_times
                if announced_at <= fetched_at <= announced_at + timedelta(hours=6)
            ),
            default=None,
        )

    configure({"spark.sql.shuffle.partitions": "2"})
    rng, input_dir, feed_events, fetch_events = (
        random.Random(5),
        tmp_path / "inputs",
        [],
        [],
    )
    for hour_range in ((0, 30), (45, 80), (28, 47)):
        entries, pages = generate_events(*hour_range), generate_events(*hour_range)
        feed_events, fetch_events = feed_events + entries, fetch_events + pages
        add_file(
            input_dir,
            "raw_feed",
            [
                make_feed_entry(1, activity_id, captured_at=str(t), club_id=club_id)
                for club_id, activity_id, t in entries
            ],
        )
        add_file(
            input_dir,
            "raw_activity",
            [
                make_activity_page(1, activity_id, str(t), club_id=club_id)
                for club_id, activity_id, t in pages
            ],
        )
        job = stream_fetch_delays(
            *(
                StreamingFileSource(str(input_dir)).stream(spark, name)
                for name in ("raw_feed", "raw_activity")
            ),
            store
        )
        query = job.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert to_multiset(job.read().drop("delay_seconds")) == to_multiset(
            (*entry, find_first_fetch_time(*entry)) for entry in set(feed_events)
        )
    assert not query.lastProgress.stateOperators
