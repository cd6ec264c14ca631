"""Tests for journals partitioned by shard and for shard pruning during incremental runs."""

from pathlib import Path

from clubstats.plans import sync
from clubstats.schemas import HISTORY_DATASETS, LONG, TEXT, schema
from clubstats.sources.shards import SHARDS_SETTING, collect_shard_ids
from clubstats.sources.store import Store
from clubstats.sources.tables import read_matching_rows
from tests.samples import (
    add_file,
    to_multiset,
    make_leaderboard_row,
    make_feed_entry,
    make_df,
    make_member_row,
    make_activity_page,
    write_inputs,
)

FACT_SCHEMA = schema(club=TEXT, number=LONG)
CLUBS = [None, "", *"123456789"]


def corrupt_files(files: list[Path]) -> dict[Path, bytes]:
    """Corrupt the files so that any read fails, and return their original contents."""
    contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"unreadable")
    return contents


def test_journal_reads_all_rows_after_shard_count_changes(spark, store, configure):
    journal = store.journal("facts", FACT_SCHEMA, "club")
    batches = [[(club, number) for club in CLUBS] for number in range(3)]
    journal.add(make_df(spark, FACT_SCHEMA, []))
    assert not journal.exists() and journal.read(["1"]).isEmpty()

    store.journal("facts", FACT_SCHEMA).add(make_df(spark, FACT_SCHEMA, batches[0]))
    for num_shards, rows in zip(("3", "8"), batches[1:]):
        configure({SHARDS_SETTING: num_shards})
        snapshot_df = journal.read()
        journal.add(make_df(spark, FACT_SCHEMA, rows))
    assert to_multiset(snapshot_df) == to_multiset(
        batches[0] + batches[1]
    ) and to_multiset(journal.read()) == to_multiset(sum(batches, []))
    matched_df = read_matching_rows(
        journal, make_df(spark, FACT_SCHEMA, [(None, 0), ("7", 0)]), ["club"]
    )
    assert to_multiset(matched_df) == to_multiset(
        (club, number) for club in (None, "7") for number in range(3)
    )
    assert to_multiset(
        read_matching_rows(journal, make_df(spark, FACT_SCHEMA, [("7", 2)]), ["number"])
    ) == to_multiset(batches[2])


def test_single_club_batch_skips_other_history_and_journal_shards(
    spark, store, tmp_path
):
    def make_captures(club_id: str, start_id: int, day: int) -> dict[str, list[dict]]:
        capture_fields = {"club_id": club_id, "captured_at": f"2023-07-{day} 08:00"}
        return {
            "raw_member": [
                make_member_row(
                    start_id, "7", athlete_location=f"Orby {day}", **capture_fields
                )
            ],
            "raw_leaderboard": [
                make_leaderboard_row("7", distance=f"{day} km", **capture_fields)
            ],
            "raw_feed": [make_feed_entry(1, "70", str(day - 1), **capture_fields)],
            "raw_activity": [
                make_activity_page(start_id, "70", kudos=str(day), **capture_fields),
                make_activity_page(start_id + 1, str(day), **capture_fields),
            ],
        }

    target_captures = make_captures("1", 10, 10)
    other_captures = make_captures("2", 20, 10)
    stored_rows = [
        {"sheet_row": club, "club_id": str(club), "athlete_id": "7"} for club in (1, 2)
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        stored_members=stored_rows,
        **{
            name: target_captures[name] + other_captures[name]
            for name in target_captures
        },
    )
    sync.challenge_run(spark, input_dir, store.folder, every_visit=True)

    (shard,), store_dir = collect_shard_ids(["2"], "club_id", 4), Path(store.folder)
    journal_files = list(store_dir.glob(f"state/**/shard={shard}_of_4/*.parquet"))
    assert len({file.parents[1] for file in journal_files}) == 7
    original_contents = corrupt_files(
        [*journal_files, *store_dir.glob(f"*/*/rows/part=*_{shard}/*.parquet")]
    )
    for name, rows in make_captures("1", 30, 11).items():
        add_file(Path(input_dir), name, rows)
    sync.challenge_run(spark, input_dir, store.folder, every_visit=True)

    for file, content in original_contents.items():
        file.write_bytes(content)
    full_load_store = Store(spark, str(tmp_path / "at_once"))
    sync.challenge_run(spark, input_dir, full_load_store.folder, every_visit=True)
    for dataset in HISTORY_DATASETS:
        assert to_multiset(store.read(dataset.name)) == to_multiset(
            full_load_store.read(dataset.name)
        )
