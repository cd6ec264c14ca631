from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clubstats.operators.relational import DuplicateKeyError, require_unique
from clubstats.plans.histories import superseded_versions
from clubstats.schemas import INT, TEXT, schema
from clubstats.sources import storage, versions
from tests.samples import to_multiset, make_df

TABLE_SCHEMA = schema(k=TEXT, v=INT)


@pytest.fixture
def table(store):
    return store.table("numbers", TABLE_SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE_SCHEMA, values)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().schema == TABLE_SCHEMA
    assert table.read().isEmpty()


def test_overwriting_table_from_itself_preserves_reader_snapshot(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("v = 2"))
    assert to_multiset(table.read()) == to_multiset([("b", 2)])
    assert snapshot_df.count() == 2
    assert [Path(path).parent.name for path in table.versions.superseded()] == [
        "_published",
        "numbers",
    ]


def test_failed_writes_preserve_previous_version(table, rows):
    table.replace(rows(("a", 1)))
    divide_by_zero_df = (
        rows(("a", 2), ("b", 0))
        .repartition(2)
        .withColumn("v", (10 / F.col("v")).cast("int"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(divide_by_zero_df)

    def write_then_fail(folder):
        rows(("c", 3)).write.parquet(folder)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        table.versions.publish(write_then_fail)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    table.upsert(rows(("d", 4)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("d", 4)])


def test_failed_audit_prevents_publish(table, rows):
    def validate_unique_keys(written_df):
        require_unique(written_df, ["k"], "the numbers")

    table.replace(rows(("a", 1)), validate_unique_keys)
    with pytest.raises(DuplicateKeyError):
        table.replace(rows(("a", 2), (None, 3), (None, 4)), validate_unique_keys)
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_superseded_versions_are_listed_but_not_removed(spark, store, rows):
    for value in (1, 2):
        store.publish("reports/numbers", rows(("a", value)))
    superseded_paths = [
        Path(row.path) for row in superseded_versions(spark, store.folder).collect()
    ]
    assert [
        (path.parent.name, path.name[:10], path.exists()) for path in superseded_paths
    ] == [(parent, "0000000001", True) for parent in ("_published", "numbers")]


def test_concurrent_write_is_detected(table, rows):
    with pytest.raises(versions.ConcurrentWriteError):
        table.versions.publish(lambda _: table.replace(rows(("other", 1))))
    assert to_multiset(table.read()) == to_multiset([("other", 1)])


def test_upsert_replaces_all_rows_for_matching_keys(store, table, rows):
    table.replace(
        rows(("kept", 1), ("kept", 1), ("gone", 2), (None, 3), (None, 4), ("back", 5))
    )
    table.upsert(
        rows((None, 6), ("new", 7)), clear=rows(("gone", 0), ("back", 0), ("new", 0))
    )
    table.upsert(rows(("new", 8), ("new", 9), ("back", 10)))
    expected = to_multiset(
        [("kept", 1), ("kept", 1), (None, 6), ("new", 8), ("new", 9), ("back", 10)]
    )
    assert (to_multiset(store.read("numbers")), len(table.versions.live())) == (
        expected,
        1,
    )
    assert to_multiset(table.read(lambda df: df.filter("k < 'h'"))) == to_multiset(
        [("back", 10)]
    )
    assert (to_multiset(table.read()), len(table.versions.live())) == (expected, 1)


def test_upsert_writes_full_snapshot_to_single_parquet_directory(spark, table, rows):
    table.replace(rows(*((str(i), i) for i in range(5000))).coalesce(1))
    table.upsert(rows(("0", -1)), clear=rows(("1", 0)))
    table.upsert(rows(("0", -2)))
    parquet_df = spark.read.parquet(table.versions.live()[-1])
    assert (parquet_df.columns, parquet_df.count()) == (TABLE_SCHEMA.names, 4999)
    assert to_multiset(table.read().filter("v < 3")) == to_multiset(
        [("0", -2), ("2", 2)]
    )

    table.upsert(rows(*((str(i), i) for i in range(3, 20_000))))
    assert len(table.versions.live()) == 1
    assert to_multiset(table.read().filter("v < 3")) == to_multiset(
        [("0", -2), ("2", 2)]
    )
    assert table.read().count() == 19_999


def test_read_rejects_partial_version(table, rows):
    table.versions.publish(rows(("a", 1)).write.parquet, "after-1")
    with pytest.raises(ValueError, match="partial version"):
        table.read()


def test_row_rejected_twice_is_quarantined_once(store, rows):
    store.quarantine("numbers", rows(("a", 1)), ["k"])
    store.quarantine("numbers", rows(("a", 1), ("b", 2)), ["k"])
    assert to_multiset(store.read("quarantine/numbers")) == to_multiset(
        [("a", 1), ("b", 2)]
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
