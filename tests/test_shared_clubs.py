"""Tests for clubs shared by many challenges, whose rows are processed once and fanned out only at write time."""

from clubstats.operators import relational
from clubstats.sources.partitioned import PartitionedTable
from tests.comparing import get_shuffle_columns
from tests.samples import to_multiset, make_activity_page, make_settings_ini, sheet

WINDOWS = {
    1: ("2023-07-01", "2023-07-04"),
    2: ("2023-07-01", "2023-07-05"),
    3: ("2023-07-01", "2023-07-20"),
}
CONFIGS = [
    (
        config_id,
        make_settings_ini(
            "1",
            f"Team {config_id}: 7",
            DATE_MIN=first_day,
            DATE_MAX=last_day,
            LOAD_CLUB_ACTIVITIES="yes",
        ),
    )
    for config_id, (first_day, last_day) in (
        WINDOWS | {4: ("2023-08-01", "2023-08-02")}
    ).items()
]
# One activity whose date was edited twice, so that each of the three windows has a different latest page.
DATES = (
    "Tuesday, July 4, 2023",
    "5:30 PM on Tuesday, July 4, 2023",
    "Sunday, July 9, 2023",
)
PAGES = [
    make_activity_page(km, date_text=text, inline_stats=f"{km} km\nDistance")
    for km, text in enumerate(DATES, 1)
]


def record_write_shuffles(monkeypatch) -> dict[str, list[set[str]]]:
    """Record the columns of each shuffle in a table's latest write, keyed by table name."""
    shuffles_by_table = {}
    original_publish = PartitionedTable._publish

    def publish_spy(table, df, *args):
        shuffles_by_table[table.name] = get_shuffle_columns(df)
        original_publish(table, df, *args)

    monkeypatch.setattr(PartitionedTable, "_publish", publish_spy)
    return shuffles_by_table


def test_many_to_many_join_splits_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 500)
    left_df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 390 THEN 'crowded' WHEN id < 395 THEN 'small' END AS club"
    )
    right_df = spark.range(12).selectExpr(
        "id AS partner", "if(id < 10, 'crowded', null) AS club"
    )
    joined_df = relational.many_to_many_join(left_df, right_df, ["club"], ["id"])
    assert to_multiset(joined_df) == to_multiset(
        relational.null_safe_join(left_df, right_df, ["club"])
    )
    assert (
        max(to_multiset(joined_df.selectExpr("spark_partition_id()")).values()) < 1300
    )
