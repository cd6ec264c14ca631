"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

from clubstats.challenge import SUMMER_2023
from clubstats.operators import activities, leaderboards, members, pages
from clubstats.plans import networks, reports
from clubstats.plans.activities import activity_durations
from clubstats.plans.leaderboards import leaderboard_coverage
from clubstats.sources.inputs import read_input
from clubstats.sources.tables import read_matching_rows
from tests.comparing import get_executed_plan


def get_scanned_columns(df) -> set[str]:
    read_schemas = re.findall(r"ReadSchema: (.*)", get_executed_plan(df))
    return {
        name
        for read_schema in read_schemas
        for name in re.findall(r"(\w+):", read_schema)
    }


def test_latest_version_selection_prunes_unused_columns(spark, data_dir):
    expected_columns = {"capture_id", "activity_id", "athlete_id", "activity_date"}
    assert (
        get_scanned_columns(reports.athlete_streaks(spark, data_dir))
        == expected_columns
    )


def test_parsing_prunes_unused_columns(spark, data_dir):
    expected_columns = {"capture_id", "page_error", "inline_stats", "more_stats"}
    assert get_scanned_columns(activity_durations(spark, data_dir)) == expected_columns
    expected_columns = {
        "sheet_row",
        "club_id",
        "athlete_id",
        "leaderboard_date_start",
        "rank_text",
    }
    assert (
        get_scanned_columns(reports.rank_movement(spark, data_dir)) == expected_columns
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    plan = get_executed_plan(reports.weekly_club_ranking(spark, data_dir))
    assert "row_number(), 1, Partial" in plan
    assert re.search(r"rank\(distance#\d+\), 100, Partial", plan)


def test_activity_pages_are_parsed_once_in_the_jvm(spark, data_dir):
    plan = get_executed_plan(
        activities.build_activities(
            read_input(spark, data_dir, "raw_activity"), SUMMER_2023.window
        )
    )
    assert "PushedFilters: [IsNull(page_error)]" in plan
    assert "Python" not in plan
    assert not any(
        "regexp" in condition for condition in re.findall(r"Condition : .*", plan)
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_html_is_parsed_once_per_page(spark, data_dir):
    plan = get_executed_plan(
        pages.explode_table_cells(
            pages.parse_board_pages(read_input(spark, data_dir, "raw_page"))
        )
    )
    assert len(re.findall(r"\) MapInArrow", plan)) == 1


def test_club_filter_is_applied_before_parsing(spark, data_dir):
    plan = get_executed_plan(
        leaderboard_coverage(spark, data_dir, replace(SUMMER_2023, clubs=("4711",)))
    )
    scan_to_parser = plan[plan.index("raw_page.parquet") : plan.index(") MapInArrow")]
    assert re.search(r"Condition : .*url.*4711", scan_to_parser)


def test_build_members_uses_no_python_udfs(spark, data_dir):
    input_dfs = (
        read_input(spark, data_dir, name)
        for name in ("raw_member", "gazetteer", "teams")
    )
    assert not re.search(
        "Python|InArrow|InPandas", get_executed_plan(members.build_members(*input_dfs))
    )


def test_pair_counts_avoid_expand_operator(spark, data_dir):
    assert "Expand" not in get_executed_plan(
        networks.training_partners(spark, data_dir)
    )


def test_null_safe_joins_are_hash_joins(spark, data_dir):
    plan = get_executed_plan(
        leaderboards.build_leaderboard(read_input(spark, data_dir, "raw_leaderboard"))
    )
    assert "LeftSemi" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_batch_lower_bound_is_pushed_down_to_single_scan_after_upserts(spark, store):
    batch_df = spark.range(10).selectExpr("id", "id AS moment")
    table = store.table("history", batch_df.schema, ["id"])
    for _ in range(3):
        table.upsert(batch_df)
    pushed_filters = re.findall(
        r"PushedFilters: .*",
        get_executed_plan(read_matching_rows(table, batch_df, ["id"], since="moment")),
    )
    assert len(pushed_filters) == 1
    assert all("GreaterThanOrEqual(moment" in filters for filters in pushed_filters)
