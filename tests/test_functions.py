"""Tests for parsing display text into typed values. The malformed samples are synthetic."""

import html
from collections.abc import Callable
from datetime import date
from html.entities import html5

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.functions import dates, links, markup, sports, stats, text, units
from tests.samples import parse_timestamp, make_df


@pytest.fixture
def check(spark):
    def assert_cases(
        function: Callable[[Column], Column],
        cases: dict,
        expected_for_null: object = None,
    ) -> None:
        cases = {**cases, None: expected_for_null}
        input_df = make_df(
            spark, "shown string", [(case,) for case in cases]
        ).repartition(1)
        assert (
            dict(input_df.select("shown", function(F.col("shown"))).collect()) == cases
        )

    return assert_cases


def expect_nulls(*texts: str) -> dict:
    return dict.fromkeys(texts)


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.trim,
        {"\xa0\n a  b\t\N{NARROW NO-BREAK SPACE}": "a  b", "\r": "", "\x1fa": "\x1fa"},
    )
    check(text.squeeze, {" a\xa0 b\r\n": "a b"})
    check(text.tidy_lines, {"\n a \r\n\xa0\n\nb\rc \n": "a\nb\rc"})
    check(text.blank_to_null, {" a ": " a ", **expect_nulls("", "\xa0\t")})


def test_splits_lists_and_normalizes_headers(check):
    check(text.split_list, {"1, 2,3, , 4, ": ["1", "2,3", "4"], "": []})
    check(
        text.column_name,
        {"Elev. Gain": "elev_gain", " (Avg.) Speed! ": "avg_speed", "#": ""},
    )
    check(
        text.without_accents,
        {"Pubdréltöv": "Pubdreltov", "e\N{COMBINING ACUTE ACCENT}": "e"},
    )


def test_quantity_parsers_require_expected_units(check):
    check(
        units.metres,
        {
            "42.5km": 42500,
            "1,042.5\xa0km": 1042500,
            "1,500m": 1500,
            **expect_nulls(
                "3 mi",
                "12",
                "--",
                ".5 km",
                "1. km",
                "-1 km",
                "1e3 m",
                "1 km\n",
                "9" * 307 + " km",
            ),
        },
    )
    check(units.metres_per_second, {"36.0km/h": 10, **expect_nulls("36 km", "22 mi/h")})
    check(
        units.quantity,
        {"10,500": 10500, **expect_nulls("—", "", "12 W", "٣", "9" * 400)},
    )
    check(units.degrees, {"24℃": 24, "-3℃": -3, "7.9 °C": 7, **expect_nulls("about 3")})
    check(
        units.whole_number,
        {"007": 7, **expect_nulls("99+", " 1", "-1", "1.0", "2147483648")},
    )


def test_parses_durations_and_paces(check):
    check(
        units.duration_seconds,
        {
            "45s": 45,
            "62:03": 3723,
            "1:02:03": 3723,
            "0:99": 99,
            **expect_nulls("45", "1:2s", "1:2:3:4", "999999:00:00"),
        },
    )
    check(
        units.hours_minutes_seconds,
        {
            "12h 34m": 45240,
            "12h": 43200,
            "34m": 2040,
            **expect_nulls("n/a", "", "3m 1h"),
        },
    )
    check(
        units.pace_seconds_per_km,
        {
            "5:12 /km": 312,
            " 2:05/100m\n": 1250,
            "59 /km": 59,
            **expect_nulls("8:00 /mi"),
        },
    )


def test_parses_page_dates(check):
    check(
        dates.page_date,
        {
            "5:30\N{NARROW NO-BREAK SPACE}PM on Sunday, July 9, 2023": parse_timestamp(
                "2023-07-09 17:30"
            ),
            " Monday,  July 9, 2023\n": parse_timestamp("2023-07-09"),
            "12:05 AM on Sunday, July 9, 2023": parse_timestamp("2023-07-09 00:05"),
            "12:05 PM on Sunday, July 9, 2023": parse_timestamp("2023-07-09 12:05"),
            # This time doesn't exist in the session time zone.
            "2:30 AM on Sunday, March 12, 2023": parse_timestamp("2023-03-12 02:30"),
            **expect_nulls(
                "Friday, June 31, 2023",
                "13:00 PM on Sunday, July 9, 2023",
                "Sunday, july 9, 2023",
            ),
            **expect_nulls("July 9, 2023", "Sunday, Jul 9, 2023", "Loading…"),
        },
    )


def test_parses_feed_dates(check):
    check(
        lambda col: dates.parse_feed_date(col, F.lit(date(2023, 7, 1))),
        {
            "Today at 5:30 PM": parse_timestamp("2023-07-01 17:30"),
            " Yesterday\n": parse_timestamp("2023-06-30"),
            "May 8, 2023 at 12:05 AM": parse_timestamp("2023-05-08 00:05"),
            **expect_nulls(
                "today",
                "Just now",
                "Today at 0:30 AM",
                "Today at 5:60 PM",
                "February 29, 2023",
            ),
        },
    )


def test_parses_sheet_and_settings_dates(check):
    valid_cases = {
        " 2023-06-05 ": parse_timestamp("2023-06-05"),
        "6/5/2023": parse_timestamp("2023-06-05"),
    }
    invalid_cases = expect_nulls(
        "2023-06-31",
        "13/5/2023",
        "2023-06-05 24:00:00",
        "2023-6-5",
        "0000-01-01",
        "tbd",
    )
    check(
        dates.sheet_date,
        {
            **valid_cases,
            "2023-03-12 02:30:00": parse_timestamp("2023-03-12 02:30"),
            **invalid_cases,
        },
    )
    check(dates.iso_day, {"2024-02-29": date(2024, 2, 29), **invalid_cases})


def test_week_boundaries_and_time_zones(check):
    def get_week_label(timestamp: Column) -> Column:
        return dates.week_columns(
            dates.week_start(dates.to_local_date(timestamp, "CET"))
        )["leaderboard_week"]

    check(
        lambda col: get_week_label(col.cast("timestamp_ntz")),
        {
            "2023-07-30 21:59:59": "2023-07-24 to 2023-07-30",
            "2023-07-30 22:00:00": "2023-07-31 to 2023-08-06",
            "2023-01-01 22:30:00": "2022-12-26 to 2023-01-01",
        },
    )
    check(
        lambda col: dates.format_timestamp_seconds(col.cast("timestamp_ntz")),
        {"2023-03-12 02:30:59.999": "2023-03-12 02:30:59"},
    )
    check(
        lambda col: dates.epoch_micros(col.cast("timestamp_ntz")),
        {"1969-12-31 23:59:59.999999": -1},
    )


def test_extracts_ids_from_links(check):
    check(
        links.athlete_id,
        {
            "//h.example/athletes/077?tab=1": "077",
            "/athletes/x/athletes/5": "5",
            "/p/5": None,
        },
    )
    check(
        links.activity_id,
        {
            "/activities/12": "12",
            "https://h.example/activities/12?x#y": "12",
            "/activities/1/activities/2/overview": "2",
            **expect_nulls(
                "/activities/12x",
                "/activities/new",
                "/activities/1/activities/new",
                "/activities/1\n",
            ),
        },
    )


def test_html_entities_are_decoded_once(check):
    check(
        markup.unescape,
        {
            "&quot;a&amp;lt;": '"a&lt;',
            "&eacute;&#x1F600;&#65;&amp;amp;": "é😀A&amp;",
            "&": "&",
        },
    )


def test_decodes_named_and_numeric_html_entities(spark):
    numeric_entities = "&#0;&#65x&#x80;&#129;&#xD800;&#xfeff;&#X10FFFD;&#x110000;&#00000000233;&#99999999999999999999;"
    text = " ".join(f"&{name}" for name in html5) + numeric_entities
    assert spark.range(1).select(markup.unescape(F.lit(text))).first()[
        0
    ] == html.unescape(text)


def test_unescape_preserves_query_parameters(check):
    unchanged = ("?w=1&region=eu&timestamp=5", "?a&copy=1", "&nonesuch;&#;&#x;&&")
    check(markup.unescape, {**dict(zip(unchanged, unchanged)), "&copy 2023": "© 2023"})


def test_json_field_extraction_requires_valid_document(check):
    check(
        lambda col: markup.get_json_string_field(col, "src"),
        {
            r' {"src": "a&b"} ': "a&b",
            '{"src": ""}': "",
            '{"badge": {"src": "no"}, "src": "yes"}': "yes",
            **expect_nulls(
                '{"src": "a"',
                '{"src": "a"} x',
                '{"src": "a"},{}',
                "{'src': 'a'}",
                '[{"src": "a"}]',
                "",
            ),
            **expect_nulls(
                '{"src": 1}',
                '{"src": null}',
                '{"src": ["a"]}',
                '{"badge": {"src": "a"}}',
            ),
            **expect_nulls(
                '{"src": "a"}]', '{"src": "a", "size": "sm', '{"src": "a", "sizes": [1'
            ),
            **expect_nulls('{"src":"a"},null] junk', '{"src":"a"},{"src":1}] junk'),
        },
    )


def test_parses_stat_blocks(check):
    def build_stats_map(inline_stats: Column, more_stats: Column) -> Column:
        parsed_stats = stats.parse_stats(inline_stats, more_stats)
        labels = stats.stat_labels(parsed_stats)
        return F.map_from_arrays(
            labels,
            F.transform(labels, lambda label: stats.stat_value(parsed_stats, label)),
        )

    check(
        lambda col: build_stats_map(col, F.lit(None)),
        {
            "1:00\nMoving Time\n\n 1:00 \r\nElapsed Time\nNew": {
                "Moving Time": "1:00",
                "Elapsed Time": "1:00",
            },
            "Pace\nDistance\n2 km\nDistance": {"Distance": "2 km"},
        },
        expected_for_null={},
    )
    check(
        lambda col: build_stats_map(F.lit("5 m\nElevation"), col),
        {
            "Avg Max\nHumidity 9%\nPower 180 W  1,050 W\nElevation\n7 m": {
                "Elevation": "7 m",
                "Average Power": "180 W",
                "Max Power": "1,050 W",
            },
            "Cadence\n80 110\nCadence 90": {
                "Elevation": "5 m",
                "Average Cadence": "90",
                "Max Cadence": "110",
            },
            "Steps\nCalories\n12\nspeed 3\nElevation": {
                "Elevation": "5 m",
                "Steps": "Calories",
            },
        },
        expected_for_null={"Elevation": "5 m"},
    )


def test_race_with_pace_is_classified_as_run_walk_hike(check):
    check(
        lambda pace: sports.sport_family(F.lit("Race"), pace),
        {"5:00 /km": "Run/Walk/Hike"},
        expected_for_null="Cycling",
    )
    check(
        sports.type_family,
        {
            "Hike": "Run/Walk/Hike",
            "E-Bike Ride": "Cycling",
            **expect_nulls("Swim", "Race", "ride"),
        },
    )
