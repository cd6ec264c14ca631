"""Tests for parsing leaderboard HTML. All pages, including the malformed ones, are synthetic."""

import html
import itertools

from clubstats.challenge import SUMMER_2023
from clubstats.operators import leaderboards, pages
from tests.comparing import assert_same_rows
from tests.samples import parse_timestamp, to_multiset, make_leaderboard_row, make_df

HEADER_HTML = """
<h1 class="mb-sm-2">Not this</h1><h1 class='x mb-sm'> Orby &amp; Friends \n<span>Verified</span></h1>
<div class="location"><div><span class="app-icon-wrapper  ">Cycling</span></div> Orby,<!-- no --> Velland</div>
"""
TABLE = '<table title="a > b" class="sortable dense striped">'


def read(spark, *documents, url="https://clubs.example/clubs/1/leaderboard"):
    rows = [
        (page_id, url, parse_timestamp("2023-07-12 08:00"), document)
        for page_id, document in enumerate(documents)
    ]
    return pages.parse_board_pages(make_df(spark, "raw_page", rows))


def test_classifies_page_status(spark):
    expected_statuses = {
        f"{HEADER_HTML}{TABLE}</table>": "ok",
        f"<pre>other</pre><pre> Too Many Requests\n</pre>{TABLE}</table>": "rate_limited",
        f'<h4 class="empty-results"></h4>{TABLE}</table>': "empty",
        f"{TABLE}<tr><td><table></table>cut o": "broken",
        f'<!-- {TABLE}</table> --><table class="dense striped"></table>': "broken",
        None: "broken",
    }
    headers = sorted(
        read(spark, *expected_statuses).select(*pages.PAGE_HEADER_COLUMNS).collect()
    )
    assert [row.status for row in headers] == list(expected_statuses.values())
    assert headers[0] == (0, "1", 0, "Orby & Friends", "Cycling", "Orby, Velland", "ok")
    assert headers[-1] == (5, "1", 0, None, None, None, "broken")


def test_extracts_cells_with_column_and_first_link(spark):
    document = f"""
        <table class="totals"><tr><th>Other</th></tr><tr><td>other</td></tr></table>
        {TABLE}<tr><th>Athlete</th><th>Elev. <i>Gain</i></th></tr><!-- <tr><td>template</td></tr> -->
        <tr><td><a name="x"></a><a href='/athletes/7?a&amp;b'>\n Ann&nbsp; O&#x27;B</a><a href="/2"></a></td>
        <td> </td></tr>
        <TR><TD>no link<td>5 <abbr>m</abbr><td>extra</TR></table>
        {TABLE}<tr><td>second board</td></tr></table>
    """
    assert to_multiset(
        pages.explode_table_cells(read(spark, document)).drop("page_id")
    ) == to_multiset(
        [
            (1, 1, "athlete", "Ann O'B", "/athletes/7?a&b"),
            (1, 2, "elev_gain", None, None),
            (2, 1, "athlete", "no link", None),
            (2, 2, "elev_gain", "5 m", None),
            (2, 3, None, "extra", None),
        ]
    )


def test_html_pages_and_raw_rows_build_same_leaderboard(spark):
    header_to_column = {
        "Rank": "rank_text",
        "Distance": "distance",
        "Rides": "rides",
        "Runs": "runs",
        "Time": "time_text",
    }
    header_to_column |= {
        "Avg. Speed": "avg_speed",
        "Avg. Pace": "avg_pace",
        "Longest": "longest",
        "Elev. Gain": "elev_gain",
    }
    cells = {
        "rides": "3",
        "runs": "4",
        "time_text": "2h 5m",
        "avg_speed": "27 km/h",
        "avg_pace": "5:12 /km",
    }
    cells |= {
        "longest": "--",
        "elev_gain": "1,234 m",
        "club_header": "A <B>",
        "club_location_text": "Orby",
    }

    def render_page(rows):
        rows_html = "".join(
            f"<tr><td><a href='{row['athlete_href']}'>{html.escape(row['athlete'])}</a></td>"
            + "".join(f"<td>{row[name]}</td>" for name in header_to_column.values())
            for row in rows
        )
        return (
            f"<h1 class=mb-sm>A &lt;B&gt;</h1><div class=location><span class=app-icon-wrapper>"
            f"{rows[0]['club_activity_type']}</span>Orby</div>"
            f"{TABLE}<tr><th>Athlete<th>{'<th>'.join(header_to_column)}</tr>{rows_html}</table>"
        )

    leaderboard_rows, page_rows = [], []
    capture_times = ["2023-06-05 08:00", "2023-06-11 22:30", "2023-06-14 08:00"]
    for i, (club_id, capture_time, week_offset) in enumerate(
        itertools.product("12", capture_times, (0, -1))
    ):
        columns = {
            **cells,
            "club_id": club_id,
            "club_activity_type": "Cycling" if club_id == "1" else "Running",
        }
        rows = [
            make_leaderboard_row(
                athlete_id,
                capture_time,
                week_offset,
                **columns,
                athlete=f'"{athlete_id}" & co',
                distance=f"{i}.5 km",
            )
            for athlete_id in ("7", "none", str(i + 10))
        ]
        url = f"https://clubs.example/clubs/{club_id}/leaderboard?week_offset={week_offset}"
        leaderboard_rows += rows
        # A page fetched twice is deduplicated, and a later page without rows must not overwrite it.
        page_rows += [
            (i + id_offset, url, parse_timestamp(capture_time), render_page(rows))
            for id_offset in (0, 100)
        ]
        page_rows.append(
            (
                i + 200,
                url,
                parse_timestamp(capture_time),
                f"{TABLE}<tr><th>Rank</th></tr></table>",
            )
        )

    assert_same_rows(
        pages.build_leaderboard_from_pages(
            pages.parse_board_pages(make_df(spark, "raw_page", page_rows)),
            SUMMER_2023.window,
            "CET",
        ),
        leaderboards.build_leaderboard(
            make_df(spark, "raw_leaderboard", leaderboard_rows),
            SUMMER_2023.window,
            "CET",
        ),
    )
