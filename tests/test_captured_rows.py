"""End-to-end job tests on individual captured rows, with hand-computed expected results."""

from datetime import date

from clubstats.plans.feed import feed_entry_dates
from clubstats.plans.members import member_profiles
from tests.samples import parse_timestamp, to_multiset, make_feed_entry, make_member_row


def test_feed_dates_resolve_relative_to_local_capture_date(run):
    summer = "2023-07-09 22:30"
    winter = "2023-12-31 22:30"
    cases = [
        (
            summer,
            "Today at 12:05 AM",
            date(2023, 7, 10),
            parse_timestamp("2023-07-10 00:05"),
        ),
        (
            summer,
            " Yesterday\xa0 at 12:30 PM\n",
            date(2023, 7, 10),
            parse_timestamp("2023-07-09 12:30"),
        ),
        (winter, "Today", date(2023, 12, 31), parse_timestamp("2023-12-31 00:00")),
        (
            winter,
            "March 26, 2023 at 2:30 AM",
            date(2023, 12, 31),
            parse_timestamp("2023-03-26 02:30"),
        ),
    ]
    invalid_dates = (
        None,
        "",
        "today",
        "Jul 8, 2023",
        "June 31, 2023",
        "Today at 13:00 PM",
    )
    cases += [(summer, text, date(2023, 7, 10), None) for text in invalid_dates]
    entries = [
        make_feed_entry(position, captured_at=case[0], date_text=case[1])
        for position, case in enumerate(cases)
    ]
    actual = to_multiset(
        run(feed_entry_dates, raw_feed=entries * 2),
        "entry_pos",
        "capture_day",
        "entry_date",
    )
    assert actual == to_multiset(
        (position, *case[2:]) for position, case in enumerate(cases)
    )


def test_member_profiles_retain_rows_with_malformed_fields(run):
    cases = [
        (
            ("/athletes/007?x=1", "\xa0Orby,  velland\n", '{"src": "a\\/b"}'),
            ("007", "Orby,  velland", "a/b"),
        ),
        (
            ("/athletes/8/", " \t", "{&quot;src&#34;: &#x22;a&amp;amp;b&quot;}"),
            ("8", None, "a&amp;b"),
        ),
        (("/athletes/me", "", '{"src": "cut off'), (None, None, None)),
        (("/clubs/9", "Orby", '{"avatar": {"src": "nested"}}'), (None, "Orby", None)),
        (("", None, '{"src": 5}'), (None, None, None)),
        ((None, None, None), (None, None, None)),
    ]
    raw_columns = ("athlete_href", "athlete_location", "avatar_props")
    rows = [
        make_member_row(i, None, **dict(zip(raw_columns, raw_values)))
        for i, (raw_values, _) in enumerate(cases)
    ]
    profiles = run(member_profiles, raw_member=rows * 2)
    actual = to_multiset(
        profiles, "capture_id", "athlete_id", "athlete_location", "athlete_picture"
    )
    assert actual == to_multiset(
        (i, *expected) for i, (_, expected) in enumerate(cases)
    )
