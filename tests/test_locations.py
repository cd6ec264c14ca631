"""Tests for gazetteer lookups. All place names and misspellings are synthetic."""

import random

import pytest

from clubstats.operators import geocoding, locations
from clubstats.plans.members import location_free_text_geocoding, location_near_matches
from tests.samples import to_multiset, make_df, make_member_row, write_inputs


def make_locations(spark, texts):
    return make_df(spark, "athlete_location string", [(text,) for text in texts])


def write_location_inputs(input_dir, texts, gazetteer):
    rows = [
        make_member_row(i, "7", athlete_location=text)
        for i, text in enumerate([*texts, *texts, " ", None])
    ]
    return write_inputs(input_dir, raw_member=rows, gazetteer=gazetteer)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_lookup_prefers_exact_match_then_lexicographically_smallest(spark):
    gazetteer_df = make_df(
        spark, "gazetteer", [("Ör By", "xa", "A"), ("ÖR BY", None, None)]
    )
    result_df = locations.with_country(
        make_locations(spark, ["Ör By", "ör\xa0 by", "Or By", None]), gazetteer_df
    )
    assert to_multiset(
        result_df, "athlete_location", "matched_location", "athlete_location_country"
    ) == to_multiset(
        [
            ("Ör By", "Ör By", "A"),
            ("ör\xa0 by", "ÖR BY", None),
            ("Or By", None, None),
            (None, None, None),
        ]
    )


def test_fuzzy_join_matches_all_variants_within_two_edits(spark):
    def generate_single_edits(text):
        positions = range(len(text) + 1)
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos in positions
            for inserted, num_deleted in (("x", 0), ("x", 1), ("", 1))
        }

    entries = ["orbywick, velland", "y" * 4000]
    queries = {
        two_edits
        for one_edit in generate_single_edits(entries[0])
        for two_edits in generate_single_edits(one_edit)
    } | {"y" * 3998}
    matches_df = locations.fuzzy_join(
        *(make_df(spark, "text string", zip(texts)) for texts in (queries, entries))
    )
    assert to_multiset(matches_df, "text") == to_multiset(zip(queries))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_near_matches_equal_brute_force_search(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(3)

    def generate_texts(count):
        return {
            "".join(rng.choices("abAé😀", k=rng.randint(1, 10))) for _ in range(count)
        }

    entries = generate_texts(60)
    queries = generate_texts(300) | {"x" * 5000}
    expected = []
    for text in queries:
        distance, entry = min(
            (edit_distance(text.lower(), entry.lower()), entry) for entry in entries
        )
        if distance:
            expected.append(
                (text, entry, distance) if distance <= 2 else (text, None, None)
            )

    suggestions_df = location_near_matches(
        spark,
        write_location_inputs(
            tmp_path, queries, [(entry, "xa", "A") for entry in entries]
        ),
    )
    assert to_multiset(
        suggestions_df, "athlete_location", "suggested_location", "edit_distance"
    ) == to_multiset(expected)


def test_geocodes_free_text_by_place_names(spark, tmp_path):
    entries = [
        ("Orbywick, Northmark, Velland", "xv", "Velland"),
        ("Dröxholm Bay, Velland", "xv", "Velland"),
        ("Twinstadt, Northmark, Velland", "xv", "Velland"),
        ("Twinstadt, Eastfold, Kesk Isles", "xk", "Kesk Isles"),
        ("Quelfun-sur-Oux", "xk", "Kesk Isles"),
        ("Lostham", None, None),
    ]
    expected = {
        "quelfun-sur-oux": ("xk", "entry", 1.0),
        "somewhere near Orbywick": ("xv", "names", 1.0),
        "VELLAND / droxholm bay": ("xv", "names", 1.0),
        "Quelfun sur Oux": ("xk", "names", 1.0),
        "Eastfold (Twinstadt)": ("xk", "names", 0.75),
        "Orbywick, Kesk Isles": ("xk", "names", 0.75),
        "Twinstadt": ("xk", "names", 0.5),
        "just outside Orbiwick": ("xv", "spelling", 1.0),
        "Lostham": (None, "unresolved", None),
        "on my bike 🚲": (None, "unresolved", None),
        "???": (None, "unresolved", None),
    }
    geocoded_rows = location_free_text_geocoding(
        spark, write_location_inputs(tmp_path, expected, entries)
    ).collect()
    assert {
        row[0]: (row.athlete_location_country_code, row.method, row.confidence)
        for row in geocoded_rows
    } == expected


def test_geocodes_unseen_location_variants_to_correct_country(spark):
    rng = random.Random(6)

    def generate_name(num_syllables):
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiouö")
            for _ in range(num_syllables)
        ).title()

    def add_typo(word):
        pos = rng.randrange(len(word))
        return word[:pos] + rng.choice(["", "x", word[pos] * 2]) + word[pos + 1 :]

    countries = [(f"x{i}", f"{generate_name(3)} Isles") for i in range(8)]
    regions = [(generate_name(4), *rng.choice(countries)) for _ in range(30)]
    towns = [(generate_name(5), *rng.choice(regions)) for _ in range(150)]
    entries = [
        (f"{town}, {region}, {country}", code, country)
        for town, region, code, country in towns
    ]
    expected = {
        text: code
        for town, region, code, country in towns
        for text in (
            f"{region} / {town}",
            f"hills above {town}",
            add_typo(town),
            f"{generate_name(5)}, {region}",
            country,
        )
    }
    geocoded_rows = geocoding.geocode(
        make_locations(spark, expected), make_df(spark, "gazetteer", entries)
    ).collect()
    assert len(geocoded_rows) == len(expected)
    assert sum(
        row.athlete_location_country_code == expected[row[0]] for row in geocoded_rows
    ) >= 0.99 * len(expected)
