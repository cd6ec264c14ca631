"""Resolve athlete-entered locations to countries by exact or fuzzy matching against a gazetteer."""

import itertools
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.text import ColumnOrName, squeeze, trim
from clubstats.operators.relational import keep_first_per_key, anti_join, lookup_join
from clubstats.schemas import COUNTRY_COLUMNS
from clubstats.sources.storage import checkpoint

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5


def normalize_location(location: ColumnOrName) -> Column:
    """Normalize a location for matching: lowercase it and collapse whitespace, preserving accents."""
    return F.lower(squeeze(location))


def distinct_locations(member_rows: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty locations of captured members."""
    trimmed = member_rows.select(trim("athlete_location").alias("athlete_location"))
    return trimmed.filter(F.col("athlete_location") != "").distinct()


def with_country(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``matched_location`` and its country for each row's ``athlete_location``.

    If several entries share a normalized form, prefer the exact match, then the first in sort order.
    """
    entry = F.struct(
        F.col("athlete_location").alias("matched_location"), *COUNTRY_COLUMNS
    )
    normalized_key = normalize_location("athlete_location").alias("_place")
    exact_lookup = gazetteer.select("athlete_location", entry.alias("_identical"))
    normalized_lookup = gazetteer.groupBy(normalized_key).agg(
        F.min(entry).alias("_smallest")
    )
    joined = lookup_join(
        lookup_join(df.select("*", normalized_key), exact_lookup, ["athlete_location"]),
        normalized_lookup,
        ["_place"],
    )
    return joined.withColumn("_entry", F.coalesce("_identical", "_smallest")).select(
        *df.columns, "_entry.*"
    )


def suggest_spellings(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Suggest the closest entry within two edits, if any, for each location missing from the gazetteer."""
    entries = gazetteer.select(
        normalize_location("athlete_location").alias("text"),
        F.col("athlete_location").alias("suggested_location"),
        *COUNTRY_COLUMNS,
    )
    normalized = locations.withColumn("text", normalize_location("athlete_location"))
    unmatched = checkpoint(anti_join(normalized, entries, ["text"]))
    candidates = fuzzy_join(unmatched, entries).join(
        entries.withColumnRenamed("text", "known_text"), "known_text"
    )
    best_matches = keep_first_per_key(
        candidates, ["text"], "edit_distance", "suggested_location"
    )
    suggestions = lookup_join(unmatched, best_matches, ["text"])
    return suggestions.select(
        "athlete_location", "suggested_location", "edit_distance", *COUNTRY_COLUMNS
    )


def fuzzy_join(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return all ``text`` and ``known_text`` pairs at most two edits apart, with their ``edit_distance``.

    Each string is split into five segments. Two edits leave at least three intact, so blocking on every
    combination of three misses no matches. A query string has ten blocking keys regardless of length, and a
    reference string has nine times as many, to cover the ways edits can change segment lengths. Each key
    hashes most of the string plus its length, so a common suffix, such as a country name shared by a third
    of all places, does not skew the join.
    """
    length_deltas = list(itertools.product((-1, 0, 1), repeat=MAX_EDIT_DISTANCE))
    query_keys = _build_blocking_keys(queries, [(0, 0)])
    reference_keys = _build_blocking_keys(reference, length_deltas).withColumnRenamed(
        "text", "known_text"
    )
    distance = F.levenshtein("text", "known_text", MAX_EDIT_DISTANCE).alias(
        "edit_distance"
    )
    return (
        query_keys.join(reference_keys, "key")
        .select("text", "known_text", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )


def _build_blocking_keys(
    df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each text with every pair of segments omitted, assuming edits changed their lengths by ``length_deltas``."""
    key_specs = [
        (*omitted, *deltas)
        for omitted in itertools.combinations(range(NUM_SEGMENTS), 2)
        for deltas in length_deltas
    ]
    text = F.col("text")

    def build_key(spec: Column) -> Column:
        first, second, first_delta, second_delta = (spec[i] for i in range(4))
        length = F.length(text) - first_delta - second_delta

        def get_offset(segment: Column) -> Column:
            return F.floor(segment * length / NUM_SEGMENTS).cast("int")

        middle = text.substr(
            get_offset(first + 1) + first_delta + 1,
            get_offset(second) - get_offset(first + 1),
        )
        prefix = F.left(text, get_offset(first))
        suffix = F.right(text, length - get_offset(second + 1))
        return F.xxhash64(length, first, second, prefix, middle, suffix)

    keys = F.array_distinct(
        F.transform(
            F.from_json(F.lit(json.dumps(key_specs)), "array<array<int>>"), build_key
        )
    )
    return df.select(text).distinct().select(text, F.explode_outer(keys).alias("key"))
