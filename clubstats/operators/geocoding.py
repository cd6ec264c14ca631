"""Resolve free-text locations to countries, even if partial, reordered, misspelt or embedded in other text.

Gazetteer entries are split into town, region and country names. Each word n-gram of a location is
matched against those names, and the country is chosen by a weighted vote over the matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.functions.text import ColumnOrName, fingerprint, without_accents
from clubstats.operators.locations import fuzzy_join, with_country
from clubstats.operators.relational import (
    filter_not_null,
    null_safe_join,
    anti_join,
    lookup_join,
)
from clubstats.schemas import COUNTRY_COLUMNS
from clubstats.sources.storage import checkpoint

CODE, COUNTRY = COUNTRY_COLUMNS

# Weighted so that a country name outweighs a town and a region that both match another country.
COUNTRY_NAME_VOTE = 3.0
# A fuzzy-matched name must have more than this many characters per edit, to avoid false positives on short words.
CHARACTERS_PER_EDIT = 4


def geocode(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each distinct ``athlete_location`` to a country.

    ``method`` is the first strategy that matched: ``entry`` (the full text is in the gazetteer),
    ``names`` (it contains known place names), ``spelling`` (it contains fuzzy matches of such names),
    or ``unresolved``. ``evidence`` is the deciding entry or name, and ``confidence`` is the selected
    country's share of the votes.
    """
    # Key on a hash of the location to avoid copying the full text to each of its n-grams.
    looked_up = checkpoint(
        with_country(locations, gazetteer).withColumn(
            "location", fingerprint("athlete_location")
        )
    )
    name_votes = checkpoint(_build_place_name_votes(gazetteer))
    ngrams = _generate_ngrams(looked_up.filter(F.col(CODE).isNull()), name_votes)

    entry_matches = filter_not_null(looked_up, CODE).select(
        "location",
        *COUNTRY_COLUMNS,
        F.lit("entry").alias("method"),
        F.col("matched_location").alias("evidence"),
        F.lit(1.0).alias("confidence"),
    )
    name_matches = checkpoint(
        _select_top_country(null_safe_join(ngrams, name_votes, ["text"]), "names")
    )
    unmatched_ngrams = checkpoint(anti_join(ngrams, name_matches, ["location"]))
    fuzzy_matches = _select_top_country(
        _fuzzy_match_votes(unmatched_ngrams, name_votes), "spelling"
    )

    matches = entry_matches.unionByName(name_matches).unionByName(fuzzy_matches)
    resolved = lookup_join(
        looked_up.select("athlete_location", "location"), matches, ["location"]
    )
    return resolved.drop("location").fillna({"method": "unresolved"})


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        without_accents(F.lower(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _build_place_name_votes(gazetteer: DataFrame) -> DataFrame:
    """Compute each name's ``vote`` per country. A place name found in several countries splits its vote."""
    entries = filter_not_null(gazetteer, CODE)

    def count_entries(name: Column) -> DataFrame:
        return (
            entries.select(name.alias("name"), *COUNTRY_COLUMNS)
            .groupBy(F.array_join(_tokenize("name"), " ").alias("text"), CODE)
            .agg(F.min(COUNTRY).alias(COUNTRY), F.count("*").alias("entries"))
            .filter(F.col("text") != "")
        )

    place_counts = count_entries(F.explode(F.split("athlete_location", ",")))
    totals = place_counts.groupBy("text").agg(F.sum("entries").alias("all_entries"))
    place_votes = lookup_join(place_counts, totals, ["text"]).withColumn(
        "vote", F.col("entries") / F.col("all_entries")
    )
    country_votes = count_entries(F.col(COUNTRY)).withColumn(
        "vote", F.lit(COUNTRY_NAME_VOTE)
    )
    votes = place_votes.drop("all_entries").unionByName(country_votes)
    return votes.groupBy("text", CODE).agg(
        F.min(COUNTRY).alias(COUNTRY), F.max("vote").alias("vote")
    )


def _generate_ngrams(locations: DataFrame, place_names: DataFrame) -> DataFrame:
    """Generate each location's distinct word n-grams, up to the word count of the longest place name."""
    max_tokens = place_names.agg(F.max(F.size(F.split("text", " ")))).first()[0] or 1
    tokens = F.col("words")
    ngrams = F.transform(
        tokens,
        lambda _, start: F.transform(
            F.sequence(F.lit(1), F.lit(max_tokens)),
            lambda length: F.array_join(F.slice(tokens, start + 1, length), " "),
        ),
    )
    tokenized = locations.select(
        "location", _tokenize("athlete_location").alias("words")
    )
    return tokenized.select(
        "location", F.explode(F.array_distinct(F.flatten(ngrams))).alias("text")
    )


def _fuzzy_match_votes(ngrams: DataFrame, name_votes: DataFrame) -> DataFrame:
    meets_min_length = (
        F.length("known_text") > F.col("edit_distance") * CHARACTERS_PER_EDIT
    )
    corrections = fuzzy_join(ngrams, name_votes).filter(meets_min_length)
    corrected = null_safe_join(ngrams, corrections, ["text"]).withColumn(
        "text", F.col("known_text")
    )
    return null_safe_join(corrected, name_votes, ["text"]).withColumn(
        "vote", F.col("vote") / F.pow(4, "edit_distance")
    )


def _select_top_country(votes: DataFrame, method: str) -> DataFrame:
    """Select the country with the most votes per location, breaking ties by lowest country code."""
    vote_totals = votes.groupBy("location", CODE).agg(
        F.min(COUNTRY).alias(COUNTRY),
        F.sum(F.col("vote").cast("decimal(18,9)")).cast("double").alias("votes"),
        F.max_by("text", F.struct("vote", F.length("text"), "text")).alias("evidence"),
    )
    top_countries = vote_totals.groupBy("location").agg(
        F.min_by(
            F.struct(*COUNTRY_COLUMNS, "evidence"), F.struct(-F.col("votes"), CODE)
        ).alias("winner"),
        F.try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
    )
    return top_countries.select(
        "location", "winner.*", F.lit(method).alias("method"), "confidence"
    )
