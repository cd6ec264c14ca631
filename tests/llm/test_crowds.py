"""Tests for tiling high-frequency seeds. All word codes are synthetic."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from clubstats.llm.chaining import PassageConfig
from clubstats.llm.crowds import page_counts, build_tiles, build_tiles_by_endings
from clubstats.llm.holders import SeedOccurrences
from clubstats.llm.seeds import CODE_DTYPE

RULE, PAGE = PassageConfig(), 10
# A 30-word line in which words 11-15 form the seed.
SHARED_LINE = list(range(1, 31))


def make_seed_occurrences(
    spark, contexts_by_seed: dict[int, list[list[int]]], loose=lambda doc: True
):
    rows = [
        (doc, seed, RULE.reach, loose(doc), np.array(codes, CODE_DTYPE).tobytes())
        for seed, contexts in contexts_by_seed.items()
        for doc, codes in enumerate(contexts, start=seed)
    ]
    return spark.createDataFrame(
        rows, "doc long, seed long, at int, loose boolean, codes binary"
    )


def embed_shared_line(rng: random.Random, vocabulary: int = 1 << 30) -> list[int]:
    filler = rng.choices(range(100, 100 + vocabulary), k=135)
    return filler[:70] + SHARED_LINE + filler[70:]


def list_candidate_pairs(tiles: list) -> list[tuple[int, int]]:
    sources_by_tile = defaultdict(list)
    for row in tiles:
        sources_by_tile[row.tile] += [row.doc] * row.offered
    return [
        (row.doc, source)
        for row in tiles
        if row.loose
        for source in sources_by_tile[row.tile]
    ]


def test_tiles_cover_each_pair_once_and_replicate_only_the_small_side(spark):
    occurrences = make_seed_occurrences(
        spark, {0: [SHARED_LINE] * 200}, loose=lambda doc: doc < 7
    )
    tiles = build_tiles(
        occurrences.join(occurrences.groupBy("seed").agg(*page_counts(PAGE)), "seed"),
        "seed",
    ).collect()
    assert sorted(list_candidate_pairs(tiles)) == [
        (doc, source) for doc in range(7) for source in range(200)
    ]
    assert len(tiles) == 200 + 7 * 19


def test_replication_scales_linearly_with_occurrence_count(spark):
    def generate_contexts(count: int) -> list[list[int]]:
        """Generate contexts where one in 50 matches the previous one for 22 words after the shared line."""
        contexts = [embed_shared_line(rng) for _ in range(count)]
        for doc in range(1, count, 50):
            contexts[doc][100:122] = contexts[doc - 1][100:122]
        return contexts

    rng = random.Random(1)
    tiles = build_tiles_by_endings(
        make_seed_occurrences(
            spark, {0: generate_contexts(300), 10_000: generate_contexts(3000)}
        ),
        RULE,
        PAGE,
    )
    row_counts = dict(tiles.groupBy(F.col("doc") >= 10_000).count().collect())
    assert row_counts[False] <= 300 * 0.12 and row_counts[True] == 3000 * 0.12


def test_candidate_pairs_include_all_aligned_pairs(spark):
    def make_near_duplicate(codes: list[int]) -> list[int]:
        start = rng.randrange(40, 70)
        end = rng.randrange(100, 130)
        duplicate = embed_shared_line(rng)
        duplicate[start:end] = [
            code if code in SHARED_LINE or rng.random() > 0.1 else 99
            for code in codes[start:end]
        ]
        return duplicate

    rng = random.Random(2)
    originals = [embed_shared_line(rng) for _ in range(45)]
    contexts_by_seed = {
        0: [*originals, *map(make_near_duplicate, originals)],
        1000: [make_near_duplicate(originals[0]) for _ in range(30)],
        2000: [embed_shared_line(rng, vocabulary=2) for _ in range(20)],
    }
    candidate_pairs = set(
        list_candidate_pairs(
            build_tiles_by_endings(
                make_seed_occurrences(
                    spark, contexts_by_seed, loose=lambda doc: doc % 7 > 0
                ),
                RULE,
                4,
            ).collect()
        )
    )
    for seed, contexts in contexts_by_seed.items():
        codes = [np.array(context, CODE_DTYPE) for context in contexts]
        occurrences = SeedOccurrences(
            codes, [RULE.reach] * len(contexts), np.ones(len(contexts), bool), RULE
        )
        pairs = [
            (target, source)
            for target in range(len(contexts))
            if (seed + target) % 7
            for source in range(target)
        ]
        aligned_pairs = {
            (seed + target, seed + source)
            for target, source in pairs
            if occurrences._passage(target, source)
        }
        assert aligned_pairs and aligned_pairs <= candidate_pairs
    assert (2, 1) not in candidate_pairs
