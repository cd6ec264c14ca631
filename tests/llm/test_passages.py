import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clubstats.llm import chaining, jobs
from clubstats.llm.chaining import (
    ANCHOR_GAIN,
    _edit_distance,
    align_chain,
    chain_anchors,
)
from clubstats.llm.holders import SeedOccurrences, find_nearest_anchors
from clubstats.llm.passages import PassageConfig, find_passages, remove_passages
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
    words,
)


@given(
    st.dictionaries(st.integers(0, 300), st.integers(0, 300), min_size=1, max_size=25)
)
def test_first_chain_score_matches_exhaustive_predecessor_search(positions):
    anchors = sorted(positions.items())
    best_scores = []
    for x, y in anchors:
        candidate_scores = [
            score - (x - px) - (y - py)
            for (px, py), score in zip(anchors, best_scores)
            if py < y
        ]
        best_scores.append(ANCHOR_GAIN + max([0, *candidate_scores]))
    chains = chain_anchors(anchors)
    assert ANCHOR_GAIN * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores
    )
    assert sorted(sum(chains, [])) == anchors
    assert all(
        a[0] < b[0] and a[1] < b[1]
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )


@given(*[st.lists(st.integers(0, 3), max_size=20)] * 2)
def test_edit_distance_matches_reference_levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    assert _edit_distance(a, b) == row[-1]


@given(*[st.lists(st.integers(0, 1), max_size=30)] * 2, st.integers(-30, 30))
def test_nearest_anchors_match_brute_force(target, source, shift):
    matches = (
        [y for y in range(len(source) - 2) if source[y : y + 3] == target[x : x + 3]]
        for x in range(len(target))
    )
    expected = [
        (x, min((abs(y - x - shift), y) for y in ys)[1])
        for x, ys in enumerate(matches)
        if ys
    ]
    assert find_nearest_anchors(target, source, 3, shift) == expected


@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_early_termination_preserves_best_extension(vocabulary):
    rng = random.Random(vocabulary)
    for _ in range(2000):
        a = rng.choices(range(vocabulary), k=rng.randrange(25))
        b = [
            new_word
            for word in a
            for new_word in rng.choices([[word], [], [-1], [word, -1]], [7, 1, 1, 1])[0]
        ]
        best_score, best_extension = 0, (0, 0, 0)
        for edits, wavefront in enumerate(chaining._iter_wavefronts(a, b)):
            matched, *ends = max(
                (min(pos, pos - diagonal), pos, pos - diagonal)
                for diagonal, pos in wavefront.items()
            )
            if (
                score := matched - chaining.EDIT_PENALTY * edits
            ) < best_score - chaining.EXTENSION_DROP:
                break
            if score > best_score:
                best_score, best_extension = score, (*ends, edits)
        assert chaining._extend_alignment(a, b) == best_extension


def test_exact_fuzzy_and_moved_passages(spark):
    passage = words(1, 100)
    other_passage = words(2, 50)
    fuzzy = [
        *passage[:20],
        "changed",
        *passage[21:50],
        "added",
        *passage[50:70],
        *passage[72:],
    ]
    noisy = [word if i % 3 else "noise" for i, word in enumerate(passage)]
    texts = [
        words(3, 30) + passage + words(4, 40) + other_passage,
        words(5, 7) + [word.replace("a", "A") + "," for word in passage] + words(6, 9),
        words(7, 11) + fuzzy + words(8, 5),
        other_passage + words(9, 20) + passage + words(10, 20) + passage,
        other_passage[:49] + words(11, 60),
        noisy,
        words(12, 60) * 2,
    ]
    assert to_sorted_tuples(
        find_passages(make_documents(spark, list(map(" ".join, texts))))
    ) == to_sorted_tuples(
        [
            (1, 0, 7, 107, 30, 130, 0),
            (2, 0, 11, 110, 30, 130, 4),
            *[
                (3, 0, 0, 50, 170, 220, 0),
                (3, 0, 70, 170, 30, 130, 0),
                (3, 0, 190, 290, 30, 130, 0),
            ],
        ]
    )


def test_finds_duplicate_when_all_seeds_first_occur_in_shorter_excerpts(spark):
    passage = words(1, 52)
    excerpts = [passage[start : start + 25] for start in range(0, 35, 5)]
    texts = [
        *excerpts,
        words(2, 9) + passage,
        passage + words(3, 9),
        ["la"] * 500,
        ["la"] * 300,
    ]
    matches = find_passages(make_documents(spark, list(map(" ".join, texts)))).select(
        "doc_id", "source_id", "start", "end"
    )
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        [(8, 7, 0, 52), (10, 9, 0, 300)]
    )


def changed(passage: list[str], *positions: int) -> list[str]:
    return [f"changed{i}" if i in positions else word for i, word in enumerate(passage)]


def test_respects_gap_limits_and_distinguishes_punctuation(spark):
    small_gap = words(1, 103)
    late_gap = words(2, 400)
    wide_gap = words(3, 230)
    weak_match = words(4, 110)
    texts = [
        *[
            small_gap,
            changed(small_gap, *range(45, 58)),
            late_gap,
            changed(late_gap, *range(320, 355)),
        ],
        *[
            wide_gap,
            changed(wide_gap, *range(100, 130)),
            weak_match,
            changed(weak_match, *range(40, 70)),
        ],
        *[["-"] * 60, "{ } ; == ( )".split() * 10],
    ]
    matches = find_passages(make_documents(spark, list(map(" ".join, texts)))).select(
        "doc_id", "start", "end", "edits"
    )
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        [(1, 0, 103, 13), (3, 0, 400, 35), (5, 0, 100, 0), (5, 130, 230, 0)]
    )


def test_finds_near_duplicate_when_all_seeds_first_occur_in_shorter_excerpts(spark):
    short_passage = words(1, 60)
    late_edit_passage = words(2, 54)
    long_passage = words(3, 400)
    texts = [
        *[
            short_passage[:35],
            short_passage[25:],
            short_passage,
            changed(short_passage, 30),
        ],
        *[late_edit_passage[:49], late_edit_passage, changed(late_edit_passage, 49)],
        *[long_passage[start : start + 40] for start in range(0, 380, 20)],
        *[words(4, 100) + long_passage, changed(long_passage, *range(30, 400, 30))],
    ]
    expected = [
        (3, 2, 0, 60, 0, 60, 1),
        (6, 5, 0, 54, 0, 54, 1),
        (27, 26, 0, 400, 100, 500, 13),
    ]
    assert to_sorted_tuples(
        find_passages(make_documents(spark, list(map(" ".join, texts))))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("crowd", [1, 100], ids=["by endings", "by pages"])
def test_finds_source_on_any_page_despite_high_frequency_seeds(
    spark, many_partitions, monkeypatch, crowd
):
    monkeypatch.setattr("clubstats.llm.passages.CROWD_PAGES", crowd)
    monkeypatch.setattr("clubstats.llm.passages.PLACES_PER_PAGE", 40, raising=False)
    passage = words(1, 60)
    excerpts = [
        words(10 + n, 20) + (passage[:35], passage[25:])[n % 2] + words(1000 + n, 20)
        for n in range(300)
    ]
    texts = [*excerpts, passage, *(changed(passage, pos) for pos in range(20, 40))]
    expected = [(n, 300, 0, 60, 0, 60, 1) for n in range(301, 321)]
    assert to_sorted_tuples(
        find_passages(make_documents(spark, list(map(" ".join, texts))))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("vocabulary", [4, 30, 10_000])
def test_prefilters_keep_all_occurrences_that_align_through_seed(vocabulary):
    rng = random.Random(vocabulary)
    config = PassageConfig()
    seed = [1, 2, 3, 4, 5]
    original = [rng.choices(range(vocabulary), k=60) for _ in range(2)]

    def apply_random_edits(context: list[int]) -> list[int]:
        edit_options = (
            [[word], [], [rng.randrange(vocabulary)], [word, word]]
            for word in context[: rng.randrange(60)]
        )
        return [
            word
            for options in edit_options
            for word in rng.choices(options, [30, 1, 1, 1])[0]
        ]

    contexts = [list(map(apply_random_edits, original)) for _ in range(120)]
    codes = [left[::-1] + seed + right for left, right in contexts]
    seed_offsets = [len(left) for left, _ in contexts]
    occurrences = SeedOccurrences(
        [np.array(seq, np.uint32) for seq in codes],
        seed_offsets,
        np.ones(len(codes), bool),
        config,
    )
    for target, seq in enumerate(codes):
        spans = (
            next(
                align_chain(
                    [(seed_offsets[target], seed_offsets[n])],
                    seq,
                    codes[n],
                    config.reach,
                )
            )
            for n in range(target)
        )
        candidates = occurrences._close_enough(
            target, occurrences._sharing_an_ending(target, target)
        )
        assert {n for n, span in enumerate(spans) if config.accepts(span)} <= set(
            candidates
        )


def test_common_passage_yields_one_match_per_document(spark, many_partitions):
    texts = [
        f"{generate_text(n, 20)} {generate_text(1000, 60)} {generate_text(2000 + n, 20)}"
        for n in range(400)
    ]
    expected = [(n, 0, 20, 80, 20, 80, 0) for n in range(1, 400)]
    assert to_sorted_tuples(
        find_passages(make_documents(spark, texts))
    ) == to_sorted_tuples(expected)


def test_removes_passages_from_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f" before\n{passage}\nafter "),
        (None, passage),
        (3, None),
        (4, ""),
    ]
    cleaned = remove_passages(
        with_conflicting_columns(
            make_documents(spark, [*rows, (5, long_text), (6, f"{long_text} end")])
        )
    )
    report = cleaned.select(
        "doc_id", "text", "shares_passage", "removed_words", "passages.source_id"
    )
    assert to_sorted_tuples(report) == to_sorted_tuples(
        [
            *[(1, passage, True, 0, [])] * 2,
            *[(2, " before\nafter ", True, 60, [1]), (None, "", True, 60, [1])],
            *[(3, None, False, 0, []), (4, "", False, 0, [])],
            *[(5, long_text, True, 0, []), (6, "end", True, 40_000, [5])],
        ]
    )
    assert cleaned.first()["row"] == "my row"


def test_empty_input_and_invalid_config(spark):
    assert remove_passages(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        PassageConfig(min_words=10)


def assert_exact_duplicates_removed(rows: list, cleaned: list) -> None:
    """Check removed passages against a brute-force lookup of every 50-word window in all earlier documents."""
    passages = {row.doc_id: row.passages for row in cleaned}
    seen = set()
    for doc_id, text in sorted(rows):
        tokens = (text or "").split()
        windows = [hash(tuple(tokens[i : i + 50])) for i in range(len(tokens) - 49)]
        removed_positions = {
            i for passage in passages[doc_id] for i in range(passage.start, passage.end)
        }
        for i in (i for i, window in enumerate(windows) if window in seen):
            keep_mask = "".join(
                ".k"[pos not in removed_positions] for pos in range(i, i + 50)
            )
            assert "k" * PassageConfig().window not in keep_mask
        seen.update(windows)


def test_deduplicates_overlapping_excerpts(spark):
    rng, original = random.Random(1), words(1, 400)
    spans = [(rng.randrange(350), rng.randrange(20, 75)) for _ in range(80)]
    rows = [
        (n, " ".join(words(10 + n, 8) + original[start:][:size]))
        for n, (start, size) in enumerate(spans)
    ]
    assert_exact_duplicates_removed(
        rows, remove_passages(make_documents(spark, rows)).collect()
    )


def test_job_removes_all_exact_duplicates_and_preserves_other_text(spark, data_dir):
    texts = dict(jobs.read_table(spark, data_dir).select("doc_id", "text").collect())
    cleaned = jobs.deduplicated_passages(spark, data_dir).collect()
    assert_exact_duplicates_removed(list(texts.items()), cleaned)
    for row in cleaned:
        assert row.passages or row.text == texts[row.doc_id]
        assert (
            len((row.text or "").split())
            == len((texts[row.doc_id] or "").split()) - row.removed_words
        )
        for passage in row.passages:
            assert passage.source_id < row.doc_id and passage.end - passage.start >= 50
