"""Compare ranked search with a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clubstats.llm import jobs, search
from clubstats.llm.search import (
    PostingList,
    RankingConfig,
    build_index,
    max_score_search,
    rank_documents,
)
from clubstats.sources.storage import stage
from tests.comparing import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import make_documents, to_sorted_tuples, with_conflicting_columns

QUERY_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(search.TERM_PATTERN, (text or "").encode().lower().decode())


def compute_reference_ranking(
    docs: list[tuple], queries: list[tuple], ranking: RankingConfig
) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(term_counts)
    total_length = sum(tf.total() for _, tf in term_counts)
    b = ranking.b_percent
    doc_freq = Counter(term for _, tf in term_counts for term in tf)

    def bm25_score(query_terms: list[str], tf: Counter) -> int:
        norm = 100 - b + b * tf.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + ranking.k1_tenths * norm))
            for term in query_terms
            if term in tf
        )

    terms_by_item, rows = defaultdict(list), []
    for item_id, text in set(queries):
        terms_by_item[item_id] += terms(text)
    for item_id, query_terms in terms_by_item.items():
        hits = [
            (doc_id, score)
            for doc_id, tf in term_counts
            if (score := bm25_score(query_terms, tf))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(hits[: ranking.top], start=1)
        ]
    return rows


def generate_skewed_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(top=3, short_share=0),
        RankingConfig(1, 0, 100, short_share=1),
        RankingConfig(5, 20, 75, 0.3),
    ],
)
def test_ranking_matches_reference_for_any_split_of_postings_segments_and_queries(
    spark, ranking
):
    texts = generate_skewed_texts(1, 400, 60) + ["w3 w17 w250"] * 200
    docs = list(zip(random.Random(2).sample(range(-300, 300), 600), texts))
    queries = list(
        enumerate([*generate_skewed_texts(3, 25, 9), "w0", "w0 w1 w1", "w250 w17"])
    )
    index = build_index(make_documents(spark, docs), segment_bytes=5000)
    ranked_df = rank_documents(
        index, spark.createDataFrame(queries, QUERY_SCHEMA), ranking, terms_per_block=40
    )
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(
        compute_reference_ranking(docs, queries, ranking)
    )


def test_persisted_index_handles_edge_case_documents_and_queries(spark):
    docs = [
        *(
            (1, None),
            (2, ""),
            (3, "?! _"),
            (None, "Apple pie"),
            (None, "apple PIE"),
            *[(4, "apple_pie")] * 2,
        ),
        *(
            (5, "Éclair éclair\xa0x 🍰 42"),
            (6, "a"),
            (7, "b"),
            (2**62 + 1, "pear " * 400_000 + "plum"),
        ),
    ]
    queries = [
        (1, "APPLE apple"),
        (1, "APPLE apple"),
        (1, "a"),
        (None, "plum"),
        (2, None),
        (3, ""),
        (4, "ab unknown"),
    ]
    queries += [(5, "Éclair 🍰"), (6, "éclair"), (7, "42-b")]
    index = stage(
        build_index(with_conflicting_columns(make_documents(spark, docs)).coalesce(2))
    )
    hits = rank_documents(
        index, with_conflicting_columns(spark.createDataFrame(queries, QUERY_SCHEMA))
    ).collect()
    assert to_sorted_tuples(hits) == to_sorted_tuples(
        compute_reference_ranking(docs, queries, RankingConfig())
    )
    assert {row.item_id for row in hits} == {1, None, 5, 7}


@pytest.mark.parametrize(
    "texts, queries", [([], [(1, "a")]), ([None, "..."], [(1, "a")]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_rows(spark, texts, queries):
    ranked_df = rank_documents(
        build_index(make_documents(spark, texts)),
        spark.createDataFrame(queries, QUERY_SCHEMA),
    )
    assert (ranked_df.columns, ranked_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_term_in_every_document_scores_zero(spark):
    index = build_index(make_documents(spark, ["the"] * 600 + ["the end"]))
    assert "Exchange" not in get_executed_plan(index)
    ranked_df = rank_documents(
        index, spark.createDataFrame([(1, "the"), (2, "the end")], QUERY_SCHEMA)
    )
    assert to_sorted_tuples(ranked_df.select("item_id", "doc_id")) == [(2, 600)]


def postings(impacts: dict[int, int]) -> PostingList:
    docs = sorted(impacts)
    return PostingList(
        max(impacts.values(), default=0),
        1,
        [*docs, math.inf],
        [impacts[doc] for doc in docs],
    )


@given(
    st.lists(st.dictionaries(st.integers(0, 29), st.integers(0, 6)), max_size=5),
    st.integers(1, 5),
)
def test_max_score_pruning_returns_exact_top_k(term_impacts, top_k):
    hits = []
    totals = sum(map(Counter, term_impacts), Counter())
    max_score_search(
        list(map(postings, term_impacts)), 1, hits, top_k, [-doc for doc in range(30)]
    )
    assert (
        sorted(hits) == sorted((score, -doc) for doc, score in totals.items())[-top_k:]
    )


def test_skips_long_posting_lists_once_accumulators_set_threshold():
    common = postings(dict.fromkeys(range(10_000), 1))
    accumulated = postings({70: 50, 5000: 40, 9000: 60})
    hits = []
    assert (
        max_score_search([accumulated, common, common], 50, hits, 2, range(10_000)) == 3
    )
    assert sorted(hits) == [(52, 70), (62, 9000)]


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.benchmark_matches(spark, data_dir),
        run_sql(jobs.BENCHMARK_MATCHES_SQL, data_dir),
    )
