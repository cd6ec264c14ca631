from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clubstats.llm import jobs
from clubstats.llm.exact_dedup import (
    _split_unique_and_candidates,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from clubstats.llm.sieve import MAX_BYTES_SETTING
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

LONG_TEXT = generate_text(1, 40_000)
ROWS = [
    *[(1, "Same Text"), (5, "sAME tEXT"), (5, "sAME tEXT"), (None, "same text")],
    *[(6, "Émile"), (7, "émile"), (8, "éMILE")],
    *[(9, None), (10, ""), (11, " ")],
    *[(12, LONG_TEXT + "a"), (13, LONG_TEXT + "b"), (14, LONG_TEXT + "A")],
    (None, "no id"),
]


@pytest.mark.parametrize("prefix_chars", [1, 64])
def test_marks_duplicate_groups_and_keeps_highest_id(spark, prefix_chars):
    marked = mark_exact_duplicates(
        with_conflicting_columns(make_documents(spark, ROWS)), prefix_chars
    )
    assert to_sorted_tuples(
        marked.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_sorted_tuples(
        [
            *[(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True), (None, 5, 4, False)],
            *[(6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True)],
            *[(9, 10, 2, False), (10, 10, 2, True), (11, 11, 1, True)],
            *[(12, 14, 2, False), (13, 13, 1, True), (14, 14, 2, True)],
            (None, None, 1, True),
        ]
    )


def test_marked_output_can_omit_id_and_text_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    projected = mark_exact_duplicates(docs, keep=["a.b"])
    assert projected.columns == ["a.b", "keep_id", "group_size", "kept"]
    assert to_sorted_tuples(projected) == to_sorted_tuples(
        mark_exact_duplicates(docs).select("`a.b`", *projected.columns[1:])
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    expected_rows = [ROWS[i] for i in (1, 4, 6, 8, 9, 11, 12, 13)]
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(make_documents(spark, ROWS))
    )
    expected = with_conflicting_columns(make_documents(spark, expected_rows))
    assert deduplicated.columns == expected.columns and to_sorted_tuples(
        deduplicated
    ) == to_sorted_tuples(expected)


def test_only_duplicate_candidates_are_fully_hashed(spark):
    texts = [
        "own length",
        "one prefix here",
        "two prefix here",
        "shared, end a!",
        "shared, end b!",
    ]
    _, candidates = _split_unique_and_candidates(
        make_documents(spark, texts), prefix_chars=6
    )
    assert sorted(row.row.doc_id for row in candidates.collect()) == [3, 4]


@pytest.mark.parametrize("filter_bytes", ["128", "1000000"])
def test_deduplicates_skewed_group_and_many_pairs(
    spark, many_partitions, configure, filter_bytes
):
    configure({MAX_BYTES_SETTING: filter_bytes})
    text = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'copy' WHEN id < 15000 THEN string(id div 3) ELSE string(id) END"
    )
    deduplicated = drop_exact_duplicates(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert (
        deduplicated.count() == 15_001
        and deduplicated.filter("text = 'copy'").first().doc_id == 29_997
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_sql_and_uses_no_python_udf(spark, data_dir):
    marked = jobs.exact_duplicates(spark, data_dir)
    assert not uses_python_udf(marked)
    assert_same_rows(marked, run_sql(jobs.EXACT_DUPLICATES_SQL, data_dir))

    groups = defaultdict(list)
    for doc_id, text in (
        jobs.read_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert to_sorted_tuples(marked.drop("text_sha256")) == to_sorted_tuples(expected)
