import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clubstats.llm import arrays, jobs
from clubstats.llm.gray_index import gray_rank, find_spanning_edges
from clubstats.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(
        [fingerprint % (1 << 64) for fingerprint in fingerprints], np.uint64
    )
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance)
            )
        )
    )


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = np.arange(num_nodes)
    for a, b in edges:
        if labels[a] != labels[b]:
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b c",
        "É é b\x0bc\x1cd E f",
        "a a a a a b",
        "a b c d e",
        generate_text(1, 70_000),
    ]
    fingerprints = [
        row[0] % (1 << 64)
        for row in make_documents(spark, texts).select(simhash()).collect()
    ]
    assert fingerprints == list(map(plain_simhash, texts))


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    df = spark.range(64).select(F.shiftleft("id", 58).alias("bits"))
    ordered = [
        row.bits % (1 << 64) for row in df.orderBy(gray_rank(F.col("bits"))).collect()
    ]
    assert ordered[0] == 0 and {
        (a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])
    } == {1}


@pytest.mark.parametrize(
    ("distance", "blocks", "page_size"),
    [(4, None, 2048), (4, 5, 8), (2, 4, 40), (0, None, 64)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, blocks, page_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
            fingerprints.add(value)
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 7)))
        for _ in range(700)
    }
    fingerprints = [value - (1 << 63) for value in fingerprints]

    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edge_rows = find_spanning_edges(df, distance, blocks, page_size).collect()
    edges = [(fingerprints.index(a), fingerprints.index(b)) for a, b in edge_rows]
    assert label_connected_components(
        len(fingerprints), edges
    ) == label_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, distance)
    )


def test_finds_injected_pairs_when_task_processes_many_slices(spark, monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4096)
    variant_expr = "xxhash64(id - 1) ^ shiftleft(15L, int(id % 59))"
    df = spark.range(20_000).selectExpr(
        f"if(id % 100 = 1, {variant_expr}, xxhash64(id)) AS fingerprint"
    )
    assert (
        to_sorted_tuples(find_spanning_edges(df, 4).selectExpr("bit_count(a ^ b)"))
        == [(4,)] * 200
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    assert (
        find_spanning_edges(spark.range(1024).toDF("fingerprint"), 4).count() < 5 * 1024
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(2, 3000)
    rows = [
        (7, text),
        (3, text + " end"),
        (None, text),
        (4, "twice"),
        (4, "twice"),
        (4, "other"),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, (None, "no id")]))
    assert to_sorted_tuples(
        group_near_duplicates(docs).drop("fingerprint")
    ) == to_sorted_tuples(
        [
            (7, 3, 3),
            (3, 3, 3),
            (None, 3, 3),
            (4, 4, 2),
            (4, 4, 2),
            (4, 4, 1),
            (9, 8, 2),
            (8, 8, 2),
            (None, None, 1),
        ]
    )
    expected = [
        (3, text + " end"),
        (4, "twice"),
        (4, "other"),
        (8, " "),
        (None, "no id"),
    ]
    assert to_sorted_tuples(drop_near_duplicates(docs)) == to_sorted_tuples(
        with_conflicting_columns(make_documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_all_pairs_reference(spark, data_dir):
    rows = jobs.read_table(spark, data_dir).orderBy("doc_id").collect()
    fingerprints = [plain_simhash(row.text) for row in rows]
    roots = label_connected_components(len(rows), find_close_pairs(fingerprints, 4))
    expected = [
        (row.doc_id, f"{fp:016x}", rows[root].doc_id)
        for row, fp, root in zip(rows, fingerprints, roots)
    ]
    assert to_sorted_tuples(
        jobs.near_duplicate_groups(spark, data_dir).drop("group_size")
    ) == to_sorted_tuples(expected)
