"""Test the prefix trie against a reference trie built node by node. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clubstats.llm import jobs, prefix_trie
from clubstats.llm.prefix_trie import build_trie, number_turns
from tests.llm.corpus import to_sorted_tuples, uses_python_udf, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def compute_reference_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    report = []

    def visit(conv_ids: list[int], depth: int, parent: int | None) -> tuple[int, int]:
        children, terminal_ids = defaultdict(list), []
        for conv_id in conv_ids:
            turns = conversations[conv_id]
            (children[turns[depth]] if len(turns) > depth else terminal_ids).append(
                conv_id
            )
        child_stats = [
            visit(child_conv_ids, depth + 1, conv_ids[0])
            for child_conv_ids in children.values()
        ]
        size = len(conversations[conv_ids[0]][depth - 1][1].encode()) if depth else 0
        leaf_count = sum(n for n, _ in child_stats) or 1
        saved_bytes = sum(n for _, n in child_stats) + (len(conv_ids) - 1) * size
        digest = hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        report.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaf_count,
                saved_bytes,
                digest,
            )
        )
        return leaf_count, saved_bytes

    if conversations:
        visit(sorted(conversations), 0, None)
    return report


def generate_turns(seed: int, num_conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            rng.choice(["user"] * 4 + [None]),
            rng.choice(["a", "éé", ""]),
        )
        for conv_id in rng.sample(range(2 * num_conversations), num_conversations)
        for turn in range(rng.randint(1, 11))
    ]


def test_small_trie_matches_hand_computed_result(spark):
    texts_by_conv = {
        9: ["hi", "yes"],
        10: ["hi", "yes"],
        3: ["hi"],
        -4: ["hi", "no", "é"],
        5: ["yo"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for turn, text in enumerate(texts)
    ]
    extra_conv_ids = spark.createDataFrame([(7,), (7,), (3,), (None,)], "conv_id long")
    trie = build_trie(
        number_turns(spark.createDataFrame(rows, TURN_SCHEMA)), extra_conv_ids
    )
    assert to_sorted_tuples(trie.nodes) == to_sorted_tuples(
        [
            (-4, 0, None, 6, 2, 3, 9, 0),
            (-4, 1, -4, 4, 2, 2, 9, 2),
            (-4, 2, -4, 1, 1, 1, 0, 2),
            (-4, 3, -4, 1, 0, 1, 0, 2),
            (9, 2, -4, 2, 0, 1, 3, 3),
            (5, 1, -4, 1, 0, 1, 0, 2),
        ]
    )
    assert to_sorted_tuples(trie.ends) == to_sorted_tuples(
        [(-4, 0, [7]), (-4, 1, [3]), (-4, 3, [-4]), (9, 2, [9, 10]), (5, 1, [5])]
    )
    assert not uses_python_udf(trie.nodes)


def test_edge_case_rows_in_small_blocks_match_reference_trie(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 3)
    monkeypatch.setattr(prefix_trie, "END_LIST_BITS", 2)
    lengths = {-1: 400, -2: 399, 900: 400}
    long_conv_rows = [
        (conv_id, turn, "user", "a")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    duplicate_conv_rows = [(conv_id, 0, "user", "a") for conv_id in range(-60, -10)]
    edge_case_rows = [
        (None, 0, "user", "a"),
        (901, 0, "ab", "c"),
        (902, 0, "a", "bc"),
        (903, None, None, None),
    ]
    rows = [
        *generate_turns(1, 200),
        *long_conv_rows,
        *duplicate_conv_rows,
        *edge_case_rows,
        *[(904, 0, "user", "x" * 1_000_000)] * 2,
    ]
    turns = number_turns(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA)).withColumn(
            "depth", F.lit(0)
        )
    )
    assert to_sorted_tuples(
        jobs.build_trie_report(build_trie(turns))
    ) == to_sorted_tuples(compute_reference_report(group_conversations(rows)))


def test_savings_use_provided_token_counts(spark):
    rows = [
        (conv_id, turn, "user", "hello", [7, None][turn])
        for conv_id in range(3)
        for turn in range(2)
    ]
    turns = number_turns(
        spark.createDataFrame(rows, f"{TURN_SCHEMA}, tokens int"), F.col("tokens")
    )
    assert to_sorted_tuples(
        build_trie(turns).nodes.select("depth", "saved_tokens")
    ) == [(0, 14), (1, 14), (2, 0)]


def test_empty_input_produces_no_root_node(spark):
    assert (
        jobs.build_trie_report(
            build_trie(number_turns(spark.createDataFrame([], TURN_SCHEMA)))
        ).collect()
        == []
    )


def test_job_matches_reference_trie_on_sample_data(spark, data_dir):
    rows = jobs.read_table(spark, data_dir, "conversations").collect()
    assert to_sorted_tuples(
        jobs.conversation_prefixes(spark, data_dir)
    ) == to_sorted_tuples(compute_reference_report(group_conversations(rows)))
