from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubstats.llm import jobs
from clubstats.llm.mixing import (
    LANDING_SIZE,
    _flight_phase,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def get_totals_by_source(plan):
    totals = plan.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.sum("copies")
    )
    return {source: tuple(metrics) for source, *metrics in totals.collect()}


def weights(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "source string, weight int")


@pytest.mark.parametrize(
    "sizes", [[900, *range(70, 10, -2)], [7] * 30, [500, *[3] * 29], [0] * 30]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, rng = np.array(sizes, float), np.random.default_rng(1)
    samples = np.array(
        [_flight_phase(np.full(len(sizes), 0.3), sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ sizes, 0.3 * sizes.sum()) and np.allclose(
        samples.sum(axis=1), 0.3 * len(sizes)
    )
    assert (samples % 1 != 0).sum(axis=1).max() <= LANDING_SIZE
    assert np.abs(samples.mean(axis=0) - 0.3).max() < 0.045


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = spark.createDataFrame(
        [(1, "", source) for source in ("b", None, "B", "é", "a", "a")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_over_repeat_limit_is_redistributed(spark):
    counts = {"tiny": 1, "small": 10, "large": 60, None: 24, "unwanted": 5}
    rows = [
        (doc_id, "w " * 10, source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    weight_rows = [
        ("tiny", 10),
        ("small", 2),
        ("large", 1),
        ("large", 2),
        (None, 1),
        ("unwanted", None),
        ("absent", 9),
    ]
    totals = get_totals_by_source(
        plan_mix(
            spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA),
            weights(spark, weight_rows),
        )
    )
    assert totals == {
        "tiny": (30, 30, 3),
        "small": (300, 300, 30),
        "large": (502.5, 500, 50),
        None: (167.5, 170, 17),
        "unwanted": (0, 0, 0),
    }


def test_multi_block_source_is_balanced_deterministically(spark):
    docs = spark.range(24_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 7 * (F.col("id") % 11)).cast("int")).alias(
            "text"
        ),
        F.lit("hot").alias("source"),
    )
    plans = [
        plan_mix(df, weights(spark, [("hot", 1)]), share=0.37)
        for df in (docs, docs.repartition(3))
    ]
    target, sampled_size, copies = get_totals_by_source(plans[0])["hot"]
    assert (
        abs(sampled_size - target) <= 2 and abs(copies - 0.37 * 24_000) <= LANDING_SIZE
    )
    assert to_sorted_tuples(plans[0]) == to_sorted_tuples(plans[1])


def test_edge_case_rows_are_mixed_as_planned(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "b"),
        *[(3, "p q r", None)] * 20,
        (4, "w " * 200_000, "c"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA)
    )
    source_weights = weights(spark, [("a", 1), ("b", 5), (None, 1)])
    share = 36 / 200_062
    assert get_totals_by_source(plan_mix(docs, source_weights, share)) == {
        "a": (0, 0, 0),
        "b": (6, 6, 3),
        None: (pytest.approx(30), 30, 10),
        "c": (0, 0, 0),
    }
    expected = spark.createDataFrame(
        [rows[2]] * 3 + [rows[3]] * 10, SOURCED_DOCUMENT_SCHEMA
    )
    assert to_sorted_tuples(
        mix_sources(docs, source_weights, share)
    ) == to_sorted_tuples(with_conflicting_columns(expected))


def test_empty_input(spark):
    docs = spark.createDataFrame([], SOURCED_DOCUMENT_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).isEmpty()


def test_job_meets_every_target_within_tolerance(spark, data_dir):
    plan = jobs.source_mix(spark, data_dir)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size"),
        run_sql(jobs.DOCUMENT_SIZES_SQL, data_dir),
    )
    assert plan.filter("taken > 3 * size").isEmpty()
    targets, sampled_sizes, _ = zip(*get_totals_by_source(plan).values())
    assert sum(targets) == pytest.approx(plan.agg(F.sum("size")).first()[0])
    assert sampled_sizes == pytest.approx(targets, rel=0.01)

    sizes = dict(plan.select("source", "source_size").distinct().collect())
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_limit := [
                name
                for name, weight in uncapped_weights.items()
                if weight * size_per_weight > 3 * sizes[name]
            ]
        ):
            break
        capped_targets |= {
            name: 3 * sizes[name] for name in over_limit if uncapped_weights.pop(name)
        }
    expected = capped_targets | {
        name: weight * size_per_weight for name, weight in uncapped_weights.items()
    }
    assert dict(plan.select("source", "target").distinct().collect()) == pytest.approx(
        expected
    )
