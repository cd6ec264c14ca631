"""Compare the partitioned scans with plain Python on skewed data, where one group holds over half the rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from clubstats.operators import ordering
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = random.Random(1)
ROWS = [
    (
        row_id,
        _random.choice(["hot"] * 6 + ["a", "b", "", None]),
        _random.choice([0, 0, _random.randrange(-50, 50)]),
    )
    for row_id in range(600)
] + [(600, "alone", 7), (601, "pair", 1), (602, "pair", 4)]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id int, g string, v int", ROWS).repartition(5)


def get_group_rows(group):
    return [(row_id, value) for row_id, g, value in ROWS if g == group]


def collect_by_id(df, column):
    return dict(df.select("id", column).collect())


def test_row_numbers_within_groups(rows):
    numbered_df = ordering.with_row_number(rows, "n", ["g"], [F.desc("id")])
    assert collect_by_id(numbered_df, "n") == {
        i: sum(other_id >= i for other_id, _ in get_group_rows(g)) for i, g, _ in ROWS
    }


def test_row_number_splits_skewed_group_across_tasks(rows):
    numbered_df = ordering.with_row_number(rows, "n", ["g"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.g == "hot"}) > 1


def test_global_sort_assigns_consecutive_row_numbers(rows):
    numbered_df = ordering.sort_with_row_number(rows, "n", ["id"], start=2)
    assert [(row.id, row.n) for row in numbered_df.collect()] == [
        (i, i + 2) for i, _, _ in ROWS
    ]


def test_preceding_maximum(rows):
    result_df = ordering.with_preceding_max(rows, "best", F.col("v"), ["g"], ["id"])
    expected = {
        i: max((v for other_id, v in get_group_rows(g) if other_id < i), default=None)
        for i, g, _ in ROWS
    }
    assert collect_by_id(result_df, "best") == expected


def test_previous_row(rows):
    result_df = ordering.with_previous_row(rows, "before", ["v"], ["g"], ["id"])
    expected = {
        i: max(
            (other_row for other_row in get_group_rows(g) if other_row[0] < i),
            default=None,
        )
        for i, g, _ in ROWS
    }
    assert collect_by_id(result_df, "before") == expected


def test_ties_share_competition_rank(rows):
    ranked_df = ordering.with_competition_rank(rows, "standing", ["g"], "v")
    assert collect_by_id(ranked_df, "standing") == {
        i: 1 + sum(other_value > v for _, other_value in get_group_rows(g))
        for i, g, v in ROWS
    }


def test_dense_rank_has_no_gaps(rows):
    ranked_df = ordering.with_dense_rank(rows, "rank", ["g"], ["v"])
    assert collect_by_id(ranked_df, "rank") == {
        i: len(
            {other_value for _, other_value in get_group_rows(g) if other_value <= v}
        )
        for i, g, v in ROWS
    }


def test_exact_medians(rows):
    expected = {
        g: statistics.median(v for _, v in get_group_rows(g)) for _, g, _ in ROWS
    }
    assert (
        dict(ordering.exact_medians(rows, "median", "v", ["g"]).collect()) == expected
    )
    expected = {
        g: statistics.median(row_id for row_id, _ in get_group_rows(g))
        for _, g, _ in ROWS
    }
    assert (
        dict(ordering.exact_medians(rows, "median", "id", ["g"]).collect()) == expected
    )


def test_medians_are_exact_despite_quantile_sketch_error(spark):
    sizes = [*range(1, 120), 200_000, 200_001]
    groups_df = make_df(spark, "size int", [(size,) for size in sizes])
    values_df = groups_df.withColumn("n", F.explode(F.sequence(F.lit(1), "size")))
    medians_df = ordering.exact_medians(
        values_df.repartition(7), "median", "n", ["size"]
    )
    assert dict(medians_df.collect()) == {size: (size + 1) / 2 for size in sizes}


def test_empty_input(rows):
    assert ordering.sort_with_row_number(rows.limit(0), "n", ["id"]).collect() == []
    assert (
        ordering.with_competition_rank(rows.limit(0), "standing", ["g"], "v").collect()
        == []
    )
