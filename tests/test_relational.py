import pytest
from pyspark.sql import functions as F

from clubstats.operators import relational
from clubstats.schemas import DOUBLE, TEXT, schema
from tests.comparing import get_executed_plan
from tests.samples import to_multiset, make_df

ROWS = "k string, v int"


def test_upsert_matches_null_keys_to_null_but_not_empty_string(spark):
    history_df = make_df(
        spark, ROWS, [(None, 1), (None, 2), ("", 3), ("a", 4), ("a", 4)]
    )
    batch_df = make_df(spark, ROWS, [(None, 9), ("b", 8)])
    merged_df = relational.upsert_by_key(history_df, batch_df, ["k"])
    assert to_multiset(merged_df) == to_multiset(
        [(None, 9), ("b", 8), ("", 3), ("a", 4), ("a", 4)]
    )
    assert to_multiset(
        relational.upsert_by_key(merged_df, batch_df, ["k"])
    ) == to_multiset(merged_df)


def test_full_join_keeps_one_key_column(spark):
    left_df = make_df(spark, ROWS, [("a", 1), (None, 2)])
    right_df = make_df(spark, "k string, w int", [("b", 3), (None, 4)])
    assert to_multiset(
        relational.null_safe_join(left_df, right_df, ["k"], "full")
    ) == to_multiset([("a", 1, None), ("b", None, 3), (None, 2, 4)])


def test_conform_to_schema_orders_casts_and_adds_missing_columns(spark):
    target_schema = schema(v=DOUBLE, absent=TEXT)
    conformed_df = relational.conform_to_schema(
        make_df(spark, ROWS, [("a", 1)]), target_schema
    )
    assert conformed_df.schema == target_schema
    assert to_multiset(conformed_df) == to_multiset([(1.0, None)])


def test_duplicate_keys_raise_error_naming_dataset_and_key(spark):
    relational.require_unique(
        make_df(spark, ROWS, [("a", 1), (None, 1)]), ["k"], "the batch"
    )
    with pytest.raises(
        relational.DuplicateKeyError,
        match="the batch has 2 rows with the key {'k': None}",
    ):
        relational.require_unique(
            make_df(spark, ROWS, [(None, 1), (None, 2)]), ["k"], "the batch"
        )


def test_lookup_join_splits_skewed_key_even_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(20_000, numPartitions=8).withColumn("k", join_key)
    joined_df = relational.lookup_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)
