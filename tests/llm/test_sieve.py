from pyspark.sql import functions as F

from clubstats.llm.sieve import (
    MAX_BYTES_SETTING,
    apply_bloom_filter,
    mark_bloom_matches,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), ["id"])
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 != 0)
    ).first()
    assert true_positives == 5000 and false_positives < 450


def test_saturated_bloom_filter_has_no_false_negatives(spark, configure):
    configure({MAX_BYTES_SETTING: "128"})
    df = spark.range(5000).select(F.nullif("id", F.lit(2)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 2 = 0")
    assert mark_bloom_matches(keys_df, keys_df, ["id"]).filter("maybe").count() == 2500


def test_int_keys_match_long_keys(spark):
    assert (
        apply_bloom_filter(
            spark.range(9), spark.range(9).select(F.col("id").cast("int")), ["id"]
        ).count()
        == 9
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), ["id"]).isEmpty()
