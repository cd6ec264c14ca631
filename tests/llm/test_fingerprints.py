import statistics
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from clubstats.llm.fingerprints import MinHash, fingerprint_to_hex, with_fingerprints
from tests.comparing import get_executed_plan
from tests.llm.corpus import (
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)


def jaccard(left: list[str], right: list[str]) -> float:
    a, b = (
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))}
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(
    spark, pairs: list[tuple[list[str], list[str]]], minhash: MinHash = MinHash()
) -> list[float]:
    texts = spark.createDataFrame(
        [tuple(map(" ".join, pair)) for pair in pairs], "a string, b string"
    )
    return [
        row[0]
        for row in texts.select(
            minhash.likeness(*map(minhash.fingerprint, "ab"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=16)]
)
@pytest.mark.parametrize("length", [9, 60, 1500])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(
    spark, minhash, length
):
    shared_length = length * 3 // 4
    pairs = [
        (
            words(n, length),
            words(n, shared_length) + words(1000 + n, length - shared_length),
        )
        for n in range(60)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, pairs, minhash), pairs)
    ]
    assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < 0.06


@pytest.mark.parametrize("length", [1, 300])
def test_unrelated_texts_have_low_similarity(spark, length):
    assert (
        max(
            estimate_similarities(
                spark, [(words(n, length), words(1000 + n, length)) for n in range(100)]
            )
        )
        < 0.08
    )


def test_fingerprints_edge_case_documents(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "One  two"),
        (None, "one\ttwo"),
        (5, long_text),
        (5, long_text),
        (6, "two one"),
    ]
    fingerprinted = with_fingerprints(
        with_conflicting_columns(make_documents(spark, rows))
    )
    fingerprints = [
        row[0]
        for row in fingerprinted.select(fingerprint_to_hex("fingerprint")).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
        7,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert with_fingerprints(make_documents(spark, [])).isEmpty()


def test_similarity_of_identical_and_null_fingerprints(spark):
    fingerprinted = with_fingerprints(make_documents(spark, ["a b c"]))
    null_fingerprint = F.lit(None).cast("array<long>")
    similarities = (
        MinHash().likeness("fingerprint", other)
        for other in ("fingerprint", null_fingerprint)
    )
    assert tuple(fingerprinted.select(*similarities).first()) == (1.0, None)


def test_plan_has_no_python_udf_or_shuffle(spark):
    fingerprinted = with_fingerprints(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    )
    assert not uses_python_udf(fingerprinted) and "Exchange" not in get_executed_plan(
        fingerprinted
    )


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        MinHash(bins=100)


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each column's hash seeds the next."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("length", [0, 3, 12, 300, 5000])
def test_fingerprint_matches_reference_binning_and_probing(spark, length):
    tokens, bins = words(1, length), {}
    for i in range(max(length - 4, 1)):
        shingle_hash = chained_hash(*(word.encode() for word in tokens[i : i + 5])) & -2
        bins[(shingle_hash >> 56) + 128] = min(
            shingle_hash, bins.get((shingle_hash >> 56) + 128, shingle_hash)
        )

    expected_hex = ""
    for i, probes in (
        spark.range(256)
        .selectExpr("id", "transform(sequence(0, 11), n -> hash(int(id), n))")
        .collect()
    ):
        index_bytes = struct.pack("<i", i)
        fallback_bins = sorted(
            bins,
            key=lambda bin_id: chained_hash(
                index_bytes, struct.pack("<q", bin_id - 128)
            ),
        )
        source_bin = next(
            bin_id
            for bin_id in (i, *(probe % 256 for probe in probes), *fallback_bins)
            if bin_id in bins
        )
        expected_hex += (
            f"{chained_hash(index_bytes, struct.pack('<q', bins[source_bin])) % 16:x}"
        )
    assert (
        with_fingerprints(make_documents(spark, [" ".join(tokens)]))
        .select(fingerprint_to_hex("fingerprint"))
        .first()[0]
        == expected_hex
    )
