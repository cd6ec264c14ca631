"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan

DOCUMENT_SCHEMA = "doc_id long, text string"

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to run these tests"
)

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "maybe",
        "_hash",
        "_block",
        "length",
        "count",
        "size",
        "label",
        "tree",
        "unit",
        "found",
    ),
    *(
        "copies",
        "kept",
        "score",
        "fingerprint",
        "passages",
        "pseudonyms",
        "n_tokens",
        "state",
        "first",
        "a.b",
    ),
)


def make_documents(
    spark: SparkSession, rows: list[tuple] | list[str | None]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts with ids assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to collide with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=7)) for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def uses_python_udf(df: DataFrame) -> bool:
    plan = get_executed_plan(df)
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
