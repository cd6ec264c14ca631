import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clubstats.llm.bpe import BytePairTokenizer
from clubstats.llm.token_counts import (
    EDITS_SCHEMA,
    _edit_batch,
    apply_edits,
    count_tokens,
)
from clubstats.sources.storage import stage
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import FRAGMENTS, TOKENIZER_FILES, load_reference_tokenizer

pytestmark = pytest.mark.usefixtures("tokenizer_files")

# Long enough to be split at punctuation marks, some of which follow letters that normalise to combining sequences.
UNSPACED_TEXT = "一二三，四五。İ.\u0958,it's-1.5\n\nx\t(a)<|endoftext|>,é!" * 2
TEXTS = st.lists(
    FRAGMENTS | st.sampled_from([" a b c d e f", UNSPACED_TEXT]), max_size=40
).map("".join)
EDIT = st.fixed_dictionaries(
    {"start": st.integers(-3, 150), "length": st.integers(0, 40), "replacement": TEXTS}
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def pair(request):
    reference = load_reference_tokenizer(request.param)
    return BytePairTokenizer.named(request.param), lambda text: len(
        reference.encode(text, add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.named("byte_bpe_50k.json")


@settings(max_examples=150)
@given(TEXTS, st.lists(st.lists(EDIT, max_size=4), min_size=1, max_size=4))
def test_incremental_counts_match_reference_across_revisions(pair, text, revisions):
    bpe, reference_count = pair
    state = {"doc_id": 1, "text": text, "tree": None}
    for edits in revisions:
        previous_text = state["text"]
        (state,) = _edit_batch(
            pa.RecordBatch.from_pylist([{**state, "edits": edits}]), bpe
        ).to_pylist()
        assert (state["previous_tokens"], state["n_tokens"]) == (
            reference_count(previous_text),
            reference_count(state["text"]),
        )


def test_persisted_tree_avoids_reencoding_full_text(spark, pair):
    bpe, reference_count = pair
    text = generate_text(1, 50_000)
    staged_df = stage(count_tokens(make_documents(spark, [text]), bpe))
    edits_df = spark.createDataFrame(
        [(0, [(200_003, 2, " new words "), (5, 0, "'s")])],
        f"doc_id long, edits {EDITS_SCHEMA}",
    )
    edited = apply_edits(staged_df.join(edits_df, "doc_id"), bpe).first()
    assert edited.text == f"{text[:5]}'s{text[5:200_003]} new words {text[200_005:]}"
    assert (edited.previous_tokens, edited.n_tokens) == (
        reference_count(text),
        reference_count(edited.text),
    )
    assert edited.recoded_chars < 300


@pytest.mark.parametrize(
    "text",
    ["今天天气很好，我们去公园。" * 8000, "\n".join(map(str, range(20_000)))],
    ids=len,
)
def test_text_without_spaces_is_reencoded_incrementally(pair, text):
    bpe, reference_count = pair
    state = {"doc_id": 1, "text": text, "tree": None}
    for edits in ([], [{"start": 50_001, "length": 1, "replacement": "雨"}]):
        (state,) = _edit_batch(
            pa.RecordBatch.from_pylist([{**state, "edits": edits}]), bpe
        ).to_pylist()
    assert (
        state["n_tokens"] == reference_count(state["text"])
        and state["recoded_chars"] < 200
    )


def test_handles_edge_case_rows_and_edits(spark, tokenizer):
    rows = [
        (1, None, None),
        (2, None, [(9, 9, "one")]),
        (3, "one two", [None, (None, 1, "x"), (3, None, None)]),
        (4, "one two", [(0, 3, "six"), (0, 2, " ten"), (1, 99, " red")]),
        (None, "one two", [(0, 7, "")]),
        (None, "one two", [(0, 7, "")]),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS_SCHEMA}")
    )
    counts_df = count_tokens(docs, tokenizer, "edits").select(
        "doc_id", "text", "previous_tokens", "n_tokens"
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        [
            (1, "", 0, 0),
            (2, "one", 0, 1),
            (3, "one two", 2, 2),
            (4, "six ten red", 2, 3),
            *[(None, "", 2, 0)] * 2,
        ]
    )
    assert count_tokens(make_documents(spark, []), tokenizer).isEmpty()


def test_rejects_stale_tree(spark, tokenizer):
    stale_df = count_tokens(make_documents(spark, ["one two"]), tokenizer).withColumn(
        "text", F.lit("one")
    )
    with pytest.raises(PythonException, match="does not belong"):
        apply_edits(stale_df, tokenizer, F.lit(None)).collect()
