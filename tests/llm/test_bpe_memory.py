"""Test that the working memory used for encoding is independent of batch size and chunk cache size."""

import os
import tracemalloc
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa
import pytest
import tokenizers

from clubstats.llm import bpe
from tests.llm.corpus import make_documents, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_files")

TOKENIZER_FILE = "word_bpe_49k.json"


def arrow_bytes_of_new_words() -> tuple[int, int]:
    """Encode 150,000 distinct words and return the Arrow bytes retained and the peak usage above that."""
    tokenizer = bpe.BytePairTokenizer.named(TOKENIZER_FILE)
    pool = pa.default_memory_pool()
    for seed in range(50):
        tokenizer.encode(pa.array([generate_text(seed, 3000)]))
    return pool.bytes_allocated(), pool.max_memory() - pool.bytes_allocated()


@pytest.fixture
def encoding_task(spark, monkeypatch) -> Callable:
    """Return the function that ``mapInArrow`` would run on each partition's batches."""
    docs = make_documents(spark, [])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    return bpe.encode_documents(
        docs, bpe.BytePairTokenizer.named(TOKENIZER_FILE), decode=True
    )


def test_chunk_cache_is_not_copied_or_hashed_in_full():
    # Use a fresh process because Arrow's peak memory counter can't be reset.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        retained_bytes, working_bytes = executor.submit(
            arrow_bytes_of_new_words
        ).result()
    assert working_bytes < retained_bytes


def test_peak_memory_stays_below_size_of_large_batch(encoding_task):
    batch = pa.record_batch(
        {"doc_id": range(2000), "text": [generate_text(1, 1000)] * 2000}
    )
    tracemalloc.start()
    try:
        doc_ids = [
            doc_id
            for encoded in encoding_task(iter([batch]))
            for doc_id in encoded["doc_id"].to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert doc_ids == list(range(2000))
    assert peak_bytes < batch.nbytes


@pytest.mark.parametrize("memory_bytes", [0, 10_000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, memory_bytes):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(bpe, "PAGE_BYTES", 2000)
    tokenizer = bpe.BytePairTokenizer.named(TOKENIZER_FILE)
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for seed in [*range(20), 3]:
        texts = [
            generate_text(seed, 30),
            "",
            f"{generate_text(seed // 2, 20)} {generate_text(0, 5)} {generate_text(seed, 9)}",
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
