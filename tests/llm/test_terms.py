"""Check that term extraction releases unused Arrow memory in the Python worker."""

from unittest.mock import Mock

import pyarrow as pa

from clubstats.llm import arrays, terms


def test_releases_memory_after_last_slice_of_batch(monkeypatch):
    texts = pa.array(["one two", "three four"])
    pool = Mock()
    monkeypatch.setattr(arrays, "SLICE_BYTES", 8)
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    actual = [
        (texts[chunk].to_pylist(), pool.release_unused.call_count)
        for chunk in terms.iter_term_slices(texts)
    ]
    assert actual == [(["one two"], 0), (["three four"], 0)]
    assert pool.release_unused.call_count == 1
