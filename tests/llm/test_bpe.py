import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from clubstats.llm import jobs
from clubstats.llm.bpe import (
    BytePairTokenizer,
    decode_documents,
    encode_documents,
    token_ids_to_array,
)
from clubstats.llm.merge_trees import MIN_VECTORISED_ROWS, Merges, merge_words
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("tokenizer_files")

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\n\n",
        "a" * 100_001,
        "It's WE'LL   they'd\t\n x ",
        "x<|endoftext|> <|startoftext|>y <|ENDOFTEXT|>",
    ),
    *("é ́x İ ΟΔΟΣ ẞ", "à\xa0 b  　 c\x85 d\x1c e", "漢字かな 🙂 ½ ²3", "\x00 \x00"),
]
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\xa0", " ", "'s", "'", "the", "É", "1", "!", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def pair(request) -> tuple[BytePairTokenizer, tokenizers.Tokenizer]:
    return BytePairTokenizer.named(request.param), load_reference_tokenizer(
        request.param
    )


def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6),
    st.integers(1, MIN_VECTORISED_ROWS),
)
def test_merge_words_matches_naive_leftmost_lowest_rank_merge(base_words, copies):
    words = base_words * copies
    rules = [
        (0, 0, 3),
        (1, 2, 4),
        (3, 3, 5),
        (0, 1, 6),
        (3, 0, 7),
        (4, 4, 8),
        (2, 6, 9),
    ]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}

    def merge_naively(word):
        while candidates := [
            (ranks[bigram], pos)
            for pos, bigram in enumerate(zip(word, word[1:]))
            if bigram in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
        return word

    symbols = np.array(sum(words, []), np.int32)
    lengths = np.array(list(map(len, words)), np.int64)
    assert merge_words(symbols, lengths, Merges.of(rules)).to_pylist() == list(
        map(merge_naively, words)
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join), max_size=5
    )
)
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    tokenizer, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(seq, skip_special_tokens=False) for seq in expected
    ]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference_tokenizer(pair):
    tokenizer, reference = pair
    ids = [[], [70_000], [127, 70_000, 300], [165]]
    expected = [reference.decode(seq, skip_special_tokens=False) for seq in ids]
    assert tokenizer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == expected


def test_encodes_edge_case_documents(spark, pair):
    tokenizer, reference = pair
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), None]),
        (None, "no id"),
        (0, ""),
    ]
    encoded = encode_documents(
        with_conflicting_columns(make_documents(spark, rows)),
        tokenizer,
        keep=("doc_id", "n_tokens"),
    )
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        encoded.select("doc_id", token_ids_to_array(), "n_tokens")
    ) == to_sorted_tuples([(*row, len(row[1])) for row in expected])


def test_byte_level_round_trip(spark):
    tokenizer = BytePairTokenizer.named("byte_bpe_50k.json")
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    assert to_sorted_tuples(
        decode_documents(encode_documents(docs, tokenizer), tokenizer)
    ) == to_sorted_tuples(docs)
    assert decode_documents(
        encode_documents(docs.limit(0), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(load_reference_tokenizer(TOKENIZER_FILES[1]).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="splits at spaces"):
        BytePairTokenizer.named("unsplit.json", str(tmp_path))


def test_job_digests_match_reference_tokenizer(spark, data_dir):
    reference = load_reference_tokenizer(jobs.ENCODING_TOKENIZER)
    expected = []
    for row in jobs.read_table(spark, data_dir).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert to_sorted_tuples(jobs.token_digests(spark, data_dir)) == to_sorted_tuples(
        expected
    )
