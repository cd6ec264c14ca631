import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

# Keep Hypothesis runs deterministic regardless of machine load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")

# Whole-word tokens in the fake tokenizer's vocabulary. "Ġ" represents a space.
KNOWN_WORDS = ("one", "Ġtwo", "six", "Ġten", "Ġred", "the", "'s", "aa", "ĠĠ")


def build_fake_tokenizer(word_suffix: str) -> Tokenizer:
    """Build a byte-level BPE tokenizer whose merges assemble the known words from left to right."""
    word_symbols = [[*word[:-1], word[-1] + word_suffix] for word in KNOWN_WORDS]
    merges = list(
        dict.fromkeys(
            ("".join(word[:i]), word[i])
            for word in word_symbols
            for i in range(1, len(word))
        )
    )
    base_tokens = [
        char + suffix
        for suffix in ("", word_suffix)
        for char in sorted(pre_tokenizers.ByteLevel.alphabet())
    ]
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            dict.fromkeys([*base_tokens, *map("".join, merges)])
        )
    }
    tokenizer = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=word_suffix))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.add_special_tokens(["<|endoftext|>"])
    return tokenizer


@pytest.fixture(scope="module")
def tokenizer_files(tmp_path_factory) -> Iterator[None]:
    """Point ``TOKENIZER_DIR`` at fake tokenizers unless it is already set."""
    with pytest.MonkeyPatch.context() as patch:
        if "TOKENIZER_DIR" not in os.environ:
            folder = tmp_path_factory.mktemp("tokenizers")
            for name, word_suffix in (
                ("word_bpe_49k.json", "</w>"),
                ("byte_bpe_50k.json", ""),
            ):
                build_fake_tokenizer(word_suffix).save(str(folder / name))
            patch.setenv("TOKENIZER_DIR", str(folder))
        yield
