"""Document fingerprints by one-permutation MinHash, as column expressions with no Python UDFs and no shuffle.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, "One permutation hashing", 2012). An empty bin copies the first non-empty bin in its
own random probe sequence (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
Only the lowest bits of each bin are stored, and comparisons correct for chance collisions (Li and
König, "b-bit minwise hashing", 2010).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import let, sanitise_text, split_words

DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A fingerprint scheme with ``bins`` values of ``bits`` bits each, over lower-cased shingles of ``shingle_words``."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits and at least 64 in all"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, with its bins packed into an array of 64-bit words.

        A text with fewer words than a shingle counts as one shingle, so null, empty and blank texts share a
        fingerprint that is dissimilar to any other.
        """
        minima = let(self._shingle_hashes(text), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).astype(np.int64)))

        def count_differing_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(mask))

        n_differing = F.aggregate(
            F.zip_with(left, right, count_differing_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        # Bins with different minima still collide with probability 1 / 2 ** bits.
        unbiased = 1 - n_differing / (self.bins * (1 - 0.5**self.bits))
        return let(unbiased, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _bin_shift(self) -> int:
        return 65 - self.bins.bit_length()

    def _shingle_hashes(self, text: Column | str) -> Column:
        """Return all shingle hashes, made even, sorted together with one odd sentinel per bin: its largest value."""

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            offsets = range(self.shingle_words)
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    *(F.get(words, start + i) for i in offsets)
                ).bitwiseAND(-2),
            )

        sentinels = (np.arange(self.bins, dtype=np.int64) << self._bin_shift) | (
            (1 << self._bin_shift) - 1
        )
        return F.sort_array(
            F.concat(
                let(split_words(F.lower(sanitise_text(text))), hash_shingles),
                F.lit(sentinels),
            )
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin."""

        def is_first_in_bin(value: Column, index: Column) -> Column:
            return (index == 0) | (
                F.shiftrightunsigned(
                    value.bitwiseXOR(F.get(hashes, index - 1)), self._bin_shift
                )
                != 0
            )

        return F.transform(
            F.filter(hashes, is_first_in_bin),
            lambda min_hash: F.when(min_hash.bitwiseAND(1) == 0, min_hash),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins, then hash every value with its bin index so that copied values collide independently."""

        def fill_bin(non_empty: Column, min_hash: Column, index: Column) -> Column:
            probes = (
                F.hash(index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(DIRECT_PROBES)
            )
            # The rest of the probe sequence visits the bins in random order. If the direct probes all miss, few
            # bins are non-empty, so rank those and take the first.
            ranked = F.transform(
                non_empty,
                lambda v: F.array(
                    F.xxhash64(index, F.shiftright(v, self._bin_shift)), v
                ),
            )
            value = F.coalesce(
                min_hash,
                *(F.get(minima, probe) for probe in probes),
                F.array_min(ranked)[1]
            )
            return F.xxhash64(index, value)

        return let(
            F.array_compact(minima),
            lambda non_empty: F.transform(
                minima, lambda v, i: fill_bin(non_empty, v, i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word),
                F.lit(0).cast("long"),
                append_bits,
            ),
        )


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add or overwrite a ``fingerprint`` column computed from ``text``. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
