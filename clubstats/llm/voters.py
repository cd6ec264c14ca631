"""Lexicon and regex voters (labelling functions) for toxicity. Each either votes toxic or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clubstats.llm.terms import term_occurrences


@dataclass(frozen=True)
class Voter:
    """Votes toxic if a text contains any of its ``terms`` (see :mod:`clubstats.llm.terms`) or its RE2 ``pattern``.

    A voter that is not ``trusted`` only carries weight to the extent that it agrees with the others.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    trusted: bool = True


def lexicon(name: str, terms: str, trusted: bool = True) -> Voter:
    return Voter(name, tuple(terms.split()), trusted=trusted)


# Common abusive words and phrases in English, German, French and Spanish.
DEFAULT_VOTERS = (
    lexicon(
        "insults",
        "cretin dimwit dumbass idiot* imbecile jackass jerk loser losers moron moronic morons",
    ),
    lexicon(
        "contempt", "despicable disgusting dumb pathetic repulsive stupid worthless"
    ),
    lexicon("dehumanising", "degenerates filth lowlife scum scumbag subhuman vermin"),
    lexicon(
        "profanity",
        "asshole bastard bitch* bullshit dickhead fuck* motherfucker shit shitty",
    ),
    lexicon(
        "derision", "clown clowns creep freak garbage pig trash ugly", trusted=False
    ),
    lexicon(
        "other languages",
        "arschloch dummkopf wichser abruti connard salope cabrón gilipollas imbécil pendejo",
    ),
    Voter(
        "name-calling",
        pattern=r"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:dumb|fool|idiot|stupid|suck)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:(?:hate|hurt|kill) you(?:rself)?|drop dead|go to hell|shut up)\b",
    ),
    Voter(
        "masked profanity",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!][o0]t|m0r[o0]n)",
    ),
    Voter("shouting", pattern=r"[A-Z]{3} [A-Z]{3,}!", trusted=False),
)


class FeatureExtractor:
    """Extracts the votes of ``voters`` and the occurrences of additional ``terms`` from texts in a single pass."""

    def __init__(self, voters: Sequence[Voter], terms: Sequence[str] = ()):
        self.voters = tuple(voters)
        masks = dict.fromkeys(terms, 0)
        for voter_index, voter in enumerate(voters):
            masks.update(
                {term: masks.get(term, 0) | 1 << voter_index for term in voter.terms}
            )
        self.terms = pa.array(masks, pa.string())
        self._masks = np.array(list(masks.values()), np.int64)

    @property
    def size(self) -> int:
        """The number of features: one per term, followed by one per voter."""
        return len(self.terms) + len(self.voters)

    def read(
        self, texts: pa.Array, votes: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vote bitmask, and the row and feature indices of the active features, sorted by row.

        ``votes`` holds precomputed bitmasks for matches on terms outside this extractor's vocabulary.
        """
        rows, features, _ = term_occurrences(texts, self.terms)
        vote_masks = (
            np.zeros(len(texts), np.int64)
            if votes is None
            else votes.to_numpy().astype(np.int64)
        )
        np.bitwise_or.at(vote_masks, rows, self._masks[features])
        for voter_index, voter in enumerate(self.voters):
            if voter.pattern:
                vote_masks[
                    pc.match_substring_regex(texts, voter.pattern).to_numpy(
                        zero_copy_only=False
                    )
                ] |= (1 << voter_index)
        vote_rows, voter_indices = np.nonzero(
            vote_masks[:, None] >> np.arange(len(self.voters)) & 1
        )
        rows = np.append(rows, vote_rows)
        features = np.append(features, len(self.terms) + voter_indices)
        order = np.argsort(rows, kind="stable")
        return vote_masks, rows[order], features[order]
