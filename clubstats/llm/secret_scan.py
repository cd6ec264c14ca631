"""Detect keys, tokens and passwords in text using a trigram index.

Each rule's regex is converted to a Boolean trigram query. Intersecting the posting lists leaves a few candidate
documents, and the regex runs only on those. A rule with no required trigrams falls back to a full scan.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm import trigrams
from clubstats.llm.documents import wrap_rows, let, sanitise_text, unwrap_rows
from clubstats.llm.sieve import mark_bloom_matches
from clubstats.sources.storage import stage

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports ``group`` of each leftmost, non-overlapping match, if at least ``min_length`` long.

    With ``whole_match``, the reported span covers the entire match, including the name before a value.
    Case folding and character classes like ``\\w`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def find(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in self.compiled.finditer(text):
            if match.end(self.group) - match.start(self.group) >= max(
                self.min_length, 1
            ):
                yield self.kind, *match.span(0 if self.whole_match else self.group)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The publicly documented formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        32,
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)authorization: *+bearer ++([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]*+:([^\s/@]++)@", 1, 6),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)
# Redaction masks only the assigned value, whereas reports show the whole assignment.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column to every row, including duplicates, overwriting any existing column of that name.

    Each secret has its rule's ``kind`` and 0-based code point offsets ``start`` and ``end`` (exclusive). Secrets are
    sorted by start, then by rule order, and spans from different rules may overlap. Texts are never truncated; null
    and empty texts have no secrets. Ids may be null. Only candidates and Bloom filter false positives are shuffled.

    ``index`` is a precomputed index of all trigrams in ``docs``. If omitted, one is built for the rules' trigrams.
    """
    all_queries = {
        rule_id: trigrams.build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query
        for rule_id, query in all_queries.items()
        if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = stage(
            trigrams.build_index(
                docs,
                set().union(*(query.trigrams for query in indexed_queries.values())),
            )
        )
    candidates = stage(trigrams.find_candidates(index, indexed_queries))

    rows = mark_bloom_matches(
        wrap_rows(docs, key=trigrams.document_key()), candidates, ["key"]
    )
    joined = rows.filter("maybe").join(candidates, "key", "left")
    all_rows = joined.unionByName(
        rows.filter(~F.col("maybe")), allowMissingColumns=True
    )
    secrets = _verify_candidates(
        sanitise_text("row.text"),
        F.col("met"),
        rules,
        sorted(all_queries.keys() - indexed_queries.keys()),
    )
    return unwrap_rows(all_rows.withColumn("secrets", secrets), "secrets")


def redact_secrets(
    text: Column | str = "text",
    secrets: Column | str = "secrets",
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret, or each group of overlapping secrets, with one ``mask``. A null text stays null."""

    def redact(full_text: Column) -> Column:
        def make_state(redacted: Column, end: Column) -> Column:
            return F.struct(redacted.alias("kept"), end.cast("long").alias("end"))

        def mask_secret(acc: Column, secret: Column) -> Column:
            gap = F.substr(full_text, acc["end"] + 1, secret["start"] - acc["end"])
            segment = F.when(
                secret["start"] >= acc["end"], F.concat(gap, F.lit(mask))
            ).otherwise("")
            return make_state(
                F.concat(acc["kept"], segment), F.greatest(acc["end"], secret["end"])
            )

        def append_remainder(acc: Column) -> Column:
            return F.concat(acc["kept"], F.substr(full_text, acc["end"] + 1))

        return F.aggregate(
            secrets, make_state(F.lit(""), F.lit(0)), mask_secret, append_remainder
        )

    return let(F.make_valid_utf8(text), redact)


def _verify_candidates(
    text: Column,
    candidate_rule_ids: Column,
    rules: Sequence[SecretRule],
    unindexed_rule_ids: list[int],
) -> Column:
    def scan_text(
        doc_text: str, rule_ids: list[int] | None
    ) -> list[tuple[str, int, int]]:
        active_rule_ids = (
            sorted([*unindexed_rule_ids, *rule_ids]) if rule_ids else unindexed_rule_ids
        )
        return sorted(
            (
                span
                for rule_id in active_rule_ids
                for span in rules[rule_id].find(doc_text)
            ),
            key=itemgetter(1),
        )

    @F.arrow_udf(SPANS_SCHEMA)
    def verify(texts: pa.Array, rule_id_lists: pa.Array) -> pa.Array:
        spans = [
            scan_text(doc_text.as_py(), rule_ids)
            for doc_text, rule_ids in zip(texts, rule_id_lists.to_pylist())
        ]
        return pa.array(
            spans,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    # Marked non-deterministic only to stop Spark from re-evaluating the UDF for each reference to the spans.
    return verify.asNondeterministic()(text, candidate_rule_ids)
