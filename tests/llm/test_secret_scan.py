"""Compare the indexed scan with a full scan that runs every rule on every text. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clubstats.llm import jobs, trigrams
from clubstats.llm.secret_scan import (
    DEFAULT_RULES,
    REPORT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from clubstats.llm.trigrams import MATCH_ALL, Query, build_trigram_query
from clubstats.sources.storage import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

SAMPLES = {
    "assign": "API_Key' = 'not.a.real/value",
    "access": "AKIA" + "MADEUP" * 3,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\n" + "MadeUp+/" * 5,
    "github_token": "ghp_" + "MadeUp" * 6,
    "slack_token": "xoxb-" + "MadeUp" * 4,
    "stripe_key": "sk_live_" + "MadeUp" * 4,
    "google_key": "AIza" + "MadeUp-" * 5,
    "web_token": ".".join(["eyJ" + "MadeUp" * 3] * 3),
    "bearer": "Authorization: Bearer " + "MadeUp" * 4,
    "url_password": "ftp://ann:made-up@example.com",
}
# Reference definitions of the base rules: (pattern, capture group, minimum length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
EDGE_CASE_TEXTS = [
    "🔑é token=0123456789abcdef0 and secret: AKIA" + "X" * 14,
    "token=token = swallowedByTheShortMatch",
    "password=elevenchars passwd=twelve_chars",
    "to\u212aen=kelvin.sign.is.no.k \u017fecret=long.s.is.no.s",
    "AKIA" + "X" * 13 + " " + "f" * 15 + " akia" + "X" * 14,
]


def matches_query(query: Query | int, text: str) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def find_reference_secrets(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    return sorted(
        (span for rule in rules for span in rule.find(text or "")),
        key=lambda span: span[1],
    )


def compute_reference_report(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES),
        digest,
    )


@pytest.mark.parametrize(
    "pattern, admitted, refused",
    [
        ("abcd", ["ABCD", "abc bcd"], ["abc"]),
        ("ab(c|de)f", ["abcf", "abdef"], ["abc def", "abf"]),
        ("api_?key", ["apikey", "api_key"], ["api key"]),
        (r"abc\w+xyz", ["xyz abc"], ["abc", "xyz"]),
        ("x(ab)+y", ["xaby"], ["xab", "aby"]),
        ("a{5}", ["aaa"], ["aa"]),
        ("schlüssel", ["Schlüssel"], ["schlussel"]),
    ],
)
def test_query_requires_trigrams_from_pattern_literals(pattern, admitted, refused):
    assert [
        text
        for text in admitted + refused
        if matches_query(build_trigram_query(pattern), text)
    ] == admitted


@pytest.mark.parametrize(
    "pattern",
    ["", "ab", "[0-9a-f]{16,}", "abc|.", "(abc)*", "(abc)?", "a[^b]c", "(?iu:key)"],
)
def test_pattern_without_required_trigrams_yields_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "bab",
            "aBa",
            "é",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "(?!bab)",
            "$",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("({0[0]}|{0[1]})".format),
        st.tuples(
            inner, st.sampled_from(["?", "*", "+", "{2}", "{1,2}?", "{4}", ""])
        ).map("(?i:{0[0]}){0[1]}".format),
    ),
    max_leaves=8,
)
TEXTS = st.lists(st.sampled_from(["a", "b", "B", "ab", "é", " "]), max_size=9).map(
    "".join
)


@settings(max_examples=600)
@given(PATTERNS, st.lists(TEXTS, min_size=25))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, text)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )


def test_only_hex_rule_needs_full_scan_and_each_rule_matches_its_sample():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    detected = {
        kind: [span[0] for span in find_reference_secrets(f"see {sample}, please")]
        for kind, sample in SAMPLES.items()
    }
    assert detected == {rule.kind: [rule.kind] for rule in DEFAULT_RULES}


def test_find_candidates_returns_exactly_the_documents_matching_each_query(spark):
    texts = [
        "a TOKEN",
        "tok",
        "en",
        "oke ken tok",
        "",
        None,
        "api_key",
        "AKIA token",
        "ak",
        "ia",
    ]
    docs = make_documents(spark, texts).coalesce(2)
    queries = {4: build_trigram_query("token|api_?key"), 9: build_trigram_query("AKIA")}
    candidates_df = trigrams.find_candidates(trigrams.build_index(docs), queries)
    matches_df = (
        docs.withColumn("key", trigrams.document_key())
        .join(candidates_df, "key")
        .selectExpr("doc_id", "explode(met)")
    )
    assert to_sorted_tuples(matches_df) == [(0, 4), (3, 4), (6, 4), (7, 4), (7, 9)]


def test_indexed_scan_matches_full_scan_on_edge_case_rows(spark):
    texts = [
        *(f"{generate_text(1, 9)} {sample}, ok" for sample in SAMPLES.values()),
        *EDGE_CASE_TEXTS,
        generate_text(2, 50),
        "",
        None,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[4]),
        (99, "é " * 3_000_000 + texts[0]),
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(make_documents(spark, rows)).selectExpr(
            "*", "1 key", "2 met", "3 secrets"
        )
    )
    assert secrets_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "key",
        "met",
        "secrets",
    ]
    spans = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in secrets_df.drop("text").collect()
    ]
    assert to_sorted_tuples(spans) == to_sorted_tuples(
        [(doc_id, find_reference_secrets(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "rules",
    [[SecretRule("pin", r"PIN (\d+)", 1, 4)], [SecretRule("number", r"\d+")], []],
)
def test_persisted_index_supports_new_rules(spark, rules):
    texts = ["PIN 0000", "pin 0000", "PIN 1", "nothing"]
    index = stage(trigrams.build_index(docs := make_documents(spark, texts)))
    rows = find_secrets(docs, rules, index).orderBy("doc_id").collect()
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        find_reference_secrets(text, rules) for text in texts
    ]


def test_indexed_rules_scan_only_candidate_documents(spark):
    docs = make_documents(spark, [f"{SAMPLES['access']} {SAMPLES['hex']}"])
    (row,) = find_secrets(docs, index=trigrams.build_index(docs.limit(0))).collect()
    assert [secret.kind for secret in row.secrets] == ["hex"]


def test_redacts_overlapping_secrets_with_single_mask(spark):
    secrets_df = find_secrets(
        make_documents(
            spark, [EDGE_CASE_TEXTS[0] + "!", SAMPLES["hex"], "clean", "", None]
        )
    ).orderBy("doc_id")
    redacted = [
        text for (text,) in secrets_df.select(redact_secrets(mask="*")).collect()
    ]
    assert redacted == ["🔑é token=* and secret: *!", "*", "clean", "", None]


@pytest.mark.parametrize("texts", [[*EDGE_CASE_TEXTS, SAMPLES["bearer"], "", None], []])
def test_report_counts_and_hashes_base_rule_matches(spark, tmp_path, texts):
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = jobs.secret_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[:-1] for row in report] == [
        compute_reference_report(*row) for row in enumerate(texts)
    ]
    spans = [
        ",".join(
            ":".join(map(str, span))
            for span in find_reference_secrets(text, REPORT_RULES)
        )
        for text in texts
    ]
    assert [row.spans for row in report] == spans


def test_report_span_covers_full_assignment_when_value_meets_min_length(
    spark, tmp_path
):
    make_documents(spark, ["é token = 0123456789abcdef passwd=short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = jobs.secret_report(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:26,hex:10:26"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:26,hex:10:26").hexdigest()


def test_report_matches_reference_on_sample_data(spark, data_dir):
    expected = [
        compute_reference_report(row.doc_id, row.text)
        for row in jobs.read_table(spark, data_dir).collect()
    ]
    assert to_sorted_tuples(
        jobs.secret_report(spark, data_dir).drop("spans")
    ) == to_sorted_tuples(expected)
