"""Runnable corpus jobs. Each takes a Spark session and a directory of Parquet tables.

Constants ending in ``_SQL`` are reference implementations in plain DuckDB SQL, used by the tests.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.llm import (
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    mixing,
    passages,
    prefix_trie,
    pseudonyms,
    search,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5
DIGESTS_PER_BATCH = 10_000

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.clubstats.pseudonyms.secret"
TRIAL_KEY = "a public key for trial runs"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the fold whose labels are held out for evaluation."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS
    ).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``docs_df`` and the labels that are not held out."""
    return toxicity.fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs_df = read_table(spark, data_dir)
    scored_df = toxicity.score_toxicity(
        docs_df, train_toxicity_model(spark, docs_df, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained for its duplicate group and the digest of its normalised text."""
    docs_df = read_table(spark, data_dir).withColumn(
        "text_sha256", F.sha2(exact_dedup.normalise_text(), 256)
    )
    marked_df = exact_dedup.mark_exact_duplicates(
        docs_df, keep=["doc_id", "text_sha256"]
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's packed ``token_ids``, with digests of the ids and the decoded text."""
    encoded_df = bpe.encode_documents(
        docs_df,
        bpe.BytePairTokenizer.named(ENCODING_TOKENIZER, tokenizer_dir),
        decode=True,
    )
    digest_columns = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digest_columns, "token_ids")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def token_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document with its token count and the tree used to update that count incrementally after edits."""
    tokenizer = bpe.BytePairTokenizer.named(COUNTING_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(read_table(spark, data_dir), tokenizer).drop(
        "previous_tokens", "recoded_chars"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint."""
    return fingerprints.with_fingerprints(read_table(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its segments and their loss flags."""
    return chat.build_training_records(
        chat.format_turns(read_table(spark, data_dir, "conversations"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their sources."""
    return passages.remove_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymise the personal data in each document using ``key``, or the key in the session config if omitted."""
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        raise ValueError(f"give a key or set {PSEUDONYM_KEY_SETTING}")
    pseudonymised_df = pseudonyms.pseudonymise(
        read_table(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymised_df.withColumn(
        "n_pseudonyms", F.size("pseudonyms").cast("long")
    )


def trial_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pseudonymised_documents` with a non-secret key to preview detections. Anyone can reverse the result."""
    return pseudonymised_documents(spark, data_dir, TRIAL_KEY)


DOCUMENT_SIZES_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a mix weighted by :data:`SOURCE_WEIGHTS`."""
    docs_df = read_table(spark, data_dir)
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members and the savings from sharing it."""
    turns_df = prefix_trie.number_turns(read_table(spark, data_dir, "conversations"))
    return build_trie_report(prefix_trie.build_trie(turns_df))


def build_trie_report(trie: prefix_trie.Trie) -> DataFrame:
    """Return the trie nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids ending at each node.

    Partial digests cannot be merged, so the chunks of each id list are streamed through the hash in order.
    """

    def iter_node_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for (conv_id, depth), node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            digest = hashlib.sha256(next(node_chunks)[2])
            for chunk in node_chunks:
                digest.update(b"," + chunk[2])
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_node_digests(batches)
        while batch_rows := list(islice(rows, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    node_keys = ["conv_id", "depth"]
    sorted_df = trie.ends.repartition(*node_keys).sortWithinPartitions(
        *node_keys, F.get("ids", 0)
    )
    serialised_df = sorted_df.select(
        *node_keys,
        F.array_join(F.col("ids").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids"),
    )
    digests_df = serialised_df.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return (
        trie.nodes.drop("size")
        .join(digests_df, node_keys, "left")
        .fillna(hashlib.sha256().hexdigest(), "ends_sha256")
    )


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL (SELECT DISTINCT 'item', item_id, text FROM benchmark)
), terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS n, count(DISTINCT id) OVER () AS docs, sum(count(*)) OVER () AS total
    FROM terms WHERE side = 'document' GROUP BY id, term
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term) WHERE side = 'item' GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, to detect test data contamination."""
    index = search.build_index(read_table(spark, data_dir))
    return search.rank_documents(index, read_table(spark, data_dir, "benchmark"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts and a digest of the base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    return secret_scan.find_secrets(docs_df, secret_scan.REPORT_RULES).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its secrets redacted."""
    scanned_df = secret_scan.find_secrets(read_table(spark, data_dir))
    return scanned_df.withColumn("text", secret_scan.redact_secrets()).drop("secrets")
