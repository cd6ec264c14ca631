"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

1. Lexicon and regex voters (labelling functions) run on every document. If labels are available, additional
   lexicons are mined from them to cover the corpus's own languages and slang. These stay in a DataFrame and
   are applied with a join.
2. A label model estimates voter accuracies and correlations from the vote patterns of the whole corpus, and
   maps each pattern to a probability.
3. A logistic regression is trained on these probabilities. It also learns weights for terms that no voter lists.

Scores depend only on the text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.arrays import to_list_array, lengths_to_offsets
from clubstats.llm.documents import wrap_rows, document_key, sanitise_text, unwrap_rows
from clubstats.llm.fingerprints import MinHash
from clubstats.llm.label_model import MAX_VOTERS, LabelModel, fit_label_model, logistic
from clubstats.llm.sieve import apply_bloom_filter, mark_bloom_matches
from clubstats.llm.terms import count_terms, match_lexicon_terms, iter_term_slices
from clubstats.llm.voters import DEFAULT_VOTERS, FeatureExtractor, Voter
from clubstats.operators.ordering import with_row_number
from clubstats.operators.relational import keep_first_per_key, lookup_join
from clubstats.schemas import schema
from clubstats.sources.storage import stage

THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 50_000
MINED_LEXICONS = {"words": 5, "stems": 2}
MAX_GIVEN_VOTERS = MAX_VOTERS - sum(MINED_LEXICONS.values())
WORDS_NAMED, STEMS_NAMED = 4, 2
# Z-score of the Wilson lower bound, which discounts a term's precision for sampling noise.
WILSON_Z_SCORE = 1.7
# Variance of the Gaussian prior on each classifier weight.
WEIGHT_VARIANCE = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the features extracted by ``panel``, with the ``label_model`` used to train it.

    ``lexicon`` contains the mined terms, each with its voter's bitmask as ``votes``. The feature extractor holds
    those that occur in the training sample; the ``unseen`` terms contribute the same votes through a join.
    """

    panel: FeatureExtractor
    label_model: LabelModel
    weights: np.ndarray
    intercept: float
    lexicon: DataFrame
    unseen: DataFrame

    def score(self, text: Column | str, votes: Column | str) -> Column:
        """Return the probability that the full text is toxic, given the ``votes`` from its unseen terms.

        Null or empty text is scored like a text with no matching features.
        """
        # The model holds DataFrames, so it can't be serialised to the executors.
        extractor = self.panel
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.Array, vote_masks: pa.Array) -> np.ndarray:
            _, rows, features = extractor.read(texts, vote_masks)
            return logistic(
                intercept + np.bincount(rows, weights[features], len(texts))
            )

        return _apply_text_udf(predict_proba, "double", text, votes)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, with optional ``labels`` (``doc_id``, ``toxic``) for a subset of it.

    The lexicons and label model use all documents. The classifier is trained on a hash-based sample of about
    ``max_training_documents`` and learns a weight for every predictive or mined term in that sample.
    Null labels, null IDs and IDs with conflicting labels are ignored. An empty corpus, or one with no
    evidence of toxicity, produces a model that classifies everything as non-toxic.
    """
    if not 0 < len(voters) <= MAX_GIVEN_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_GIVEN_VOTERS} voters")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitise_text().alias("text"),
        document_key().alias("doc"),
    )
    known_labels = stage(
        _get_unanimous_labels(
            texts.withColumn("toxic", F.lit(0)).limit(0) if labels is None else labels
        )
    )
    labelled_docs = stage(
        apply_bloom_filter(texts.drop("doc"), known_labels, ["doc_id"]).join(
            known_labels, "doc_id"
        )
    )
    voters, lexicon = _add_mined_voters(voters, _mine_terms(labelled_docs))
    matches = stage(match_lexicon_terms(texts, "doc", lexicon))

    patterns, counts = _count_vote_patterns(
        texts, _aggregate_votes(matches), known_labels, FeatureExtractor(voters)
    )
    label_model = fit_label_model(
        patterns, counts, np.array([voter.trusted for voter in voters])
    )

    # Only terms from the sample are collected to the driver, here and in the classifier, so the sample size bounds them.
    in_sample = (
        F.pmod(F.xxhash64("doc"), F.lit(max(int(counts.sum()), 1)))
        < max_training_documents
    )
    seen_terms = matches.filter(in_sample).select("term", "votes").distinct()
    terms_by_mask = dict(
        seen_terms.groupBy("votes").agg(F.sort_array(F.collect_list("term"))).collect()
    )
    voters = [
        replace(voter, terms=(*voter.terms, *terms_by_mask.get(1 << i, ())))
        for i, voter in enumerate(voters)
    ]
    extractor, weights, intercept = _fit_classifier(
        texts.filter(in_sample).drop("doc"), known_labels, voters, label_model
    )
    unseen_terms = stage(lexicon.join(seen_terms, "term", "left_anti"))
    return ToxicityModel(
        extractor, label_model, weights, intercept, lexicon, unseen_terms
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, overwriting any existing ones. Duplicate rows are preserved."""
    scored = unwrap_rows(_with_toxicity_score(docs, model), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows that score below the threshold, unchanged. Only texts that may contain unseen terms are shuffled."""
    return unwrap_rows(
        _with_toxicity_score(docs, model).filter(F.col("score") < threshold)
    )


def _with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), sanitise_text().alias("text"))
    votes = stage(_aggregate_votes(match_lexicon_terms(texts, "doc", model.unseen)))
    flagged_docs = mark_bloom_matches(
        wrap_rows(docs, doc=document_key()), votes, ["doc"]
    )
    candidates = flagged_docs.filter("maybe").join(votes, "doc", "left")
    all_docs = candidates.unionByName(
        flagged_docs.filter(~F.col("maybe")), allowMissingColumns=True
    )
    return all_docs.withColumn("score", model.score("row.text", F.zeroifnull("votes")))


def _aggregate_votes(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc").agg(F.bit_or("votes").alias("votes"))


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int")
    )
    return (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )


def _mine_terms(labelled_docs: DataFrame) -> DataFrame:
    """Return the words and stems that best predict the documents labelled toxic.

    Rare words in a widely duplicated toxic text must not be mistaken for insults. Near-duplicates therefore count
    once, each document contributes only its highest-precision terms, and a term must come from at least two documents.
    """
    minhash_bucket = F.shiftright(MinHash(bins=2, bits=32).fingerprint("text")[0], 32)
    toxic_docs = stage(
        keep_first_per_key(
            labelled_docs.filter("label = 1").withColumn("family", minhash_bucket),
            ["family"],
            "doc_id",
            "text",
        )
    )
    training_docs = labelled_docs.filter("label = 0").unionByName(
        toxic_docs.drop("family")
    )
    counts = count_terms(training_docs, lambda batch: batch["label"].to_numpy())
    predictive_terms = stage(
        _score_terms(
            counts, training_docs.agg(F.zeroifnull(F.avg("label"))).first()[0]
        ).filter("telling")
    )

    is_stem = F.col("term").endswith("*")
    rank = F.row_number().over(
        Window.partitionBy("family", is_stem).orderBy(F.desc("precision"), "term")
    )
    ranked_terms = match_lexicon_terms(
        toxic_docs, "family", predictive_terms
    ).withColumn("place", rank)
    top_terms = ranked_terms.filter(
        F.col("place") <= F.when(is_stem, STEMS_NAMED).otherwise(WORDS_NAMED)
    )
    return stage(
        top_terms.groupBy("term", "precision").count().filter(F.col("count") > 1)
    )


def _add_mined_voters(
    base_voters: Sequence[Voter], mined_terms: DataFrame
) -> tuple[list[Voter], DataFrame]:
    """Distribute mined terms across several new voters so the label model can distinguish one match from many.

    Terms are assigned round-robin by descending precision, which makes the voters about equally accurate. Returns
    all voters and the mined terms, each with its voter's bitmask as ``votes``.
    """
    terms = mined_terms.withColumn(
        "kind", F.when(F.col("term").endswith("*"), "stems").otherwise("words")
    )
    counts_by_kind = dict(terms.groupBy("kind").count().collect())
    voters = list(base_voters)
    voter_index = F.lit(None)
    for kind, num_lexicons in MINED_LEXICONS.items():
        voter_index = F.when(
            F.col("kind") == kind, len(voters) + (F.col("rank") - 1) % num_lexicons
        ).otherwise(voter_index)
        voters += [
            Voter(f"mined {kind} {i + 1}")
            for i in range(min(num_lexicons, counts_by_kind.get(kind, 0)))
        ]
    vote_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), voter_index.cast("int")
    )
    ranked_terms = with_row_number(
        terms, "rank", ["kind"], [F.desc("precision"), "term"]
    )
    return voters, stage(ranked_terms.select("term", vote_mask.alias("votes")))


def _score_terms(counts: DataFrame, base_rate: float) -> DataFrame:
    """Add each term's ``precision`` (Wilson lower bound), and set ``telling`` if it exceeds 0.5 and the base rate."""
    n = F.col("documents")
    positives = F.round("positives", 6)
    margin = WILSON_Z_SCORE * F.sqrt(
        positives * (n - positives) / n + WILSON_Z_SCORE**2 / 4
    )
    scored = counts.withColumn(
        "precision",
        (positives + WILSON_Z_SCORE**2 / 2 - margin) / (n + WILSON_Z_SCORE**2),
    )
    return scored.withColumn("telling", F.col("precision") > max(0.5, base_rate))


def _count_vote_patterns(
    texts: DataFrame,
    mined_votes: DataFrame,
    known_labels: DataFrame,
    extractor: FeatureExtractor,
) -> tuple[np.ndarray, ...]:
    """Return the distinct vote patterns and their counts of unlabelled, non-toxic and toxic documents."""
    base_votes = _apply_text_udf(
        lambda *args: extractor.read(*args)[0], "long", "text", F.lit(0)
    ).alias("given")
    joined = (
        texts.select("doc", "doc_id", base_votes)
        .join(mined_votes, "doc", "left")
        .join(known_labels, "doc_id", "left")
    )
    votes = joined.withColumn(
        "pattern", F.col("given").bitwiseOR(F.zeroifnull("votes"))
    )
    label = F.col("label")
    count_exprs = (
        F.count_if(label.isNull()),
        F.count_if(label == 0),
        F.count_if(label == 1),
    )
    pattern_counts = np.array(
        sorted(votes.groupBy("pattern").agg(*count_exprs).collect()), np.int64
    ).reshape(-1, 4)
    return pattern_counts[:, 0], pattern_counts[:, 1:]


def _fit_classifier(
    sample: DataFrame,
    known_labels: DataFrame,
    voters: Sequence[Voter],
    label_model: LabelModel,
) -> tuple[FeatureExtractor, np.ndarray, float]:
    """Fit the logistic regression and return its feature extractor, weights and intercept."""
    vote_extractor = FeatureExtractor(voters)
    counts = count_terms(
        sample,
        lambda batch: label_model.posterior(vote_extractor.read(batch["text"])[0]),
    )
    predictive_terms = (
        _score_terms(counts, float(label_model.positive_share))
        .filter("telling")
        .select("term")
        .collect()
    )
    extractor = FeatureExtractor(voters, sorted(row.term for row in predictive_terms))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_term_slices(batch["text"]):
                patterns, rows, features = extractor.read(batch["text"][row_slice])
                feature_lists = to_list_array(
                    features,
                    lengths_to_offsets(np.bincount(rows, minlength=len(patterns))),
                )
                posteriors = label_model.posterior(patterns)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "present": feature_lists,
                        "posterior": posteriors,
                    }
                )

    # Each document yields a toxic and a non-toxic example, weighted by its posterior. Identical examples are aggregated.
    soft_label = F.coalesce("label", "posterior")
    examples = stage(
        lookup_join(
            sample.mapInArrow(
                extract_features, "doc_id long, present array<long>, posterior double"
            ),
            known_labels,
            ["doc_id"],
        )
        .select(
            "present",
            F.posexplode(F.array(1 - soft_label, soft_label)).alias("label", "weight"),
        )
        .groupBy("present", "label")
        .agg(F.greatest(F.sum("weight"), F.lit(1e-9)).alias("weight"))
    )
    total_weight = examples.agg(F.sum("weight")).first()[0]
    num_features = extractor.size
    if not total_weight:
        return extractor, np.zeros(num_features), -np.inf
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (WEIGHT_VARIANCE * total_weight),
        standardization=False,
        maxIter=60,
        tol=1e-8,
    )
    model = estimator.fit(
        examples.withColumn("features", _indicator_vector("present", num_features))
    )
    return extractor, model.coefficients.toArray(), model.intercept


def _indicator_vector(indices_col: str, size: int) -> Column:
    """Build a sparse binary vector. Uses ``from_json`` because no other built-in function can create one."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices_col)).alias("values")
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col(indices_col).alias("indices"),
        ones,
    )
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))), schema(vector=VectorUDT())
    )["vector"]


def _apply_text_udf(
    func: Callable[..., np.ndarray],
    return_type: str,
    text: Column | str,
    votes: Column | str,
) -> Column:
    @F.arrow_udf(return_type)
    def apply_to_texts(texts: pa.Array, vote_masks: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    func(texts[row_slice], vote_masks[row_slice])
                    for row_slice in iter_term_slices(texts)
                ]
            )
        )

    # Marked non-deterministic only to stop Spark from re-evaluating the UDF for each reference to its result.
    return apply_to_texts.asNondeterministic()(sanitise_text(text), votes)
