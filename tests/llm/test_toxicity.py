import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clubstats.llm import jobs
from clubstats.llm.label_model import fit_label_model
from clubstats.llm.terms import term_occurrences
from clubstats.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from clubstats.llm.voters import DEFAULT_VOTERS, FeatureExtractor
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    with_conflicting_columns,
    words,
)

# The abusive text in these tests is synthetic; "zorg" and "blarn" are invented slurs.
INSULTS = ["idiot", "stupid", "scum", "moron", "pathetic", "vermin"]
VOCABULARY = words(1, 300)
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_corpus(count: int, sample_toxic_words) -> list[str]:
    """Generate random texts, appending ``sample_toxic_words(rng)`` to every eighth one."""
    rng = random.Random(0)
    return [
        " ".join(
            rng.choices(VOCABULARY, k=30)
            + (sample_toxic_words(rng) if n % 8 == 0 else [])
        )
        for n in range(count)
    ]


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in score_toxicity(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_terms_include_words_and_stems():
    row_indices, term_ids, terms = term_occurrences(
        pa.array(["", "«ÉCOLES», to-to!", "to"])
    )
    assert sorted(zip(row_indices, terms.take(term_ids).to_pylist())) == [
        *[(1, "to"), (1, "écol*"), (1, "école*"), (1, "écoles"), (1, "écoles*")],
        (2, "to"),
    ]


def test_stem_occurring_three_times_yields_separate_term():
    texts = pa.array(["blarny blarnish", "blarny Blarny blarnful"])
    assert term_occurrences(texts, pa.array(["blarn**"]))[0].tolist() == [1]


def test_voters_match_whole_words_and_patterns():
    texts = ["You are such an IDIOT", "a scumble of idioms", "sh*t", "I will hurt you"]
    patterns, _, _ = FeatureExtractor(DEFAULT_VOTERS).read(pa.array(texts))
    fired = [
        [voter.name for bit, voter in enumerate(DEFAULT_VOTERS) if pattern >> bit & 1]
        for pattern in patterns
    ]
    assert fired == [["insults", "name-calling"], [], ["masked profanity"], ["threat"]]


def test_label_model_learns_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.01, 0.02, 0.05, 0.1, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        patterns, np.outer(counts, [1, 0, 0]), trusted=np.arange(6) < 3
    )

    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.05
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert (
        model.posterior(np.array([0b101000]))[0]
        < 0.1
        < 0.9
        < model.posterior(np.array([0b000011]))[0]
    )

    for pattern in range(64):
        joint = [1 - model.positive_share, model.positive_share]
        for voter, parent in enumerate(model.parents):
            conditional_probs = model.firing[
                :, voter, pattern >> parent & 1 if parent >= 0 else 0
            ]
            joint *= (
                conditional_probs if pattern >> voter & 1 else 1 - conditional_probs
            )
        assert model.posterior(np.array([pattern]))[0] == pytest.approx(
            joint[1] / sum(joint)
        )


def test_classifier_generalises_beyond_voters_without_labels(spark):
    texts = generate_corpus(1600, lambda rng: [*rng.sample(INSULTS, 2), "zorg"])
    model = fit_toxicity(make_documents(spark, texts), max_training_documents=1000)
    clean = " ".join(VOCABULARY * 300)
    clean_score, unlisted_score, toxic_suffix_score = score_texts(
        spark, model, [clean, "what a zorg", f"{clean} stupid scum, zorg"]
    )
    assert (
        clean_score < 0.05
        and unlisted_score > 10 * clean_score
        and toxic_suffix_score > 0.9
    )


def test_learns_slang_from_labels_without_overfitting_to_duplicates(spark):
    texts = generate_corpus(800, lambda rng: ["blarn" + rng.choice(VOCABULARY)])
    duplicates = ["blarnish remarks about gardening"] * 30
    labels = [(n, int("blarn" in text)) for n, text in enumerate(texts + duplicates)]
    model = fit_toxicity(
        make_documents(spark, texts + duplicates),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    slang_score, benign_score = score_texts(
        spark, model, ["so blarnful", "remarks about gardening"]
    )
    assert benign_score < 0.5 < slang_score


def test_all_mined_terms_vote_regardless_of_prefilter_size(spark, monkeypatch):
    # Synthetic slurs, too short to have stems.
    slurs = [f"q{n}" for n in range(12)]
    texts = [
        f"{text} {slurs[n // 8 % 12]}" if n % 8 == 0 else text
        for n, text in enumerate(generate_corpus(960, lambda _: []))
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (None, None), (None, "q9"), (None, "q9")])
    )
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in range(768)], LABEL_SCHEMA
    )
    model = fit_toxicity(docs, labels)
    expected = make_documents(
        spark, [*((n, text) for n, text in enumerate(texts) if n % 8), (None, None)]
    )
    assert to_sorted_tuples(drop_toxic(docs, model)) == to_sorted_tuples(
        with_conflicting_columns(expected)
    )
    votes, weights = dict(model.lexicon.collect()), dict(
        zip(model.panel.terms.to_pylist(), model.weights)
    )
    assert votes.keys() == set(slurs)

    def compute_reference_score(text: str) -> float:
        voters = {
            votes[word].bit_length() - 1 for word in text.split() if word in votes
        }
        logit = sum(weights.get(word, 0) for word in set(text.split()))
        return 1 / (
            1
            + math.exp(
                -model.intercept
                - logit
                - sum(model.weights[len(weights) + i] for i in voters)
            )
        )

    monkeypatch.setattr("clubstats.llm.terms.SCREEN_BITS", 64)
    eval_texts = [*slurs, "q1 q2 q2 q3", " ".join(f"x{n}" for n in range(99))]
    assert score_texts(spark, model, eval_texts) == pytest.approx(
        list(map(compute_reference_score, eval_texts))
    )
    assert min(map(compute_reference_score, slurs)) > 0.5

    model = fit_toxicity(docs, labels, max_training_documents=80)
    weights = dict(zip(model.panel.terms.to_pylist(), model.weights))
    assert dict(model.lexicon.collect()) == votes and not model.unseen.isEmpty()
    assert score_texts(spark, model, eval_texts) == pytest.approx(
        list(map(compute_reference_score, eval_texts))
    )


def test_handles_edge_case_rows_and_labels(spark):
    clean = [(100, None), (101, ""), (None, "no id"), (102, "twice"), (102, "twice")]
    texts = generate_corpus(96, lambda rng: rng.sample(INSULTS, 3))
    docs = with_conflicting_columns(make_documents(spark, [*texts, *clean]))
    labels = [
        (0, 1),
        (0, 1),
        (1, None),
        (None, 1),
        (102, 0),
        (102, 1),
        (100, 0),
        (999, 1),
    ]
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    expected = make_documents(
        spark, [*((n, text) for n, text in enumerate(texts) if n % 8), *clean]
    )
    assert to_sorted_tuples(drop_toxic(docs, model)) == to_sorted_tuples(
        with_conflicting_columns(expected)
    )
    assert score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count() == 101


@pytest.mark.parametrize("texts", [[], [None], ["a calm text", "another one"]])
def test_drops_no_rows_from_non_toxic_corpus(spark, texts):
    docs = make_documents(spark, texts)
    assert drop_toxic(
        docs, fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
    ).count() == len(texts)


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    labels = jobs.read_table(spark, data_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.03
