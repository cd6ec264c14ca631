"""Source mixing to target weights, using balanced sampling with the cube method (Deville and Tillé,
"Efficient balanced sampling: the cube method", 2004).

A source with a sampling rate of 2.3 contributes two copies of every document, and a third with probability
0.3. Independent sampling would miss the target through random variance. Instead, the *flight phase* runs a
random walk on the inclusion probabilities until each is 0 or 1, preserving the source's expected word and
document counts. It runs on blocks of bounded size, and undecided rows are merged into fewer blocks for the next
pass, so it scales to sources of any size. The *landing phase* jointly rounds a source's last few probabilities.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubstats.llm.documents import (
    wrap_rows,
    document_key,
    sanitise_text,
    tie_breaker,
    unwrap_rows,
    split_words,
)
from clubstats.llm.sieve import apply_bloom_filter
from clubstats.operators.ordering import sort_with_row_number, with_row_number
from clubstats.operators.relational import (
    null_safe_join,
    keep_first_per_key,
    lookup_join,
)
from clubstats.sources.storage import stage

MAX_REPEATS = 3
BLOCK_SIZE = 512
LANDING_SIZE = 12
BLOCKS_PER_MERGE = BLOCK_SIZE // LANDING_SIZE
# Landing-phase penalty for being off by one document, as a fraction of the mean document's word count.
DOCUMENT_ERROR_COST = 0.01
# Sampling is retried if the landing phase misses the source's target by more than this fraction.
ACCEPTED_ERROR = 0.002
LANDING_ATTEMPTS = 8
TOLERANCE = 1e-9
COPIES_PER_STEP = 4096


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = sort_with_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")], start=0
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return the number of ``copies`` to sample of each row and their total word count, ``taken``.

    ``weights`` maps each ``source`` to a ``weight``. A budget of ``share`` times the corpus word count is split
    by weight. Each source is capped at ``max_repeats`` times its size, and any shortfall is redistributed. The
    result also includes ``doc_id``, ``source``, the row's ``size`` in words, ``source_size`` and the source's ``target``.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights
    for one source are summed. Null and empty texts have size 0. Duplicate rows are sampled separately, and empty
    input gives an empty result. The result depends on the rows and ``seed``, not on row order or partitioning.
    """
    sampled = _sample_copies(docs, weights, share, max_repeats, seed)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampled.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each replicated as many times as :func:`plan_mix` specifies.

    The base copies that every row of a source gets are generated map-side. Only rows sampled for an extra copy
    are shuffled; for that copy, one row represents all rows with the same id, source and text.
    """
    sample_key = F.struct("doc", "source").alias("unit")
    sampled = _sample_copies(docs, weights, share, max_repeats, seed)
    base_counts = stage(
        sampled.select("source", F.floor(_sampling_rate()).alias("copies"))
        .filter("copies > 0")
        .distinct()
    )
    extra_counts = stage(
        sampled.filter(F.col("copies") > F.floor(_sampling_rate()))
        .groupBy(sample_key)
        .agg(F.count("*").alias("copies"))
    )
    rows = wrap_rows(docs, doc=document_key(), source=F.col("source"))
    extra_rows = keep_first_per_key(
        apply_bloom_filter(rows.select("row", sample_key), extra_counts, ["unit"]),
        ["unit"],
        tie_breaker(),
    ).join(extra_counts, "unit")
    selected = (
        null_safe_join(rows, base_counts, ["source"])
        .select("row", "copies")
        .union(extra_rows.select("row", "copies"))
    )
    chunks = selected.withColumn(
        "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_STEP)))
    )
    return unwrap_rows(
        chunks.select(
            "row",
            F.explode(F.sequence(F.lit(1), F.least("left", F.lit(COPIES_PER_STEP)))),
        )
    )


def _sample_copies(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    word_count = F.size(split_words(sanitise_text())).cast("long")
    doc_sizes = stage(
        docs.select(
            document_key().alias("doc"),
            F.col("source").alias("source"),
            word_count.alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = _with_targets(
        stage(
            lookup_join(source_totals, source_weights, ["source"]).fillna({"weight": 0})
        ),
        share,
        max_repeats,
    )

    # Physical position only breaks ties between identical rows, so it can't affect the result.
    sort_keys = {
        "lot": F.xxhash64(F.lit(seed), "doc", "source"),
        "physical": F.monotonically_increasing_id(),
    }
    permuted = with_row_number(
        doc_sizes.withColumns(sort_keys),
        "place",
        ["source"],
        ["lot", "doc", "physical"],
    )
    undecided = lookup_join(permuted, sources, ["source"]).withColumns(
        {"copies": F.floor(_sampling_rate()), "chance": _sampling_rate() % 1}
    )

    decided, block_span = [], BLOCK_SIZE
    while not decided or not undecided.isEmpty():
        balanced = stage(_balance_blocks(undecided, block_span))
        decided.append(balanced.filter(F.col("chance").isin(0, 1)))
        undecided = balanced.filter(~F.col("chance").isin(0, 1))
        block_span = block_span * BLOCKS_PER_MERGE
    return reduce(DataFrame.union, decided).withColumn(
        "copies", F.col("copies") + F.col("chance").cast("long")
    )


def _sampling_rate() -> Column:
    return F.zeroifnull(F.try_divide("target", "source_size"))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``, raising the words per unit weight until uncapped sources cover the shortfall."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * share - max_repeats * F.sum(
            F.col("source_size") * is_capped.cast("long")
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _balance_blocks(undecided: DataFrame, block_span: int) -> DataFrame:
    """Run the flight phase per block of ``block_span`` positions, plus the landing phase if it covers the whole source."""

    def balance_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("place", "ascending")])
        first_row = block.slice(0, 1).to_pylist()[0]
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng(
            [first_row["lot"] % (1 << 64), first_row["place"], block_span]
        )
        if first_row["documents"] > block_span:
            probs = _flight_phase(block["chance"].to_numpy(), sizes, rng)
        else:
            probs = _cube_sample(
                block["chance"].to_numpy(),
                sizes,
                rng,
                ACCEPTED_ERROR * first_row["target"],
            )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    blocks = undecided.withColumn("block", F.expr(f"(place - 1) div {block_span}"))
    return blocks.groupBy("source", "block").applyInArrow(
        balance_block, blocks.schema.toNullable()
    )


def _cube_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, max_error: float
) -> np.ndarray:
    """Round every inclusion probability to 0 or 1, to within ``max_error`` words of the expected total if possible.

    One very large document can make the word and document count constraints incompatible, so retries drop the latter.
    """
    samples_by_error = {}
    for attempt in range(LANDING_ATTEMPTS):
        sample = _landing_phase(
            _flight_phase(probs, sizes, rng, keep_count=attempt == 0), sizes, rng
        )
        samples_by_error.setdefault(round(abs((sample - probs) @ sizes), 6), sample)
        if min(samples_by_error) <= max_error:
            break
    return samples_by_error[min(samples_by_error)]


def _flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    keep_count: bool = True,
) -> np.ndarray:
    """Drive all but a few probabilities to 0 or 1, preserving both totals and each document's expected value.

    ``sizes`` must be in descending order. Each step updates the largest undecided document and adjusts the
    others to compensate, which leaves small documents for the landing phase.
    """
    probs, undecided = probs.copy(), np.arange(len(probs))
    while True:
        is_decided = np.abs(probs[undecided] - 0.5) > 0.5 - TOLERANCE
        probs[undecided[is_decided]] = np.abs(probs[undecided[is_decided]].round())
        undecided = undecided[~is_decided]
        if len(undecided) <= LANDING_SIZE:
            return probs
        direction = _balanced_direction(sizes[undecided], keep_count)
        current_probs = probs[undecided]
        forward_step = (
            1
            / np.maximum(
                direction / (1 - current_probs), -direction / current_probs
            ).max()
        )
        backward_step = (
            1
            / np.maximum(
                direction / current_probs, -direction / (1 - current_probs)
            ).max()
        )
        is_forward = rng.random() < backward_step / (forward_step + backward_step)
        probs[undecided] += direction * (forward_step if is_forward else -backward_step)


def _balanced_direction(sizes: np.ndarray, keep_count: bool) -> np.ndarray:
    """Project the first document's unit vector onto the null space of the word and document count constraints.

    If all other documents are the same size, the constraints fix the first one, so the last is the pivot instead.
    """
    count_term = keep_count / len(sizes)
    centred = sizes - sizes.mean() * keep_count
    squared_norm = centred @ centred or 1.0
    pivot = 0 if count_term + centred[0] ** 2 / squared_norm < 1 - TOLERANCE else -1
    direction = -count_term - centred * (centred[pivot] / squared_norm)
    direction[pivot] += 1
    return direction


def _landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Enumerate all roundings of the undecided probabilities and pick the one closest to both totals."""
    undecided = rng.permutation(np.flatnonzero(probs % 1))
    if len(undecided):
        roundings = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        errors = roundings - probs[undecided]
        word_errors = np.abs(errors @ sizes[undecided]) / max(
            sizes[undecided].mean(), 1
        )
        probs[undecided] = roundings[
            np.argmin(word_errors + DOCUMENT_ERROR_COST * np.abs(errors.sum(axis=1)))
        ]
    return probs
