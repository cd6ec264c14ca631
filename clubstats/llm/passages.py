"""Substring deduplication: find and remove exact and near-duplicate passages across documents.

1. Sample k-mer seeds from every document. Join each seed to its first occurrence in the corpus, so a
   passage in ``n`` documents produces ``n - 1`` document pairs rather than all pairs.
2. Chain the matches (anchors) of each pair, and align the words around each chain.
3. The first document with a seed may contain too little of a passage that later documents share in full. So
   compare each previously seen seed that no passage covers against all its earlier occurrences in order, until
   the surrounding words align with one (see :mod:`clubstats.llm.holders`). Chain and align these pairs too.
4. Chaining is unreliable in repetitive text. So wherever step 2 leaves a long run of previously seen seeds
   unresolved, also check every minimum-length span in that run for an exact match in any document.

As a result, no exact duplicate of ``min_words`` is missed, though fewer than ``window`` words may remain where it
adjoins another passage. Near-duplicates are found if they share two nearby seeds with a source, wherever those seeds
first occurred. The document with the smallest id keeps a passage. Duplicates within one document are ignored.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubstats.llm.arrays import iter_group_batches
from clubstats.llm.chaining import (
    ANCHOR_GAIN,
    PassageConfig,
    Span,
    align_chain,
    chain_anchors,
)
from clubstats.llm.crowds import (
    CROWD_PAGES,
    PAGE_COUNT_COLUMNS,
    page_counts,
    build_tiles,
    build_tiles_by_endings,
)
from clubstats.llm.documents import (
    WORD_PATTERN,
    wrap_rows,
    document_key,
    sanitise_text,
    unwrap_rows,
)
from clubstats.llm.holders import SeedOccurrences
from clubstats.llm.seeds import (
    CODE_DTYPE,
    minimizers,
    find_span_seeds,
    unpack_word_codes,
    word_codes,
)
from clubstats.llm.sieve import apply_bloom_filter, mark_bloom_matches
from clubstats.operators.relational import semi_join, null_safe_join, keep_first_per_key
from clubstats.sources.storage import stage

SPAN_COLUMNS = ("start", "end", "source_start", "source_end", "edits")
MIN_ANCHORS = 2
# Occurrences of a frequent seed are split into pages of about this size; see :mod:`clubstats.llm.crowds`.
PLACES_PER_PAGE = 8192
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return the passages in each ``doc_id`` that duplicate text from the earlier document ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based, end-exclusive word offsets, and
    ``edits`` is the number of words that differ. Passages may overlap but are never nested. Null, empty and
    short texts have no passages. Rows with the same id and text count as one document; null ids sort last.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        passages = _detect_passages(docs, config)
    return passages.select(
        "doc.doc_id", F.col("source.doc_id").alias("source_id"), *SPAN_COLUMNS
    )


def remove_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return every row with the passages from :func:`find_passages` removed from its ``text``.

    Adds ``removed_words``, ``passages`` and ``shares_passage``, overwriting existing columns with those names.
    ``shares_passage`` is also true for the document that keeps a passage. Other texts, including nulls, are left
    unchanged and are not shuffled. Empty input gives an empty result.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        passages = stage(_detect_passages(docs, config))
    passage = F.struct(*SPAN_COLUMNS, F.col("source.doc_id").alias("source_id"))
    matched_docs = passages.select("doc", passage.alias("passage")).union(
        passages.select("source", F.lit(None)).distinct()
    )
    passages_by_doc = matched_docs.groupBy("doc").agg(
        F.sort_array(F.collect_list("passage")).alias("passages")
    )

    rows = mark_bloom_matches(
        wrap_rows(docs, doc=document_key()), matched_docs, ["doc"]
    )
    stripped = (
        rows.filter("maybe")
        .join(passages_by_doc, "doc", "left")
        .withColumn("cut", _strip_passages(F.col("row.text"), "passages"))
    )
    unchanged = rows.filter(~F.col("maybe")).select(
        "row", "row.text", F.lit(0), F.lit(None)
    )
    cleaned = stripped.select("row", "cut.text", "cut.removed_words", "passages").union(
        unchanged
    )
    passage_columns = {
        "shares_passage": F.col("passages").isNotNull(),
        "passages": F.coalesce("passages", F.array()),
    }
    return unwrap_rows(
        cleaned.withColumns(passage_columns),
        "text",
        "shares_passage",
        "removed_words",
        "passages",
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files as soon as its result is staged, not at the next garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _detect_passages(docs: DataFrame, config: PassageConfig) -> DataFrame:
    encoded_docs = _encode_words(docs)
    seeds = _explode_seeds(
        encoded_docs, minimizers(F.col("codes"), config.seed_words, config.window)
    )
    shared_seeds = stage(
        apply_bloom_filter(
            seeds, seeds.groupBy("seed").count().filter(F.col("count") > 1), ["seed"]
        )
    )
    # The sort only serves to improve compression of the staged document keys.
    anchors = stage(_find_anchors(shared_seeds).sortWithinPartitions("doc.doc_id"))
    aligned = stage(_align_chains(stage(_build_chains(anchors)), encoded_docs, config))

    unresolved_runs = stage(_find_unresolved_runs(anchors, aligned, config))
    extra_anchors = stage(
        _find_additional_anchors(
            unresolved_runs.select("doc", F.inline("loose")),
            shared_seeds,
            encoded_docs,
            config,
        )
    )
    aligned = aligned.union(extra_anchors.select(aligned.columns)).union(
        _align_chains(stage(_build_chains(extra_anchors)), encoded_docs, config)
    )

    unresolved_seeds = stage(
        unresolved_runs.select(F.explode("seeds").alias("seed")).distinct()
    )
    occurrences = semi_join(
        apply_bloom_filter(shared_seeds, unresolved_seeds, ["seed"]),
        unresolved_seeds,
        ["seed"],
    )
    positions_by_doc = stage(
        occurrences.groupBy("doc").agg(F.collect_set("at").alias("places"))
    )
    candidate_docs = null_safe_join(
        apply_bloom_filter(encoded_docs, positions_by_doc, ["doc"]),
        positions_by_doc,
        ["doc"],
    )
    span_seeds = find_span_seeds(
        F.col("codes"),
        F.col("places"),
        config.min_words,
        config.seed_words,
        config.window,
    )
    return _drop_nested_passages(
        aligned.unionByName(
            _merge_adjacent_spans(
                _find_anchors(_explode_seeds(candidate_docs, span_seeds)), config
            )
        )
    )


def _encode_words(docs: DataFrame) -> DataFrame:
    """Return the word ``codes`` of each distinct ``doc``. All later steps reuse them, so texts are tokenised only once."""
    encoded_docs = stage(
        docs.select(
            document_key().alias("doc"), word_codes(sanitise_text()).alias("codes")
        )
    )
    duplicates = encoded_docs.groupBy("doc").count().filter(F.col("count") > 1)
    return (
        encoded_docs
        if duplicates.isEmpty()
        else stage(encoded_docs.dropDuplicates(["doc"]))
    )


def _explode_seeds(encoded_docs: DataFrame, seeds: Column) -> DataFrame:
    """Return one row per seed of each ``doc``, with the seed's index in ``number``."""
    seed_arrays = stage(encoded_docs.select("doc", seeds.alias("seeds")))
    return seed_arrays.select(
        "doc", F.posexplode("seeds").alias("number", "one")
    ).select("doc", "number", "one.*")


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """Return the seeds that also occur in an earlier document, with the first occurrence as ``source`` and ``source_at``."""
    seed_bounds = seeds.groupBy("seed").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last")
    )
    first_occurrences = seed_bounds.filter("first.doc != last").selectExpr(
        "seed", "first.doc AS source", "first.at AS source_at"
    )
    return null_safe_join(seeds, first_occurrences, ["seed"]).filter(
        F.col("doc") != F.col("source")
    )


def _build_chains(anchors: DataFrame) -> DataFrame:
    """Chain the anchors of each ``doc`` and ``source`` pair, returning their positions as ``xs`` and ``ys``.

    A pair has at most one anchor per seed of the document, so the collected list is bounded by one document's length.
    """

    @F.arrow_udf("array<struct<xs: array<int>, ys: array<int>>>")
    def chain_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
        positions = zip(
            xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)
        )
        chains_per_pair = (
            chain_anchors(list(zip(x.tolist(), y.tolist()))) for x, y in positions
        )
        return_type = pa.list_(
            pa.struct({"xs": pa.list_(pa.int32()), "ys": pa.list_(pa.int32())})
        )
        return pa.array(
            [
                [tuple(zip(*chain)) for chain in chains if len(chain) >= MIN_ANCHORS]
                for chains in chains_per_pair
            ],
            return_type,
        )

    matches = F.sort_array(F.collect_list(F.struct("at", "source_at"))).alias("matches")
    pairs = (
        anchors.groupBy("doc", "source")
        .agg(matches)
        .filter(F.size("matches") >= MIN_ANCHORS)
    )
    return pairs.select(
        "doc",
        "source",
        F.inline(chain_udf.asNondeterministic()("matches.at", "matches.source_at")),
    )


def _align_chains(
    chains: DataFrame, encoded_docs: DataFrame, config: PassageConfig
) -> DataFrame:
    """Align each chain and return its passages. Only the word codes near a chain are shuffled with it."""

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in SPAN_COLUMNS)}>>")
    def align_udf(
        xs: pa.Array, ys: pa.Array, codes: pa.Array, source_codes: pa.Array
    ) -> pa.Array:
        passages = [
            list(_extract_chain_passages(*row, config))
            for row in zip(xs, ys, codes, source_codes)
        ]
        return pa.array(
            passages, pa.list_(pa.struct(dict.fromkeys(SPAN_COLUMNS, pa.int32())))
        )

    def slice_context(positions_col: str) -> Column:
        return _slice_codes(
            F.get(positions_col, 0) - config.margin,
            F.element_at(positions_col, -1) + config.seed_words + config.margin,
        )

    encoded_docs = apply_bloom_filter(
        encoded_docs,
        chains.select(F.explode(F.array("doc", "source")).alias("doc")),
        ["doc"],
    )
    for side, positions_col in (("doc", "xs"), ("source", "ys")):
        chains = (
            chains.join(encoded_docs.toDF(side, "codes"), side)
            .withColumn(f"{side}_codes", slice_context(positions_col))
            .drop("codes")
        )
    return chains.select(
        "doc",
        "source",
        F.inline(
            align_udf.asNondeterministic()("xs", "ys", "doc_codes", "source_codes")
        ),
    )


def _slice_codes(start: Column, end: Column) -> Column:
    clamped_start = F.greatest(start, F.lit(0))
    return F.col("codes").substr(
        clamped_start * CODE_DTYPE.itemsize + 1,
        (end - clamped_start) * CODE_DTYPE.itemsize,
    )


def _extract_chain_passages(
    xs: pa.Scalar,
    ys: pa.Scalar,
    codes: pa.Scalar,
    source_codes: pa.Scalar,
    config: PassageConfig,
) -> Iterator[Span]:
    xs, ys = xs.values.to_numpy(), ys.values.to_numpy()
    doc_offset, source_offset = (
        max(int(positions[0]) - config.margin, 0) for positions in (xs, ys)
    )
    doc_words, source_words = (
        np.frombuffer(packed.as_py(), CODE_DTYPE).tolist()
        for packed in (codes, source_codes)
    )
    chain = list(zip((xs - doc_offset).tolist(), (ys - source_offset).tolist()))
    spans = align_chain(chain, doc_words, source_words, config.margin, config)
    return (
        _shift_span(span, doc_offset, source_offset)
        for span in spans
        if config.accepts(span)
    )


def _shift_span(span: Span, doc_offset: int, source_offset: int) -> Span:
    start, end, source_start, source_end, edits = span
    return (
        doc_offset + start,
        doc_offset + end,
        source_offset + source_start,
        source_offset + source_end,
        edits,
    )


def _find_unresolved_runs(
    anchors: DataFrame, aligned: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return the runs of consecutive anchors that aren't fully covered by passages.

    ``seeds`` lists all of a run's seeds if it is long enough to contain an exact duplicate. ``loose`` lists its
    uncovered anchors that are close enough to another anchor, from any run, to be chained with it.
    """
    passages = aligned.select("doc", F.col("start").alias("at"), "end")
    events = anchors.drop("source", "source_at").unionByName(
        passages, allowMissingColumns=True
    )
    doc_window = Window.partitionBy("doc").orderBy("at")
    position = F.col("at")
    is_covered = (
        F.zeroifnull(F.max("end").over(doc_window)) >= position + config.seed_words
    )
    is_chainable = (
        F.count("seed").over(doc_window.rangeBetween(-ANCHOR_GAIN, ANCHOR_GAIN))
        >= MIN_ANCHORS
    )
    run_id = F.col("number") - F.count("seed").over(doc_window)
    flagged = events.withColumns(
        {"covered": is_covered, "chainable": is_chainable, "run": run_id}
    )
    may_contain_duplicate = (
        F.sum("windows") >= config.min_words - config.seed_words - config.window + 2
    )
    seeds = F.when(may_contain_duplicate, F.collect_list("seed")).alias("seeds")
    uncovered_anchors = F.collect_list(
        F.when(F.col("chainable") & ~F.col("covered"), F.struct("seed", "at"))
    ).alias("loose")
    runs = flagged.filter(F.col("seed").isNotNull()).groupBy("doc", "run")
    return runs.agg(
        F.bool_and("covered").alias("explained"), seeds, uncovered_anchors
    ).filter(~F.col("explained"))


def _find_additional_anchors(
    uncovered_seeds: DataFrame,
    shared_seeds: DataFrame,
    encoded_docs: DataFrame,
    config: PassageConfig,
) -> DataFrame:
    """Match each uncovered seed to the first earlier document that shares a passage around it, and include that passage."""
    query_seeds = stage(uncovered_seeds.groupBy("seed").agg(F.max("doc").alias("last")))
    candidates = null_safe_join(
        apply_bloom_filter(shared_seeds, query_seeds, ["seed"]), query_seeds, ["seed"]
    ).filter(F.col("doc") < F.col("last"))
    combined = candidates.select(
        *uncovered_seeds.columns, F.lit(False).alias("loose")
    ).union(uncovered_seeds.withColumn("loose", F.lit(True)))
    occurrences = stage(
        _keep_run_endpoints(combined, config)
        .groupBy("doc", "seed", "at")
        .agg(F.max("loose").alias("loose"))
    )

    frequent_seeds = stage(
        occurrences.groupBy("seed")
        .agg(*page_counts(PLACES_PER_PAGE))
        .filter("pages > 1")
    )
    paged = null_safe_join(occurrences, frequent_seeds, ["seed"], "left").fillna(
        1, PAGE_COUNT_COLUMNS
    )
    is_hot_seed = F.col("loose_pages") > CROWD_PAGES
    tiles = build_tiles(
        _with_context_codes(paged.filter(~is_hot_seed), encoded_docs, config), "seed"
    )
    if not frequent_seeds.filter(is_hot_seed).isEmpty():
        tiles = tiles.union(
            build_tiles_by_endings(
                _with_context_codes(paged.filter(is_hot_seed), encoded_docs, config),
                config,
                PLACES_PER_PAGE,
            )
        )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "doc", "at")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _search_tile(tile, config) for tile in iter_group_batches(batches, "tile")
        )
        return (batch for batch in results if batch is not None)

    int_columns = (F.lit(0).alias(name) for name in ("at", "source_at", *SPAN_COLUMNS))
    output_schema = occurrences.select(
        "doc", F.col("doc").alias("source"), *int_columns
    ).schema.toNullable()
    return keep_first_per_key(
        tiles.mapInArrow(search_partition, output_schema),
        ["doc", "at"],
        "source",
        "source_at",
    )


def _with_context_codes(
    occurrences: DataFrame, encoded_docs: DataFrame, config: PassageConfig
) -> DataFrame:
    """Add the ``codes`` of each seed occurrence and up to ``config.reach`` words on either side."""
    occurrences_by_doc = occurrences.groupBy("doc").agg(
        F.collect_list(F.struct("seed", "at", "loose", *PAGE_COUNT_COLUMNS)).alias(
            "places"
        )
    )
    with_codes = (
        apply_bloom_filter(encoded_docs, occurrences, ["doc"])
        .join(occurrences_by_doc, "doc")
        .select("doc", "codes", F.inline("places"))
    )
    context_codes = _slice_codes(
        F.col("at") - config.reach, F.col("at") + config.seed_words + config.reach
    )
    return with_codes.withColumn("codes", context_codes)


def _keep_run_endpoints(occurrences: DataFrame, config: PassageConfig) -> DataFrame:
    """Keep only the endpoints of a run of self-overlapping seeds ("la la la ..."), since two runs align at one of them."""
    seed_window = Window.partitionBy("doc", "seed", "loose").orderBy("at")
    position = F.col("at")
    is_interior = (position - F.lag(position).over(seed_window) < config.seed_words) & (
        F.lead(position).over(seed_window) - position < config.seed_words
    )
    return (
        occurrences.repartition("doc")
        .withColumn("inner", is_interior)
        .filter("inner IS NOT TRUE")
        .drop("inner")
    )


def _search_tile(tile: pa.RecordBatch, config: PassageConfig) -> pa.RecordBatch | None:
    docs = tile["doc"]
    positions = tile["at"].to_numpy().tolist()
    is_query, is_candidate = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("loose", "offered")
    )
    occurrences = SeedOccurrences(
        unpack_word_codes(tile["codes"]),
        [min(position, config.reach) for position in positions],
        is_candidate,
        config,
    )
    matches, previous_row, doc_start_row = [], 0, 0
    for row in np.flatnonzero(is_query).tolist():
        doc_start_row, previous_row = (
            next(
                (i for i in range(row, previous_row, -1) if docs[i] != docs[i - 1]),
                doc_start_row,
            ),
            row,
        )
        if match := occurrences.first_passage(row, doc_start_row):
            source_row, span = match
            doc_offset, source_offset = (
                positions[i] - occurrences.before[i] for i in (row, source_row)
            )
            matches.append(
                (
                    row,
                    source_row,
                    positions[row],
                    positions[source_row],
                    *_shift_span(span, doc_offset, source_offset),
                )
            )
    if not matches:
        return None
    rows, source_rows, *int_columns = (
        pa.array(column, pa.int32()) for column in zip(*matches)
    )
    return pa.record_batch(
        [docs.take(rows), docs.take(source_rows), *int_columns],
        ["doc", "source", "at", "source_at", *SPAN_COLUMNS],
    )


def _merge_adjacent_spans(anchors: DataFrame, config: PassageConfig) -> DataFrame:
    """Merge duplicate spans at consecutive positions into passages."""
    run_id = F.col("at") - F.row_number().over(
        Window.partitionBy("doc", "source").orderBy("at")
    )
    bounds = (
        F.min("at"),
        F.max("at") + config.min_words,
        F.min("source_at"),
        F.max("source_at") + config.min_words,
    )
    runs = anchors.withColumn("run", run_id).groupBy("doc", "source", "run")
    return runs.agg(*bounds, F.lit(0)).drop("run").toDF("doc", "source", *SPAN_COLUMNS)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another."""
    doc_window = Window.partitionBy("doc").orderBy(
        "start", F.desc("end"), "edits", "source", "source_start"
    )
    max_previous_end = F.zeroifnull(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        passages.withColumn("reached", max_previous_end)
        .filter(F.col("end") > F.col("reached"))
        .drop("reached")
    )


def _strip_passages(text: Column, passages_col: str) -> Column:
    """Remove the passages and their trailing whitespace, returning a struct of the new text and the removed word count."""

    @F.arrow_udf("text string, removed_words long")
    def strip_udf(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
        results = [
            _strip_passages_from_text(text.as_py(), passages.as_py())
            for text, passages in zip(texts, passage_lists)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed_words": pa.int64()})
        )

    return strip_udf.asNondeterministic()(F.make_valid_utf8(text), passages_col)


def _strip_passages_from_text(
    text: str | None, passages: list[dict] | None
) -> tuple[str | None, int]:
    if not passages:
        return text, 0
    word_starts = [
        *(word.start() for word in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    segments = [text[: word_starts[0]]]
    removed_words = 0
    cursor = 0
    for passage in passages:
        start = max(passage["start"], cursor)
        end = max(passage["end"], cursor)
        segments.append(text[word_starts[cursor] : word_starts[start]])
        removed_words = removed_words + end - start
        cursor = end
    return "".join([*segments, text[word_starts[cursor] :]]), removed_words
