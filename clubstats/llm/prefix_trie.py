"""Build a prefix trie of conversations to measure how much prefix sharing would save in training.

1. Deduplicate identical conversations into one weighted *sequence*, keeping the ids of those that end there.
2. Find the leaves with an anti-join: sequences that are not a proper prefix of another sequence.
3. Aggregate the prefixes of all sequences by weight. Each distinct prefix is a node.

The number of passes is independent of the depth. A prefix is keyed by its depth and a 128-bit hash, the XOR of
position-dependent turn hashes. XOR is order-independent, so long conversations can be processed in blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubstats.llm.documents import sanitise_text
from clubstats.llm.sieve import mark_bloom_matches
from clubstats.operators.ordering import with_row_number
from clubstats.operators.relational import filter_not_null
from clubstats.sources.storage import stage

TURNS_PER_BLOCK = 1024
# The ids that end at a node are stored in chunks, within which they differ only in this many low bits.
END_LIST_BITS = 12
# Number of salt buckets used when joining child nodes to their parent.
SIBLING_SALT_BUCKETS = 1024

HASH_COLUMNS = ("high", "low")
NODE_KEY = ["depth", *HASH_COLUMNS]
BLOCK_KEY = ["conv_id", "block"]


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose nodes are keyed by ``depth`` and the smallest ``conv_id`` that shares the prefix.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (conversations sharing the prefix), ``n_children``,
    ``n_leaves`` (leaves in the subtree), ``size`` (of the last turn) and ``saved_tokens`` (the total size of the
    turns in the subtree, including the node itself, beyond the first copy of each).

    ``ends`` lists the conversations that end at each node, as sorted ``ids`` arrays with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``digest`` of role and text, and ``size``.

    ``size`` defaults to the text length in UTF-8 bytes; pass a column, such as token counts, to override it.
    Null roles and texts are treated as empty, and texts are never truncated. Turns are ordered by ``turn``, nulls
    first, then by role and text; a duplicate row counts as another turn. Rows with a null ``conv_id`` are dropped,
    as are all other columns. Text is shuffled only for tied turns and Bloom filter false positives.
    """
    turn_key = ["conv_id", "turn"]
    role = F.col("role")
    text = F.col("text")
    turn_size = F.zeroifnull(
        F.octet_length(sanitise_text()) if size is None else size
    ).cast("long")
    turns = (
        filter_not_null(conversations, "conv_id")
        .select(
            F.col("conv_id").cast("long"),
            "turn",
            sanitise_text("role"),
            sanitise_text(),
            turn_size,
        )
        .toDF(*turn_key, "role", "text", "size")
    )

    duplicate_keys = turns.groupBy(turn_key).count().filter(F.col("count") > 1)
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    pruned = mark_bloom_matches(turns, duplicate_keys, turn_key).withColumns(
        {"digest": digest, "text": F.when(F.col("maybe"), text)}
    )
    numbered = with_row_number(
        stage(pruned), "depth", ["conv_id"], ["turn", "role", "text"]
    )
    return stage(numbered.select("conv_id", "depth", "digest", "size"))


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """Build the trie from the output of :func:`number_turns`.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root; null and duplicate ids
    are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    steps = stage(_build_steps(turns, conv_ids))
    blocks = stage(steps.groupBy(BLOCK_KEY).agg(*_summary()))
    conv_summaries = blocks.groupBy("conv_id").agg(*_summary())
    id_chunk = F.shiftright("conv_id", END_LIST_BITS).alias("piece")
    ends = stage(
        conv_summaries.groupBy(*NODE_KEY, id_chunk).agg(
            F.sort_array(F.collect_list("conv_id")).alias("ids")
        )
    )
    min_conv_id = F.min(F.get("ids", 0)).alias("conv_id")
    weight = F.sum(F.size("ids")).alias("weight")
    sequences = stage(ends.groupBy(NODE_KEY).agg(min_conv_id, weight))

    prefixes = stage(_build_prefixes(steps, blocks, sequences))
    leaves = sequences.join(
        prefixes.filter("proper").select(NODE_KEY).distinct(), NODE_KEY, "left_anti"
    )
    attribute_aggs = (
        F.min_by(name, "conv_id").alias(name)
        for name in ("size", "parent_high", "parent_low")
    )
    member_aggs = F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")
    nodes = stage(prefixes.groupBy(NODE_KEY).agg(*member_aggs, *attribute_aggs))

    node_stats = _with_parent_and_child_count(nodes).join(
        _aggregate_subtrees(prefixes, nodes, sequences, leaves), NODE_KEY
    )
    metric_cols = "n_convs", "n_children", "n_leaves", "saved_tokens", "size"
    return Trie(
        node_stats.select("conv_id", "depth", "parent_conv_id", *metric_cols),
        ends.join(nodes, NODE_KEY).select("conv_id", "depth", "ids"),
    )


def _build_steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Hash the turns, add a root row at depth 0 for each conversation, and assign every row to a block."""
    all_ids = (
        turns.select("conv_id")
        if conv_ids is None
        else turns.select("conv_id").union(conv_ids.select("conv_id"))
    )
    roots = (
        filter_not_null(all_ids, "conv_id")
        .distinct()
        .withColumns(dict.fromkeys([*NODE_KEY, "size"], F.lit(0).cast("long")))
    )
    hashes = (
        F.xxhash64(F.lit(name), "depth", "digest").alias(name) for name in HASH_COLUMNS
    )
    steps = turns.select("conv_id", "depth", *hashes, "size").unionByName(roots)
    return steps.withColumn("block", _block_index("depth"))


def _block_index(depth: str) -> Column:
    return F.floor(F.col(depth) / TURNS_PER_BLOCK)


def _summary() -> list[Column]:
    hashes = (F.bit_xor(name).alias(name) for name in HASH_COLUMNS)
    return [F.max("depth").alias("depth"), *hashes, F.sum("size").alias("size")]


def _build_prefixes(
    steps: DataFrame, blocks: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return every prefix of every sequence, with ``rest``: the total size of its last turn and all later turns."""
    conv_window = Window.partitionBy("conv_id")
    preceding_blocks = conv_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_starts = blocks.join(sequences.select("conv_id", "weight"), "conv_id").select(
        *BLOCK_KEY,
        "weight",
        F.max("depth").over(conv_window).alias("length"),
        (
            F.sum("size").over(conv_window)
            - F.zeroifnull(F.sum("size").over(preceding_blocks))
        ).alias("rest"),
        *(
            F.zeroifnull(F.bit_xor(name).over(preceding_blocks)).alias(f"start_{name}")
            for name in HASH_COLUMNS
        ),
    )
    running_window = (
        Window.partitionBy(BLOCK_KEY)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_hashes = {
        name: F.bit_xor(name).over(running_window).bitwiseXOR(F.col(f"start_{name}"))
        for name in HASH_COLUMNS
    }
    return steps.join(block_starts, BLOCK_KEY).select(
        *(*BLOCK_KEY, "depth", "size", "weight"),
        (F.col("depth") < F.col("length")).alias("proper"),
        (F.col("rest") - F.sum("size").over(running_window) + F.col("size")).alias(
            "rest"
        ),
        *(prefix_hashes[name].alias(name) for name in HASH_COLUMNS),
        *(
            prefix_hashes[name].bitwiseXOR(F.col(name)).alias(f"parent_{name}")
            for name in HASH_COLUMNS
        ),
    )


def _aggregate_subtrees(
    prefixes: DataFrame, nodes: DataFrame, sequences: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute each node's ``n_leaves`` and ``saved_tokens`` by summing over the sequences that pass through it.

    The one retained copy of each node is attributed to the sequence with the smallest ``conv_id``. A sequence that
    is the smallest at one node is also the smallest at all its later nodes, so its cost within any subtree is the
    lesser of ``rest`` and its total attributed size, ``charge``.
    """
    attributed_sizes = nodes.groupBy("conv_id").agg(F.sum("size").alias("charge"))
    sequence_blocks = (
        sequences.select(
            "conv_id",
            F.explode(F.sequence(F.lit(0), _block_index("depth"))).alias("block"),
        )
        .join(attributed_sizes, "conv_id", "left")
        .join(leaves.select("conv_id", F.lit(True).alias("leaf")), "conv_id", "left")
    )
    saved_tokens = F.col("weight") * F.col("rest") - F.least(
        "rest", F.zeroifnull("charge")
    )
    subtree_aggs = F.count("leaf").alias("n_leaves"), F.sum(saved_tokens).alias(
        "saved_tokens"
    )
    return (
        prefixes.join(sequence_blocks, BLOCK_KEY).groupBy(NODE_KEY).agg(*subtree_aggs)
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children``, salting against skew as most conversations diverge at the root."""
    parent_key = [f"parent_{name}" for name in NODE_KEY]
    salt = F.pmod("low", F.lit(SIBLING_SALT_BUCKETS))
    children = nodes.withColumns({"parent_depth": F.col("depth") - 1, "salt": salt})
    salted_counts = children.groupBy(*parent_key, "salt").count()
    parent_lookup = salted_counts.join(
        nodes.select(*NODE_KEY, "conv_id").toDF(*parent_key, "parent_conv_id"),
        parent_key,
    )
    child_counts = (
        salted_counts.groupBy(parent_key)
        .agg(F.sum("count"))
        .toDF(*NODE_KEY, "n_children")
    )
    return (
        children.join(parent_lookup, [*parent_key, "salt"], "left")
        .join(child_counts, NODE_KEY, "left")
        .fillna(0, "n_children")
    )
