"""Graphs of clubs linked by shared members, and of athletes linked by joint outings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.functions import links
from clubstats.functions.text import fingerprint, has_text
from clubstats.operators import graphs
from clubstats.operators.activities import filter_loaded_pages
from clubstats.operators.relational import (
    with_column_no_pushdown,
    filter_not_null,
    null_safe_join,
    keep_first_per_key,
    lookup_join,
)
from clubstats.schemas import MEMBERS
from clubstats.sources.storage import checkpoint, stage

ATHLETE_PAIR = ("athlete_a", "athlete_b")


def compute_club_overlap(members: DataFrame) -> DataFrame:
    """Return the pairs of clubs that share members, with their Jaccard similarity as ``overlap``."""
    memberships = _distinct_memberships(members)
    # Use one representative athlete per distinct set of clubs.
    representatives = (
        _hash_club_sets(memberships, "athlete_id")
        .groupBy("club_set")
        .agg(F.min("athlete_id").alias("athlete_id"), F.count("*").alias("athletes"))
    )
    club_sets = checkpoint(null_safe_join(memberships, representatives, ["athlete_id"]))
    pairs = (
        graphs.generate_pairs(club_sets, ["athlete_id", "athletes"], "club_id")
        .groupBy(F.col("a").alias("club_a"), F.col("b").alias("club_b"))
        .agg(F.sum("athletes").alias("shared_members"))
    )
    club_sizes = memberships.groupBy("club_id").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, club_sizes.toDF(f"club_{side}", f"members_{side}"), [f"club_{side}"]
        )
    shared_count = F.col("shared_members")
    return pairs.withColumn(
        "overlap",
        shared_count / (F.col("members_a") + F.col("members_b") - shared_count),
    )


def find_club_networks(members: DataFrame) -> DataFrame:
    """Assign each club to a network: a connected component of clubs linked by shared members."""
    memberships = _distinct_memberships(members)
    # Linking an athlete's clubs to the one with the lowest ID connects them without generating all pairs.
    hub_clubs = memberships.groupBy("athlete_id").agg(F.min("club_id").alias("home"))
    edges = (
        lookup_join(memberships, hub_clubs, ["athlete_id"])
        .select("club_id", "home")
        .distinct()
    )
    networks = graphs.connected_components(edges.toDF("a", "b")).toDF(
        "club_id", "network_id"
    )
    athletes_per_hub = hub_clubs.groupBy(F.col("home").alias("club_id")).agg(
        F.count("*").alias("athletes")
    )
    network_sizes = (
        lookup_join(networks, athletes_per_hub, ["club_id"])
        .groupBy("network_id")
        .agg(
            F.count("*").alias("network_clubs"),
            F.sum("athletes").alias("network_athletes"),
        )
    )
    return lookup_join(networks, network_sizes, ["network_id"])


def count_joint_outings(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the ``outings`` of each pair of athletes whose activities share a feed entry."""
    outings = (
        _extract_feed_outings(feed)
        .select("outing", F.explode("ids").alias("activity_id"))
        .distinct()
    )
    return _count_outings(_pair_activities(outings, pages))


def find_training_partners(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Like :func:`count_joint_outings`, but also count the ``clubs`` whose feeds showed the pair together.

    Pairs are generated once per outing, however many clubs show it. Clubs are then joined to the distinct pairs.
    """
    feed_outings = stage(_extract_feed_outings(feed).distinct())
    club_sets = stage(_hash_club_sets(feed_outings, "outing"))
    outings = lookup_join(
        feed_outings.select("outing", "ids").distinct(), club_sets, ["outing"]
    )
    activity_pairs = stage(
        _pair_activities(
            outings.withColumn("activity_id", F.explode("ids")).drop("ids"), pages
        )
    )

    clubs_by_set = (
        lookup_join(feed_outings, club_sets, ["outing"])
        .select("club_set", "club_id")
        .distinct()
    )
    pair_clubs = null_safe_join(
        activity_pairs.select(*ATHLETE_PAIR, "club_set").distinct(),
        clubs_by_set,
        ["club_set"],
    )
    club_counts = pair_clubs.groupBy(*ATHLETE_PAIR).agg(
        F.count_distinct("club_id").alias("clubs")
    )
    return _count_outings(activity_pairs).join(club_counts, list(ATHLETE_PAIR))


def find_training_groups(pairs: DataFrame, min_outings: int = 2) -> DataFrame:
    """Find the connected components of the :func:`count_joint_outings` pairs with at least ``min_outings``."""
    edges = stage(
        pairs.filter(F.col("outings") >= min_outings)
        .select("athlete_a", "athlete_b")
        .toDF("a", "b")
    )
    components = stage(graphs.connected_components(edges))
    group_sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    degrees = (
        graphs.symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(F.count("*").alias("partners"))
    )
    hops = graphs.shortest_path_lengths(
        edges, components.filter(F.col("node") == F.col("component"))
    )
    group_members = (
        lookup_join(components, group_sizes, ["component"])
        .join(degrees, "node")
        .join(hops, "node")
    )
    return group_members.withColumnsRenamed(
        {"node": "athlete_id", "component": "group_id"}
    )


def compute_influence(pairs: DataFrame) -> DataFrame:
    """Compute each athlete's PageRank over the :func:`count_joint_outings` pairs, weighted by outing count."""
    weighted_edges = pairs.select("athlete_a", "athlete_b", "outings").toDF(
        "a", "b", "weight"
    )
    return graphs.page_rank(weighted_edges).toDF("athlete_id", "weight", "influence")


def _distinct_memberships(members: DataFrame) -> DataFrame:
    return checkpoint(
        members.filter(has_text("club_id") & has_text("athlete_id"))
        .select(*MEMBERS.key)
        .distinct()
    )


def _hash_club_sets(rows: DataFrame, group_col: str) -> DataFrame:
    """Fingerprint each group's distinct clubs with two hash sums, without collecting them."""
    hash_sums = (
        F.sum(F.xxhash64(F.lit(name), "club_id").cast("decimal(28)")).alias(name)
        for name in ("x", "y")
    )
    return rows.groupBy(group_col).agg(F.struct(*hash_sums).alias("club_set"))


def _extract_feed_outings(feed: DataFrame) -> DataFrame:
    activity_ids = F.array_distinct(
        F.array_compact(F.transform("hrefs", lambda href: links.activity_id(href)))
    )
    entries = with_column_no_pushdown(
        feed.filter(F.size("hrefs") > 1), "ids", F.sort_array(activity_ids)
    )
    return entries.select("club_id", fingerprint("ids").alias("outing"), "ids")


def _pair_activities(outings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return pairs ``a``, ``b`` of different athletes' activities that match on all columns but ``activity_id``."""
    pages_with_athlete = filter_not_null(
        filter_loaded_pages(pages).withColumn(
            "athlete_id", links.athlete_id("athlete_href")
        ),
        "athlete_id",
    )
    owners = keep_first_per_key(
        pages_with_athlete, ["activity_id"], F.desc("capture_id")
    ).select("activity_id", F.struct("athlete_id", "activity_id").alias("effort"))
    efforts = checkpoint(
        null_safe_join(outings, owners, ["activity_id"]).drop("activity_id")
    )
    pairs = graphs.generate_pairs(efforts, efforts.drop("effort").columns, "effort")
    pairs_with_athletes = pairs.withColumns(
        {"athlete_a": F.col("a.athlete_id"), "athlete_b": F.col("b.athlete_id")}
    )
    return pairs_with_athletes.filter(F.col("athlete_a") != F.col("athlete_b"))


def _count_outings(activity_pairs: DataFrame) -> DataFrame:
    return activity_pairs.groupBy(*ATHLETE_PAIR).agg(
        F.count_distinct("a.activity_id", "b.activity_id").alias("outings")
    )
