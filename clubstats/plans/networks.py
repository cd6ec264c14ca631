"""Graph analysis jobs for club and athlete networks."""

from pyspark.sql import DataFrame, SparkSession

from clubstats.operators import networks
from clubstats.schemas import MEMBERS
from clubstats.sources.inputs import read_input, read_sheet


def club_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of clubs that share members, where summing club totals would double-count."""
    return networks.compute_club_overlap(read_sheet(spark, data_dir, MEMBERS))


def club_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clubs linked by shared members, such as sister clubs."""
    return networks.find_club_networks(read_sheet(spark, data_dir, MEMBERS))


def training_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of athletes who trained together, from the feed's group entries."""
    return networks.find_training_partners(
        read_input(spark, data_dir, "raw_feed"),
        read_input(spark, data_dir, "raw_activity"),
    )


def training_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of athletes connected by repeated shared activities, as a basis for forming teams."""
    return networks.find_training_groups(_read_joint_outings(spark, data_dir))


def partner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's centrality in the shared-activity graph, to identify team captains."""
    return networks.compute_influence(_read_joint_outings(spark, data_dir))


def _read_joint_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.count_joint_outings(
        read_input(spark, data_dir, "raw_feed"),
        read_input(spark, data_dir, "raw_activity"),
    )
