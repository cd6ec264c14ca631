"""Row count reconciliation: track the outcome of each captured row in a run to detect silent data loss."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clubstats.challenge import DateWindow
from clubstats.functions import links
from clubstats.operators import activities, leaderboards
from clubstats.operators.relational import lookup_join
from clubstats.schemas import ACTIVITIES, HISTORY_DATASETS, LONG, Dataset

# In order of precedence: each captured row is assigned the first outcome that applies.
ROW_OUTCOMES = (
    "repeated",
    "refused",
    "outside_window",
    "unannounced",
    "merged",
    "superseded",
)
COUNT_COLUMNS = ("loaded", *ROW_OUTCOMES, "published")
OBSERVED_METRICS = ("loaded", "refused", "merged")


class RunMetrics:
    """Collects row counts by observing a run's existing jobs, with no extra scan, and holds its merged ``batches``."""

    def __init__(self) -> None:
        self.batches: dict[Dataset, DataFrame] = {}
        self._observations: dict[tuple[Dataset, str], Observation] = {}

    def counting(self, dataset: Dataset, metric: str, df: DataFrame) -> DataFrame:
        """Attach a row count observation to ``df``.

        The caller must write the result once, with no shuffle in between, as Spark may optimize away an empty one.
        """
        self._observations[dataset, metric] = observation = Observation()
        return df.observe(observation, F.count("*").alias("rows"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Return row counts per ``dataset``: rows ``loaded``, distinct rows ``refused``, and batch rows ``merged``."""

        def metric_column(dataset: Dataset, metric: str) -> Column:
            observation = self._observations.get((dataset, metric))
            return (
                F.lit(observation.get["rows"] if observation else 0)
                .cast(LONG)
                .alias(metric)
            )

        rows = (
            F.struct(
                F.lit(dataset.name).alias("dataset"),
                *(metric_column(dataset, metric) for metric in OBSERVED_METRICS),
            )
            for dataset in HISTORY_DATASETS
        )
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def classify_member_rows(member_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Assign an outcome to each distinct member row, given the merged ``batch``."""
    outcome = F.when(links.athlete_id("athlete_href").isNull(), "refused")
    return _resolve_outcomes(
        _count_copies(member_rows, outcome, "capture_id"), batch, "capture_id"
    )


def classify_board_rows(
    board_rows: DataFrame, batch: DataFrame, window: DateWindow, time_zone: str
) -> DataFrame:
    """Assign an outcome to each distinct leaderboard row, given the merged ``batch``."""
    dated = leaderboards.filter_weeks_in_window(
        leaderboards.with_source_row_hash(board_rows), DateWindow(), time_zone
    )
    outcome = F.when(
        ~window.holds_week("leaderboard_date_start").eqNullSafe(True), "outside_window"
    )
    return _resolve_outcomes(
        _count_copies(dated, outcome, "source_row"), batch, "source_row"
    )


def classify_activity_pages(
    pages: DataFrame, batch: DataFrame, window: DateWindow, announced_keys: DataFrame
) -> DataFrame:
    """Assign an outcome to each distinct activity page, given the merged ``batch`` and all ``announced_keys``."""
    is_invalid = F.col("page_error").isNotNull() | F.col("activity_date").isNull()
    initial_outcome = F.when(is_invalid, "refused").when(
        ~window.holds_instant("activity_date"), "outside_window"
    )
    distinct_pages = _count_copies(
        activities.with_activity_date(pages),
        initial_outcome,
        "capture_id",
        "activity_id",
    )
    joined = lookup_join(
        distinct_pages,
        announced_keys.distinct().withColumn("announced", F.lit(True)),
        ACTIVITIES.key,
    )
    outcome = F.coalesce("fate", F.when(F.col("announced").isNull(), "unannounced"))
    return _resolve_outcomes(joined.withColumn("fate", outcome), batch, "capture_id")


def count_by_club(
    outcomes: Mapping[Dataset, DataFrame], histories: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Compute :data:`COUNT_COLUMNS` for each ``dataset`` and ``club_id`` with captured or published rows."""
    published = {
        dataset: df.select("club_id", F.lit("published"), F.lit(0))
        for dataset, df in histories.items()
    }
    labelled_dfs = (
        df.select(F.lit(dataset.name), "*")
        for dataset, df in (*outcomes.items(), *published.items())
    )
    combined = reduce(DataFrame.union, labelled_dfs).toDF(
        "dataset", "club_id", "fate", "copies"
    )
    return combined.groupBy("dataset", "club_id").agg(
        F.sum("copies").alias("loaded"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"),
        *(F.count_if(F.col("fate") == name).alias(name) for name in COUNT_COLUMNS[2:]),
    )


def sum_by_dataset(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dataset").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _count_copies(df: DataFrame, outcome: Column, *id_columns: str) -> DataFrame:
    return df.groupBy("club_id", *id_columns, outcome.alias("fate")).agg(
        F.count("*").alias("copies")
    )


def _resolve_outcomes(
    distinct_rows: DataFrame, batch: DataFrame, join_key: str
) -> DataFrame:
    joined = lookup_join(
        distinct_rows,
        batch.select(join_key, F.lit("merged").alias("used")).distinct(),
        [join_key],
    )
    return joined.select(
        "club_id",
        F.coalesce("fate", "used", F.lit("superseded")).alias("fate"),
        "copies",
    )
