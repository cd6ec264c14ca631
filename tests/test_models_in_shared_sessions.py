"""Tests for models in a Spark session that has already collected row count metrics. All activities are synthetic."""

from datetime import date

import pytest

from clubstats.operators import models
from clubstats.operators.accounting import RunMetrics
from clubstats.schemas import ACTIVITIES
from clubstats.sources.storage import stage
from tests.samples import to_multiset

CUTOFF = date(2023, 7, 17)


@pytest.fixture
def counted_activities(spark):
    """Stage daily activities for ten athletes while collecting row count metrics.

    Even athlete IDs ride and odd IDs run. Each athlete is active one week longer than the previous one.
    """
    activities_df = (
        spark.range(700, numPartitions=2)
        .filter("id div 10 <= id % 10 * 7")
        .selectExpr(
            "string(id) AS activity_id",
            "string(id % 10) AS athlete_id",
            "CAST(date_add(DATE '2023-06-05', int(id div 10)) AS timestamp_ntz) AS activity_date",
            "if(id % 2 = 0, 'Ride', 'Run') AS activity_type",
            "if(id % 2 = 0, 7000d, 3000d) AS distance",
            *(f"1000d AS {name}" for name in ("moving_time", "elapsed_time")),
            *(f"100d AS {name}" for name in ("elevation_gain", "average_heart_rate")),
        )
    )
    return stage(RunMetrics().counting(ACTIVITIES, "loaded", activities_df))


def test_predicts_family_after_collecting_metrics(counted_activities):
    predictions = to_multiset(
        models.predict_family(counted_activities, CUTOFF), "family", "predicted_family"
    )
    assert predictions == {
        ("Cycling", "Cycling"): 145,
        ("Run/Walk/Hike", "Run/Walk/Hike"): 180,
    }


def test_predicts_inactivity_after_collecting_metrics(counted_activities):
    risks = dict(
        models.predict_inactivity(counted_activities, CUTOFF)
        .select("athlete_id", "risk")
        .collect()
    )
    assert 1 > risks["2"] > risks["9"] > 0
