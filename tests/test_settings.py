from datetime import date

import pytest

from clubstats.challenge import Challenge, zone_names
from clubstats.functions.dates import to_local_date
from tests.samples import parse_timestamp, make_df

DATE_RANGE_INI = "[GENERAL]\nDATE_MIN = 2023-06-05\nDATE_MAX = 2023-07-30\n"


def make_configs(spark, *ini_texts):
    return make_df(spark, "run_config", enumerate(ini_texts))


def test_spark_supports_all_accepted_time_zones(spark):
    zones_df = make_df(
        spark,
        "zone string, utc timestamp_ntz",
        [(zone, parse_timestamp("2023-07-01")) for zone in zone_names()],
    )
    assert all(
        local_date
        for (local_date,) in zones_df.select(
            to_local_date("utc", zones_df.zone)
        ).collect()
    )


@pytest.mark.parametrize(
    "change",
    [
        {"last_day": date(2022, 1, 1)},
        {"first_day": "June"},
        {"time_zone": "Mars"},
        {"clubs": ()},
        {"clubs": "12"},
    ],
)
def test_rejects_invalid_challenge_settings(change):
    with pytest.raises(ValueError):
        Challenge(
            **{"first_day": date(2023, 1, 1), "last_day": date(2023, 2, 1), **change}
        )
