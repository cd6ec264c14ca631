"""Changelog streams in which a newer row version retracts the previous one, backed only by Spark's state store."""

import json
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clubstats.operators.relational import filter_not_null

# Rows pass through pandas as JSON to preserve nulls, large integers and microsecond precision.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_VERSION_SCHEMA = "identity string, version long, row string"
_STATE_SCHEMA = "newest binary"
_EVENT_SCHEMA = "row string, withdrawn boolean"
# Like the number of shuffle partitions, this must not change for the lifetime of a stream's checkpoint.
STATE_GROUPS = 8192


def build_changelog(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Emit each key's latest version so far, plus a retraction (flagged ``withdrawn``) of the row it replaces.

    The state holds only the latest row per key and never times out, so late data is always processed. Duplicate
    and stale rows emit nothing. A Python call costs far more than comparing two versions, so keys are hashed
    into :data:`STATE_GROUPS` buckets, each with one call and one compressed state value.
    """

    def keep_latest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Drop older versions in each Arrow batch before the shuffle, as keyed state has no map-side aggregation."""
        for batch in batches:
            grouped = (
                pa.Table.from_batches([batch])
                .sort_by("version")
                .group_by("identity", use_threads=False)
            )
            latest = grouped.aggregate([("version", "last"), ("row", "last")])
            yield from latest.rename_columns(batch.schema.names).to_batches()

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        updates = {}
        for pdf in batches:
            for key, *record in zip(
                pdf["identity"].tolist(), pdf["version"].tolist(), pdf["row"].tolist()
            ):
                if key not in current or record[0] > current[key][0]:
                    updates[key] = max(record, updates.get(key, record))
        if updates:
            state.update(
                (zlib.compress(json.dumps(current | updates).encode(), level=1),)
            )
            added = [row for _, row in updates.values()]
            retracted = [current[key][1] for key in updates if key in current]
            yield pd.DataFrame(
                {
                    "row": added + retracted,
                    "withdrawn": [False] * len(added) + [True] * len(retracted),
                }
            )

    serialized_df = df.select(
        F.to_json(F.struct(*key_columns)),
        version_column,
        F.to_json(F.struct("*"), _JSON_OPTIONS),
    )
    changelog_df = (
        serialized_df.toDF("identity", "version", "row")
        .mapInArrow(keep_latest_per_batch, _VERSION_SCHEMA)
        .withColumn("group", F.pmod(F.xxhash64("identity"), F.lit(STATE_GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            _EVENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changelog_df.select(
        F.inline(F.array(F.from_json("row", df.schema, _JSON_OPTIONS))), "withdrawn"
    )


def aggregate_current_rows(
    changelog_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Collect the non-retracted ``rows`` of each group changed by :func:`build_changelog`; the array may be empty.

    A sum supports retraction but a maximum doesn't, so the state stores the rows themselves. Groups must be small,
    such as an athlete's activities for one week. Rows with a null in ``group_columns`` are dropped.
    """
    payload_schema = changelog_df.drop(*group_columns, "withdrawn").schema

    def collect_json_rows(condition: Column) -> Column:
        return F.collect_set(
            F.when(condition, F.to_json(F.struct(*payload_schema.names), _JSON_OPTIONS))
        )

    current_rows = F.array_except(
        collect_json_rows(~F.col("withdrawn")), collect_json_rows(F.col("withdrawn"))
    )
    parsed_rows = F.transform(
        current_rows, lambda row: F.from_json(row, payload_schema, _JSON_OPTIONS)
    )
    return (
        filter_not_null(changelog_df, *group_columns)
        .groupBy(*group_columns)
        .agg(parsed_rows.alias("rows"))
    )
