"""Convert a stream of full records into a changelog for maintaining aggregates incrementally."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_STATE_SCHEMA = "moment long, serial long, record string"
_MIN_TIMESTAMP = -(2**63)


def _get_latest_per_key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        yield pdf.sort_values(["moment", "serial"]).drop_duplicates("key", keep="last")


def _update_key_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = max(
        row
        for pdf in frames
        for row in zip(pdf["moment"], pdf["serial"], pdf["record"])
    )
    previous = state.getOption
    if previous is None or latest[:2] > previous[:2]:
        state.update(latest)
        retractions = [] if previous is None else [(-1, previous[2])]
        yield pd.DataFrame([*retractions, (1, latest[2])], columns=["sign", "record"])


def build_changelog(
    stream_df: DataFrame,
    key_column: str,
    timestamp_column: str,
    sequence_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Emit each key's latest `value_columns` with `sign` 1, and retract the previous values with -1.

    Records are ordered by `timestamp_column` (nulls first), with `sequence_column` as the tiebreaker.
    Stale and duplicate records are ignored. Each task pre-deduplicates its records so that a hot key
    doesn't skew the shuffle, and a micro-batch only accesses the state of its own keys.
    """
    serialised_df = stream_df.select(
        F.col(key_column).alias("key"),
        F.coalesce(F.unix_micros(timestamp_column), F.lit(_MIN_TIMESTAMP)).alias(
            "moment"
        ),
        F.col(sequence_column).alias("serial"),
        F.to_json(F.struct(*value_columns)).alias("record"),
    )
    grouped_by_key = serialised_df.mapInPandas(
        _get_latest_per_key, serialised_df.schema
    ).groupBy("key")
    changes_df = grouped_by_key.applyInPandasWithState(
        _update_key_state,
        "sign int, record string",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_record = F.from_json("record", stream_df.select(*value_columns).schema)
    return changes_df.withColumn("record", parsed_record).select("sign", "record.*")
