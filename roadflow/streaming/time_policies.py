"""Streaming form of the out-of-order clamp.

On a stream the latest event time seen so far must survive between micro-batches,
so it is kept as state per group (feed): one timestamp per group.  Within a
micro-batch the group's rows are taken in arrival order; each batch holds only
what arrived since the previous one, so a group's rows per call stay bounded by
the trigger size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = T.StructType([T.StructField("seen_max_micros", T.LongType())])


def _clamp_group(
    time_col: str, arrival_col: str, out: str, tolerance_micros: int
):
    def clamp(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(arrival_col, kind="stable").reset_index(drop=True)
        seen = state.get[0] if state.exists else None
        event = rows[time_col].astype("int64")
        # Greatest event time among rows arrived at or before each row, peers included.
        running = event.cummax()
        peak_per_arrival = running.groupby(rows[arrival_col]).transform("max")
        if seen is not None:
            peak_per_arrival = peak_per_arrival.clip(lower=seen)
        adjusted = pd.concat([event, peak_per_arrival - tolerance_micros], axis=1).max(axis=1)
        rows[out] = adjusted
        state.update((int(peak_per_arrival.max()),))
        yield rows

    return clamp


def adjust_out_of_order_stream(
    stream: DataFrame,
    event_time: str,
    arrival: str,
    groups: Sequence[str],
    tolerance_seconds: int = 50,
    out: str = "adjusted_time",
) -> DataFrame:
    """``out`` = the later of ``event_time`` and the group's greatest event time so
    far (rows arrived at or before this one) minus the tolerance; works on streams.

    Timestamps travel as epoch microseconds through the Python step and are turned
    back into timestamps afterwards.
    """
    keep = [c for c in stream.columns]
    as_micros = stream.withColumns({
        "_event_us": F.unix_micros(event_time),
        "_arrival_us": F.unix_micros(arrival),
    })
    schema = T.StructType(
        [f for f in as_micros.schema.fields] + [T.StructField("_out_us", T.LongType())]
    )
    clamped = as_micros.groupBy(*groups).applyInPandasWithState(
        _clamp_group("_event_us", "_arrival_us", "_out_us", tolerance_seconds * 1_000_000),
        outputStructType=schema,
        stateStructType=STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return clamped.select(*keep, F.timestamp_micros("_out_us").alias(out))
