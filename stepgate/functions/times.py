"""Epoch microsecond helpers for timestamp arithmetic without time zone or rounding errors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from stepgate.functions.columns import column

MICROSECOND = timedelta(microseconds=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def to_micros(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp column of `df`, with or without a time zone, to epoch microseconds."""
    data_type = df.select(column(time_col)).schema[0].dataType
    if isinstance(data_type, TimestampNTZType):
        return F.call_function(
            "div", column(time_col) - F.expr(_EPOCH), F.lit(MICROSECOND)
        )
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column(time_col))
    raise TypeError(f"{time_col} is a {data_type.simpleString()}, not a timestamp")


def from_micros(micros: Column, data_type: DataType) -> Column:
    """Convert epoch microseconds to the given timestamp type. Inverse of `to_micros`."""
    if isinstance(data_type, TimestampNTZType):
        return F.expr(_EPOCH) + F.lit(MICROSECOND) * micros
    return F.timestamp_micros(micros)


def floor_to_period(micros: Column, period: timedelta) -> Column:
    """Round microseconds down to a multiple of `period`."""
    return micros - F.pmod(micros, F.lit(period // MICROSECOND))
