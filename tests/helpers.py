"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

SERIES_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType()), T.StructField("y", T.DoubleType())]
)

# midnight of 1 January 2026 in Berlin, as a UTC instant
BERLIN_2026 = dt.datetime(2025, 12, 31, 23, 0)
UTC_2026 = dt.datetime(2026, 1, 1, 0, 0)


def hourly(spark, values, start=UTC_2026, sid="a", other: bool = True):
    """An hourly series ``sid`` from ``start`` (naive UTC); ``other`` adds a second series with
    different values so that leaks across keys show."""
    rows = [(sid, start + dt.timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values)]
    if other:
        rows += [("zz_other", start + dt.timedelta(hours=i), 1e6 + 7.0 * i) for i in range(len(values))]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def only(df, sid="a"):
    return df.where(df.series_id == sid)
