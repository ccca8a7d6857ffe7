"""Typed loading of the forecast and observation feeds, with a quarantine.

The raw feeds carry time text, load row ids and possibly unnamed index columns.
Loading validates the time text and the horizon, parses times onto
``timestamp_ntz`` (feed clock, no shift), keeps every measurement as given and
sets failing rows aside with the reason. Nothing is deduplicated here: copies,
revisions and late corrections are the business of the verification jobs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.functions.clock import parse_feed_time
from forecheck.settings import MEASUREMENT_COLUMNS

MAX_HORIZON_DAYS = 7

# Column types of the typed feeds, in output order.
MEASUREMENT_TYPES = {c: ("string" if c == "cloud_cover_type" else "double") for c in MEASUREMENT_COLUMNS}
FORECAST_KEY_TYPES = {
    "stationcode": "string",
    "ept": "timestamp_ntz",
    "historydate": "timestamp_ntz",
    "daysahead": "int",
}
OBSERVATION_KEY_TYPES = {"stationcode": "string", "ept": "timestamp_ntz"}

_UNNAMED = re.compile(r"^(Unnamed.*|_c\d+)$")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed_files(spark: SparkSession, paths: list[str], fmt: str = "csv") -> DataFrame:
    """Read raw feed files (for example one CSV per station, with a header).
    Every column is read as text and typed later by name, since the column
    order of such files is not fixed; blank-header index columns are dropped."""
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    else:
        df = spark.read.format(fmt).load(paths)
    return drop_unnamed(df)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop index columns written without a header (``Unnamed: 0`` or ``_c0``)."""
    keep = [c for c in df.columns if not _UNNAMED.match(c)]
    return df.select(*keep) if len(keep) != len(df.columns) else df


def typed(df: DataFrame, name: str, type_name: str):
    """Column ``name`` of ``df`` as ``type_name``; cast only when the stored
    type differs, so equal plans built from the same feed stay equal and
    Spark can reuse their shuffles. Text that isn't such a value becomes null."""
    if dict(df.dtypes).get(name) == type_name:
        return F.col(name)
    return F.col(name).try_cast(type_name).alias(name)


def _with_times(raw: DataFrame, **names: str) -> DataFrame:
    """``raw`` with parsed times: each of ``names`` from the text column it is given.

    They come from a generator of one row, which filters on the times stay
    behind. Otherwise Spark would parse the text again for each mention of a time.
    """
    times = [parse_feed_time(F.col(text).cast("string")).alias(name) for name, text in names.items()]
    return raw.select("*", F.inline(F.array(F.struct(*times))))


def _measurements(df: DataFrame) -> list:
    cols = []
    for c, t in MEASUREMENT_TYPES.items():
        cols.append(typed(df, c, t) if c in df.columns else F.lit(None).cast(t).alias(c))
    return cols


def _split(checked: DataFrame, typed_cols: list, raw_cols: list) -> tuple[DataFrame, DataFrame]:
    good = checked.filter(F.col("_reason").isNull()).select(*typed_cols)
    bad = checked.filter(F.col("_reason").isNotNull()).select(*raw_cols, F.col("_reason").alias("reason"))
    return good, bad


def check_forecasts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed forecast rows and the quarantine ``(raw columns..., reason)``.

    A row passes when it names a station, both ``ept`` and ``historydate``
    parse and ``daysahead`` lies in 0..7.
    """
    raw = drop_unnamed(raw)
    horizon = F.col("daysahead").try_cast("int")
    checked = _with_times(raw, _ept="ept", _hist="historydate").withColumn("_h", horizon).withColumn(
        "_reason",
        F.when(F.col("stationcode").isNull(), F.lit("stationcode is missing"))
        .when(F.col("_ept").isNull(), F.lit("ept is not a feed time"))
        .when(F.col("_hist").isNull(), F.lit("historydate is not a feed time"))
        .when(
            F.col("_h").isNull() | ~F.col("_h").between(0, MAX_HORIZON_DAYS),
            F.lit("daysahead outside 0..7"),
        ),
    )
    cols = [
        typed(raw, "stationcode", "string"),
        F.col("_ept").alias("ept"),
        F.col("_hist").alias("historydate"),
        typed(raw, "daysahead", "int"),
        *_measurements(raw),
    ]
    raw_cols = [F.col(c) for c in raw.columns]
    return _split(checked, cols, raw_cols)


def check_observations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed observation rows and the quarantine; a row passes when it names a
    station and ``ept`` parses.

    ``keep_row_id`` callers can select ``rec_id`` from the raw frame; the typed
    table itself carries only station, time and measurements.
    """
    raw = drop_unnamed(raw)
    checked = _with_times(raw, _ept="ept").withColumn(
        "_reason",
        F.when(F.col("stationcode").isNull(), F.lit("stationcode is missing")).when(
            F.col("_ept").isNull(), F.lit("ept is not a feed time")
        ),
    )
    cols = [
        typed(raw, "stationcode", "string"),
        F.col("_ept").alias("ept"),
        *_measurements(raw),
    ]
    raw_cols = [F.col(c) for c in raw.columns]
    return _split(checked, cols, raw_cols)


def typed_observations_with_id(raw: DataFrame) -> DataFrame:
    """Typed observation rows that keep the load row id ``rec_id`` first."""
    raw = drop_unnamed(raw)
    return _with_times(raw, _ept="ept").select(
        F.col("rec_id").cast("bigint").alias("rec_id"),
        F.col("stationcode").cast("string").alias("stationcode"),
        F.col("_ept").alias("ept"),
        *_measurements(raw),
    ).filter(F.col("ept").isNotNull())
