"""Feed-clock handling: strict parsing, fixed-offset shifts and calendar fields.

The feeds write times as text on their own clock. The verification jobs move
forecasts and observations onto the station clock with whole-hour offsets that
depend on whether the raw date falls inside a daylight-saving period. This is
not a time-zone conversion: it goes by whole raw dates, skips an hour in spring
and merges two in autumn, exactly like the feed's consumers expect. All times
are ``timestamp_ntz`` so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted time text: date, a space, time, and an optional fraction of seconds.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Above this many DST periods the flag is computed by a join instead of a
# literal predicate; one period per year keeps real tables far below it.
MAX_LITERAL_PERIODS = 512


def parse_feed_time(text: Column) -> Column:
    """Parse feed time text into ``timestamp_ntz``; NULL when the text is malformed.

    Both ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss.SSS`` give the same
    instant; impossible dates (Feb 30) give NULL rather than an error.
    """
    return F.when(text.rlike(FEED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def shift_hours(ts: Column, hours: Column | int) -> Column:
    """``ts`` moved back by a whole number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts - F.make_dt_interval(F.lit(0), h.cast("int"))


def raw_year_text_ranges(col: str, years: tuple[int, ...]) -> Column:
    """A string-range predicate on raw time text that is true for every valid
    text of the listed years. It reaches the Parquet scan as pushed filters,
    ahead of the exact filter on the parsed value."""
    cond = None
    for y in sorted(set(years)):
        c = (F.col(col) >= F.lit(f"{y:04d}")) & (F.col(col) < F.lit(f"{y + 1:04d}"))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def season(month: Column) -> Column:
    """1 = Dec-Feb, 2 = Mar-May, 3 = Jun-Aug, 4 = Sep-Nov."""
    return (F.floor((month % 12) / 3) + 1).cast("int")


class DstPeriods:
    """Inclusive date ranges of daylight saving time, read from a periods table
    with columns ``dst_start`` and ``dst_end``.

    The table holds one row per year, so it is read once and turned into a
    literal predicate that stays inside whole-stage codegen. Its size is
    checked; a table larger than ``MAX_LITERAL_PERIODS`` is instead joined as
    a day calendar (see :meth:`flag`).
    """

    def __init__(self, periods: DataFrame):
        self._periods = periods.select("dst_start", "dst_end")
        rows = self._periods.limit(MAX_LITERAL_PERIODS + 1).collect()
        self.literal = len(rows) <= MAX_LITERAL_PERIODS
        self._ranges = (
            sorted((r["dst_start"], r["dst_end"]) for r in rows if r["dst_start"] is not None and r["dst_end"] is not None)
            if self.literal
            else []
        )

    def contains(self, date_col: Column) -> Column:
        """Boolean column: the date lies inside a period (ends included)."""
        if not self.literal:
            raise ValueError("too many DST periods for a literal predicate; use flag()")
        cond = F.lit(False)
        for start, end in self._ranges:
            cond = cond | date_col.between(F.lit(start), F.lit(end))
        return cond

    def flag(self, df: DataFrame, date_col: str, out: str) -> DataFrame:
        """Add an int column ``out``: 1 when ``date_col`` lies in a period, else 0."""
        if self.literal:
            return df.withColumn(out, self.contains(F.col(date_col)).cast("int"))
        calendar = (
            self._periods.select(F.explode(F.sequence("dst_start", "dst_end")).alias("_dst_day"))
            .distinct()
            .withColumn("_in_dst", F.lit(1))
        )
        joined = df.join(calendar, F.col(date_col) == F.col("_dst_day"), "left")
        return joined.withColumn(out, F.coalesce(F.col("_in_dst"), F.lit(0))).drop("_dst_day", "_in_dst")
