"""Time periods compared by a detection run, all derived from a single explicit run time."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from firstsight.functions.keys import all_of, any_of
from firstsight.functions.quoting import time_literal
from firstsight.functions.times import (
    EPOCH,
    LATENESS_LIMIT,
    MINUTE,
    subtract_months,
    parse_timezone,
)
from firstsight.settings import DEFAULT_RUN_TIME

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
# When ``ts`` is derived from a stored instant, this column retains that instant, with ``zone`` in its metadata.
ARRIVAL_INSTANT_COLUMN = "ts_instant"


@dataclass(frozen=True)
class Period:
    """An inclusive arrival-time range from ``start`` to ``end``. A missing bound leaves that side unbounded.

    If ``happened_after`` is set, the event's ``end_time`` must also be non-null and later than that value.
    """

    start: datetime | None = None
    end: datetime | None = None
    happened_after: datetime | None = None

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> "Period":
        return cls(
            datetime.combine(start_date, time.min), datetime.combine(end_date, time.max)
        )

    @classmethod
    def of_day(cls, day: date | None) -> "Period":
        """Return the period covering ``day``, or an unbounded period if ``day`` is None."""
        return cls.of_days(day, day) if day else cls()

    @classmethod
    def spanning(cls, periods: Sequence["Period"]) -> "Period":
        """Return the period from the earliest start to the latest end."""
        return cls(
            min(period.bounds[0] for period in periods),
            max(period.bounds[1] for period in periods),
        )

    @property
    def bounds(self) -> tuple[datetime, datetime]:
        return self.start or datetime.min, self.end or datetime.max

    def touches(self, day: date) -> bool:
        start, end = self.bounds
        return start.date() <= day <= end.date()

    def holds(self) -> Column:
        """Return a predicate that matches rows in the period and never evaluates to null."""
        predicates = []
        if self.start:
            predicates.append(f"ts >= {time_literal(self.start)}")
        if self.end:
            predicates.append(f"ts <= {time_literal(self.end)}")
        if self.happened_after:
            predicates.append(
                f"end_time IS NOT NULL AND end_time > {time_literal(self.happened_after)}"
            )
        return expr(" AND ".join(predicates) or "true")

    def holds_day(self, column: str = "event_day") -> Column:
        """Return a predicate matching dates that overlap the period, the Column equivalent of ``touches``."""
        start, end = self.bounds
        return expr(f"{column} BETWEEN DATE '{start.date()}' AND DATE '{end.date()}'")

    def holds_minute(self) -> Column:
        """Return a predicate matching rows whose ``event_minute`` overlaps the period."""
        start, end = self.bounds
        return expr(
            f"event_minute BETWEEN {(start - EPOCH) // MINUTE} AND {(end - EPOCH) // MINUTE}"
        )

    def holds_instant(self, zone: str) -> Column:
        """Return a range predicate on ``ARRIVAL_INSTANT_COLUMN``, widened when DST makes a bound ambiguous."""

        def get_utc_candidates(bound: datetime) -> list[datetime]:
            return [
                bound.replace(tzinfo=parse_timezone(zone), fold=fold).astimezone(UTC)
                for fold in (0, 1)
            ]

        predicates = []
        if self.start:
            predicates.append(
                col(ARRIVAL_INSTANT_COLUMN) >= min(get_utc_candidates(self.start))
            )
        if self.end:
            predicates.append(
                col(ARRIVAL_INSTANT_COLUMN) <= max(get_utc_candidates(self.end))
            )
        return all_of(predicates)


ALL_TIME = Period()
# Index columns that enable data skipping for a period, which filtering on ``ts`` alone does not.
INDEX_PREDICATES = {"event_day": Period.holds_day, "event_minute": Period.holds_minute}


def filter_by_periods(events_df: DataFrame, *periods: Period) -> DataFrame:
    """Return the rows that fall in any of the periods.

    The bounds are also applied to each available index column. A null index value does not exclude a row.
    """
    predicate_builders = {
        column: builder
        for column, builder in INDEX_PREDICATES.items()
        if column in events_df.columns
    }
    if ARRIVAL_INSTANT_COLUMN in events_df.columns and (
        zone := events_df.schema[ARRIVAL_INSTANT_COLUMN].metadata.get("zone")
    ):
        predicate_builders[ARRIVAL_INSTANT_COLUMN] = partial(
            Period.holds_instant, zone=zone
        )
    index_filters = [
        isnull(column) | any_of(map(builder, periods))
        for column, builder in predicate_builders.items()
    ]
    return events_df.where(
        all_of([any_of(period.holds() for period in periods), *index_filters])
    )


@dataclass(frozen=True)
class RunClock:
    """A run time and the lookback windows derived from it.

    By default, the baseline ends at midnight, so a key first seen today stays new all day. With
    ``baseline_until="recent_window"``, it extends to the start of the run's read window. The baseline lookback is
    measured from the run time, or from midnight with ``month_from="midnight"`` so that a day's runs share a baseline.
    """

    run_time: datetime
    recent_length: timedelta = timedelta(minutes=5)
    lateness_limit: timedelta = LATENESS_LIMIT
    baseline_months: int = 1
    baseline_until: Literal["midnight", "recent_window"] = "midnight"
    month_from: Literal["run_time", "midnight"] = "run_time"

    def earlier(self, offset: timedelta) -> "RunClock":
        return replace(self, run_time=self.run_time - offset)

    def at(self, time_of_day: time) -> "RunClock":
        """Return a copy of this clock set to another time on the same day."""
        return replace(self, run_time=datetime.combine(self.day, time_of_day))

    def series(self, num_runs: int, interval: timedelta) -> list["RunClock"]:
        """Return evenly spaced clocks in chronological order, ending with this one."""
        return [self.earlier(interval * i) for i in reversed(range(num_runs))]

    @property
    def day(self) -> date:
        return self.run_time.date()

    @property
    def midnight(self) -> datetime:
        return datetime.combine(self.day, time.min)

    @property
    def baseline(self) -> Period:
        """The period that defines known keys, including those from late-arriving rows."""
        return self.known_before(self.recent.start)

    def known_before(self, read_start: datetime, day: date | None = None) -> Period:
        """Return the baseline period for rows from ``read_start`` onward on ``day`` (default: the run date)."""
        midnight = datetime.combine(day or self.day, time.min)
        anchor = (
            self.run_time
            if self.month_from == "run_time" and midnight == self.midnight
            else midnight
        )
        end = midnight if self.baseline_until == "midnight" else read_start - TICK
        if day:
            end = min(max(end, midnight), midnight + DAY)
        return Period(subtract_months(anchor, self.baseline_months), end)

    def since(self, start: datetime) -> Period:
        """Return the period from ``start`` to the run time, excluding events too old to alert on."""
        return Period(start, self.run_time, self.run_time - self.lateness_limit)

    @property
    def recent(self) -> Period:
        """The recent window. If the baseline extends up to it, the start is exclusive to avoid overlapping runs."""
        start = self.run_time - self.recent_length
        return self.since(start if self.baseline_until == "midnight" else start + TICK)

    def unread(self, watermark: datetime | None) -> Period:
        """Return a source's read period: from its watermark onward, or the recent window if it has no watermark.

        The watermark is inclusive because more rows with the same timestamp may have arrived since the last read.
        """
        return self.since(watermark) if watermark else self.recent

    @property
    def today(self) -> Period:
        return self.since(self.midnight + TICK)

    @property
    def gap(self) -> Period:
        """The period between midnight and the start of the recent window."""
        return Period(self.midnight + TICK, self.recent.start - TICK)


DEFAULT_CLOCK = RunClock(DEFAULT_RUN_TIME)
