"""Report time: the report's zone, the scheduled run slots and their editions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_ZONE = "America/Mexico_City"

# Local times of day at which the report runs.
RUN_SLOTS = (timedelta(hours=6), timedelta(hours=11), timedelta(hours=14), timedelta(hours=17))

# The run at this hour is the morning edition; all others are afternoon.
MORNING_HOUR = 6

# Shown creation date: month/day/year, 24-hour clock, whole seconds.
CREATION_DATE_PATTERN = "MM/dd/yyyy HH:mm:ss"
FILE_DATE_PATTERN = "MM-dd-yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def _wall_time(micros: Column) -> Column:
    """The wall time that is ``micros`` microseconds after the start of 1970."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_wall_time(instant) -> Column:
    """An instant as its UTC wall time, whatever the session time zone."""
    return _wall_time(F.unix_micros(_col(instant)))


def to_report_timezone(instant, zone: str = REPORT_ZONE) -> Column:
    """Wall time in ``zone`` of a UTC instant, under the zone's historical rules.

    ``from_utc_timestamp`` looks the zone up once; ``convert_timezone`` does so for every row."""
    return utc_wall_time(F.from_utc_timestamp(_col(instant), zone))


def _interval(offset: timedelta) -> Column:
    micros = int(offset / timedelta(microseconds=1))
    return F.expr(f"make_dt_interval(0, 0, 0, {micros / 1_000_000:.6f})")


def run_slot(local_ts, slots=RUN_SLOTS) -> Column:
    """The first run slot at or after a local time; after the last slot of a
    day, the first slot of the next day. Slots may be given in any order."""
    ordered = sorted(slots)
    ts = _col(local_ts)
    day = F.to_timestamp_ntz(F.to_date(ts))
    expr = None
    for offset in ordered:
        slot = day + _interval(offset)
        expr = F.when(ts <= slot, slot) if expr is None else expr.when(ts <= slot, slot)
    return expr.otherwise(day + _interval(ordered[0] + timedelta(days=1)))


def with_run_slot(df: DataFrame, instant: str, out: str, slots=RUN_SLOTS) -> DataFrame:
    """``df`` with the run slot of a UTC instant, as ``run_slot`` gives it for the local time.

    Slots are found by whole microseconds, so that a row costs one conversion of its zone
    and one to a timestamp. The local time is named many times; a column of its own keeps
    Spark from converting it each time."""
    ordered = sorted(slots)
    day, *offsets = (int(offset / timedelta(microseconds=1)) for offset in (timedelta(days=1), *ordered))
    time = F.pmod(F.col("_local"), F.lit(day))
    expr = F.when(time <= offsets[0], F.lit(offsets[0]))
    for offset in offsets[1:]:
        expr = expr.when(time <= offset, F.lit(offset))
    return (df.withColumn("_local", F.unix_micros(F.from_utc_timestamp(_col(instant), REPORT_ZONE)))
            .withColumn(out, _wall_time(F.col("_local") - time + expr.otherwise(F.lit(offsets[0] + day))))
            .drop("_local"))


def previous_slot(slot, slots=RUN_SLOTS) -> Column:
    """The run slot before a run slot."""
    ordered = sorted(slots)
    ts = _col(slot)
    day = F.to_timestamp_ntz(F.to_date(ts))
    expr = F.when(ts <= day + _interval(ordered[0]), day + _interval(ordered[-1] - timedelta(days=1)))
    for offset, following in zip(ordered, ordered[1:]):
        expr = expr.when(ts <= day + _interval(following), day + _interval(offset))
    return expr


def slots_between(start, end, slots=RUN_SLOTS) -> Column:
    """The array of all run slots from ``start`` on and before ``end``."""
    first, last = _col(start), _col(end)
    days = F.sequence(F.to_date(first), F.to_date(last))
    every = F.flatten(F.transform(days, lambda day: F.array(
        *[F.to_timestamp_ntz(day) + _interval(offset) for offset in sorted(slots)])))
    return F.filter(every, lambda slot: (slot >= first) & (slot < last))


def edition(slot, morning_hour: int = MORNING_HOUR) -> Column:
    """``morning`` for the run at ``morning_hour``, ``afternoon`` otherwise."""
    return F.when(F.hour(_col(slot)) == morning_hour, F.lit("morning")).otherwise(F.lit("afternoon"))


def format_creation_date(ts, pattern: str = CREATION_DATE_PATTERN) -> Column:
    """The creation date as the sheet shows it; no zone is applied."""
    return F.date_format(_col(ts), pattern)


def report_file_name(tenant, slot) -> Column:
    """``Reporte <tenant> <MM-dd-yyyy>.xlsx`` for a tenant and run slot."""
    return F.concat(F.lit("Reporte "), _col(tenant), F.lit(" "),
                    F.date_format(_col(slot), FILE_DATE_PATTERN), F.lit(".xlsx"))


def utc_instant(value) -> Column:
    """A UTC timestamp literal (string or datetime) as an instant column."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
