"""Days, months, arrival order and ISO text for zone-less (NTZ) event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return _col(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date (stays a date, no zone)."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_index(day: Column | str) -> Column:
    """Months since year 0 of a date, so months compare and subtract as integers."""
    day = _col(day)
    return F.year(day) * 12 + F.month(day)


def iso_text(ts: Column | str) -> Column:
    """`yyyy-MM-ddTHH:mm:ss`, with a fraction (trailing zeros removed) only when non-zero."""
    return F.translate(_col(ts).cast("timestamp_ntz").cast("string"), " ", "T")


_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_AND_TIME = _DATE + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def stamp_day(text: Column | str) -> Column:
    """Day of a stored text that starts with a real `yyyy-MM-dd` date; NULL otherwise
    (`2024-04`, `11/04/2024`, `2024-02-30`)."""
    text = _col(text)
    return F.when(text.rlike(_DATE), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def strict_stamp_day(text: Column | str) -> Column:
    """As `stamp_day`, but nothing except `T` or a space and a time may follow the date."""
    text = _col(text)
    return F.when(text.rlike(_DATE_AND_TIME), stamp_day(text))


def arrival_key(created_at: Column | str, event_id: Column | str) -> Column:
    """Order in which rows were entered: `created_at`, NULL last, then `event_id`."""
    created_at = _col(created_at)
    return F.struct(
        created_at.isNull().alias("late"),
        created_at.alias("at"),
        _col(event_id).alias("id"),
    )


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a wall-clock time; unlike epoch seconds, never changed by a time zone."""
    ts = _col(ts)
    seconds = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
