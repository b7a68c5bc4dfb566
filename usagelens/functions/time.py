"""Time expressions.  Sessions are pinned to UTC by `usagelens.session.configure`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_bucket(ts: Column | str) -> Column:
    """The UTC calendar day of `ts` as 'yyyy-MM-dd'."""
    return F.date_format(_as_col(ts), "yyyy-MM-dd")


#: Date, time and zone of an instant; without any of them the text names no point in time.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
#: The largest distance from 1970 that a millisecond date may have, in either direction.
_MOST_MILLIS = 8_640_000_000_000_000


def iso_instant(text: Column | str) -> Column:
    """ISO 8601 text with date, time and zone (Z or a numeric offset) as a timestamp; NULL for anything else."""
    c = _as_col(text)
    return F.when(c.rlike(_INSTANT), F.try_to_timestamp(c))


def epoch_millis(text: Column | str) -> Column:
    """Text of digits as epoch milliseconds; NULL for other text and beyond the range of dates."""
    c = _as_col(text)
    millis = F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("long"))
    return F.when(millis.between(-_MOST_MILLIS, _MOST_MILLIS), millis)


def epoch_millis_to_ts(text: Column | str) -> Column:
    """Text holding epoch milliseconds as a timestamp; NULL where `epoch_millis` is."""
    return F.timestamp_millis(epoch_millis(text))
