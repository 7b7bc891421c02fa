"""Parsing expressions for loosely typed text (event payload fields)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Integer text: optional sign and digits, an optional fractional part that is
#: dropped, surrounded by optional white space.
INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

#: An ISO 8601 instant: date 'T' time, optional fraction, and a Z or +-hh:mm offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

#: The session key inside raw event text: the first "session_id" member with a
#: non-empty double-quoted value.  Needs no valid JSON.
SESSION_KEY_PATTERN = r'"session_id"\s*:\s*"([^"]+)"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c, to: str = "bigint") -> Column:
    """Whole number from text such as ' 42 ' or '12.7' (gives 12); other text gives NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, INTEGER_TEXT_PATTERN, 1)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), digits.try_cast(to))


def iso_instant(c) -> Column:
    """Timestamp from ISO 8601 text honouring its offset; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def utc_day(c) -> Column:
    """'yyyy-MM-dd' of a timestamp in the session time zone (pinned to UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def session_key(c) -> Column:
    """The session id found in raw text, or NULL when none is found."""
    return F.nullif(F.regexp_extract(_col(c), SESSION_KEY_PATTERN, 1), F.lit(""))
