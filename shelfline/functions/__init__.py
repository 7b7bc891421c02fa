"""Column-level building blocks: pure expressions, no actions."""

from shelfline.functions.text import (
    COUNTRY_ALIASES, normalize_country, normalize_payment_status, title_case, trim_spaces,
)
from shelfline.functions.parse import (
    integer_text, iso_instant, session_key, utc_day,
)

__all__ = [
    "COUNTRY_ALIASES", "normalize_country", "normalize_payment_status", "title_case", "trim_spaces",
    "integer_text", "iso_instant", "session_key", "utc_day",
]
