"""Text cleaning expressions used by the conforming jobs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Country spellings folded to ISO alpha-2 codes (matched after trim + lower-case).
#: Any other value is kept, trimmed and upper-cased.
COUNTRY_ALIASES = {
    "EG": ("eg", "egypt"),
    "SA": ("sa", "ksa", "saudi arabia"),
    "AE": ("ae", "uae", "united arab emirates"),
}

#: Payment status spellings mapped onto the canonical status (after trim + lower-case).
PAYMENT_STATUS_ALIASES = {"captured": "paid"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def normalize_country(c, aliases: dict[str, tuple[str, ...]] = COUNTRY_ALIASES) -> Column:
    """Fold known country spellings to a code; upper-case anything else."""
    trimmed = trim_spaces(c)
    folded = F.lower(trimmed)
    result = None
    for code, spellings in aliases.items():
        cond = folded.isin(*spellings)
        result = F.when(cond, F.lit(code)) if result is None else result.when(cond, F.lit(code))
    return result.otherwise(F.upper(trimmed))


def normalize_payment_status(c, aliases: dict[str, str] = PAYMENT_STATUS_ALIASES) -> Column:
    """Trim and lower-case a status, then map aliases; NULL passes through."""
    folded = F.lower(trim_spaces(c))
    result = folded
    for alias, canonical in aliases.items():
        result = F.when(folded == F.lit(alias), F.lit(canonical)).otherwise(result)
    return result


def title_case(c) -> Column:
    """Upper-case the first character of every space-separated run, lower-case the rest."""
    return F.initcap(_col(c))
