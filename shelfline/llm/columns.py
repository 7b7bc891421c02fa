"""Column expressions over text that several operators share.

They stay inside Spark SQL.  Words are runs of characters other than space
and the ASCII controls tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Characters between words, as a regular expression class body.
SPACES = r"\x20\x09-\x0D"
#: The same characters, for ``translate``.
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: Characters that prose seldom holds.
SYMBOLS = "#*$%&|<>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once a row.

    A lambda would otherwise evaluate an outer expression anew for every
    array element it visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a non-null text, in order."""
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many code points of ``text`` are among ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def window_hashes(word_list: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words; of all words if fewer; none for no words."""
    def over(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, width)))
        return (F.when(F.size(hashes) >= width, runs)
                .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
                .otherwise(F.array().cast("array<bigint>")))
    return bind(F.transform(word_list, lambda w: F.xxhash64(w)), over)
