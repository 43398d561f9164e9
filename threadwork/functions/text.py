"""Column helpers for the forum's text rules.

Trimming removes the space character U+0020 only: tabs, newlines and no-break
spaces are content. Lengths count characters (code points), not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " "


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(_SPACE))


def rstrip_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c, F.lit(_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is present and nothing is left after stripping spaces.

    NULL stays NULL, so a filter on it never reports a NULL value.
    """
    return F.length(strip_spaces(c)) == 0


def stripped_or_null(c: Column | str) -> Column:
    """The value stripped of spaces, or NULL when that leaves nothing."""
    s = strip_spaces(c)
    return F.when(F.length(s) > 0, s)


def too_long(c: Column | str, limit: int) -> Column:
    """True when the value is longer than ``limit`` after cutting trailing spaces.

    Excess that is all trailing spaces is allowed, as a bounded character type
    would cut it on store.
    """
    return F.length(rstrip_spaces(c)) > F.lit(limit)


def cut(value: str | None, limit: int) -> str | None:
    """A lookup argument cut to the column's declared width, as a typed cast would."""
    return None if value is None else value[:limit]
