"""Text normalisation.

Spark's ``trim`` removes only the ASCII space (0x20) from both ends, which is
exactly the rule the scorecards use: tabs, newlines and no-break spaces are
kept, and case is untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces; NULL stays NULL."""
    return F.trim(_col(c))


def norm_key(c: Column | str) -> Column:
    """Trim ASCII spaces and lower-case: the normal form of stages, reasons
    and menu types when case and edge spaces should not matter."""
    return F.lower(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or space-only text."""
    t = F.trim(_col(c))
    return t.isNull() | (t == F.lit(""))


def non_blank(c: Column | str) -> Column:
    """True when the text has at least one non-space character (NULL is false)."""
    return F.coalesce(F.trim(_col(c)) != F.lit(""), F.lit(False))


def collapse_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces and reduce inner runs of spaces to one."""
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")
