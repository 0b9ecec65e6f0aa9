"""Text comparison that ignores case and accents.

Restaurant text is compared the way its source database did: without regard
to case or accents. Spark's ICU collation ``UNICODE_CI_AI`` gives exactly
that for equality, grouping, sorting, joins, ``contains`` and
``startswith``, entirely inside the JVM. It does not trim, so a leading space
still counts. Results keep the uncollated text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDED = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """The column under case- and accent-insensitive collation."""
    return F.collate(_col(c), FOLDED)


def equals_folded(c: Column | str, text: str) -> Column:
    """``c`` equals ``text`` ignoring case and accents (NULL stays NULL)."""
    return folded(c) == F.lit(text)


def contains_folded(c: Column | str, term: str) -> Column:
    """``c`` holds ``term`` as a substring, ignoring case and accents."""
    return F.contains(folded(c), F.lit(term))


def contains_any_folded(c: Column | str, terms: list[str]) -> Column:
    """``c`` holds at least one of ``terms``, ignoring case and accents."""
    return reduce(or_, [contains_folded(c, t) for t in terms])


def starts_with_folded(c: Column | str, prefix: str) -> Column:
    """``c`` starts with ``prefix``, ignoring case and accents."""
    return F.startswith(folded(c), F.lit(prefix))


def plain(c: Column | str) -> Column:
    """Back to the default binary collation, for output columns."""
    return F.collate(_col(c), "UTF8_BINARY")
