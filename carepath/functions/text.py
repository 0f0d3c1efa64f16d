"""Text comparison the way the source systems compare text.

The source database compares text ignoring case and trailing spaces.  Spark is
case- and space-sensitive, so every predicate on entered text goes through
these helpers.  They are plain column expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Lower case without trailing spaces: the comparison form of entered text."""
    return F.lower(F.rtrim(col(c)))


def text_eq(c: Column | str, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces; NULL when ``c`` is NULL."""
    return norm(c) == F.lit(value.rstrip().lower())


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c IN (values)`` ignoring case and trailing spaces."""
    return norm(c).isin([v.rstrip().lower() for v in values])


def text_contains(c: Column | str, fragment: str) -> Column:
    """``c LIKE '%fragment%'`` ignoring case; an empty fragment matches every non-NULL value."""
    return F.contains(F.lower(col(c)), F.lit(fragment.lower()))


def flag_is_yes(c: Column | str) -> Column:
    """Y/N flag test: true only for 'Y' (any case, trailing spaces ignored)."""
    return F.coalesce(text_eq(c, "Y"), F.lit(False))


def not_deleted(c: Column | str) -> Column:
    """Soft-delete test: a NULL flag counts as not deleted, like ``COALESCE(flag, 'N') = 'N'``."""
    return norm(F.coalesce(col(c), F.lit("N"))) == F.lit("n")


def any_equals(cols: Iterable[Column | str], marker: str) -> Column:
    """True when any of the nullable columns equals ``marker`` (case and trailing spaces ignored)."""
    m = F.lit(marker.rstrip().lower())
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(norm(c) == m, F.lit(False))
    return out


def clean_code(c: Column | str) -> Column:
    """A procedure or diagnosis code trimmed on both sides and upper case."""
    return F.upper(F.trim(col(c)))


def matches_rule(value: Column, kind: str, texts: Any) -> Column:
    """Whether free text meets one keyword rule, ignoring case.

    ``equals`` compares the whole text (trailing spaces ignored) with the only one
    of ``texts``, ``any`` needs at least one of them as a part, ``all`` every one.
    ``all_not`` takes a pair of lists: every one of the first, none of the second.
    """
    if kind == "equals":
        return text_eq(value, texts[0])
    if kind == "all_not":
        required, excluded = texts
        return matches_rule(value, "all", required) & ~matches_rule(value, "any", excluded)
    if kind not in ("any", "all"):
        raise ValueError(f"unknown kind of rule: {kind}")
    out = F.lit(kind == "all")
    for text in texts:
        out = out & text_contains(value, text) if kind == "all" else out | text_contains(value, text)
    return out


def classify_text(value: Column | str, rules: Sequence[tuple[Any, str, Any]], missing: Any = None, otherwise: Any = None) -> Column:
    """The result of the first rule that a free text meets, as one column expression.

    ``rules`` lists (result, kind, texts) in order; see ``matches_rule``.  NULL
    gives ``missing`` and a text that no rule fits ``otherwise``.
    """
    value = col(value)
    out = F.when(value.isNull(), F.lit(missing))
    for result, kind, texts in rules:
        out = out.when(matches_rule(value, kind, texts), F.lit(result))
    return out.otherwise(F.lit(otherwise))
