"""Turning values that arrive as text into typed columns.

Each ``parse_*`` function is a column expression that gives NULL for text it
cannot read, in ANSI mode too.  ``coerce_types`` applies several of them and
tells, for each row, which values are missing and which are unreadable.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.text import col

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Forms of a calendar day, as a pattern and the order in which its parts make year-month-day.
DAY_FORMS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "$1-$2-$3"),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2"),
]
_AMOUNT = r"\$?([0-9]+(?:\.[0-9]{1,2})?)"


def trimmed(c: Column | str) -> Column:
    """Text without white space at both ends; NULL when nothing is left."""
    return F.nullif(F.btrim(col(c), F.lit(WHITE_SPACE)), F.lit(""))


def parse_id(c: Column | str) -> Column:
    """A whole number written in digits only."""
    text = trimmed(c)
    return F.when(text.rlike("^[0-9]+$"), text).try_cast("bigint")


def parse_date(c: Column | str) -> Column:
    """A real day written as ``2024-3-5``, ``2024/3/5`` or ``3/5/2024``, with or without leading zeros."""
    text = trimmed(c)
    return F.coalesce(*[F.when(text.rlike(form), F.regexp_replace(text, form, parts)) for form, parts in DAY_FORMS]).try_cast("date")


def parse_money(c: Column | str) -> Column:
    """An amount such as ``1,234.5`` or ``-$12``; parentheses around it make it negative."""
    text = F.replace(trimmed(c), F.lit(","))
    signed = F.regexp_replace(F.regexp_replace(text, rf"^-{_AMOUNT}$", "-$1"), rf"^\({_AMOUNT}\)$", "-$1")
    plain = F.regexp_replace(signed, rf"^{_AMOUNT}$", "$1")
    return F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), plain).try_cast("decimal(18,2)")


def coerce_types(df: DataFrame, columns: Mapping[str, tuple[str, Callable[[str], Column]]]) -> DataFrame:
    """``df`` with typed columns and ``unread``, a list of the values that could not be read.

    ``columns`` maps each new column to its text column and parser.  An entry of
    ``unread`` reads ``<text column> is missing`` or ``<text column> is unreadable``.
    """
    typed = df.withColumns({name: parse(source) for name, (source, parse) in columns.items()})
    failures = [F.when(trimmed(source).isNull(), F.lit(f"{source} is missing"))
                .when(F.col(name).isNull(), F.lit(f"{source} is unreadable")) for name, (source, _) in columns.items()]
    return typed.withColumn("unread", F.array_compact(F.array(*failures)))
