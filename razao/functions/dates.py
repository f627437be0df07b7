"""Date expressions for statement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from razao.functions.text import strip_space

# Accepted statement date formats, tried in this order; the first that
# matches the whole text and names a real calendar day wins, so 03/04/2025
# is 3 April and 02/13/2025 is 13 February. d and M have one or two digits.
DATE_FORMATS = ["d/M/yyyy", "M/d/yyyy", "yyyy-M-d", "d-M-yyyy", "yyyy/M/d"]


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three digit strings, or null when it does not exist."""
    iso = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


# How each accepted format reads the parts of a text split at "/" and "-":
# its whole-text pattern and the part numbers of year, month and day.
_FORMAT_SHAPES = {
    "d/M/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", (3, 2, 1)),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", (3, 1, 2)),
    "yyyy-M-d": (r"^\d{4}-\d{1,2}-\d{1,2}$", (1, 2, 3)),
    "d-M-yyyy": (r"^\d{1,2}-\d{1,2}-\d{4}$", (3, 2, 1)),
    "yyyy/M/d": (r"^\d{4}/\d{1,2}/\d{1,2}$", (1, 2, 3)),
}


def parse_date_text(c: Column | str, formats: list[str] | None = None) -> Column:
    """Parse statement date text under the accepted formats, else null.

    ``formats`` picks and orders formats from :data:`DATE_FORMATS`. The
    trimmed text is split once at ``/`` and ``-``; the first format whose
    pattern matches the whole text and whose parts name a real calendar day
    gives the date.
    """
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    parts = F.split(text, "[/-]", -1)
    p = {i: F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3)}
    options = []
    for name in formats or DATE_FORMATS:
        pattern, (y, m, d) = _FORMAT_SHAPES[name]
        options.append(F.when(text.rlike(pattern), date_from_parts(p[y], p[m], p[d])))
    return F.coalesce(*options)


def transaction_age(date: Column | str, as_of: Column | str) -> Column:
    """Whole days from the transaction date to ``as_of`` (negative in the future)."""
    d = F.col(date) if isinstance(date, str) else date
    a = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.datediff(a, d)


def month_of(c: Column | str) -> Column:
    """The ``yyyy-MM`` calendar month of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def in_utc(moment: Column) -> Column:
    """The timestamp whose date and time in the session's zone are those of ``moment`` in UTC."""
    return F.to_utc_timestamp(moment, F.current_timezone())
