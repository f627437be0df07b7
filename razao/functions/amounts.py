"""Amount expressions for Brazilian and dot-decimal statement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from razao.functions.text import remove_space

MONEY = "decimal(18,2)"
_CLEAN_NUMBER = r"^-?\d+(\.\d{1,2})?$"


DECIMAL_MARKS = ("auto", "comma", "dot")


def _normalized_amount(c: Column | str, decimal_mark: str = "auto") -> Column:
    if decimal_mark not in DECIMAL_MARKS:
        raise ValueError(f"decimal_mark must be one of {DECIMAL_MARKS}")
    text = remove_space(F.replace(F.col(c) if isinstance(c, str) else c,
                                  F.lit("R$"), F.lit("")))
    brazilian = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    if decimal_mark == "comma":
        return brazilian, text
    if decimal_mark == "dot":
        return F.replace(text, F.lit(","), F.lit("")), text
    dot_decimal = (~text.contains(",")) & text.rlike(r"\.\d{1,2}$")
    return F.when(dot_decimal, text).otherwise(brazilian), text


def amount_status(c: Column | str, decimal_mark: str = "auto") -> Column:
    """``empty``, ``ok`` or ``bad`` for a raw amount text (null stays null)."""
    normalized, stripped = _normalized_amount(c, decimal_mark)
    value = normalized.try_cast(MONEY)
    return (
        F.when(stripped.isNull(), F.lit(None))
        .when(stripped == "", F.lit("empty"))
        .when(normalized.rlike(_CLEAN_NUMBER) & value.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def parse_amount_text(c: Column | str, decimal_mark: str = "auto") -> Column:
    """The exact decimal of a raw amount text.

    ``R$`` and white space are removed. With ``decimal_mark="auto"``, a text
    without a comma that ends in a dot and one or two digits is dot-decimal;
    otherwise dots group thousands and the comma is the decimal mark.
    ``"comma"`` always reads the Brazilian way, ``"dot"`` always the
    dot-decimal way. Anything that is not a plain signed number is null.
    """
    normalized, _ = _normalized_amount(c, decimal_mark)
    return F.when(normalized.rlike(_CLEAN_NUMBER), normalized.try_cast(MONEY))


def parse_brazilian_amount(c: Column | str) -> Column:
    """A ``-1.234,56`` style amount: dots dropped, comma as decimal mark."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.replace(col, F.lit("."), F.lit("")),
                     F.lit(","), F.lit(".")).try_cast(MONEY)
