"""Display formatting of ledger rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def statement_line(date: Column | str, description: Column | str,
                   value: Column | str, width: int = 30) -> Column:
    """``yyyy-MM-dd | <description cut and padded> | R$ <amount>``.

    The amount has two decimals, a dot mark and no grouping, right-aligned to
    nine characters and never cut. A null amount gives a null line.
    """
    d = F.col(date) if isinstance(date, str) else date
    desc = F.col(description) if isinstance(description, str) else description
    v = F.col(value) if isinstance(value, str) else value
    cut = F.rpad(F.substring(F.coalesce(desc, F.lit("")), 1, width), width, " ")
    amount = F.format_string("%9s", v.cast("decimal(38,2)").cast("string"))
    return F.when(
        v.isNotNull(),
        F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" | "), cut,
                 F.lit(" | R$ "), amount),
    )
