"""Column expressions that clean statement text, dates and amounts."""

from razao.functions.amounts import amount_status, parse_amount_text, parse_brazilian_amount
from razao.functions.dates import month_of, parse_date_text, transaction_age
from razao.functions.formatting import statement_line
from razao.functions.plan import fence
from razao.functions.text import (
    description_key,
    fold_name,
    normalize_header,
    repair_double_encoding,
    strip_space,
    word_tokens,
)

__all__ = [
    "amount_status",
    "fence",
    "description_key",
    "fold_name",
    "month_of",
    "normalize_header",
    "parse_amount_text",
    "parse_brazilian_amount",
    "parse_date_text",
    "repair_double_encoding",
    "statement_line",
    "transaction_age",
    "strip_space",
    "word_tokens",
]
