"""The merchant that a bank statement's description names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from razao.functions.text import description_key, repair_double_encoding, strip_space

# How a payment was made; banks write it before the merchant. Without accents.
PAYMENT_WORDS = (
    r"pix( enviado| recebido)?|(ted|doc|transferencia)( enviad[ao]| recebid[ao])?|"
    r"compra( (no|com))?( cartao)?( (de )?(credito|debito)| via pix)?|"
    r"(boleto|pagamento|conta)( pag[ao])?|(pgto|pag|pg)|debito automatico|saque"
)
# "parcela 3/12", "parc. 3 de 12" or a bare "3/12" and whatever follows it.
INSTALMENT = r"\b(parc(ela)?\.? *)?\d{1,2} ?(/|de) ?\d{1,2}\b.*$"
# Marks between the parts of a description.
PART_BREAK = r" +- +| *\* *"
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def without_accents(text: Column) -> Column:
    """Lower-case Portuguese text without its accents."""
    return F.translate(text, _ACCENTED, _PLAIN)


def merchant_text(description: Column | str) -> Column:
    """The merchant as written: without payment words, names of payees, instalments and ids.

    The last part of the description that is not an instalment names the
    merchant. A description of payment words alone is returned whole.
    """
    column = F.col(description) if isinstance(description, str) else description
    whole = F.regexp_replace(description_key(repair_double_encoding(column)), INSTALMENT, "")
    parts = F.filter(F.transform(F.split(whole, PART_BREAK), strip_space), lambda p: p != "")
    named = F.filter(parts, lambda p: ~without_accents(p).rlike(f"^({PAYMENT_WORDS})$"))
    last = F.coalesce(F.try_element_at(named, F.lit(-1)), F.try_element_at(parts, F.lit(-1)))
    return F.coalesce(F.regexp_replace(last, r"^[\s\-.:]+|[\s\-.:]+$", ""), F.lit(""))


def merchant_name(text: Column) -> Column:
    """A merchant's text as letters and digits only, without accents or spaces."""
    return F.regexp_replace(without_accents(text), r"[^\p{L}\p{Nd}]", "")


def one_letter_less(name: Column) -> Column:
    """The name itself and all its forms with one letter taken out, hashed.

    Two names with a form in common differ by a missing, an additional, a wrong
    or two swapped letters. Digits always stay: flat 302 is not flat 303.
    """
    places = F.filter(F.sequence(F.lit(1), F.length(name)),
                      lambda i: F.substring(name, i, F.lit(1)).rlike(r"\p{L}"))
    forms = F.transform(places, lambda i: F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(forms, F.xxhash64(name)))
