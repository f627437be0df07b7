"""Decoding raw statement bytes into text, per file encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from razao.functions.text import latin1_to_cp1252

UTF16LE_BOM = "FFFE"
UTF16BE_BOM = "FEFF"
UTF8_BOM = "EFBBBF"


def bom_encoding(first_line: Column) -> Column:
    """The encoding a byte-order mark at the start of the file names, else null."""
    head = F.hex(F.substring(first_line, 1, 3))
    return (
        F.when(head.startswith(UTF16LE_BOM), F.lit("utf-16le"))
        .when(head.startswith(UTF16BE_BOM), F.lit("utf-16be"))
        .when(head.startswith(UTF8_BOM), F.lit("utf-8"))
    )


def is_valid_utf8_bytes(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_line(raw: Column, encoding: Column) -> Column:
    """Bytes of one line as text; drops a leading BOM and one trailing CR."""
    text = (
        F.when(encoding == "utf-16le", F.decode(raw, "UTF-16LE"))
        .when(encoding == "utf-16be", F.decode(raw, "UTF-16BE"))
        .when(encoding == "utf-8", F.make_valid_utf8(raw.cast("string")))
        .otherwise(latin1_to_cp1252(F.decode(raw, "ISO-8859-1")))
    )
    no_bom = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\r$", "")
