"""Text cleaning expressions: white space, description keys, names, headers."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regex class that both Java and
# RE2 understand. Spark's trim() removes only ASCII spaces.
UNICODE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_SPACES = "".join(map(chr, [
    *range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A final " (...)" suffix, as added for the external id of a statement row.
_ID_SUFFIX = r" \([^()]*\)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim Unicode white space from both ends."""
    return F.btrim(_col(c), F.lit(_SPACES))


def remove_space(c: Column | str) -> Column:
    """Remove every Unicode white space character."""
    return F.regexp_replace(_col(c), UNICODE_SPACE_CLASS, "")


def description_key(c: Column | str) -> Column:
    """The key a description is grouped, trained and scored by.

    Trimmed, lower-cased, one final ``" (...)"`` suffix removed, trimmed
    again. Case of the text does not matter; encoding damage is kept.
    """
    lowered = F.lower(strip_space(c))
    return strip_space(F.regexp_replace(lowered, _ID_SUFFIX, ""))


def without_id(c: Column | str) -> Column:
    """A description without its final ``" (...)"`` suffix, otherwise as written."""
    return strip_space(F.regexp_replace(strip_space(c), _ID_SUFFIX, ""))


def fold_name(c: Column | str) -> Column:
    """Account names compared without case or surrounding spaces."""
    return F.lower(strip_space(c))


def word_tokens(key: Column | str, max_tokens: int = 64) -> Column:
    """Maximal runs of Unicode letters and digits, in order, at most ``max_tokens``."""
    tokens = F.regexp_extract_all(_col(key), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.slice(F.coalesce(tokens, F.array().cast("array<string>")), 1, max_tokens)


@functools.lru_cache(maxsize=1)
def _ascii_projection() -> tuple[str, str, list[str], list[str]]:
    """The ASCII that NFKD keeps of every non-ASCII character, by rule.

    Built from the Unicode database: NFKD decomposes character by character,
    and the combining marks it may reorder are not ASCII, so the ASCII part
    of a decomposed string is the concatenation of per-character parts.
    Returns the one-to-one part as two ``translate`` strings and the
    characters that expand to several ASCII characters as two lists.
    """
    single_from, single_to, multi_keys, multi_values = [], [], [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        ascii_part = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(ascii_part) == 1:
            single_from.append(ch)
            single_to.append(ascii_part)
        elif ascii_part:
            multi_keys.append(ch)
            multi_values.append(ascii_part)
    return "".join(single_from), "".join(single_to), multi_keys, multi_values


def nfkd_ascii(c: Column | str) -> Column:
    """NFKD-decompose and drop every character outside ASCII, JVM-side.

    Characters that expand to several ASCII characters (ligatures, fractions,
    roman numerals) are looked up character by character, the one-to-one
    ones go through ``translate``, and whatever is still outside ASCII has
    no ASCII part and is dropped.
    """
    single_from, single_to, multi_keys, multi_values = _ascii_projection()
    text = _col(c)
    expand = F.map_from_arrays(F.lit(multi_keys), F.lit(multi_values))
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    expanded = F.array_join(
        F.transform(chars, lambda ch: F.coalesce(F.try_element_at(expand, ch), ch)), "")
    has_multi = text.rlike("[" + "".join(multi_keys) + "]")
    widened = F.when(has_multi, expanded).otherwise(text)
    narrowed = F.translate(widened, single_from, single_to)
    return F.regexp_replace(narrowed, r"[^\x{0}-\x{7F}]", "")


def normalize_header(c: Column | str) -> Column:
    """Header name as compared against the alias table: ASCII, lower, trimmed."""
    return strip_space(F.lower(nfkd_ascii(_col(c))))


# Portuguese header aliases and the field each one names.
HEADER_ALIASES = {
    "data": "date",
    "valor": "value",
    "description": "description",
    "descricao": "description",
    "historico": "description",
    "detalhes": "description",
    "identificador": "id",
}
# When several columns name the description, the first non-empty one wins,
# in this order.
DESCRIPTION_ALIASES = ["description", "descricao", "historico", "detalhes"]


def header_field(normalized: Column | str) -> Column:
    """The target field of a normalised header; unknown names pass through."""
    n = _col(normalized)
    expr = None
    for alias, field in HEADER_ALIASES.items():
        expr = (F.when(n == alias, F.lit(field)) if expr is None
                else expr.when(n == alias, F.lit(field)))
    return expr.otherwise(n)


# Windows-1252 characters of bytes 0x80 to 0x9F, in byte order; bytes 0x81,
# 0x8D, 0x8F, 0x90 and 0x9D are undefined and keep their own code points.
CP1252_HIGH = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„", 0x85: "…",
    0x86: "†", 0x87: "‡", 0x88: "ˆ", 0x89: "‰", 0x8A: "Š",
    0x8B: "‹", 0x8C: "Œ", 0x8E: "Ž", 0x91: "‘", 0x92: "’",
    0x93: "“", 0x94: "”", 0x95: "•", 0x96: "–", 0x97: "—",
    0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›", 0x9C: "œ",
    0x9E: "ž", 0x9F: "Ÿ",
}
_CP1252_CHARS = "".join(CP1252_HIGH.values())
_CP1252_BYTES_AS_LATIN1 = "".join(chr(b) for b in CP1252_HIGH)


def latin1_to_cp1252(c: Column | str) -> Column:
    """Text decoded as ISO-8859-1 re-read as Windows-1252."""
    return F.translate(_col(c), _CP1252_BYTES_AS_LATIN1, _CP1252_CHARS)


def _undo_one_encoding(text: Column) -> Column:
    """One step of double-encoding repair, or the text unchanged."""
    as_latin1 = F.translate(text, _CP1252_CHARS, _CP1252_BYTES_AS_LATIN1)
    maps = as_latin1.rlike(r"^[\x{0}-\x{FF}]*$")
    raw = F.when(maps, F.encode(as_latin1, "ISO-8859-1").cast("string"))
    decoded = F.when(F.is_valid_utf8(raw), raw)
    return F.when(decoded.isNotNull() & (decoded != text), decoded).otherwise(text)


def repair_double_encoding(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Windows-1252, repeatedly.

    Each successful step at least halves the number of characters behind a
    non-ASCII one, so ``1 + log2(length)`` steps reach the fixed point.
    """
    text = _col(c)
    steps = F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int") + 1
    needs = text.rlike(r"[\x{80}-\x{FF}\x{152}-\x{2122}]")
    repaired = F.aggregate(
        F.sequence(F.lit(1), steps), text, lambda acc, _i: _undo_one_encoding(acc)
    )
    return F.when(needs, repaired).otherwise(text)
