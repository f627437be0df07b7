"""CSV statements from their physical lines.

The lines of every file sit in one table, keyed by (file_id, line_no), so a
whole folder of statements in many dialects is read by one plan: a per-file
profile (encoding, delimiter, header layout) is aggregated from the lines,
joined back to them, and each line is decoded, split and cleaned with column
expressions. Nothing is read file by file and no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.functions.amounts import amount_status, parse_amount_text
from razao.functions.dates import parse_date_text
from razao.functions.plan import fence
from razao.functions.encoding import bom_encoding, decode_line, is_valid_utf8_bytes
from razao.functions.text import (
    DESCRIPTION_ALIASES,
    header_field,
    normalize_header,
    strip_space,
)
from razao.sources.manifest import TEXT_FORMATS, files_of

DELIMITERS = [",", ";", "\t", "|"]
# Split at a delimiter that is followed by an even number of quotes, that is,
# one outside any double-quoted span. Possessive repeats need no stack, however
# many quotes a line has.
_OUTSIDE_QUOTES = '(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def file_profiles(statement_files: DataFrame, csv_lines: DataFrame,
                  formats=TEXT_FORMATS) -> DataFrame:
    """Per text file with lines: encoding, BOM flag, header text and delimiter.

    The encoding comes from a byte-order mark on line 1, else UTF-8 when
    every line is valid UTF-8, else Windows-1252.
    """
    files = files_of(statement_files, formats).select("file_id", "path", "account", "format")
    validity = csv_lines.groupBy("file_id").agg(
        F.bool_and(is_valid_utf8_bytes(F.col("raw"))).alias("all_utf8"))
    first_lines = csv_lines.where(F.col("line_no") == 1).select(
        "file_id", F.col("raw").alias("first_raw"))
    stats = validity.join(first_lines, "file_id", "left")
    bom = bom_encoding(F.col("first_raw"))
    enc = F.coalesce(bom, F.when(F.col("all_utf8"), F.lit("utf-8")), F.lit("windows-1252"))
    profiled = files.join(stats, "file_id", "inner").select(
        "file_id", "path", "account", "format",
        enc.alias("encoding"),
        bom.isNotNull().alias("has_bom"),
        "first_raw",
    )
    header = decode_line(F.col("first_raw"), F.col("encoding"))
    return profiled.withColumn("header_text", header).withColumn(
        "delimiter", delimiter_of(F.col("header_text"))
    ).drop("first_raw")


def delimiter_of(header: Column) -> Column:
    """The most frequent of comma, semicolon, tab and pipe outside quotes.

    Ties go to the earlier one in that order; none at all gives comma.
    """
    bare = F.regexp_replace(F.coalesce(header, F.lit("")), r'"[^"]*"', "")
    counts = [F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit(""))) for d in DELIMITERS]
    c, s, t, p = counts
    return (
        F.when((c >= s) & (c >= t) & (c >= p), F.lit(","))
        .when((s >= t) & (s >= p), F.lit(";"))
        .when(t >= p, F.lit("\t"))
        .otherwise(F.lit("|"))
    )


def split_fields(text: Column, delimiter: Column) -> Column:
    """Fields of a line split at the delimiter outside quotes, quotes removed.

    An unterminated quote runs to the end of the line, as CSV readers treat
    it: the line is closed with a virtual quote before splitting. Lines without
    quotes, most of them, are split at the bare delimiter.
    """
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    closed = F.when(quotes % 2 == 1, F.concat(text, F.lit('"'))).otherwise(text)
    return F.when(text.contains('"'), F.transform(
        _split_at(closed, delimiter, _OUTSIDE_QUOTES), _unquote)).otherwise(
        _split_at(text, delimiter))


def _split_at(text: Column, delimiter: Column, where: str = "") -> Column:
    parts = None
    for d in DELIMITERS:
        branch = F.split(text, ("\\" + d if d in "|" else d) + where, -1)
        parts = F.when(delimiter == d, branch) if parts is None else parts.when(delimiter == d, branch)
    return parts


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^"(.*)"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def header_fields(profiles: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per header field: position, raw name, normalised name, target field."""
    carry = carry or []
    exploded = profiles.select(
        "file_id", *carry,
        F.posexplode(split_fields(F.col("header_text"), F.col("delimiter"))).alias("pos", "raw_name"),
    )
    normalized = normalize_header(F.col("raw_name"))
    return exploded.select(
        "file_id", *carry,
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalized.alias("normalized"),
    ).withColumn("field", header_field(F.col("normalized")))


def header_layouts(profiles: DataFrame) -> DataFrame:
    """Per file: field count and the positions of date, amount, id and descriptions."""
    carry = ["path", "account", "encoding", "delimiter"]
    fields = header_fields(profiles, carry)

    def first_pos(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("position")))

    desc_positions = F.array_compact(F.array(
        *[first_pos(F.col("normalized") == alias) for alias in DESCRIPTION_ALIASES]))
    return fields.groupBy("file_id", *carry).agg(
        F.count(F.lit(1)).alias("n_fields"),
        first_pos(F.col("field") == "date").alias("date_pos"),
        first_pos(F.col("field") == "value").alias("value_pos"),
        first_pos(F.col("field") == "id").alias("id_pos"),
        desc_positions.alias("desc_positions"),
    )


def _field_at(fields: Column, pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.try_element_at(fields, pos.cast("int")))


def csv_data_lines(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Decoded, split data lines of the ``.csv`` files with their file layout.

    Empty lines are skipped. ``well_formed`` tells whether a line has as many
    fields as its header.
    """
    layouts = header_layouts(file_profiles(statement_files, csv_lines, ("csv",)))
    lines = csv_lines.where(F.col("line_no") > 1)
    # The layouts, one per file, are the side to hold in memory; lines need no sorting.
    joined = lines.join(layouts.hint("shuffle_hash"), "file_id", "inner")
    text = decode_line(F.col("raw"), F.col("encoding"))
    # Decode once per line: the emptiness test stays above the fence instead
    # of being pushed, with the decode inlined, into the join condition.
    decoded = fence(joined.withColumn("text", text).drop("raw")).where(F.col("text") != "")
    fields = split_fields(F.col("text"), F.col("delimiter"))
    with_fields = decoded.withColumn("fields", fields)
    return with_fields.select(
        "file_id", "line_no", "path", "account", "text", "fields",
        (F.size("fields") == F.col("n_fields")).alias("well_formed"),
        "date_pos", "value_pos", "id_pos", "desc_positions",
        _field_at(F.col("fields"), F.col("date_pos")).alias("date_raw"),
        _field_at(F.col("fields"), F.col("value_pos")).alias("value_raw"),
        _field_at(F.col("fields"), F.col("id_pos")).alias("id_raw"),
    )


def _description(fields: Column, positions: Column) -> Column:
    candidates = F.transform(positions, lambda p: strip_space(F.try_element_at(fields, p)))
    first = F.try_element_at(F.filter(candidates, lambda c: c != ""), F.lit(1))
    return F.coalesce(first, F.lit(""))


def parsed_csv_lines(statement_files: DataFrame, csv_lines: DataFrame,
                     decimal_mark: str = "auto", date_formats: list[str] | None = None
                     ) -> DataFrame:
    """Every non-empty data line with its parse outcome.

    ``reason`` is null for an accepted line, else the first of malformed_row,
    bad_date and bad_amount that applies. ``decimal_mark`` and
    ``date_formats`` choose how amounts and dates are read.
    """
    lines = csv_data_lines(statement_files, csv_lines)
    date = parse_date_text(F.col("date_raw"), date_formats)
    bad_amount = F.col("value_pos").isNotNull() & (
        amount_status(F.col("value_raw"), decimal_mark) == "bad")
    value = (F.when(F.col("value_pos").isNull(), F.lit(0).cast("decimal(18,2)"))
             .otherwise(parse_amount_text(F.col("value_raw"), decimal_mark)))
    external_id = F.when(F.col("id_pos").isNotNull(), strip_space(F.col("id_raw")))
    base = _description(F.col("fields"), F.col("desc_positions"))
    # Parsed in a step of its own: what follows uses each of these several times.
    cleaned = lines.select(
        "file_id", "line_no", "account", "path", "text", "well_formed", date.alias("date"),
        value.alias("value"), bad_amount.alias("bad_amount"), base.alias("base"),
        external_id.alias("external_id"))
    description = F.when(F.col("external_id").isNotNull(), F.concat(
        "base", F.lit(" ("), "external_id", F.lit(")"))).otherwise(F.col("base"))
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed_row"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("bad_amount"), F.lit("bad_amount"))
    )
    return fence(cleaned.select(
        "file_id",
        F.col("line_no").alias("source_pos"),
        "date",
        description.alias("description"),
        "value",
        "external_id",
        "account",
        "path",
        reason.alias("reason"),
        F.col("text").alias("raw"),
    ))


PARSED_COLUMNS = ["file_id", "source_pos", "date", "description", "value", "external_id",
                  "account"]


def read_csv_statements(statement_files: DataFrame, csv_lines: DataFrame,
                        decimal_mark: str = "auto", date_formats: list[str] | None = None
                        ) -> DataFrame:
    """Accepted transactions of every CSV statement."""
    parsed = parsed_csv_lines(statement_files, csv_lines, decimal_mark, date_formats)
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def csv_rejects(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    parsed = parsed_csv_lines(statement_files, csv_lines)
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "source_pos", "reason", "raw")


def detect_encodings(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """The encoding and BOM flag of every CSV or TXT file with lines."""
    return file_profiles(statement_files, csv_lines).select("file_id", "encoding", "has_bom")


def detect_delimiters(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """The field separator of every CSV or TXT file with lines."""
    return file_profiles(statement_files, csv_lines).select("file_id", "delimiter")


def normalize_headers(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Every header field of every CSV file, normalised and mapped to its field."""
    profiles = file_profiles(statement_files, csv_lines, ("csv",))
    return header_fields(profiles).select("file_id", "position", "raw_name", "normalized", "field")


def parse_dates(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Each distinct raw date text of well-formed CSV data lines, parsed or null."""
    lines = csv_data_lines(statement_files, csv_lines)
    raws = (lines.where(F.col("well_formed") & F.col("date_pos").isNotNull())
            .select(F.col("date_raw").alias("raw")).distinct())
    return raws.select("raw", parse_date_text(F.col("raw")).alias("parsed"))


def parse_amounts(statement_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Each distinct raw amount text of well-formed CSV data lines, parsed."""
    lines = csv_data_lines(statement_files, csv_lines)
    raws = (lines.where(F.col("well_formed") & F.col("value_pos").isNotNull())
            .select(F.col("value_raw").alias("raw")).distinct())
    status = amount_status(F.col("raw"))
    return raws.select(
        "raw",
        F.when(status == "ok", parse_amount_text(F.col("raw"))).alias("value"),
        status.alias("status"),
    )
