"""Rule-based document quality: a short-circuit cascade ordered by measurement.

Every rule is a Spark expression. The cascade stops at a document's first
failed rule, so the order decides how much work the average document costs. On
a bounded sample each rule's cost (time to evaluate it) and selectivity (share
of rows it rejects) are measured, and the rules run in the order of rejections
per unit of cost. The order never changes which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import SPACE_CLASS, read_parquet

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words",
            "n_shouted"]


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for a document that fails it."""

    name: str
    rejects: Column


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``hashes``.

    Sorting (hash, position) puts equal windows side by side; the positions of
    those, in order, each add the words up to the next one, at most a window.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
            lambda a, p: F.struct(
                (a.total + p + WINDOW - F.greatest(a.end, p.cast("long"))).alias("total"),
                (p + WINDOW).cast("long").alias("end"),
            ),
            lambda a: a.total,
        )

    def repeated(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, i).h == F.get(pairs, j).h, F.lit(False))
        marked = F.transform(
            pairs, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x.p))
        return F.array_sort(F.filter(marked, lambda p: p.isNotNull()))

    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    return F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
    ).otherwise(_let(_let(pairs, repeated), covered))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, each over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines equal to an earlier one),
    ``n_repeat_words`` (words in 8-word windows that occur twice or more),
    ``n_lines`` (non-blank lines) and ``n_shouted`` (letters A-Z). A null text counts as
    an empty one. Windows are compared by a 64-bit hash within one document.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    is_word = lambda w: w != ""
    words = F.filter(F.split(body, SPACE_CLASS + "+"), is_word)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumns({"_words": words, "_lines": lines})
    staged = staged.withColumn("_codes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("_codes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_codes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_codes", i, WINDOW)),
    )).otherwise(F.array().cast("array<bigint>"))
    staged = staged.withColumn("_windows", windows)
    count = lambda c: c.cast("long")
    return staged.withColumns({
        "n_words": count(F.size("_words")),
        "word_chars": count(F.length(F.array_join("_words", ""))),
        "n_symbols": count(F.length(body) - F.length(F.regexp_replace(body, SYMBOLS + "+", ""))),
        "n_dup_lines": count(F.size("_lines") - F.size(F.array_distinct("_lines"))),
        "n_lines": count(F.size("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
        "n_shouted": count(F.length(body) - F.length(F.regexp_replace(body, "[A-Z]+", ""))),
    }).drop("_words", "_lines", "_codes", "_windows")


def base_rules(min_words: int = 20, max_repeat_percent: int = 30) -> list[Rule]:
    """Too short, or too many words inside repeated passages."""
    return [
        Rule("short", F.col("n_words") < min_words),
        Rule("repetitive",
             100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    ]


def style_rules() -> list[Rule]:
    """Junk that ordinary prose in any Latin-script language stays far from."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * words),
        Rule("shouting", F.col("n_shouted") > 0.4 * F.col("word_chars")),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("duplicate_lines", F.col("n_dup_lines") > 0.4 * F.col("n_lines")),
    ]


def order_rules(docs: DataFrame, text: str, rules: list[Rule], sample_rows: int = 1000
                ) -> list[Rule]:
    """Order rules by rejections per cost, measured on the first ``sample_rows`` texts.

    A rule's cost is the time of one pass that evaluates it alone; measures it
    does not use are pruned from that pass.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"))
    sample = with_measures(docs.sparkSession.createDataFrame(
        texts.take(sample_rows), texts.schema).coalesce(1))
    rated = []
    for rule in rules:
        began = time.perf_counter()
        row = sample.agg(
            F.count("*").alias("n"), F.count(F.when(rule.rejects, 1)).alias("rejected")).first()
        cost = time.perf_counter() - began
        rated.append((row.rejected / max(row.n, 1) / cost, rule))
    return [rule for _, rule in sorted(rated, key=lambda x: -x[0])]


def cascade(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, null when none does.

    CASE evaluates its branches in order and stops at the first that holds.
    """
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(rule.name)).otherwise(first)
    return first


def judge_quality(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row of ``docs``.

    Null and empty texts fail the length rule. Rows are judged one by one, so
    repeated rows get equal verdicts and an empty table gives an empty result.
    Columns of ``docs`` that have the name of an added one are replaced.
    """
    measured = with_measures(docs, text)
    base, style = base_rules(), style_rules()
    ordered = order_rules(docs, text, base + style, sample_rows)
    # As the output of a generator, the verdict is final: a later filter on it
    # is not rewritten in terms of the text, which would repeat all the work.
    verdict = F.struct(
        *MEASURES, (base[0].rejects | base[1].rejects).alias("base_failed"),
        cascade(ordered).isNull().alias("kept"))
    given = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, "base_failed", "kept")]
    return measured.select(*given, F.inline_outer(F.array(verdict)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in the ``documents`` table."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
