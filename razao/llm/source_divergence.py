"""How the vocabulary of each source differs from its peers of the same language.

Every term of a language has a smoothed share in each source. The divergence of
two sources is the sum of the differences of these shares over all terms. Most
terms are missing from most sources, so the sum is taken by Gustavson's
row-wise scheme: a source scatters its terms through a term-major index into one
dense accumulator with a number for each peer, and pairs of postings are never
written out. A missing term still has a small share of its own, the baseline;
the accumulators are corrected for it.

Terms are dealt over blocks that are summed up apart, so neither a large source
nor a large language lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.words import coded_words, read_parquet, slices, spread, texts_of
from razao.session import checkpoint_root

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SHARE_UNIT = 1_000_000_000
SMOOTHING = 5
# Postings in a block of terms, about.
BLOCK_POSTINGS = 1 << 17
# A term is a run of ASCII letters, in lower case, and characters beyond ASCII.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, slice by slice."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch, "text")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        letters = bytes(memoryview(data or b"")[at[0]:at[-1]]).translate(_TERM_BYTES)
        codes, ends, terms = coded_words(pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(at - at[0]), pa.py_buffer(letters)]))
        if not len(codes):
            continue
        names = pa.StructArray.from_arrays(
            [batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
        groups = {}
        group = np.array([groups.setdefault((n["lang"], n["source"]), len(groups)) for n in names])
        # First the terms of each document, then those of each group.
        rows = np.repeat(np.arange(len(texts)), np.diff(ends))
        own, times = np.unique(rows * len(terms) + codes, return_counts=True)
        keys, at = np.unique(group[own // len(terms)] * len(terms) + own % len(terms),
                             return_inverse=True)
        langs, sources = (pa.array(column, pa.string()) for column in zip(*groups))
        found = pa.array(keys // len(terms))
        yield pa.RecordBatch.from_arrays(
            [langs.take(found), sources.take(found),
             terms.take(pa.array(keys % len(terms))).cast(pa.string()),
             pa.array(np.bincount(at, times).astype(np.int64)), pa.array(np.bincount(at))],
            ["lang", "source", "term", "count", "documents"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in whole units; exact at any size."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.lit(1) + F.call_function(
        "div", wide(F.lit(SHARE_UNIT)) * (count + SMOOTHING), wide(total + SMOOTHING * terms))


def _distances(shares: np.ndarray, baselines: np.ndarray) -> np.ndarray:
    """For each baseline, the sum of its distances from all shares."""
    shares = np.sort(shares)
    before = np.concatenate([[0], np.cumsum(shares)])
    below = np.searchsorted(shares, baselines)
    return baselines * (2 * below - len(shares)) + before[-1] - 2 * before[below]


def _accumulate(postings: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    """What one block of terms adds to the divergence of each pair of sources.

    The sum over all terms of a pair starts as if they had no term in common.
    The scattered terms then turn that into the true differences.
    """
    peers = peers.sort_values("place")
    base, names = peers["baseline"].to_numpy(), peers["peer"].to_numpy()
    place = np.searchsorted(peers["place"].to_numpy(), postings["number"].to_numpy())
    term, terms = pd.factorize(postings["term"])
    share = postings["share"].to_numpy()
    by_term = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[by_term], np.arange(len(terms) + 1))
    by_source = np.argsort(place, kind="stable")
    rows = np.searchsorted(place[by_source], np.arange(len(base) + 1))
    held = np.diff(rows)
    out = []
    for own, name in enumerate(names):
        mine = by_source[rows[own]:rows[own + 1]]
        sums = _distances(share[mine], base)
        # Each pair's common part is added once, by the source that comes first.
        later = np.arange(len(base)) > own
        sums[later] += ((len(terms) - held[own] - held) * np.abs(base[own] - base))[later]
        lengths = starts[term[mine] + 1] - starts[term[mine]]
        met = spread(by_term, starts[term[mine]], lengths)
        value = np.repeat(share[mine], lengths)[later[place[met]]]
        met = met[later[place[met]]]
        peer, theirs = place[met], share[met]
        np.add.at(sums, peer, np.abs(value - theirs) - np.abs(value - base[peer])
                  - np.abs(base[own] - theirs) + np.abs(base[own] - base[peer]))
        out.append(pd.DataFrame({"source": name, "item": names, "value": sums})[names != name])
    return pd.concat(out).assign(lang=peers["lang"].iloc[0])


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compare the sources of each language by their terms.

    A term counts when at least ``min_documents`` documents of the language hold
    it. Shares are whole numbers, a billion in all, smoothed by 5 occurrences of
    every term. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, by falling value, then item):

    - part ``pair``: each other source of the language, with the sum of differences;
    - part ``term``: the ``top_terms`` terms by which the source exceeds its language.

    Null texts, languages and sources count as empty ones. A source without
    terms is compared like any other, and a language without terms that count
    gives zeros. Repeated rows count each for itself; other columns are not read;
    an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    empty = F.lit("")
    rows = docs.select(F.coalesce(lang, empty).alias("lang"), F.coalesce(source, empty).alias("source"),
                       F.col(text).alias("text"))
    counts = rows.mapInArrow(
        _count_terms, "lang string, source string, term string, count long, documents long"
    ).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"),
                                            F.sum("documents").alias("documents"))
    # The term-major index: each term that counts, with its occurrences in each source.
    index = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("in_lang"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "count")).alias("postings")
    ).where(F.col("documents") >= min_documents).drop("documents").checkpoint()
    postings = index.select("lang", "term", "in_lang", F.inline("postings"))
    langs = index.groupBy("lang").agg(F.sum("in_lang").alias("lang_total"), F.count("*").alias("terms"))
    totals = postings.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    peers = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").select(
            "lang", "source", zero("total"), zero("lang_total"), zero("terms"),
            F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("number")
        ).checkpoint()
    shares = postings.join(peers, ["lang", "source"]).withColumn(
        "share", _share(F.col("count"), F.col("total"), F.col("terms")))

    blocks = max(1, -(-(index.agg(F.sum(F.size("postings"))).first()[0] or 0) // BLOCK_POSTINGS))
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "term",
                          "number", "share").groupBy("lang", "block")
    meeting = peers.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"),
        F.col("source").alias("peer"), F.col("number").alias("place"),
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("baseline")
    ).groupBy("lang", "block")
    sums = dealt.cogroup(meeting).applyInPandas(
        _accumulate, "lang string, source string, item string, value long")
    # Sources of a language without terms still meet, at distance zero.
    other = peers.where("terms = 0").select("lang", F.col("source").alias("item"))
    apart = peers.where("terms = 0").join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = sums.unionByName(apart).groupBy(
        "lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")
    ).agg(F.sum("value").alias("value")).select(
        "lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))),
        "value")
    over = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - _share(
        F.col("in_lang"), F.col("lang_total"), F.col("terms"))).alias("value")).where("value > 0")
    ranked = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = lambda found, name: found.select(
        "lang", "source", F.lit(name).alias("part"), "item", "value", ranked.alias("rank"))
    return part(pairs, "pair").unionByName(part(over, "term").where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the ``documents`` table within each language."""
    return audit_sources(read_parquet(spark, folder, "documents"))
