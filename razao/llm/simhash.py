"""SimHash near-duplicates through a segment-popcount embedding.

A 64-bit fingerprint is cut into 32 segments of two bits and mapped to the
number of ones in each. The Manhattan distance of two such vectors never
exceeds the bit distance of their fingerprints, so a range join on the vectors
finds every link. The join runs on a grid: the segments form seven bands, a
distance of at most four leaves at least three bands untouched, and so linked
fingerprints share the cell of at least one trio of bands. Inside a cell the
Manhattan bound is applied first and the exact bit distance last.

The counts are kept in unary (00, 01, 11), which makes the Manhattan distance
of two vectors the number of bits in which their codes differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.components import connected_components
from razao.llm.words import read_parquet, slices, texts_of
from razao.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SHARED_BANDS = 3
# A cell with more fingerprints than this is compared in blocks, by several tasks.
BLOCK_ROWS = 20_000
# Cells up to this size are compared pair by pair, all cells at once.
SMALL_CELL = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: the bits set in over half of its shingles' hashes.

    ASCII letters are lower-cased, words are split at ASCII white space; a
    text with fewer words than a shingle is one shingle, one without words
    has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(count))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array(
                [fingerprint(t, shingle_words) for t in texts_of(batch, "text").to_pylist()],
                np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("order"), pa.array(prints.view(np.int64))],
                ["id", "order", "print"])

    return run


def _segment_counts(prints: Column) -> Column:
    """The embedding of a fingerprint: the ones of each two-bit segment, in unary."""
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(prints, 1)
    both, either = prints.bitwiseAND(high), prints.bitwiseOR(high)
    return F.shiftleft(both.bitwiseAND(low), 1).bitwiseOR(either.bitwiseAND(low))


def _cells(max_bits: int) -> Column:
    """The grid cells of an embedded fingerprint: one for each trio of bands."""
    bands = np.array_split(np.arange(32), max_bits + SHARED_BANDS)
    cells = []
    for grid, trio in enumerate(combinations(bands, SHARED_BANDS)):
        mask = np.uint64(sum(3 << (2 * int(i)) for band in trio for i in band))
        cells.append(F.struct(
            F.lit(grid).alias("grid"),
            F.col("counts").bitwiseAND(F.lit(int(mask.view(np.int64)))).alias("cell")))
    return F.array(*cells)


def _near(prints, counts, others, other_counts, max_bits: int) -> np.ndarray:
    """Which pairs link: the Manhattan bound rules most out, the bit distance decides."""
    near = np.bitwise_count(counts ^ other_counts) <= max_bits
    return near & (np.bitwise_count(prints ^ others) <= max_bits)


def link_cell(prints: np.ndarray, counts: np.ndarray, max_bits: int
              ) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every linked fingerprint of one cell to one of its component.

    A search spreads from one fingerprint to all unvisited ones in reach. A
    dense group is used up in a few steps, so its pairs are never listed.
    """
    members, roots = [prints[:0]], [prints[:0]]
    while len(prints) > 1:
        root = prints[0]
        queue, prints, counts = [(root, counts[0])], prints[1:], counts[1:]
        while queue and len(prints):
            at, at_counts = queue.pop()
            near = _near(prints, counts, at, at_counts, max_bits)
            if near.any():
                queue.extend(zip(prints[near], counts[near]))
                members.append(prints[near])
                roots.append(np.full(near.sum(), root))
                prints, counts = prints[~near], counts[~near]
    return np.concatenate(members), np.concatenate(roots)


def _links(max_bits: int):
    """Edges within the cells of one partition."""
    keys = ["grid", "cell", "left", "right"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(keys, ignore_index=True)
        prints = rows["print"].to_numpy().view(np.uint64)
        counts = rows["counts"].to_numpy().view(np.uint64)
        new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(rows))
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            at = slice(start, start + size)
            a, b = link_cell(prints[at], counts[at], max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
        left = np.repeat(np.where(sizes > SMALL_CELL, 0, sizes), sizes) - (
            np.arange(len(rows)) - np.repeat(starts, sizes))  # rows from here to the cell's end
        for step in range(1, SMALL_CELL):
            i = np.flatnonzero(left > step)
            if not len(i):
                break
            i = i[_near(prints[i], counts[i], prints[i + step], counts[i + step], max_bits)]
            yield pd.DataFrame({
                "a": prints[i].view(np.int64), "b": prints[i + step].view(np.int64)})

    return run


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``print`` values within ``max_bits``.

    Not every link is listed, but whatever links connect is connected.
    """
    cells = prints.withColumn("counts", _segment_counts(F.col("print"))).select(
        "print", "counts", F.explode(_cells(max_bits)).alias("at")).select("print", "counts", "at.*")
    large = cells.groupBy("grid", "cell").count().filter(F.col("count") > BLOCK_ROWS).select(
        "grid", "cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("print"), blocks).cast("int"), F.col("other")
    units = cells.join(large, ["grid", "cell"], "left").select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    ).select("grid", "cell", F.least("own", other).alias("left"),
             F.greatest("own", other).alias("right"), "print", "counts")
    return units.repartition("grid", "cell", "left", "right").mapInPandas(
        _links(max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    order_col: str | None = None,
) -> DataFrame:
    """Group rows whose SimHash fingerprints are connected by steps of few bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in reach, its own included;
    with ``order_col`` the id of the row where that is smallest, nulls last.
    Texts without words, null ones too, have fingerprint zero and link like
    any other. Null ids take part but never name a component unless it has no
    other id. Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(order_col or id_col).cast("long").alias("order"),
        F.col(text).alias("text")).mapInArrow(
            _fingerprints(shingle_words), "id long, order long, print long").checkpoint()
    prints = rows.groupBy("print").agg(F.min(
        F.struct(F.isnull("order").alias("last"), "order", "id")).alias("first")).checkpoint()
    groups = connected_components(similar_prints(prints.select("print"), max_bits))
    labelled = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").id.alias("component_id"))
    named = labelled.join(smallest, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all rows of the ``documents`` table."""
    return near_duplicates(read_parquet(spark, folder, "documents"))
