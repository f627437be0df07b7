"""Best-fit packing of tokenised documents into sequences of fixed length.

How many sequences are needed depends only on how many pieces there are of
each length, and there are no more lengths than tokens in a sequence. So the
pieces are counted on the cluster, the counts (at most 4,096 numbers, whatever
the corpus) are packed on the driver, and every piece finds its place from its
length and its rank among the pieces of that length.

The counts are first reduced by Martello and Toth's dominance criterion: a set
with the largest piece that dominates all other sets with it is fixed for good,
which shrinks the instance. Best-fit decreasing packs the rest. Equal sets are
handled together, so the work does not grow with the number of pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.word_ids import SLICE_BYTES, word_ids
from razao.llm.words import read_parquet, slices, texts_of
from razao.session import checkpoint_root

CAPACITY = 4096
END_ID = 1

# One kind of sequence: how often it occurs, and its (length, pieces) parts.
Kind = tuple[int, list[tuple[int, int]]]


def fix_dominant(counts: np.ndarray) -> tuple[list[Kind], np.ndarray]:
    """Fix the sets that dominate all others with the same piece, large pieces first.

    ``counts[n]`` is the number of pieces of length n; the last length is the
    capacity. With a piece i and r tokens left beside it, the set {i, j} of i
    and the longest j that fits dominates when j fills r, when no two pieces fit
    into r, or when no third one fits and no pair beats j. A piece without such
    a set stays for later; the next one is tried. Returns the fixed sequences
    and the counts of what is left.
    """
    counts, fixed, capacity = counts.copy(), [], len(counts) - 1
    for piece in np.flatnonzero(counts)[::-1].tolist():
        while counts[piece]:
            lengths = np.flatnonzero(counts)
            smallest, room = int(lengths[0]), capacity - piece
            fits = lengths[:np.searchsorted(lengths, room, side="right")]
            if len(fits) and fits[-1] == piece and counts[piece] < 2:
                fits = fits[:-1]
            if not len(fits):
                fixed.append((int(counts[piece]), [(piece, 1)]))
                counts[piece] = 0
                break
            other = int(fits[-1])
            if other < room and 2 * smallest <= room and not (
                    3 * smallest > room and _best_pair(fits, room) <= other):
                break
            if other == piece:
                times = int(counts[piece]) // 2
                fixed.append((times, [(piece, 2)]))
                counts[piece] -= 2 * times
            else:
                times = int(min(counts[piece], counts[other]))
                fixed.append((times, [(piece, 1), (other, 1)]))
                counts[[piece, other]] -= times
    return fixed, counts


def _best_pair(lengths: np.ndarray, room: int) -> int:
    """The largest sum of two of the lengths that fits into ``room``."""
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    good = partner >= 0
    return int((lengths[good] + lengths[partner[good]]).max(initial=0))


def best_fit(counts: np.ndarray) -> list[Kind]:
    """Best-fit decreasing over counts: long pieces first, each to the fullest sequence with room."""
    capacity = len(counts) - 1
    open_: dict[int, list[Kind]] = {}  # by tokens left
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_ if r >= length):
            kinds, each = open_.pop(room), room // length
            while kinds and left:
                number, parts = kinds.pop()
                full = min(number, left // each)
                rest = left - full * each if full < number else 0
                for times, pieces in ((full, each), (1 if rest else 0, rest)):
                    if times:
                        open_.setdefault(room - pieces * length, []).append(
                            (times, [*parts, (length, pieces)]))
                left -= full * each + rest
                if number > full + (rest > 0):
                    kinds.append((number - full - (rest > 0), parts))
            if kinds:
                open_.setdefault(room, []).extend(kinds)
            if not left:
                break
        each = capacity // length
        for times, pieces in ((left // each, each), (1, left % each)):
            if times and pieces:
                open_.setdefault(capacity - pieces * length, []).append(
                    (times, [(length, pieces)]))
    return [kind for kinds in open_.values() for kind in kinds]


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, pieces per sequence, sequence, offset).

    The pieces of a length with ranks from ``first rank`` on fill the
    sequences from ``sequence`` on, so many in each, from ``offset`` on.
    """
    fixed, rest = fix_dominant(counts)
    rows, ranks, sequence = [], np.zeros(len(counts), np.int64), 0
    for times, parts in fixed + best_fit(rest):
        offset = 0
        for length, pieces in parts:
            rows.append((length, ranks[length], pieces, sequence, offset))
            ranks[length] += times * pieces
            offset += length * pieces
        sequence += times
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 5)


def _pieces(definition: str, capacity: int):
    """Tokenise texts and cut them into pieces, ranked by length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_ids(definition)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = store.encode(texts_of(batch, "text"), END_ID)
            begins = np.concatenate([[0], ends[:-1]])
            number = -(-(ends - begins) // capacity)
            row = np.repeat(np.arange(len(ends)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            length = np.minimum(capacity, (ends - begins)[row] - start)
            data = ids.astype("<u4")
            crc = [zlib.crc32(data[a:b]) for a, b in zip(
                begins[row] + start, begins[row] + start + length)]
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rank += seen[length]
            seen += sizes
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)),
                 *map(pa.array, (piece, start, length)), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(row), part)), pa.array(rank)],
                ["id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return run


def _places(rows: np.ndarray):
    """Look up the sequence and offset of each piece from its length and rank."""
    wide = np.int64(1) << 48
    keys = rows[:, 0] * wide + rows[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = rows[
                np.searchsorted(keys, length * wide + rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Pack all texts into few sequences of at most ``capacity`` tokens.

    Texts are tokenised and end with id 1; only a longer one is cut, into
    pieces of ``capacity`` tokens and a rest. Returns one row per piece: the
    id, ``piece``, ``start`` (the text's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence, without gaps.
    Null and empty texts are one token long; repeated rows are packed each for
    itself. Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Ranks count rows in the order of the tasks, so they are fixed before use.
    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _pieces(definition, capacity),
        "id long, piece long, start long, length long, ids_crc32 long, part long, rank long",
    ).checkpoint()
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("rank")).alias("rank"))
    return ranked.mapInArrow(
        _places(plan(counts)),
        "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long").withColumnRenamed("id", id_col)


def packed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """The sequences that hold all of the ``documents`` table.

    ``tokenizers`` is the folder with the tokenizer file, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_parquet(spark, folder, "documents"), path)
