"""Packing with a controlled mixture: every sequence holds the sources in target shares.

Each source is a queue of tokens. Deficit round-robin fills the sequences: per
sequence a queue is credited with its share, sends what its credit allows, and
carries over what it is still owed. So a share that is no whole number of
tokens, or a queue that had to wait, is made up for in the next sequences.

No task has to follow the rounds from the start. The corpus is first dealt
over a few large spans, each span over smaller ones and the smallest over
sequences, always by the same rounds with their carried credits. A task only
works out the spans that its own documents fall into, from the token totals of
the sources alone.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.word_ids import SLICE_BYTES, word_ids
from razao.llm.words import read_parquet, slices, texts_of
from razao.session import work_dir

CAPACITY = 4096
END_ID = 2
# Spans (or sequences) in the next larger span.
FAN_OUT = 256
# Credits count in this fraction of a token.
UNIT = 20


def deal(supply: Sequence[int], weights: Sequence[int], rooms: Sequence[int],
         least: int = 1) -> list[list[int]]:
    """What each queue sends into each room, by deficit round-robin.

    The rooms together hold the whole supply and all are filled. Queues that
    ran dry leave their share to the others; those without a weight send only
    when all others are empty. A queue waits until it may send ``least`` tokens.
    """
    left, credit, takes = list(supply), [0] * len(supply), []
    for room in rooms:
        waiting = [q for q, tokens in enumerate(left) if tokens]
        shares = weights if any(weights[q] for q in waiting) else left
        whole = sum(shares[q] for q in waiting)
        for q in waiting:
            credit[q] += (room * shares[q] << UNIT) // whole
        waiting.sort(key=lambda q: -credit[q])
        take = [0] * len(left)
        for borrow in (False, True):  # what nobody is owed goes to the queues owed most
            for q in waiting:
                due = left[q] if borrow else min(max(credit[q], 0) >> UNIT, left[q])
                tokens = min(due, room)
                if borrow or tokens >= min(least, left[q]):
                    take[q] += tokens
                    left[q] -= tokens
                    credit[q] -= tokens << UNIT
                    room -= tokens
        takes.append(take)
    return takes


class Mixture:
    """Where the tokens of each queue go, found without following all rounds."""

    def __init__(self, supply: list[int], weights: list[int] | None, capacity: int, least: int):
        self.supply, self.capacity, self.least = supply, capacity, least
        self.weights = weights or supply
        self.top = 1
        while capacity * FAN_OUT ** self.top < sum(supply):
            self.top += 1
        self.span = lru_cache(max(4, (1 << 18) // (FAN_OUT * max(1, len(supply)))))(self._span)

    def _span(self, level: int, number: int) -> tuple[list[list[int]], list[list[int]]]:
        """Per queue, where each part of a span begins in the queue and in the part."""
        weights = self.weights
        if level == self.top:
            begins, supply = [0] * len(self.supply), self.supply
        else:
            parent, _ = self.span(level + 1, number // FAN_OUT)
            at = number % FAN_OUT
            begins = [queue[at] for queue in parent]
            weights = supply = [queue[at + 1] - queue[at] for queue in parent]
        room = self.capacity * FAN_OUT ** (level - 1)
        rooms = [room] * (sum(supply) // room)
        if rest := sum(supply) % room:
            # The corpus ends in sequences whose lengths are powers of two: no padding.
            rooms += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1
                      ] if level == 1 else [rest]
        takes = np.array(deal(supply, weights, rooms, self.least), np.int64).reshape(
            -1, len(supply))
        ends = np.cumsum(np.vstack([begins, takes]), axis=0)
        offsets = np.cumsum(takes, axis=1) - takes
        return ends.T.tolist(), offsets.T.tolist()

    def places(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces of a stretch of a queue: sequence, offset in it, begin and end."""
        while begin < end:
            number = 0
            for level in range(self.top, 0, -1):
                begins, offsets = self.span(level, number)
                part = bisect_right(begins[queue], begin) - 1
                number = number * FAN_OUT + part
            begins, offsets = begins[queue], offsets[queue]
            while begin < end and part < len(offsets):
                stop = min(end, begins[part + 1])
                if begin < stop:
                    yield number, offsets[part] + begin - begins[part], begin, stop
                begin, part, number = stop, part + 1, number + 1


def _tokenise(definition: str):
    """Token ids of each text, with the tokens of its source before it in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, part, seen = word_ids(definition), TaskContext.get().partitionId(), {}
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = store.encode(texts_of(batch, "text"), END_ID)
            sizes, before = np.diff(ends, prepend=0), []
            for source, size in zip(batch.column("source").to_pylist(), sizes.tolist()):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + size
            data = pa.Array.from_buffers(
                pa.large_binary(), len(ends),
                [None, pa.py_buffer(4 * np.concatenate([[0], ends]).astype(np.int64)),
                 pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array(sizes), pa.array(before),
                 pa.array(np.full(len(ends), part)), data.cast(pa.binary())],
                ["id", "source", "tokens", "before", "part", "ids"])

    return run


def _cut(sources: list[str], supply: list[int], weights: list[int] | None, capacity: int,
         least: int):
    """Cut the texts where the sequences end that their tokens fall into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(supply, weights, capacity, least)
        queues = {source: number for number, source in enumerate(sources)}
        for batch in slices(batches, "ids", SLICE_BYTES):
            own = [queues[s] for s in batch.column("source").to_pylist()]
            begins = batch.column("begin").to_pylist()
            tokens, ids = batch.column("tokens").to_pylist(), batch.column("ids")
            found = []
            for row in sorted(range(len(own)), key=own.__getitem__):
                begin, data = begins[row], memoryview(ids[row].as_buffer())
                for sequence, offset, start, stop in mixture.places(
                        own[row], begin, begin + tokens[row]):
                    found.append((row, start - begin, stop - start, sequence, offset,
                                  bytes(data[4 * (start - begin):4 * (stop - begin)])))
            row, start, length, sequence, offset, data = zip(*found)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("source").take(rows),
                 batch.column("tokens").take(rows), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(sequence, pa.int64()),
                 pa.array(offset, pa.int64()), pa.array(data, pa.binary())],
                ["id", "source", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])

    return run


def mix_documents(
    docs: DataFrame, tokenizer_path: str, weights: dict[str, float] | None = None,
    id_col: str = "doc_id", text: str = "text", source: str = "source",
    capacity: int = CAPACITY, least: int = 1,
) -> DataFrame:
    """Pack all texts into full sequences that mix their sources in target shares.

    ``weights`` gives the target shares by source, by default those of the
    corpus, so that all sources last to the end. With other weights a source
    may run dry and leaves its share to the rest; sources without a weight come
    last. Texts are tokenised, end with id 2 and are cut where a source's share
    of a sequence ends; with ``least`` a source waits until it may send that
    many tokens, which keeps texts in longer pieces and lets the shares hold
    over several sequences. All sequences are full; those at the end of the
    corpus have lengths that are powers of two.

    Returns one row per piece: the id, ``source``, ``doc_tokens`` (of the whole
    text), ``start``, ``length``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit integers). Null and empty texts are
    one token long; a null source counts as the empty one; repeated rows are
    packed each for itself. Other columns are not read; an empty table gives an
    empty result. The totals of the sources pass through the driver.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = work_dir(spark, "mixture")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    # Positions in the queues follow the order of the tasks, so they are fixed before use.
    tokenised = saved(docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(source, F.lit("")).alias("source"),
        F.col(text).alias("text")).mapInArrow(
            _tokenise(definition),
            "id long, source string, tokens long, before long, part long, ids binary"), "tokens")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    # Saved too, so that Spark knows how small it is when it plans the join.
    queues = saved(tokenised.groupBy("source", "part").agg(F.sum("tokens").alias("sent")).select(
        "source", "part", "sent", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("base")),
        "queues")
    totals = queues.groupBy("source").agg(F.sum("sent").alias("n")).orderBy("source").collect()
    shares = weights and [int(weights.get(row.source, 0) * (1 << 30)) for row in totals]
    return tokenised.join(queues, ["source", "part"]).select(
        "id", "source", "tokens", (F.col("base") + F.col("before")).alias("begin"), "ids"
    ).mapInArrow(
        _cut([row.source for row in totals], [row.n for row in totals], shares, capacity, least),
        "id long, source string, doc_tokens long, start long, length long, sequence_id long, "
        "offset long, ids binary").withColumnRenamed("id", id_col)


def mixed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sequences that hold all of the ``documents`` table, each with the sources' shares of it.

    ``tokenizers`` is the folder with the tokenizer file, by default TOKENIZER_DIR.
    A checksum stands for the ids of a piece.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return mix_documents(read_parquet(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "source")
