"""Hard negatives by an exact search over inverted multi-indexes.

Vectors are dealt evenly over shards, and each shard is indexed by two
codebooks, one for each half of the vectors. A pair of codewords is a cell. For
an anchor, each half of a cell bounds the score from above by the product with
its codeword plus the anchor's length times the codeword's radius. A heap visits
the cells by falling sum of the two bounds and stops once no cell left can reach
the rows that are already found. So the codebooks, which are fitted on a few
rows, only decide how much is skipped and never what is found.

A window of scores around each positive tells its hard negatives: similar to the
anchor, but clearly less so than the positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers in the vectors of one shard, which a task holds in memory.
SHARD_NUMBERS = 1 << 23
# Codewords for each half of the vectors, and the rows and steps that fit them.
CODEWORDS = 16
FIT_ROWS = 4096
FIT_STEPS = 5
# Rows scored at once at first; later rounds take twice as many each.
FIRST_ROWS = 512


def codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit codewords to half-vectors; returns them, each row's codeword and the radii."""
    sample = half[:: max(1, len(half) // FIT_ROWS)]
    words = sample[:: max(1, len(sample) // CODEWORDS)][:CODEWORDS].copy()
    for _ in range(FIT_STEPS):
        code = _nearest(sample, words)
        for word in range(len(words)):
            if (own := code == word).any():
                words[word] = sample[own].mean(axis=0)
    code = _nearest(half, words)
    radii = np.zeros(len(words))
    np.maximum.at(radii, code, np.linalg.norm(half - words[code], axis=1))
    return words, code, radii


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * rows @ words.T, axis=1)


class MultiIndex:
    """The rows of a shard, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.half = vectors.shape[1] // 2
        self.books, codes = [], []
        for half in np.split(vectors.astype(float), [self.half], axis=1):
            words, code, radii = codebook(half)
            self.books.append((words, radii))
            codes.append(code)
        cell = codes[0] * CODEWORDS + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(CODEWORDS ** 2 + 1)).tolist()
        self.ids, self.labels = ids[order], labels[order]
        # Floats multiply faster; they are exact while all sums stay below 2^53.
        self.limit = int((2 ** 52 / max(1, vectors.shape[1])) ** 0.5)
        self.small = np.abs(vectors).max(initial=0) <= self.limit
        self.vectors = vectors[order].astype(float if self.small else np.int64)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells by falling upper bound of their scores (the multi-sequence algorithm)."""
        bounds, orders = [], []
        for part, (words, radii) in zip(np.split(anchor.astype(float), [self.half]), self.books):
            high = words @ part + np.linalg.norm(part) * radii
            high += 1 + np.abs(high) * 1e-9  # rounding must not lower a bound
            order = np.argsort(-high)
            bounds.append(high[order].tolist())
            orders.append(order.tolist())
        (first, second), (rows, columns) = bounds, orders
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, rows[i] * CODEWORDS + columns[j]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.small and np.abs(anchor).max(initial=0) <= self.limit:
            return (self.vectors[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]],
               top: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, the ids and scores of its ``top`` rows among the wanted."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        floors = [low for low, _ in windows]  # what a further row must reach
        rows, held, enough = [], 0, FIRST_ROWS

        def score() -> None:
            at = np.concatenate(rows)
            at = at[wanted[at]]
            scores, ids = self.scores(at, anchor), self.ids[at]
            for w, (_, high) in enumerate(windows):
                new = (scores >= floors[w]) & (scores <= high)
                if new.any():
                    own = np.concatenate([found[w][0], ids[new]])
                    value = np.concatenate([found[w][1], scores[new]])
                    best = np.lexsort((own, -value))[:top]
                    found[w] = own[best], value[best]
                    if len(best) == top:
                        floors[w] = int(value[best[-1]])

        for bound, cell in self.cells(anchor):
            if bound < min(floors):
                break
            start, stop = self.starts[cell], self.starts[cell + 1]
            if start < stop:
                rows.append(np.arange(start, stop))
                held += stop - start
            if held >= enough:
                score()
                rows, held, enough = [], 0, 2 * enough
        if rows:
            score()
        return found


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search(size: int, top: int, low: int, high: int):
    """Index the rows of each shard, then search it for the anchors that follow them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            shards, anchors = (batch.column(c).to_numpy(zero_copy_only=False).astype(int)
                               for c in ("shard", "is_anchor"))
            cuts = np.flatnonzero(np.diff(shards) | np.diff(anchors)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(start, stop - start)
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                vectors = _vectors(part.column("vector"), size)
                if shards[start] != shard:
                    shard, held, index = shards[start], [], None
                if not anchors[start]:
                    held.append((ids, labels, vectors))
                elif held:
                    index = index or MultiIndex(*map(np.concatenate, zip(*held)))
                    yield _found(index, ids, labels, vectors,
                                 part.column("positives").to_pylist(), top, low, high)

    return run


def _found(index: MultiIndex, ids, labels, vectors, positives, top: int, low: int, high: int
           ) -> pa.RecordBatch:
    out = [[] for _ in range(5)]
    for own, label, anchor, near in zip(ids.tolist(), labels, vectors, positives):
        if near is None:  # look for the positives
            near = [{"id": None, "score": None}]
            windows, wanted = [(-np.inf, np.inf)], (index.labels == label) & (index.ids != own)
        else:
            near = [p for p in near if p["score"] >= 0]
            windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in near]
            wanted = index.labels != label
        if near:
            for positive, (rows, scores) in zip(near, index.search(anchor, wanted, windows, top)):
                for column, values in zip(out, (
                        [own] * len(rows), [positive["id"]] * len(rows),
                        [positive["score"]] * len(rows), rows.tolist(), scores.tolist())):
                    column.extend(values)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64()) for column in out],
        ["anchor_id", "positive_id", "positive_score", "id", "score"])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: str = "label",
    vector: str = "vector", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The hard negatives of each anchor's positives, by integer inner product.

    ``vector`` is an array of whole numbers. An anchor is a row that meets
    ``is_anchor``; its positives are the ``positives`` best rows of its label, and
    the hard negatives of a positive are the ``negatives`` best rows of other
    labels that score from ``low`` to ``high`` per cent of it. Ties go to the smaller
    id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part; shorter
    vectors count as ending in zeros. Ids should be unique: of several anchors with
    one id only the smallest counts, and rows with an anchor's id are never its
    positives; other repeated rows count each for itself. A positive without hard negatives, or with a negative score, gives no
    rows, like an empty table. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).dropna().where(~F.exists("vector", F.isnull))
    number, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(spark.sparkContext.defaultParallelism, -(-number * (size or 0) // SHARD_NUMBERS))
    deal = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    pair = "array<struct<id:bigint,score:bigint>>"

    def search(anchors: DataFrame, top: int) -> DataFrame:
        """The best rows of all shards for each anchor, best first."""
        indexed = rows.select(deal.alias("shard"), F.lit(False).alias("is_anchor"), "id", "label",
                              "vector", F.lit(None).cast(pair).alias("positives"))
        sent = anchors.select(
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            F.lit(True).alias("is_anchor"), "id", "label", "vector", "positives")
        found = (indexed.unionByName(sent).repartitionById(shards, F.col("shard"))
                 .sortWithinPartitions("shard", "is_anchor")
                 .mapInArrow(_search(size or 0, top, low, high), "anchor_id long, positive_id long, "
                             "positive_score long, id long, score long"))
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    anchors = rows.where("anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    near = search(anchors.withColumn("positives", F.lit(None).cast(pair)), positives).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return search(anchors.join(near, "id"), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def whole_vectors(embeddings: DataFrame, embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``vector``: each component scaled and rounded down, so that scores are exact.

    It is null where a component is null or not finite.
    """
    number = lambda x: x.cast("double")
    finite = F.forall(embedding, lambda x: F.abs(number(x)) < float("inf"))
    return embeddings.withColumn("vector", F.when(
        F.coalesce(finite, F.lit(False)),
        F.transform(embedding, lambda x: F.floor(scale * number(x)))))
