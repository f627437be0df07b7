"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text is binned, and a table per feature says what a bin adds
to the score. Shallow trees learn the tables: boosting visits one feature after
another in cycles, fits a tree of at most four leaves on that feature alone to
what is still unexplained, and adds a small part of it to the table. The pairs
of features that explain most of the rest then get tables of their own in the
same way. Scoring adds up one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import coded_words, read_parquet, slices, texts_of

# Rows that training reads at most; they are picked by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 32

LOWER, UPPER, DIGIT, SPACE, BREAK, STOP, SYMBOL, BEYOND = range(8)
CLASSES = np.full(256, SYMBOL)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[128:] = LOWER, UPPER, DIGIT, BEYOND
CLASSES[[9, 11, 12, 13, 32]], CLASSES[10] = SPACE, BREAK
CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = STOP
FEATURES = [
    "size", "lower", "upper", "digit", "space", "break", "stop", "symbol", "beyond",
    "word_length", "word_spread", "distinct_words", "repeated_pairs", "short_words", "byte_variety",
]


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of character classes, word shape and repetition."""
    codes, offsets, distinct = coded_words(texts)
    lengths = np.fromiter(map(len, distinct.to_pylist()), np.float64, len(distinct))[codes]
    rows = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts.to_pylist()):
        data = text.encode()
        bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        own, words = codes[offsets[i]:offsets[i + 1]].astype(np.int64), max(1, offsets[i + 1] - offsets[i])
        sizes = lengths[offsets[i]:offsets[i + 1]]
        pairs = own[:-1] * len(distinct) + own[1:]
        rows[i, 0] = np.log1p(len(data))
        rows[i, 1:9] = np.bincount(CLASSES, bytes_, 8) / max(1, len(data))
        rows[i, 9:] = (
            sizes.sum() / words, sizes.std() if len(sizes) else 0, len(np.unique(own)) / words,
            1 - len(np.unique(pairs)) / max(1, len(pairs)), (sizes <= 2).sum() / words,
            np.count_nonzero(bytes_))
    return rows


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each, and tables for pairs of features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, rows.T)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of features."""
        bins = self.bins(rows)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> int:
    """The cut of ordered bins that explains most of the gradient; 0 if none helps."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
    best = int(np.argmax(gains)) if len(gains) else 0
    return best + 1 if len(gains) and gains[best] > _gain(g.sum(), h.sum()) + 1e-9 else 0


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of the given depth over ordered bins, as one value per bin."""
    cut = _split(g, h) if depth else 0
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + 1.0))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts one feature, then the other on each side; returns table and gain."""
    best, most = np.zeros_like(g), 0.0
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        cut = _split(a.sum(axis=1), b.sum(axis=1)) or len(a) // 2
        table, gain = np.empty_like(a), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            own_g, own_h = a[rows].sum(axis=0), b[rows].sum(axis=0)
            values = _tree(own_g, own_h, 1)
            table[rows] = values
            gain += float((2 * values * own_g - values**2 * own_h).sum())
        if gain > most:
            best, most = (table.T if flip else table), gain
    return best, most


def train(rows: np.ndarray, labels: np.ndarray, cycles: int = 150, rate: float = 0.1,
          n_pairs: int = 5) -> AdditiveModel:
    """Fit the tables by cyclic boosting of shallow trees on the logistic loss.

    Without rows there is nothing to learn: every text is as likely good as bad.
    """
    if not len(rows):
        return AdditiveModel(0.0, [np.empty(0)], np.zeros((1, BINS)), [], np.zeros((0, BINS, BINS)))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, quantiles)) for c in rows.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          np.zeros((rows.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    bins = model.bins(rows)
    total = np.full(len(rows), model.base)

    def sums(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(places, labels - chance, size),
                np.bincount(places, chance * (1 - chance), size))

    for _ in range(cycles):
        for i, own in enumerate(bins):
            step = rate * _tree(*sums(own, BINS))
            model.tables[i] += step
            total += step[own]
    square = lambda i, j: [s.reshape(BINS, BINS) for s in sums(bins[i] * BINS + bins[j], BINS**2)]
    rated = sorted(combinations(range(len(bins)), 2), key=lambda p: -_pair_tree(*square(*p))[1])
    model.pairs = rated[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(cycles // 3):
        for k, (i, j) in enumerate(model.pairs):
            step = rate * _pair_tree(*square(i, j))[0]
            model.pair_tables[k] += step
            total += step[bins[i], bins[j]]
    return model


def held_out(id_col: str = "doc_id"):
    """Rows kept from training: a third, by the CRC-32 of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def train_on(docs: DataFrame, labels: DataFrame, sample_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Train on at most ``sample_rows`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are left out. Only the text of a document enters its features.
    """
    chosen = labels.filter(~held_out()).filter("quality is not null").select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = features(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(list(rows))],
                ["doc_id", "quality", "features"])

    # The sample has a fixed bound, so sending it to all tasks is safe at any size.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", F.col("quality").cast("int").alias("quality"))
    found = sample.mapInArrow(
        run, "doc_id long, quality int, features array<double>").toPandas().sort_values("doc_id")
    return train(np.array(found["features"].to_list()), found["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` to every row.

    Null texts are scored like empty ones, repeated rows alike. Columns of those
    names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("score", "predicted")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.score(features(texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores)], ["row", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, score double").select(
        "row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels`` and score every document; ``held_out`` marks rows unseen in training."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    model = train_on(docs, read_parquet(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
