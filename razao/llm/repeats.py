"""Removal of word passages that an earlier document already holds.

Comparing every 13-word window of a corpus means shuffling one hash for each
word. Recompression shuffles about half of that, and windows themselves only
where something is shared:

1. Rounds of recompression parse each text. A round puts every symbol on one
   of two sides, by its name, and merges neighbours that lie left and right
   into a pair whose name follows from theirs. Names are hashes of content, so
   all tasks agree on them without a dictionary, and equal passages are parsed
   alike but for their edges. Equal neighbours are on the same side and never
   merge, so a run of one token is parsed alike wherever it starts.
2. After two rounds every 13-word window holds the start of a symbol, at its
   seventh word at the latest, that any copy of the window also has. The seven
   words from each symbol start on are compared across all documents.
3. Only around the starts whose words occur in two documents are whole windows
   hashed and compared, which settles what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import coded_words, read_parquet, slices

WINDOW = 13
ROUNDS = 2
# Words before the first dependable symbol start of a window, and after it.
LEAD = 6
KEY_WORDS = WINDOW - LEAD
PACKED = "bucket long, docs binary, hashes binary, told binary"
PACKED_ARROW = pa.schema([("bucket", pa.int64()), ("docs", pa.binary()), ("hashes", pa.binary()),
                          ("told", pa.binary())])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the offset of each text's first word."""
    codes, offsets, distinct = coded_words(texts)
    names = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return names[codes], offsets


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ones wrap around."""
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, -i)
    return mix(total)


def key_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the words that follow each position, to 48 bits.

    These only point at places to look closer, so a rare chance match costs a
    little work and changes no result.
    """
    return window_hashes(words, KEY_WORDS) & ~np.uint64(0xFFFF)


def packed_bytes(values: np.ndarray) -> bytes:
    """The values' first bytes, then all second bytes and so on, which compresses far better."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values that :func:`packed_bytes` wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def symbol_starts(words: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Where symbols start after some rounds of recompression; ``owner`` never merges with another."""
    names, starts = words, np.arange(len(words))
    for number in range(1, rounds + 1):
        side = mix(names + np.uint64(number)) >> np.uint64(63)
        pair = (side[:-1] < side[1:]) & (owner[starts[:-1]] == owner[starts[1:]])
        first = np.flatnonzero(pair)
        merged = names.copy()
        merged[first] = mix(names[first] * np.uint64(3) + names[first + 1])
        keep = np.concatenate([[True], ~pair])[:len(names)]
        names, starts = merged[keep], starts[keep]
    return starts


def _in_buckets(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Pack columns into one row of bytes per bucket of ``keys``, sorted by the first column."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.lexsort((columns[0], bucket))
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        yield int(bucket[a]), *(packed_bytes(c[a:b]) for c in columns)


def _found(docs: np.ndarray, hashes: np.ndarray, buckets: int) -> pd.DataFrame:
    """What is settled, on its way to the documents: a row per bucket of documents."""
    rows = [(*row, None) for row in _in_buckets(mix(docs.view(np.uint64)), buckets, docs, hashes)]
    return pd.DataFrame(rows, columns=PACKED_ARROW.names)


def _packed(hashes: np.ndarray, docs: np.ndarray, buckets: int, shared: bool) -> pd.DataFrame:
    """One slice's message to the owners of hash ranges.

    An owner gets each hash once, with the smallest document that has it. What
    the slice settles by itself goes along as found: all documents of a hash
    that two have (``shared``), or those with a smaller one beside them.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[fresh], docs[fresh]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    sizes = np.diff(first, append=len(hashes))
    several = np.repeat(sizes > 1, sizes)
    if not shared:
        several[first] = False
    told = (sizes > 1) & shared
    asked = pd.DataFrame(
        _in_buckets(hashes[first], buckets, docs[first], hashes[first], told),
        columns=PACKED_ARROW.names)
    return pd.concat([asked, _found(docs[several], hashes[several], buckets)])


def _column(frames: list[pd.DataFrame], name: str, kind: type) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, kind), *(unpacked(data, kind) for f in frames for data in f[name])])


def _owner(shared: bool, buckets: int):
    """Answer all messages about the hash ranges of one partition."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = []
        for frame in frames:
            settled = frame["told"].isna()
            yield frame[settled]
            asked.append(frame[~settled])
        hashes, docs, told = (_column(asked, "hashes", np.uint64), _column(asked, "docs", np.int64),
                              _column(asked, "told", bool))
        order = np.lexsort((docs, hashes))
        hashes, docs, told = hashes[order], docs[order], told[order]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
        sizes = np.diff(first, append=len(hashes))
        found = docs > np.repeat(docs[first], sizes)
        if shared:
            found = np.repeat(docs[first] < docs[first + sizes - 1], sizes) & ~told
        yield _found(docs[found], hashes[found], buckets)

    return run


def _gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All hashes found for each document of one partition."""
    frames = list(frames)
    docs, hashes = _column(frames, "docs", np.int64), _column(frames, "hashes", np.uint64)
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    cuts = np.flatnonzero(np.diff(docs, prepend=~docs[:1]) != 0)
    yield pd.DataFrame({
        "doc": docs[cuts],
        "hashes": [packed_bytes(hashes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(docs)])]})


def _exchange(messages: DataFrame, buckets: int, shared: bool) -> DataFrame:
    """One row for each document with something found: ``doc`` and its ``hashes``."""
    found = messages.repartition("bucket").mapInPandas(_owner(shared, buckets), PACKED)
    return found.repartition("bucket").mapInPandas(_gather, "doc long, hashes binary")


def _texts(batch: pa.RecordBatch, text: str) -> pa.Array:
    return batch.column("row").field(text).cast(pa.large_string()).fill_null("")


def _sliced(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    sized = (b.append_column("_size", b.column("row").field(text)) for b in batches)
    return slices(sized, "_size")


def _symbol_keys(text: str, buckets: int):
    """Hash the words that follow each symbol start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, text):
            words, offsets = hashed_words(_texts(batch, text))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            starts = symbol_starts(words, owner)
            starts = starts[starts + KEY_WORDS <= offsets[1:][owner[starts]]]
            docs = batch.column("doc").to_numpy()[owner[starts]]
            message = _packed(key_hashes(words)[starts], docs, buckets, True)
            yield pa.RecordBatch.from_pandas(message, PACKED_ARROW, preserve_index=False)

    return run


def _window_keys(text: str, buckets: int):
    """Hash the windows around symbol starts whose words another document shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, text):
            words, offsets = hashed_words(_texts(batch, text))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            starts, keys = symbol_starts(words, owner), key_hashes(words)
            near = np.zeros(len(words) + 1, np.int64)
            bounds = np.searchsorted(starts, offsets)
            for i, shared in enumerate(batch.column("hashes").to_pylist()):
                own = starts[bounds[i]:bounds[i + 1]]
                hit = own[np.isin(keys[own], unpacked(shared, np.uint64))]
                np.add.at(near, np.maximum(hit - LEAD, offsets[i]), 1)
                np.add.at(near, hit + 1, -1)
            at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
            at = at[at + WINDOW <= offsets[1:][owner[at]]]
            docs = batch.column("doc").to_numpy()[owner[at]]
            message = _packed(window_hashes(words, WINDOW)[at], docs, buckets, False)
            yield pa.RecordBatch.from_pandas(message, PACKED_ARROW, preserve_index=False)

    return run


def _cut(text: str):
    """Drop the words covered by a document's repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, text):
            texts = _texts(batch, text)
            repeated = batch.column("hashes")
            hit = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
            words, offsets = hashed_words(texts.take(pa.array(hit)))
            windows = window_hashes(words, WINDOW)
            place = dict(zip(hit.tolist(), range(len(hit))))
            totals, removed, kept = [], [], []
            for i, value in enumerate(texts.to_pylist()):
                own = value.encode().split()
                totals.append(len(own))
                if i in place:
                    start, stop = offsets[place[i]], offsets[place[i] + 1]
                    found = unpacked(repeated[i].as_py(), np.uint64)
                    whole = max(start, stop - WINDOW + 1)
                    at = np.flatnonzero(np.isin(windows[start:whole], found))
                    edges = np.zeros(stop - start + 1, np.int64)
                    edges[at] += 1
                    edges[at + WINDOW] -= 1
                    own = list(compress(own, np.cumsum(edges[:-1]) == 0))
                removed.append(totals[-1] - len(own))
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word inside a 13-word window that a document of smaller id also has.

    Returns all columns of ``docs`` with ``n_words``, ``n_removed`` and
    ``kept_text``, the words left joined by single spaces; input columns of
    those names are replaced. Windows are judged on the input, not on what is
    left. A null text has no words. Rows that repeat an id are parts of one
    document and remove nothing from each other; a null id counts as the
    largest. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed", "kept_text")
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    shared = _exchange(rows.mapInArrow(_symbol_keys(text, buckets), PACKED), buckets, shared=True)
    windows = rows.join(shared, "doc").mapInArrow(_window_keys(text, buckets), PACKED)
    repeated = _exchange(windows, buckets, shared=False)
    kind = rows.schema["row"].dataType.simpleString()
    cut = rows.join(repeated, "doc", "left").mapInArrow(
        _cut(text), f"row {kind}, n_words long, n_removed long, kept_text string")
    return cut.select("row.*", "n_words", "n_removed", "kept_text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document in ``documents``."""
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
