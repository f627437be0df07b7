"""Shared helpers for text columns: tables, white space and Arrow slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# ASCII white space, which separates words in every operator of this package.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 16 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of ``column``.

    A row longer than that comes alone, so memory follows the longest text and
    not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column as strings with 64-bit offsets, null texts as empty ones."""
    return batch.column(column).cast(pa.large_string()).fill_null("")


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space into words.

    Returns the words as indexes into the distinct words, the offset of each
    text's first word (one more than there are texts) and the distinct words.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    keep = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy()[keep]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes, kept[offsets], coded.dictionary


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` of every pair, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
