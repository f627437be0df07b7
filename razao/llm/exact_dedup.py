"""Exact deduplication by exchanging Golomb-coded fingerprints.

Texts are equal when they are identical without white space. Sending every
text over the network to find the few equal ones is wasteful, so partitions
first send only their sorted 64-bit fingerprints, as Golomb-coded gaps, to the
owner of each fingerprint range. Owners answer with one bit per fingerprint:
seen elsewhere or not. The fingerprints behind set bits (the suspects) go into a
bitmap of fixed size, which every task gets. Only texts that it lets through are
then shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import SPACE_CLASS, read_parquet
from razao.session import checkpoint_root

def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Rice-code the gaps of sorted unsigned values.

    Each gap is its quotient by ``2**shift`` in unary (ones, then a zero)
    followed by ``shift`` low bits, highest first.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    ends = np.cumsum(quotients + 1 + shift)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    ones = np.repeat(ends - (quotients + 1 + shift) - (np.cumsum(quotients) - quotients), quotients)
    bits[ones + np.arange(len(ones))] = 1
    for place in range(shift):
        bits[ends - 1 - place] = (gaps >> np.uint64(place)).astype(np.uint8) & 1
    return np.packbits(bits).tobytes()


def golomb_decode(data: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` sorted values that :func:`golomb_encode` packed."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    flags = bits.tobytes()
    starts, stops, at = np.empty(count, np.int64), np.empty(count, np.int64), 0
    for i in range(count):
        starts[i] = at
        stops[i] = flags.find(0, at)
        at = stops[i] + 1 + shift
    gaps = (stops - starts).astype(np.uint64) << np.uint64(shift)
    for place in range(shift):
        gaps |= bits[stops + shift - place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _sent(owner_bits: int):
    """What a partition sends: its distinct fingerprints, coded per owner."""
    rest = np.uint64(64 - owner_bits)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        every = np.unique(np.concatenate(
            [f["fingerprint"].to_numpy().astype(np.uint64) for f in frames]))
        owners = (every >> rest).astype(np.int64)
        firsts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = []
        for first, last in zip(firsts, [*firsts[1:], len(every)]):
            low = every[first:last] & np.uint64((1 << int(rest)) - 1)
            shift = max(0, int(rest) - int(last - first).bit_length())
            rows.append((int(frames[0]["part"].iloc[0]), int(owners[first]), int(last - first),
                         shift, golomb_encode(low, shift)))
        yield pd.DataFrame(rows, columns=["part", "owner", "n", "shift", "coded"])

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """The owner's reply to each partition: one bit per fingerprint it sent."""
    lists = [golomb_decode(*m) for m in zip(messages["coded"], messages["n"], messages["shift"])]
    values, places, counts = np.unique(
        np.concatenate(lists), return_inverse=True, return_counts=True)
    bits = np.split(counts[places] > 1, np.cumsum(messages["n"])[:-1])
    return messages[["part", "owner"]].assign(bitmap=[np.packbits(b).tobytes() for b in bits])


def _suspects(owner_bits: int):
    """A partition's fingerprints that it holds twice or that an owner flagged."""
    rest = np.uint64(64 - owner_bits)

    def pick(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        every, counts = np.unique(
            rows["fingerprint"].to_numpy().astype(np.uint64), return_counts=True)
        sizes = np.bincount((every >> rest).astype(np.int64), minlength=1 << owner_bits)
        replies = replies.sort_values("owner")
        flagged = [np.unpackbits(np.frombuffer(bitmap, np.uint8))[:sizes[owner]]
                   for owner, bitmap in zip(replies["owner"], replies["bitmap"])]
        suspect = (np.concatenate(flagged) > 0) | (counts > 1)
        return pd.DataFrame({"fingerprint": every[suspect].astype(np.int64)})

    return pick


def _sha(column: str) -> Column:
    # Never null, so that no null check repeats the hash below the scan.
    return F.coalesce(F.sha2(column, 256), F.lit(""))


def _let_through(texts: DataFrame, suspects: DataFrame, filter_bits: int) -> DataFrame:
    """The texts whose fingerprint ends in the same ``filter_bits`` bits as a suspect's."""
    def place(of: DataFrame) -> tuple[Column, Column]:
        low = of["fingerprint"].bitwiseAND(F.lit((1 << filter_bits) - 1))
        return F.shiftright(low, 15), low.bitwiseAND(F.lit((1 << 15) - 1))

    block, bit = place(suspects)
    bitmaps = suspects.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    block, bit = place(texts)
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return texts.join(F.broadcast(bitmaps), block == bitmaps["block"]).filter(
        F.getbit(byte.cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select(texts.columns)


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", order_col: str | None = None,
    filter_bits: int = 26,
) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for white space.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the id of the
    row that stays: the longest original text, then the smallest ``order_col``,
    nulls last, then the smallest id; without ``order_col`` the id alone),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space. Null texts count as empty, and empty texts are copies of each
    other. Rows that repeat an id with the same text count in ``group_size``
    but share one verdict. Rows with a null id stay only when no copy has an
    id. Other columns are not read; an empty table gives an empty result.

    The bitmap that holds back texts without a copy has ``2**filter_bits`` bits
    (8 MB by default). With more suspects than that it lets most texts through,
    which costs time only.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = max(1, math.ceil(math.log2(owners)))
    source = docs.select(
        F.col(id_col).alias("id"), F.col(order_col or id_col).alias("order"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = source.select(
        "id", "order", F.length("text").alias("n_chars"),
        F.regexp_replace("text", SPACE_CLASS + "+", "").alias("packed"))
    # The partition number is part of the protocol, so it is fixed before use.
    rows = texts.select(
        "id", F.xxhash64("packed").alias("fingerprint"), _sha("packed").alias("sha"),
        F.spark_partition_id().alias("part")).checkpoint()

    prints = rows.select("part", "fingerprint")
    sent = prints.mapInPandas(
        _sent(owner_bits), "part int, owner long, n long, shift int, coded binary")
    replies = sent.groupBy("owner").applyInPandas(
        _answer, "part int, owner long, bitmap binary")
    suspects = prints.groupBy("part").cogroup(replies.groupBy("part")).applyInPandas(
        _suspects(owner_bits), "fingerprint long").distinct().checkpoint()

    printed = texts.withColumn("fingerprint", F.xxhash64("packed"))
    alike = (
        _let_through(printed, suspects, filter_bits).join(suspects, "fingerprint")
        .groupBy("packed").agg(
            F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.isnull("order").alias("last"),
                           "order", "id")).id.alias("keep"),
            F.count("*").alias("size"))
        .filter("size > 1").select(_sha("packed").alias("sha"), "keep", "size"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return rows.join(alike, "sha", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all rows of the ``documents`` table."""
    return find_copies(read_parquet(spark, folder, "documents"))
