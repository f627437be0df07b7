"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

The distinct segments of many texts (a word with the spaces before it) lie in
one flat array of symbols. Each round looks up the rank of all neighbouring
pairs at once, merges those that rank before all others close to them, from the
left, and drops segments in which no pair is left. A model's pieces
never hold a space after another character, so no merge crosses segments.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from razao.llm.words import read_parquet, slices, spread, texts_of

SPACE = "▁"  # how pieces write a space
NONE = np.iinfo(np.int64).max
MAX_RANK = (1 << 31) - 1  # above all ranks of a model
SLICE_BYTES = 8 << 20
IDS = ArrayType(IntegerType(), False)
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# The library replaces every byte that is not part of a character by itself.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


@dataclass
class PieceModel:
    """Lookup tables of a SentencePiece BPE model.

    Symbols are numbers: piece ids, then characters that only occur inside
    pieces. ``pairs`` holds the mergeable pairs as ``left * symbols + right``,
    sorted; ``merged`` and ``ranks`` belong to them. ``reach`` is a power of two, at
    least twice the length of the longest piece.
    """

    symbols: int
    n_pieces: int
    chars: np.ndarray
    char_symbols: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    stable: np.ndarray
    reach: int
    byte_ids: np.ndarray
    begin: int
    end: int
    surfaces: np.ndarray
    surface_starts: np.ndarray
    surface_sizes: np.ndarray
    spaced: np.ndarray
    silent: np.ndarray


def load_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and no text normalisation.

    Only such a model can be split at spaces; others are refused.
    """
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    count = library.get_piece_size()
    pieces = [library.id_to_piece(i) for i in range(count)]
    odd = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
           for i in range(count)]
    normal = {p: i for i, p in enumerate(pieces) if not odd[i]}
    if (any(SPACE in p.lstrip(SPACE) for p in normal)
            or sum(map(library.is_byte, range(count))) != 256
            or library.decode(library.encode(" ①  A ")) != " ①  A "):
        raise ValueError(f"not a plain BPE model with byte fallback: {path}")
    symbols = dict(normal)
    for char in sorted({c for p in normal for c in p} - normal.keys()):
        symbols[char] = count + len(symbols) - len(normal)
    total = count + len(symbols) - len(normal)
    order = np.unique([-library.get_score(i) for i in range(count)], return_inverse=True)[1]

    pairs, stable = {}, np.ones(total, bool)
    for piece, number in normal.items():
        for cut in range(1, len(piece)):
            parts = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if None not in parts:
                pairs[parts[0] * total + parts[1]] = number
                for part in parts:
                    # A part that ranks below the whole: its merge can bring up a better pair.
                    if part < count and order[part] >= order[number]:
                        stable[part] = False
    keys = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[k] for k in keys], np.int64)
    chars = sorted(c for c in symbols if len(c) == 1)
    surfaces = [
        b"" if library.is_control(i) else bytes([int(p[3:5], 16)]) if library.is_byte(i)
        else " ⁇ ".encode() if library.is_unknown(i) else p.replace(SPACE, " ").encode()
        for i, p in enumerate(pieces)]
    sizes = np.array([len(s) for s in surfaces])
    return PieceModel(
        symbols=total, n_pieces=count,
        chars=np.array([ord(c) for c in chars], np.uint32),
        char_symbols=np.array([symbols[c] for c in chars], np.int64),
        pairs=keys, merged=merged, ranks=order[merged].astype(np.int64), stable=stable,
        reach=1 << (2 * max(map(len, normal)) - 1).bit_length(),
        byte_ids=np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64),
        begin=library.bos_id(), end=library.eos_id(),
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_starts=np.cumsum(sizes) - sizes, surface_sizes=sizes,
        spaced=np.array([p.startswith(SPACE) for p in pieces]),
        silent=np.array([library.is_control(i) for i in range(count)]))


def _merging(ranks: np.ndarray, starts: np.ndarray, reach: int, stable: np.ndarray) -> np.ndarray:
    """Places of the pairs that merge in this round; ``starts`` has each symbol's segment start.

    A pair merges when no pair up to ``reach`` places away ranks before it. What
    is farther away cannot change its symbols first: merges come nearer only by
    growing one symbol, and no piece is that long. So a long segment merges in
    many places at once.

    Equal pairs close to each other merge from the left, in a run of one symbol
    every other. Where a merge may bring up a better pair (not ``stable``), only
    the first does. All wait while an equal pair close before them does.
    """
    # Smaller segment starts come first, so a minimum never takes a later segment's rank.
    nearest = starts * (MAX_RANK + 1) + np.minimum(ranks, MAX_RANK)
    own, width = nearest, 1
    while width < 2 * reach:
        if width == reach:
            before = nearest
        nearest = np.append(np.minimum(nearest[:-width], nearest[width:]), nearest[-width:])
        width *= 2
    places = np.arange(len(ranks))
    at = np.flatnonzero((own == nearest[np.maximum(places - reach, starts)]) & (ranks != NONE))

    order = np.arange(len(at))
    first = np.ones(len(at), bool)  # of equal pairs close to each other
    first[1:] = (np.diff(at) > reach) | (np.diff(starts[at]) != 0)
    waits = (at - starts[at] >= reach) & (before[np.maximum(at - reach, 0)] == own[at])
    waits = waits[np.maximum.accumulate(np.where(first, order, 0))]
    run = np.ones(len(at), bool)
    run[1:] = np.diff(at) != 1
    alternate = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0
    return at[np.where(stable[at], alternate, first) & ~waits]


def encode_segments(model: PieceModel, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all segments, one after another, and the number of ids of each."""
    chars = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
    place = np.minimum(np.searchsorted(model.chars, chars), len(model.chars) - 1)
    # Characters the model does not know keep their own numbers, above all symbols.
    names = np.where(model.chars[place] == chars, model.char_symbols[place],
                     model.symbols + chars.astype(np.int64))
    done_owner, done_names, done_chars = [], [], []
    while len(names):
        keys = names[:-1] * model.symbols + names[1:]
        found = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
        valid = ((model.pairs[found] == keys) & (owner[:-1] == owner[1:])
                 & (names[:-1] < model.symbols) & (names[1:] < model.symbols))
        ranks = np.append(np.where(valid, model.ranks[found], NONE), NONE)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(starts, append=len(owner))
        over = np.repeat(np.minimum.reduceat(ranks, starts) == NONE, sizes)
        done_owner.append(owner[over])
        done_names.append(names[over])
        done_chars.append(chars[over])
        at = _merging(ranks, np.repeat(starts, sizes), model.reach,
                      np.append(model.stable[model.merged[found]], True))
        names = names.copy()
        names[at] = model.merged[found[at]]
        keep = ~over
        keep[at + 1] = False
        names, owner, chars = names[keep], owner[keep], chars[keep]
    owner, names, chars = map(np.concatenate, (done_owner, done_names, done_chars))
    order = np.argsort(owner, kind="stable")
    owner, names, chars = owner[order], names[order], chars[order]

    # Characters without a piece become one id for each of their UTF-8 bytes.
    unknown = np.flatnonzero(names >= model.n_pieces)
    sizes = np.ones(len(names), np.int64)
    spelled = [chr(c).encode() for c in chars[unknown].tolist()]
    sizes[unknown] = [len(s) for s in spelled]
    ids = np.repeat(names, sizes)
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(spelled), np.uint8)
    ids[spread(np.arange(len(ids)), (ends - sizes)[unknown], sizes[unknown])] = model.byte_ids[text]
    return ids, np.bincount(np.repeat(owner, sizes), minlength=len(segments))


def encode(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with begin and end ids; returns all ids and each text's end among them."""
    parts, counts = [], []
    for text in texts:
        own = SEGMENT.findall((SPACE + text).replace(" ", SPACE)) if text else []
        parts += own
        counts.append(len(own))
    coded = pa.array(parts, pa.large_string()).dictionary_encode()
    codes = coded.indices.to_numpy()
    ids, sizes = encode_segments(model, coded.dictionary.to_pylist()) if parts else (
        np.empty(0, np.int64), np.empty(0, np.int64))
    flat = spread(ids, (np.cumsum(sizes) - sizes)[codes], sizes[codes])
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])[np.cumsum(counts)]
    around = np.repeat(np.concatenate([[0], ends[:-1]]), 2)
    around[1::2] = ends
    marked = np.insert(flat, around, np.tile([model.begin, model.end], len(texts)))
    return marked, ends + 2 * np.arange(1, len(texts) + 1)


def decode(model: PieceModel, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """Turn ids back into texts; ``ends`` has the end of each text's ids.

    The byte ids of one character have to follow each other directly.
    """
    sizes = model.surface_sizes[ids]
    data = spread(model.surfaces, model.surface_starts[ids], sizes).tobytes()
    stops = np.concatenate([[0], np.cumsum(sizes)])
    texts, start = [], 0
    for end in ends.tolist():
        own = ids[start:end]
        spoken = np.flatnonzero(~model.silent[own])
        skip = int(len(spoken) > 0 and model.spaced[own[spoken[0]]])
        texts.append(data[stops[start] + skip:stops[end]].decode(errors="each_byte"))
        start = end
    return texts


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of ``text`` with begin and end ids, to every row.

    A null text is encoded like an empty one. A column named ``ids`` is replaced.
    """
    model = load_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            ids, ends = encode(model, texts_of(batch, text).to_pylist())
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield batch.append_column(
                "ids", pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())))

    docs = docs.drop("ids")
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("ids", IDS)]))


def decode_texts(tokens: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids of each row stand for; null ids give an empty one."""
    model = load_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
            texts = decode(model, lists.flatten().to_numpy(), ends)
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(
        run, StructType([*tokens.schema, StructField("decoded", StringType())]))


def _digests(model: PieceModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encode(model, texts_of(batch, "text").to_pylist())
            starts, packed = np.concatenate([[0], ends[:-1]]), ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(ends - starts),
                pa.array([digest(packed[a:b]) for a, b in zip(starts, ends)], pa.string()),
                pa.array([digest(t.encode()) for t in decode(model, ids, ends)], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def document_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    Ids and texts stay in the task that makes them; only digests leave it.
    ``tokenizers`` is the folder with the model file, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_parquet(spark, folder, "documents").select("doc_id", "text")
    return docs.mapInArrow(
        _digests(load_model(path)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
