"""Mixed packing: every token once, at its place, in the shares that were asked for."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from razao.llm import mixture, word_ids

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_rows():
    """Made-up texts of unequal sources, with nulls, blanks, copies and one long text."""
    rng = random.Random(3)
    texts = [None, "", " \n", "Don't stop! İ. x|> <|endoftext|>, \0 a\0b é́. 漢字。", "long " * 9000]
    texts += [" ".join(rng.choice(["ab.", "Cd,", "ef", "12%", "ñandú!"])
                       for _ in range(rng.randrange(300))) for _ in range(200)]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i, t in enumerate(texts)]
    return rows + rows[5:9] + [(None, "no id", "b", "clash")]


def test_every_token_lies_in_one_full_sequence(spark):
    rows = mixed_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string")
    pieces = mixture.mix_documents(docs.repartition(5), WORDS, capacity=64).collect()
    library = Tokenizer.from_file(WORDS)
    wanted = Counter()
    for key, text, source, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.update((key, source or "", i, token) for i, token in enumerate(ids))
    found, sequences = Counter(), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        found.update((p.doc_id, p.source, p.start + i, token) for i, token in enumerate(ids))
        sequences[p.sequence_id].append((p.offset, p.length, p.source))
    assert found == wanted
    lengths = Counter()
    total = Counter(k[1] for k in wanted.elements())
    for parts in sequences.values():
        at, held = 0, Counter()
        for offset, length, source in sorted(parts):
            assert offset == at
            at += length
            held[source] += length
        lengths[at] += 1
        for source, tokens in total.items():  # the corpus' own shares, in each sequence
            assert abs(held[source] - at * tokens / sum(total.values())) <= 3
    short = [n for n in lengths.elements() if n < 64]
    assert set(lengths) <= {1, 2, 4, 8, 16, 32, 64} and len(short) == len(set(short))


def test_target_shares_hold_until_a_source_runs_dry():
    supply, weights = [1000, 5000, 300], [1, 1, 0]
    takes = np.array(mixture.deal(supply, weights, [100] * 63))
    assert (takes.sum(axis=0) == supply).all() and (takes.sum(axis=1) == 100).all()
    assert (takes[:20] == [50, 50, 0]).all() and (takes[20:60] == [0, 100, 0]).all()
    # A source that may only send 30 tokens at a time waits, and is owed nothing in the end.
    takes = np.array(mixture.deal([900, 100], [9, 1], [100] * 10, least=30))
    assert set(takes[:-1, 1]) == {0, 30} and (takes.sum(axis=0) == [900, 100]).all()


def test_spans_agree_with_each_other(monkeypatch):
    """Tasks that start anywhere find the same places as one that follows a queue from its start."""
    monkeypatch.setattr(mixture, "FAN_OUT", 3)
    supply = [700, 41, 1, 0, 258]
    mix = mixture.Mixture(supply, None, 8, 1)
    whole = {(q, at): (sequence, offset + at - begin) for q, n in enumerate(supply)
             for sequence, offset, begin, end in mix.places(q, 0, n) for at in range(begin, end)}
    assert len(whole) == len(set(whole.values())) == sum(supply)
    for (q, at), place in whole.items():
        [(sequence, offset, *_)] = mixture.Mixture(supply, None, 8, 1).places(q, at, at + 1)
        assert (sequence, offset) == place


def test_an_empty_table_gives_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture.mix_documents(docs, WORDS).count() == 0


def test_a_full_word_store_starts_anew(monkeypatch):
    monkeypatch.setattr(word_ids, "STORE_BYTES", 100)
    with open(WORDS, encoding="utf-8") as file:
        store = word_ids.WordIds(file.read())
    texts = [t for _, t, _, _ in mixed_rows() if t]
    for start in range(0, len(texts), 20):
        own = texts[start:start + 20]
        ids, ends = store.encode(pa.array(own, pa.large_string()), 7)
        assert ids.tolist() == [i for t in own for i in [
            *store.tokenizer.encode(t, add_special_tokens=False).ids, 7]]
    assert len(store.words) < 500


def test_checksums_stand_for_the_ids(spark, sf_small):
    rows = mixture.mixed_documents(spark, sf_small)
    assert rows.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                "sequence_id", "offset"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(5).collect()
    library = Tokenizer.from_file(WORDS)
    for doc in docs:
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        own = rows.filter(F.col("doc_id") == doc.doc_id).collect()
        assert sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
            assert p.doc_tokens == len(ids)
