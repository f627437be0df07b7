"""Word-piece token counts with a linear longest-match automaton.

Greedy word-piece splitting takes the longest known piece again and again. The
automaton (Song et al., 2021, "Fast WordPiece Tokenization") reads every
character once instead: where the vocabulary's trie has no way on, a failure
link leads to the state that remains after the longest pieces so far are
popped, and the link knows how many those are. Counting needs no pieces at all,
only these numbers. A character that no piece starts with is spelled by one
token for each of its bytes, if the vocabulary has those. Each distinct word of
many texts is read once, in time that grows with its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import coded_words, read_parquet, slices, texts_of

MARK = "▁"  # how pieces write the start of a word
START, INNER, DEAD = 0, 1, -1  # states: before a word, between its pieces, no way on


@dataclass
class Automaton:
    """The tries' ways on by (state, character), failure links and the pieces these pop.

    ``spells`` tells whether characters without a piece are spelled in bytes.
    """

    ways: dict[tuple[int, str], int]
    links: list[int]
    pops: list[int]
    spells: bool

    def count(self, word: str) -> int:
        """How many pieces ``word`` is cut into; 1 if it cannot be (one unknown token)."""
        state, count = START, 0
        for char in word:
            while (ahead := self.ways.get((state, char))) is None:
                if self.spells and state == INNER:
                    count, ahead = count + len(char.encode()), INNER
                    break
                count, state = count + self.pops[state], self.links[state]
                if state == DEAD:
                    return 1
            state = ahead
        while state > INNER:
            count, state = count + self.pops[state], self.links[state]
        return count if state != DEAD else 1


def build_automaton(
    first: Iterable[str], inner: Iterable[str], spells: bool = False
) -> Automaton:
    """Build the automaton from the pieces that start words and those inside words.

    An empty piece in ``first`` is the bare mark of a word's start: it counts
    as a token, and any inner piece may follow it.
    """
    first = set(first)
    children: list[dict[str, int]] = [{}, {}]
    whole = [False, False]
    for root, pieces in ((START, first), (INNER, inner)):
        for piece in pieces:
            state = root
            for char in piece:
                if char not in children[state]:
                    children[state][char] = len(children)
                    children.append({})
                    whole.append(False)
                state = children[state][char]
            whole[state] = whole[state] or state > INNER
    links, pops = [DEAD] * len(children), [0] * len(children)
    if "" in first or spells:
        links[START], pops[START] = INNER, 1 if "" in first else len(MARK.encode())
    queue = [START, INNER]
    for state in queue:  # breadth first: links lead to shorter strings
        for char, child in children[state].items():
            queue.append(child)
            if whole[child]:
                links[child], pops[child] = INNER, 1
                continue
            back, popped = links[state], pops[state]
            while back != DEAD and char not in children[back]:
                popped += pops[back]
                back = links[back]
            if back != DEAD:
                links[child], pops[child] = children[back][char], popped
            elif spells:
                links[child], pops[child] = INNER, popped + len(char.encode())
    ways = {(s, char): child for s, own in enumerate(children) for char, child in own.items()}
    return Automaton(ways, links, pops, spells)


def word_pieces(model_path: str) -> tuple[list[str], list[str], bool]:
    """Pieces of a SentencePiece model that start a word, those inside words, and if it has bytes.

    Inside words any piece can stand, as the mark itself may occur in a text.
    """
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(library.get_piece_size())
    pieces = [library.id_to_piece(i) for i in ids
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return [p[1:] for p in pieces if p[0] == MARK], pieces, any(map(library.is_byte, ids))


def count_tokens(
    docs: DataFrame, first: Iterable[str], inner: Iterable[str], spells: bool = False,
    id_col: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Count the words and word-piece tokens of each text.

    Words are split at ASCII white space. A character without a piece counts
    its bytes if ``spells`` is set; otherwise its word is one unknown token. An
    empty piece in ``first`` lets words start with inner pieces. Returns one
    row per row of ``docs``: the id, ``n_words`` and ``n_tokens``. Null and
    empty texts have none. Other columns are not read; an empty table gives an
    empty result.
    """
    automaton = build_automaton(first, inner, spells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, offsets, distinct = coded_words(texts_of(batch, "text"))
            counts = np.array([automaton.count(w) for w in distinct.to_pylist()], np.int64)
            sums = np.concatenate([[0], np.cumsum(counts[codes])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets]))],
                ["id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Word and token counts of every document, for budgeting before tokenisation.

    ``tokenizers`` is the folder with the model file, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_parquet(spark, folder, "documents"), *word_pieces(path))
