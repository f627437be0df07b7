"""Token ids of whole texts by a BPE tokenizer with word ends.

The tokenizer drops white space and never joins words across it, so each
distinct word is tokenised once and remembered by the worker, across slices and
tasks. The store is bounded: when it is full, it starts anew.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from razao.llm.words import coded_words, spread

# Text read at a time; memory follows it.
SLICE_BYTES = 4 << 20
# Distinct words tokenised in one call.
CALL_WORDS = 20_000
# The words and ids that a worker remembers.
STORE_BYTES = 24 << 20
MARK = "\0"
# European letters whose lower case is one letter too: a word of them alone is
# one unit for the tokenizer. (Dotted capital I is left out: it becomes two.)
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}"
# ASCII marks at the end of a word, which the tokenizer takes apart from it. The
# bar is left out, as it ends the names of special tokens.
LAST_MARKS = rf"([0-9{LETTERS}])([!-/:-@\[-`{{}}~]+)(\s|$)"


class WordIds:
    """A tokenizer with the ids of the words it has seen."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and where each text ends."""
        codes, offsets, distinct = coded_words(
            pc.replace_substring_regex(texts, LAST_MARKS, r"\1 \2\3"))
        numbers = self._look_up(distinct)[codes]
        starts, sizes = (np.cumsum(self.sizes) - self.sizes)[numbers], self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets[1:]]
        return (np.insert(spread(self.ids, starts, sizes), ends, end_id),
                ends + np.arange(1, len(ends) + 1))

    def _look_up(self, distinct: pa.Array) -> np.ndarray:
        """The numbers under which the words are stored; new ones are tokenised first."""
        if self.words.nbytes + self.ids.nbytes + self.sizes.nbytes > STORE_BYTES:
            self._clear()
        found = pc.index_in(distinct, value_set=self.words)
        numbers = found.fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(numbers < 0)
        words = distinct.take(pa.array(new))
        single = pc.match_substring_regex(words, f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        for chosen, tokenise in ((single, self._single), (~single, self._marked)):
            places = np.flatnonzero(chosen)
            for start in range(0, len(places), CALL_WORDS):
                at = places[start:start + CALL_WORDS]
                own = words.take(pa.array(at))
                ids, sizes = tokenise(own.to_pylist())
                numbers[new[at]] = len(self.words) + np.arange(len(at))
                self.words = pa.concat_arrays([self.words, own])
                self.ids = np.concatenate([self.ids, ids])
                self.sizes = np.concatenate([self.sizes, sizes])
        return numbers

    def _run(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _single(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that are one unit each, and how many each has.

        One call on a joined text is faster than a call per word.
        """
        [ids] = self._run([" ".join(words)])
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words: a mark between them shows where each ends.

        Words that hold the mark go one by one.
        """
        if any(MARK in w for w in words):
            own = self._run(words)
            return np.concatenate(own), np.array([len(ids) for ids in own], np.int64)
        mark, ids = self._run([MARK, "".join(f"{w} {MARK} " for w in words)])
        between = ids == mark[0]
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1) - 1


@functools.lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The store of this worker, which outlives its tasks."""
    return WordIds(definition)
