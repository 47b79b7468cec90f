"""Token ids of whole texts from a tokenizers file, encoding every distinct word once.

Subword models of the BPE kind split a text into words before they merge
anything, so a text's ids are those of its words in order. Corpora repeat their
words; a table from word hash to ids does most of the work for whole batches.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from blotter.llm.words import utf8_buffer, words_of

#: Words that a task remembers; when there are more, it starts afresh.
MEMORY = 2_000_000
_LEADING = 20
_BATCH = 10_000
#: Lower-case letters that normalisation leaves alone, then marks that are split off.
_SIMPLE = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?)]*)")


class WordEncoder:
    """Encode texts with a tokenizer that drops white space and never merges across it.

    ``dtype`` is the narrowest little-endian type that holds the vocabulary.
    Special tokens are not added; a text that spells one is encoded as a
    whole, as the tokenizer reads it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds_case = self._ids("ABCDEFGHIJKLMNOPQRSTUVWXYZ") == self._ids("abcdefghijklmnopqrstuvwxyz")
        # The model alone, for words that need neither normalisation nor splitting; it reads bytes as letters of its own.
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if _SIMPLE.fullmatch(c)}
        probe = "étreaiai"
        self.has_plain = self._ids(probe + ".,") == self._plain_ids(probe) + self._ids(".,")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.translate(self.byte_letters))]

    def _forget(self) -> None:
        self.hashes, self.first, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.dtype)
        self._index()

    def _index(self) -> None:
        """Where the hashes that begin with each value of the leading bits start."""
        held = np.bincount((self.hashes >> np.uint64(64 - _LEADING)).astype(np.int64), minlength=1 << _LEADING)
        self.starts = np.cumsum(held) - held
        self.closed = np.append(self.hashes, np.uint64((1 << 64) - 1))

    def _find(self, words: np.ndarray) -> np.ndarray:
        """The first place in ``hashes`` that does not hold a smaller one."""
        at = self.starts[words >> np.uint64(64 - _LEADING)]
        open_ = np.flatnonzero(self.closed[at] < words)
        while len(open_):
            at[open_] += 1
            open_ = open_[self.closed[at[open_]] < words[open_]]
        return at

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end and how many each has; lists of ids are large, so few exist at a time."""
        ids, lengths = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for low in range(0, len(words), _BATCH):
            encoded = self._encode_batch(words[low:low + _BATCH])
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), self.dtype, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_batch(self, words: list[str]) -> list[list[int]]:
        simple = [_SIMPLE.fullmatch(w.lower() if self.folds_case else w) if self.has_plain else None for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, m in zip(words, simple) if not m], add_special_tokens=False))
        marks = {m: self._ids(m) for m in {m[2] for m in simple if m}}
        return [self._plain_ids(m[1]) + marks[m[2]] if m else next(rest).ids for m in simple]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, length = self._encode_words(words)
        first = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate([self.pool, ids])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.length = hashes[order], np.concatenate([self.first, first])[order], np.concatenate([self.length, length])[order]
        self._index()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's first place in them; null is empty."""
        data, offsets = utf8_buffer(texts)
        lower = data.tobytes().lower()
        if any(token in lower for token in self.special):
            return self._encode_spelled(texts)
        words, places = words_of(data, offsets, self.folds_case)
        entry = self._find(words)
        new = np.flatnonzero(self.closed[entry] != words)
        if len(new):
            distinct, shown = np.unique(words[new], return_index=True)
            shown = new[shown]
            if len(self.hashes) + len(distinct) > MEMORY:
                self._forget()
                distinct, shown = np.unique(words, return_index=True)
            ends = np.append(places[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct, [raw[places[i]:ends[i]].split(None, 1)[0].decode() for i in shown.tolist()])
            entry = self._find(words)
        length = self.length[entry]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(self.first[entry] - ends + length, length) + np.arange(total)]
        return ids, np.concatenate(([0], ends))[np.searchsorted(places, offsets)]

    def _encode_spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for i, text in enumerate(texts.to_pylist()):
            spelled = text and any(token in text.lower().encode() for token in self.special)
            parts.append(np.array(self._ids(text), self.dtype) if spelled else self.encode(texts.slice(i, 1))[0])
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
