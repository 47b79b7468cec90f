"""SentencePiece encoding and decoding with the tokenizers library.

A SentencePiece model file is a protobuf. From it the same model is built anew:
its normaliser, the marker that stands for blanks, the scores of a unigram
model or the merges that the scores of a BPE model imply, and the bytes that
stand for unknown characters. No piece reaches across the start of a run of
blanks, so texts are encoded word by word, each distinct word once and all new
ones in one multithreaded batch. Every distinct word is also encoded by the
SentencePiece library and decoded again; documents report how many of their
words differ. The tokenizer built here decodes them too: as no piece reaches
across words, a text is restored if its words, decoded one by one, make it up.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from blotter.llm.staging import keyed, map_arrow

#: Bytes of distinct words and their ids that a worker process remembers; when there are more, it starts afresh.
MEMORY = 160 << 20
#: About what Python needs besides for each of them.
_OVERHEAD = 250
_BATCH = 10_000  # words encoded at a time, as encodings are large
_MARK = "▁"
_WORDS = re.compile(r" *[^ ]+| +")
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED = 4


def build_tokenizer(model: ModelProto) -> Tokenizer:
    """The model as a tokenizers one; texts start with the marker as the model asks."""
    pieces = [(p.piece, p.score) for p in model.pieces]
    trained, spec = model.trainer_spec, model.normalizer_spec
    if trained.model_type == _UNIGRAM:
        core = models.Unigram(pieces, unk_id=trained.unk_id, byte_fallback=trained.byte_fallback)
    elif trained.model_type == _BPE:
        ids = {piece: i for i, (piece, _) in enumerate(pieces)}
        merges = []
        for piece, score in pieces:
            cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
            merges += [(-score, ids[left], ids[right], left, right) for left, right in cuts]
        core = models.BPE(ids, [(left, right) for *_, left, right in sorted(merges)], unk_token=pieces[trained.unk_id][0], fuse_unk=True, byte_fallback=trained.byte_fallback)
    else:
        raise ValueError(f"model type {trained.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", _MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(_MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    tokenizer.add_tokens([AddedToken(p.piece, normalized=False) for p in model.pieces if p.type == _USER_DEFINED])
    return tokenizer


def _not_restored(words: list[str], encoded: list[list[int]], decode: Callable[[list[int]], str], lost: int, together: bool) -> dict[str, str]:
    """The words that decoding does not give back, with what it gives instead.

    Decoding drops the first ``lost`` characters. With ``together``, words are
    decoded as one text, and apart only where that differs from what it should be.
    """
    if together or len(words) == 1:
        found = decode(list(chain.from_iterable(encoded)))
        if found == "".join(words)[lost:]:
            return {}
        if len(words) == 1:
            return {words[0]: found}
    step = -(-len(words) // 2) if together else 1
    parts = (_not_restored(words[low:low + step], encoded[low:low + step], decode, lost, together) for low in range(0, len(words), step))
    return {word: found for part in parts for word, found in part.items()}


class PieceEncoder:
    """Encode texts as little-endian 32-bit ids.

    If the model keeps texts as they are but for the marker, words are encoded
    apart, each distinct one once; otherwise every text counts as one word.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = ModelProto.FromString(file.read())
        spec = self.model.normalizer_spec
        self.by_words = spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
        self.tokenizer, self.judge = build_tokenizer(self.model), SentencePieceProcessor(model_file=path)
        if self.by_words:
            self.tokenizer.normalizer = None  # learn() puts the markers
            self.inside = Tokenizer.from_str(self.tokenizer.to_str())  # keeps the blank before a word
            self.inside.decoder = decoders.Sequence([decoders.Replace(_MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.altered: dict[str, str] = {}  # words that decode to other ones
        self.held = 0

    def _words(self, text: str | None) -> list[str]:
        """Runs of blanks with the word after them; the first word gets the blank that the model puts before texts."""
        if not text:
            return []
        return _WORDS.findall(" " + text) if self.by_words else [text]

    def _learn(self, words: set[str]) -> None:
        if self.held > MEMORY:
            self._forget()
        new = list(words.difference(self.known))
        for low in range(0, len(new), _BATCH):
            self._learn_batch(new[low:low + _BATCH])

    def _learn_batch(self, new: list[str]) -> None:
        bare = [word[1:] for word in new] if self.by_words else new
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([word.replace(" ", _MARK) for word in new] if self.by_words else new, add_special_tokens=False)]
        raw, at = np.fromiter(chain.from_iterable(encoded), "<u4").tobytes(), 0
        for word, ids, judged in zip(new, encoded, self.judge.encode(bare, num_threads=1)):
            self.known[word] = raw[at:at + 4 * len(ids)]
            at += 4 * len(ids)
            self.held += 5 * len(ids) + 2 * len(word) + _OVERHEAD
            # A lone blank at a text's end is a marker, which no text of its own gives.
            if word != " " and ids != judged:
                self.differing.add(word)
        own = self.inside if self.by_words else self.tokenizer
        self.altered |= _not_restored(new, encoded, lambda ids: own.decode(ids, skip_special_tokens=False), 0, self.by_words)
        if self.by_words:
            self.differing |= _not_restored(new, encoded, self.judge.decode, 1, True).keys() - {" "}

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[int], list[bool]]:
        """Ids of each text, the number of its words that the two libraries treat differently, and whether the ids decode to it."""
        split = [self._words(text) for text in texts]
        self._learn(set().union(*split))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        differing = [sum(map(self.differing.__contains__, words)) if self.differing else 0 for words in split]
        decoded = [words if self.altered.keys().isdisjoint(words) else [self.altered.get(word, word) for word in words] for words in split]
        return ids, differing, ["".join(words)[self.by_words:] == (text or "") for words, text in zip(decoded, texts)]

    def decode(self, ids: list[bytes | None]) -> list[str | None]:
        """Texts of little-endian 32-bit ids, in one multithreaded batch."""
        texts = self.tokenizer.decode_batch([np.frombuffer(i or b"", "<u4").tolist() for i in ids], skip_special_tokens=False)
        return [None if i is None else text for i, text in zip(ids, texts)]


@lru_cache(maxsize=1)
def _encoder(model: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that they share its words."""
    return PieceEncoder(model)


def encoded_pieces(docs: DataFrame, model: str, threads: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: doc_id, n_pieces, ids (little-endian 32-bit), ids_crc32, n_differing and restored.

    n_differing counts the words on which the SentencePiece library disagrees
    or that do not decode to themselves; restored tells whether decoding all ids
    gives back the whole text. Null and empty texts have no pieces.
    ``model`` is a file that every executor can read.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads).lower()
        ids, differing, restored = _encoder(model).encode(batch["text"].to_pylist())
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_pieces": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary()),
            "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()), "n_differing": pa.array(differing, pa.int64()), "restored": pa.array(restored, pa.bool_())})

    return map_arrow(keyed(docs, id_column, text_column), encode, "doc_id long, n_pieces long, ids binary, ids_crc32 long, n_differing long, restored boolean")


def decoded_pieces(encoded: DataFrame, model: str, threads: bool = True, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Turn ids, as encoded_pieces gives them, back into texts: doc_id and text; null ids give a null text."""

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads).lower()
        return pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(_encoder(model).decode(batch["text"].to_pylist()), pa.string())})

    return map_arrow(keyed(encoded, id_column, ids_column), decode, "doc_id long, text string")
