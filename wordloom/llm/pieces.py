"""SentencePiece encoding and decoding with a Viterbi search that shares prefixes.

A text's marked words (each with the ``▁`` marks before it) are encoded once
per batch.  Sorted, they form a trie that is traversed depth first: the search
state at a prefix is kept on a stack and serves every word that begins with it.

A state is the best way to split the prefix into pieces.  For a unigram model,
that is the highest sum of piece scores.  A BPE model allows two pieces side by
side only if merging their characters would leave exactly these two; all other
steps score minus infinity, which leaves one split, that of the merges.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.token_encoding import UnitEncoder

MARK = "▁"
_MAX_PAIRS = 1_000_000


class PieceEncoder(UnitEncoder):
    """Encodes texts with the pieces, scores and kind of a SentencePiece model file."""

    unit = re.compile(" *[^ ]+| +")
    run = "  | \\z"

    def __init__(self, model_file: str, unigram: bool = False):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        super().__init__(model.get_piece_size())
        self._unigram = unigram
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        self._pieces = {model.id_to_piece(i): i for i in plain}
        self._scores = {i: model.get_score(i) for i in plain}
        self._unknown_score = min(self._scores.values(), default=0.0) - 10
        self._longest = max(map(len, self._pieces), default=1)
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._has_bytes = model.is_byte(self._bytes[0])
        self._apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The BPE split of ``text``: the neighbours with the best joint piece merge first."""
        parts: list[str | None] = list(text)
        right = [*range(1, len(parts)), -1]
        left = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (piece := self._pieces.get(parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (-self._scores[piece], a, parts[a] + parts[b]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, a, joint = heapq.heappop(queue)
            b = right[a]
            if parts[a] is None or b < 0 or parts[a] + parts[b] != joint:
                continue
            parts[a], parts[b], right[a] = joint, None, right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p is not None]

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether the BPE merges of ``a + b`` end in just these two pieces."""
        known = self._apart.get((a, b))
        if known is None:
            if len(self._apart) >= _MAX_PAIRS:
                self._apart.clear()
            known = self._apart[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def _steps(self, word: str, end: int, states: list[tuple[float, str]]) -> tuple[float, str]:
        """The best state at ``end``: score and last piece."""
        pieces, first = self._pieces, max(0, end - self._longest)
        if not self._unigram:
            for start in range(end - 1, first - 1, -1):  # only one piece fits, and most are short
                piece = word[start:end]
                if piece in pieces and self._stay_apart(states[start][1], piece):
                    return 0.0, piece
            return 0.0, word[end - 1]
        best = states[end - 1][0] + self._unknown_score, word[end - 1]
        for start in range(first, end):
            known = pieces.get(word[start:end])
            if known is not None and (score := states[start][0] + self._scores[known]) > best[0]:
                best = score, word[start:end]
        return best

    def split_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """``word, pieces`` for each word, in sorted order."""
        states: list[tuple[float, str]] = [(0.0, "")]
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._steps(word, end, states))
            pieces, end = [], len(word)
            while end:
                pieces.append(states[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]
            before = word

    def _ids(self, piece: str) -> list[int]:
        known = self._pieces.get(piece)
        if known is not None:
            return [known]
        return [self._bytes[b] for b in piece.encode("utf-8")] if self._has_bytes else [self._model.unk_id()]

    def _encode_new(self, units: list[str]) -> dict[str, bytes]:
        words = {u.replace(" ", MARK): u for u in units}
        return {words[word]: np.array([i for p in pieces for i in self._ids(p)], self.dtype).tobytes()
                for word, pieces in self.split_words(words)}

    def encode(self, texts: pa.Array):
        normal = [self._model.normalize(t).replace(MARK, " ") if t else "" for t in texts.to_pylist()]
        return super().encode(pa.array(normal, pa.large_string()))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, as the model's own decoder gives it."""
        return self._model.decode(ids)


@functools.lru_cache(maxsize=2)
def piece_encoder(model_file: str, unigram: bool = False) -> PieceEncoder:
    return PieceEncoder(model_file, unigram)


def encoded(docs: DataFrame, model_file: str, unigram: bool = False) -> DataFrame:
    """``doc_id, ids`` (array<int>) of ``doc_id, text``; null and empty texts have no ids.

    ``unigram`` says how the model file's scores are meant.
    """
    return with_round_trip(docs, model_file, unigram, check=False).drop("restored")


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` of ``doc_id, ids``; null ids give null."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            texts = [None if ids is None else encoder.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def with_round_trip(docs: DataFrame, model_file: str, unigram: bool = False, check: bool = True) -> DataFrame:
    """``doc_id, ids, restored``: as ``encoded``, and whether decoding gives the text back.

    ``restored`` is null without ``check``; a null text counts as empty.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file, unigram)
        for batch in batches:
            for row, ids, counts in encoder.encode(batch.column("text")):
                bounds = np.concatenate([[0], np.cumsum(counts)])
                same = [None] * len(counts)
                if check:
                    texts = batch.column("text").slice(row, len(counts)).to_pylist()
                    same = [encoder.decode(ids[a:b].tolist()) == (t or "") for t, a, b in zip(texts, bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                     pa.array(same, pa.bool_())], names=["doc_id", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, restored boolean")
