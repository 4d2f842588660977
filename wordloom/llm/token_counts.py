"""Token counts of whole texts with a SentencePiece BPE model.

Most words are a single piece.  For which pieces that is so can be settled from
the vocabulary alone: a piece counts as whole if the model encodes it, on its
own, as that one token.  A text's words among them are counted as one token
each; only the others go through the merges, each distinct one once.

This needs pieces that never reach over the space after a word, and a model
that leaves texts as they are.  Both are checked when the model is loaded;
texts of other models are encoded whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Words kept per worker, and text taken at a time: together they bound its memory.
MAX_CACHED_WORDS = 400_000
MAX_SLICE_BYTES = 8 << 20

# A word with the spaces before it.  The first space before a word is implied.
_WORD = re.compile(" *[^ ]+| +")
# Characters that normalizing models change: white space, width, ligatures, composed letters.
_PROBE = "  a  é ﬁ①Ａ\t　­​İ b "


class TokenCounter:
    """Counts the tokens that a SentencePiece model file gives for texts."""

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._by_word = (self._model.normalize(_PROBE) == MARK + _PROBE.replace(" ", MARK)
                         and not any(MARK in p.lstrip(MARK) for p in pieces))
        self._whole = self.whole_words(pieces) if self._by_word else frozenset()
        self._merged: dict[str, int] = {}

    def whole_words(self, pieces: list[str]) -> frozenset[str]:
        """The words, without their mark, that the model encodes as one token."""
        words = [p[1:] for p in pieces if p[:1] == MARK and len(p) > 1 and MARK not in p[1:]]
        return frozenset(w for w, ids in zip(words, self._model.encode(words, num_threads=1)) if len(ids) == 1)

    def _word_tokens(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; its first space is left out, others stay."""
        whole, merged = self._whole, self._merged
        rest = [w for w in words if w not in whole and w not in merged]
        if len(merged) + len(rest) > MAX_CACHED_WORDS:
            merged = self._merged = {w: merged[w] for w in words if w in merged}
        merged.update(zip(rest, map(len, self._model.encode(rest, num_threads=1))))
        return np.fromiter((1 if w in whole else merged[w] for w in words), np.int64, len(words))

    def _count_slice(self, texts: pa.Array) -> np.ndarray:
        if not self._by_word:
            return np.array([len(self._model.encode(t)) for t in texts.to_pylist()], np.int64)
        texts = pc.replace_substring(texts, MARK, " ")  # a mark in a text is a space to the model
        # Splitting at each space cuts runs of spaces, which may be one piece.
        runs = pc.match_substring_regex(texts, "  |^ | $").to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(runs), "", texts), " ")
        coded = parts.flatten().dictionary_encode()
        tokens = self._word_tokens(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        sums = np.concatenate([[0], np.cumsum(tokens)])[ends]
        counts = np.diff(sums)
        for row in np.flatnonzero(runs).tolist():
            words = _WORD.findall(" " + texts[row].as_py())
            last = words[-1] == " "  # a single space at the end is a mark of its own
            counts[row] = self._word_tokens([w[1:] for w in words[:-1 if last else None]]).sum() + last
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        counts, row = [np.zeros(0, np.int64)], 0
        while row < len(texts):
            limit = (ends[row - 1] if row else 0) + MAX_SLICE_BYTES
            stop = max(row + 1, int(np.searchsorted(ends, limit, "right")))
            counts.append(self._count_slice(texts.slice(row, stop - row)))
            row = stop
        return np.concatenate(counts)


@functools.lru_cache(maxsize=2)
def token_counter(model_file: str) -> TokenCounter:
    """One counter per worker process and file, so known words last from task to task."""
    return TokenCounter(model_file)


def counted(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each ``doc_id, text``: its UTF-8 bytes and tokens.

    One row per input row, repeated ids included; null and empty texts have
    neither bytes nor tokens.  Nothing is shuffled.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(token_counter(model_file).count(texts))],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
