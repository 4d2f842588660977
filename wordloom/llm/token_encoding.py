"""Token ids of whole texts with a ``tokenizers`` file, each distinct word encoded once.

Texts are cut where a word is followed by white space.  Pre-tokenizers that
split on white space, or attach one leading space to a word, never join
characters across such a cut, so the ids of the units in order are the ids of
the text.  A batch holds far fewer distinct units than units; only those the
worker has not met before go through the tokenizer.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space characters.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# A space inside a run of white space: splitting at every space would cut the run.
_SPACE_IN_RUN = f"[{WHITE_SPACE}] (?:[{WHITE_SPACE}]|\\z)"

# Letters below this code point never combine with each other.
_LATIN_END = 0x250

# ASCII punctuation but for the apostrophe, which contractions begin with.
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Known units kept per worker, and text taken at a time: together they bound its memory.
MAX_CACHED_UNITS = 600_000
MAX_SLICE_BYTES = 24 << 20
_UNITS_PER_CALL = 1_000


class UnitEncoder:
    """Encodes Arrow string arrays unit by unit; subclasses say how new units are encoded.

    Ids are ``dtype``.  A unit is a word with the space before it.  Texts in
    which ``run`` matches are cut by ``unit`` instead of at every space.
    """

    unit = _UNIT
    run = _SPACE_IN_RUN

    def __init__(self, vocabulary_size: int):
        self.dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}

    def _encode_new(self, units: list[str]) -> dict[str, bytes]:
        raise NotImplementedError

    def _learn(self, units: Iterable[str]) -> dict[str, bytes]:
        """Known units, with all of ``units`` among them."""
        known = self._known
        new = [u for u in units if u not in known]
        if len(known) + len(new) > MAX_CACHED_UNITS:
            known = self._known = {u: known[u] for u in units if u in known}
        known.update(self._encode_new(new))
        return known

    def _unit_ids(self, units: list[str]) -> list[bytes]:
        known = self._learn(units)
        return [known[u] for u in units]

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs = pc.match_substring_regex(texts, self.run).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(runs), "", texts) if runs.any() else texts, " ")
        offsets = parts.offsets.to_numpy()
        first = offsets[:-1] - offsets[0]
        coded = parts.flatten().dictionary_encode()
        index = coded.indices.to_numpy().copy()
        words = coded.dictionary.to_pylist()
        # A text's first unit has no space before it; all others do.
        heads, head_index = np.unique(index[first], return_inverse=True)
        units = [" " + w for w in words] + [words[i] for i in heads.tolist()]
        index[first] = len(words) + head_index
        counts = np.diff(offsets).astype(np.int64)
        if runs.any():
            order = {u: i for i, u in enumerate(units)}
            pieces = np.split(index, first[1:])
            for doc in np.flatnonzero(runs).tolist():
                pieces[doc] = np.array([order.setdefault(u, len(order)) for u in self.unit.findall(texts[doc].as_py())])
                counts[doc] = len(pieces[doc])
            index, units = np.concatenate(pieces), list(order)
        encoded = self._unit_ids(units)
        # A slice's ids can be counted with 32 bits, which halves what these arrays take.
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded)) // self.dtype.itemsize
        table = np.frombuffer(b"".join(encoded), self.dtype)
        taken = sizes[index]
        ends = np.cumsum(taken, dtype=np.int32)
        starts = (np.cumsum(sizes, dtype=np.int32) - sizes)[index] - (ends - taken)
        places = np.repeat(starts, taken)
        places += np.arange(len(places), dtype=np.int32)
        ids = table[places]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)

    def encode(self, texts: pa.Array, slice_bytes: int = MAX_SLICE_BYTES):
        """Yield ``(first row, ids, ids per text)`` for consecutive slices; null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(texts):
            limit = (ends[row - 1] if row else 0) + slice_bytes
            stop = max(row + 1, int(np.searchsorted(ends, limit, "right")))
            gc.disable()  # millions of short-lived objects and no cycles
            try:
                encoded = self._encode_slice(texts.slice(row, stop - row))
            finally:
                gc.enable()
            yield row, *encoded
            row = stop


class TextEncoder(UnitEncoder):
    """Encodes with a ``tokenizers`` file.

    As the library does by default, strings of special tokens inside a text
    become these tokens; with ``special_as_text`` they are ordinary text, which
    is safer where texts come from strangers.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if not (special_as_text and t.special)]
        self._added = "|".join(map(re.escape, added))
        self._special_as_text = special_as_text
        self._tokenizer.encode_special_tokens = True  # units are ordinary text
        super().__init__(self._tokenizer.get_vocab_size(with_added_tokens=True))
        # What the model gets to see of a word of Latin letters, asked letter by letter.
        self._space = self._seen(" a")[:-1]
        self._letters = {c: self._seen(chr(c)) for c in range(_LATIN_END) if chr(c).isalpha()}

    def _seen(self, text: str) -> str:
        """``text`` after normalizing and pre-tokenizing; a mark that no text has if it is cut or grows."""
        normalizer = self._tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return pieces[0][0] if len(pieces) == 1 and len(normal) == len(text) else "\0"

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        holds = pc.match_substring_regex(texts, self._added) if self._added else None
        if holds is None or not pc.any(holds).as_py():
            return super()._encode_slice(texts)
        # Texts with an added token go through the library whole.
        ids, counts = super()._encode_slice(pc.if_else(holds, "", texts))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        self._tokenizer.encode_special_tokens = self._special_as_text
        for row in np.flatnonzero(holds.to_numpy(zero_copy_only=False)).tolist():
            parts[row] = np.array(self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, self.dtype)
        self._tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _unit_ids(self, units: list[str]) -> list[bytes]:
        # Pre-tokenizers split punctuation from the word before it, so both are looked up alone.
        words = [w if (w := u.rstrip(_PUNCTUATION))[-1:].isalnum() else u for u in units]
        ends = [u[len(w):] for u, w in zip(units, words)]
        known = self._learn({*words, *ends})
        return [known[w] + known[e] if e else known[w] for w, e in zip(words, ends)]

    def _encode_new(self, units: list[str]) -> dict[str, bytes]:
        # Plain words go straight to the model; other units of the usual form,
        # one space and a word, are encoded many at a time.
        out, usual, other = {}, [], []
        tokenize = self._tokenizer.model.tokenize
        for u in units:
            if u[:1] == " " and u[1:].isalpha() and ord(max(u)) < _LATIN_END:
                word = self._space + u[1:].translate(self._letters)
                if "\0" not in word:
                    out[u] = np.array([t.id for t in tokenize(word)], self.dtype).tobytes()
                    continue
            (usual if u[:1] == " " and not u[1:2].isspace() and not u[-1].isspace() else other).append(u)
        encode = functools.partial(self._tokenizer.encode_batch, add_special_tokens=False)
        out.update((u, np.array(e.ids, self.dtype).tobytes()) for u, e in zip(other, encode(other)))
        for i in range(0, len(usual), _UNITS_PER_CALL):
            group = usual[i:i + _UNITS_PER_CALL]
            encoding = encode(["".join(group)])[0]
            data = np.array(encoding.ids, self.dtype).tobytes()
            begins = np.array([a for a, _ in encoding.offsets])
            units_end = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
            ends = (np.searchsorted(begins, units_end) * self.dtype.itemsize).tolist()
            out.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        return out


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file, so known words last from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_file)
