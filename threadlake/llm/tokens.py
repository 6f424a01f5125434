"""Token ids of whole texts, with each distinct word given to the tokenizer once.

A byte-pair vocabulary with word ends drops white space and never merges across it,
so the ids of a text are the ids of its white-space separated words in order.
:class:`TextEncoder` uses that: it numbers the words of an Arrow batch, asks the
``tokenizers`` library only for words this worker has not met, and gathers the ids of
the whole batch with numpy.  Any other vocabulary is encoded text by text.
"""

from __future__ import annotations

import json
import string
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words a worker remembers (about 150 bytes each) before it starts afresh.
REMEMBERED_WORDS = 200_000
# Characters of text encoded at a time; a longer text is encoded alone.
SLICE_CHARS = 2_000_000
_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts with the vocabulary file at ``path`` (no special tokens are added)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        normal = json.dumps(spec.get("normalizer") or {})
        # Word ends, lower-casing and NFC: a word's ids do not depend on its neighbours.
        self.by_word = (spec["model"].get("end_of_word_suffix") == "</w>"
                        and "Lowercase" in normal and "NFC" in normal)
        self.model = self.tokenizer.model
        self.bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def _exact(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word: letters go straight to the merge model, the rest the full way."""
        core = word.rstrip(string.punctuation)
        lower = core.lower()
        if not lower.isalpha() or "Σ" in core or not unicodedata.is_normalized("NFC", core):
            return self._exact(word)
        ids = self.known.get(lower)
        if ids is None:
            text = lower if lower.isascii() else self.bytes_as_text.pre_tokenize_str(lower)[0][0]
            ids = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
            self.known[lower] = ids
        if len(core) == len(word):
            return ids
        tail = word[len(core):]
        if tail not in self.known:
            self.known[tail] = self._exact(tail)
        return ids + self.known[tail]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text starts (one more than texts).

        A null text has no ids.
        """
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            done = [self._exact(t) for t in texts.to_pylist()]
            lengths = np.fromiter((len(x) // 4 for x in done), np.int64, len(done))
            return np.frombuffer(b"".join(done), "<u4"), np.concatenate(([0], np.cumsum(lengths)))
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, ids = self.known, []
        for word in distinct:
            found = known.get(word)
            if found is None:
                found = known[word] = self._word(word) if word else b""
            ids.append(found)
        flat = np.frombuffer(b"".join(ids), "<u4")
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(length) - length
        codes = numbered.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(length[codes])))
        take = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], length[codes])
        offsets = words.offsets.to_numpy()
        return flat[take], ends[offsets - offsets[0]]


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for ``path``; it lives as long as the worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def text_slices(batch: pa.RecordBatch, column: str = "text"):
    """Parts of ``batch`` with at most SLICE_CHARS bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > SLICE_CHARS:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)
    # A worker lives on after its task; it gives back what the batch needed.
    pa.default_memory_pool().release_unused()
