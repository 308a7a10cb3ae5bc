"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cellwatch.llm.text import words

# Words whose ids a worker keeps between texts, and from one task to the next.
KNOWN_WORDS = 300_000


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer for which white space only separates words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()

    def _encode_words(self, values: list[str]) -> list[bytes]:
        """Ids of each word as bytes.

        A trailing run of commas and full stops is a token of its own after a
        letter or digit, and case does not matter, so such variants of a word
        share one entry.  When the store is full, it keeps the words that were met
        again, since most distinct words of a large corpus occur only once.
        """
        stems, tails = [], []
        for word in values:
            stem = word.rstrip(",.")
            if not stem or not stem[-1].isalnum():
                stem = word
            tails.append(word[len(stem) :])
            stems.append(stem.lower() if stem.isascii() and "<" not in stem else stem)
        if len(self.known) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in self.again} if len(self.again) <= KNOWN_WORDS // 2 else {}
            self.again = set()
        wanted = {*stems, *tails}
        new = [w for w in wanted if w not in self.known]
        self.again.update(wanted.difference(new))
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, np.uint32).tobytes()
        known = self.known
        return [known[stem] + known[tail] if tail else known[stem] for stem, tail in zip(stems, tails)]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text (null: none), followed by ``end_id``."""
        index, offsets, distinct = words(texts)
        coded = self._encode_words(distinct.to_pylist())
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 4)])
        ids = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(coded), np.uint32)))
        taken = ids.take(pa.array(index))
        flat, upto = taken.flatten().to_numpy(), taken.offsets.to_numpy()
        for a, b in zip(upto[offsets[:-1]].tolist(), upto[offsets[1:]].tolist()):
            tokens = np.empty(b - a + 1, np.uint32)
            tokens[:-1], tokens[-1] = flat[a:b], end_id
            yield tokens


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
