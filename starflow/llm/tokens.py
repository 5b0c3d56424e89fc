"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Texts repeat their words, so each distinct word is encoded once per task and
whole texts are put together from those pieces.  Cutting before a single space
never changes the result: both word-level and byte-level tokenizers start a new
word there.  Texts in which spaces follow each other are encoded in one piece.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words remembered by a Python worker before it starts afresh.
MAX_WORDS = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts into one flat array of ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, np.ndarray] = {}

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            got = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(got.ids, dtype=np.uint32)
            cuts = np.searchsorted(np.array(got.word_ids, dtype=np.int64), np.arange(len(part) + 1))
            self.words.update(zip(part, np.split(ids, cuts[1:-1])))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end_id``, and the number of ids
        of each text with that end.  A null text counts as empty."""
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " ")).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(spaced), "", texts), " ")
        starts = split.offsets.to_numpy()
        starts, words = starts - starts[0], split.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        known = [" " + w for w in words.dictionary.to_pylist()]
        heads = words.dictionary.take(words.indices.take(pa.array(starts[:-1]))).to_pylist()
        codes[starts[:-1]] = len(known) + np.arange(len(heads))
        whole = np.flatnonzero(spaced)
        self._learn([w for w in dict.fromkeys([*known, *heads]) if w not in self.words])
        pieces = [self.words[w] for w in known] + [self.words[w] for w in heads]
        for i in whole.tolist():
            pieces[len(known) + i] = np.array(
                self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        # every text ends with one more piece: the end id
        codes = np.insert(codes, starts[1:], len(pieces))
        pieces.append(np.array([end_id], dtype=np.uint32))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        first = np.cumsum(sizes) - sizes
        flat, taken = np.concatenate(pieces), sizes[codes]
        upto = np.cumsum(taken)
        ids = flat[np.repeat(first[codes] - (upto - taken), taken) + np.arange(upto[-1])]
        last = upto[starts[1:] + np.arange(len(texts))]
        return ids, np.diff(last, prepend=0)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by a Python worker between tasks."""
    return TextEncoder(path)
