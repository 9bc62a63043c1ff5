"""Encode a task's texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from tillwatch.llm.ragged import lengths_to_offsets
from tillwatch.llm.words import NON_SPACE, split_words

ID_TYPE = np.dtype("<u4")

# Maximum words cached per encoder, at about 150 bytes each. Common words appear early, so nothing is evicted.
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 512

_WHITESPACE_SAMPLE = " It's one  word,\tthen\r\n\ntwo (2) more. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes full texts without adding special tokens.

    If the tokenizer drops whitespace, a word's ids don't depend on its context. Each distinct word is then
    encoded only once, which is several times faster. Any other tokenizer encodes the texts directly.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _WHITESPACE_SAMPLE.split()]
        )
        self.drops_white_space = np.array_equal(
            self._ids(_WHITESPACE_SAMPLE), per_word_ids
        )
        if self.drops_white_space:
            # Words never contain a newline, so its token id can delimit the words in a batch.
            self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. A null text has no tokens."""
        if not self.drops_white_space:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = split_words(texts, NON_SPACE)
        encoded = pa.array(
            self._word_ids(words.vocabulary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        _, byte_offsets, ids = encoded.take(words.ids).buffers()
        text_offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.bounds] // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, text_offsets[-1]), text_offsets

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self.known.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids(
                b"\n".join([words[idx] for idx in batch_indices]).decode(
                    errors="replace"
                )
                + "\n"
            )
            ends = np.flatnonzero(ids == ids[-1]) * ID_TYPE.itemsize
            id_bytes, start = ids.tobytes(), 0
            for idx, end in zip(batch_indices, ends.tolist()):
                encoded[idx], start = id_bytes[start:end], end + ID_TYPE.itemsize
        free_slots = _WORD_CACHE_SIZE - len(self.known)
        self.known.update(
            (words[idx], encoded[idx])
            for idx in cache_misses[:free_slots]
            if len(words[idx]) <= 64
        )
        return encoded
