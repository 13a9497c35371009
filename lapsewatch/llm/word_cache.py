"""Cache token ids so that each distinct word is tokenized only once per task.

Byte-level tokenizers pre-tokenize with a regex whose matches never extend from a non-whitespace
character into whitespace. A text can therefore be split wherever whitespace begins, and its token
ids are the concatenated ids of the resulting segments, called words here.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lapsewatch.llm.batches import to_binary_array, flatten_bytes, to_list_array
from lapsewatch.llm.words import is_space

MAX_CACHED_WORDS = 1_000_000
# Each call looks up all cached words again, so use large batches to amortize the cost.
BYTES_PER_CALL = 4 << 20

# Lookup table of the byte values that can end a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256),
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ],
)


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split positions, with one entry before each byte and one at the end."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space(data[1:]) & ~_WHITESPACE_LAST_BYTE_MASK[data[:-1]]
    return is_boundary


class WordCache:
    """Encodes texts, caching the token ids that `encode_words` returns for each word."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text; a null text yields an empty list."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_ids = self._look_up(to_binary_array(data, word_offsets))
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return to_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[first_word_indices]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be seen first, so eviction retains the oldest entries.
        n_retained = (
            len(self._words)
            if len(self._words) <= self._capacity
            else self._capacity // 2
        )
        encoded = pa.concat_arrays(
            [self._words[:n_retained], words]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_retained], self._encode_words(self._words[n_retained:])]
        )
        return self._ids.take(encoded.indices[n_retained:])
