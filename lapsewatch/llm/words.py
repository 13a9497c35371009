"""Vectorized tokenization of text batches into words, splitting on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import xxhash

from lapsewatch.llm.batches import lengths_to_offsets, to_binary_array, flatten_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return hashes


class TokenizedTexts:
    """The words of a batch of texts, indexed as one flat sequence. Null texts have no words.

    Word `w` starts at byte `starts[w]` of `data` and belongs to text `text_of[w]`. Text `t` spans
    words `bounds[t]:bounds[t + 1]` and bytes `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        space_mask = is_space(self.data)
        after_boundary = np.append(True, space_mask)
        before_boundary = np.append(space_mask, True)
        after_boundary[self.byte_bounds] = before_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(after_boundary[:-1] & ~space_mask)
        self.lengths = (
            np.flatnonzero(before_boundary[1:] & ~space_mask) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self._letters = self.data[~space_mask]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the vocabulary."""
        encoded = to_binary_array(
            self._letters, lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        indices, vocabulary = self.numbered()
        word_bytes = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            indices
        ]

    def phrase_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start indices of the n-grams that do not cross a text boundary."""
        end_text_ids = self.text_of[ngram_size - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_ids)] == end_text_ids)

    def spell(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return the original text of the spans of `word_counts` words at `start_indices`."""
        data = self.data.tobytes()
        last_indices = start_indices + word_counts - 1
        spans = zip(
            self.starts[start_indices].tolist(),
            (self.starts + self.lengths)[last_indices].tolist(),
        )
        return pa.array([data[start:stop] for start, stop in spans], pa.binary())
