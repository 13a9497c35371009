"""Split texts into passages and compute a numeric feature vector for each passage."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsewatch.llm.batches import lengths_to_offsets, lengths_to_indices
from lapsewatch.llm.words import TokenizedTexts, ngram_hashes

PASSAGE_WORDS = 64
WORD_LENGTHS = 16
WORD_BUCKETS = 64

# Byte histogram classes. All other bytes, such as those of accented letters, share one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    *string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Three histograms, plus three repetition rates and the passage length.
N_FEATURES = len(_CHAR_CLASSES) + 1 + WORD_LENGTHS + WORD_BUCKETS + 4


class Bags(NamedTuple):
    """Passage features grouped by text: text `t` maps to `features[bounds[t]:bounds[t + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, text_indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.bounds)[text_indices]
        bag_indices, positions = lengths_to_indices(sizes)
        return Bags(
            self.features[self.bounds[text_indices][bag_indices] + positions],
            lengths_to_offsets(sizes),
        )


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occurred earlier in the same group."""
    codes = (
        pa.array(hashes + group_ids.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _find_repetitions(
    words: TokenizedTexts, hashes: np.ndarray, passage_ids: np.ndarray
) -> list[np.ndarray]:
    """Return word indices of adjacent repeats, repeats per passage and repeated trigrams per text."""
    bigram_starts = words.phrase_starts(2)
    trigram_starts = words.phrase_starts(3)
    return [
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]],
        np.flatnonzero(_duplicate_mask(hashes, passage_ids)),
        trigram_starts[
            _duplicate_mask(
                ngram_hashes(hashes, 3)[trigram_starts], words.text_of[trigram_starts]
            )
        ],
    ]


def _normalized_histograms(
    values: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Split `values` into segments of the given `sizes` and return a normalized histogram for each."""
    bin_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    counts = np.bincount(bin_indices, minlength=len(sizes) * n_bins).reshape(-1, n_bins)
    return counts / np.maximum(sizes, 1)[:, None]


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each full text evenly into passages of at most `PASSAGE_WORDS` words and featurize them.

    Features are the square roots of the relative frequencies of character classes, word lengths,
    hashed words and repetitions, and of the relative passage length. A text with no words produces
    one passage.
    """
    words = TokenizedTexts(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_indices, positions = lengths_to_indices(n_passages)
    word_offsets = (
        words.bounds[text_indices]
        + positions * n_words[text_indices] // n_passages[text_indices]
    )
    byte_offsets = words.byte_bounds[text_indices]
    byte_offsets[positions > 0] = words.starts[word_offsets[positions > 0]]
    word_counts = np.diff(word_offsets, append=len(words.starts))
    byte_counts = np.diff(byte_offsets, append=len(words.data))

    hashes = words.hashes()
    passage_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    repetition_rates = [
        np.bincount(passage_ids[repeat_indices], minlength=len(word_counts))
        / np.maximum(word_counts, 1)
        for repeat_indices in _find_repetitions(words, hashes, passage_ids)
    ]
    features = [
        _normalized_histograms(
            _BYTE_TO_CHAR_CLASS[words.data], byte_counts, len(_CHAR_CLASSES) + 1
        ),
        _normalized_histograms(
            np.minimum(words.lengths, WORD_LENGTHS) - 1, word_counts, WORD_LENGTHS
        ),
        _normalized_histograms(
            (hashes % WORD_BUCKETS).astype(np.int64), word_counts, WORD_BUCKETS
        ),
        *repetition_rates,
        word_counts / PASSAGE_WORDS,
    ]
    return Bags(
        np.sqrt(np.column_stack(features), dtype=np.float32),
        lengths_to_offsets(n_passages),
    )
