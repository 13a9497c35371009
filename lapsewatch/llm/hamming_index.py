"""Hamming LSH index over binary codes from iterative quantisation (Gong and Lazebnik, 2011).

Vectors are mean-centred to balance the bits, then rotated by a matrix learned to minimise the
quantisation error. The signs of the result form the code. Each hash table is keyed on a subset of
the bits, and two vectors are candidates if they share a key and their Hamming distance is small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

CODE_WORDS = 2
CODE_BITS = 64 * CODE_WORDS
MAX_TABLES = 512
_ROTATION_STEPS = 25
_NUM_PROBES = 8_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows of any finite magnitude in double precision; zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vh
    return rotation


def _learn_projection(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the top principal components after ITQ rotation.

    Low-dimensional vectors need several rotations to produce `CODE_BITS` bits.
    """
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    n_rotations = math.ceil(CODE_BITS / components.shape[1])
    rotations = [learn_rotation(centred @ components, rng) for _ in range(n_rotations)]
    return components @ np.hstack(rotations)[:, :CODE_BITS]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes."""

    centre: np.ndarray
    projection: np.ndarray

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of `CODE_WORDS` 64-bit words per vector."""
        return _pack_bits((unit_vectors - self.centre) @ self.projection > 0)


def _matches_under_mask(xor_codes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(list((xor_codes & masks).T)) == 0


def _hamming_distances(xor_codes: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(xor_codes).T)


@dataclass(frozen=True)
class HammingIndex:
    """An LSH index with one key mask per hash table and a Hamming `radius` for candidate pairs."""

    quantiser: Quantiser
    masks: np.ndarray
    radius: int

    def candidates(self, xor_codes: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within the radius whose first collision is in `table_ids`."""
        indices = np.flatnonzero(_hamming_distances(xor_codes) <= self.radius)
        for table_id, mask in enumerate(
            self.masks[: table_ids[indices].max(initial=0)]
        ):
            indices = indices[
                (table_ids[indices] <= table_id)
                | ~_matches_under_mask(xor_codes[indices], mask)
            ]
        return indices


def _generate_probe_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with similarity `cosine` by rotating sampled vectors towards other samples."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _NUM_PROBES))
    ]
    targets = targets + rng.normal(0, 1e-6, targets.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, normalize_rows(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )


def _generate_key_masks(
    key_bits: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield disjoint masks of `key_bits` bits, reshuffling whenever the bits are exhausted."""
    while True:
        permutation = rng.permutation(CODE_BITS)
        for start in range(0, CODE_BITS - key_bits + 1, key_bits):
            yield _pack_bits((permutation >= start) & (permutation < start + key_bits))


def fit_index(
    unit_vectors: np.ndarray, key_bits: int, cosine: float, recall: float, seed: int = 0
) -> HammingIndex:
    """Fit an index that reaches `recall` at similarity `cosine`, and higher recall above it.

    The radius and the number of tables are calibrated on synthetic pairs generated from
    `unit_vectors` at exactly that similarity. Keys are shortened below `key_bits` bits if the
    target recall cannot be reached with `MAX_TABLES` tables.
    """
    rng = np.random.default_rng(seed)
    centre = unit_vectors.mean(axis=0)
    quantiser = Quantiser(centre, _learn_projection(unit_vectors - centre, rng))
    anchors, neighbours = _generate_probe_pairs(unit_vectors, cosine, rng)
    xor_codes = quantiser.encode(anchors) ^ quantiser.encode(neighbours)
    radius = int(
        np.quantile(_hamming_distances(xor_codes), (3 + recall) / 4, method="higher")
    )
    within_radius = xor_codes[_hamming_distances(xor_codes) <= radius]
    for n_bits in range(key_bits, 0, -1):
        masks = []
        is_retrieved = np.zeros(len(within_radius), bool)
        for mask in islice(_generate_key_masks(n_bits, rng), MAX_TABLES):
            masks.append(mask)
            is_retrieved |= _matches_under_mask(within_radius, mask)
            if is_retrieved.sum() >= recall * _NUM_PROBES:
                return HammingIndex(quantiser, np.array(masks), radius)
    return HammingIndex(quantiser, np.zeros((1, CODE_WORDS), np.uint64), radius)
