"""Hilbert curve sort keys for documents, computed from their token counts."""

import numpy as np

from scorebook.llm.fingerprints import mix64

# Token ids are hashed to 2 ** FEATURE_BITS features.
FEATURE_BITS = 10

_DOCUMENT_BATCH_SIZE = 128


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute a sort key per list of token ids. Lists with nearby keys contain similar tokens."""
    bits = min(62 // dimensions, 31)
    points = np.concatenate(
        [
            project_token_counts(
                token_ids, offsets[i : i + _DOCUMENT_BATCH_SIZE + 1], dimensions
            )
            for i in range(0, len(offsets) - 1, _DOCUMENT_BATCH_SIZE)
        ]
    )
    # The coordinates are roughly standard normal, so this sigmoid spreads them evenly on the grid.
    cells = ((1 << bits) - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_index(cells.astype(np.int64), bits)


def project_token_counts(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Apply a random sign projection to each list's hashed token counts.

    The counts are square-root scaled and L2-normalized.
    """
    n_features = 1 << FEATURE_BITS
    lengths = np.diff(offsets)
    tokens = token_ids[offsets[0] : offsets[-1]].view(np.uint32)
    flat_indices = np.repeat(np.arange(len(lengths)) * n_features, lengths)
    flat_indices += (tokens * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_features).reshape(
        -1, n_features
    )
    # Integer-valued weights sum exactly, so the result does not depend on how lists are batched.
    weights = np.rint(16 * np.sqrt(counts))
    signs = 1.0 - 2.0 * (mix64(np.arange(n_features * dimensions)) & 1).reshape(
        n_features, dimensions
    )
    return weights @ signs / np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits

    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
