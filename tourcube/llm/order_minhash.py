"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer is labelled with its occurrence index within the text. For each hash permutation, a
sketch selects the few smallest labelled k-mers and keeps them in text order. Two sketches collide
only if they have the same k-mers with the same labels in the same order, so the collision
probability depends on edit distance and not just on vocabulary overlap.
"""

import numpy as np

from tourcube.llm.arrays import hash_columns, mix64, cumcount, run_offsets
from tourcube.llm.words import Words

_TAKEN_MASK = np.uint64(0xFFFFFFFF << 32)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def compute_sketch_keys(
    words: Words, kmer_size: int, n_samples: int, n_sketches: int
) -> np.ndarray:
    """Return one row of sketch hashes for each text with at least one k-mer.

    A text with fewer than `n_samples` k-mers repeats its first one.
    """
    kmer_starts, kmers = words.kmers(kmer_size)
    text_ids = words.owners[kmer_starts]
    labelled = hash_columns([kmers, cumcount(kmers + text_ids.astype(np.uint64))])
    text_starts = run_offsets(text_ids)[:-1]

    # An odd multiplier permutes the high 32 bits; the low 32 bits hold the k-mer's position.
    high_bits = labelled & _TAKEN_MASK
    positions = np.arange(len(kmers), dtype=np.uint64)
    ranks = np.empty_like(high_bits)
    selected = np.empty((len(text_starts), n_sketches, n_samples), np.int64)
    for sketch, multiplier in enumerate(mix64(np.arange(1, n_sketches + 1)) | 1):
        np.multiply(high_bits, multiplier, out=ranks)
        ranks |= positions
        for sample in range(n_samples):
            min_positions = np.minimum.reduceat(ranks, text_starts) & _POSITION_MASK
            selected[:, sketch, sample] = min_positions
            ranks[min_positions] |= _TAKEN_MASK

    ordered_samples = labelled[np.sort(selected, axis=2)].reshape(-1, n_samples)
    sketch_ids = np.tile(np.arange(n_sketches), len(text_starts))
    return hash_columns([sketch_ids, *ordered_samples.T]).reshape(-1, n_sketches)
