"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

import numpy as np
import xxhash

from termlink.llm.batches import counts_to_offsets
from termlink.llm.words import TokenisedTexts, combine_hashes, label_occurrences


def text_digests(words: TokenisedTexts) -> list[bytes]:
    """Return a 128-bit digest of each text's word sequence."""
    return [
        xxhash.xxh3_128_digest(hashes.tobytes())
        for hashes in np.split(words.hashes, words.offsets[1:-1])
    ]


def order_sketches(
    words: TokenisedTexts, shingle_words: int, n_picks: int, n_sketches: int
) -> np.ndarray:
    """Compute a row of ``n_sketches`` Order MinHash values per text.

    Shingles are labelled with their occurrence number. Each sketch selects the ``n_picks`` lowest under its
    own permutation and hashes them in text order. Two texts therefore share a sketch only if they contain
    those shingles with the same occurrence numbers and order. Texts with too few shingles fall back to
    unigrams, and texts with no words get zeros.
    """
    use_shingles = words.counts >= shingle_words + n_picks - 1
    starts = words.window_starts(shingle_words)
    starts = starts[use_shingles[words.text_numbers[starts]]]
    unigram_positions = np.flatnonzero(~use_shingles[words.text_numbers])
    text_indices = words.text_numbers[np.concatenate([starts, unigram_positions])]
    shingles = np.concatenate(
        [words.window_hashes(shingle_words)[starts], words.hashes[unigram_positions]]
    )
    row_indices = np.concatenate(
        [
            np.flatnonzero(use_shingles),
            np.flatnonzero(~use_shingles & (words.counts > 0)),
        ]
    )
    counts = np.bincount(text_indices, minlength=len(use_shingles))[row_indices]
    offsets = counts_to_offsets(counts)[:-1]

    labelled = label_occurrences(shingles, text_indices)
    multipliers = (
        combine_hashes(np.arange(1, n_sketches + 1, dtype=np.uint64), np.uint64(0)) | 1
    )
    result = np.zeros((len(use_shingles), n_sketches), np.uint64)
    for sketch_index, multiplier in enumerate(multipliers if len(row_indices) else ()):
        sketch = np.full(len(row_indices), multiplier)
        for positions in np.sort(
            _lowest_rank_positions(labelled * multiplier, offsets, counts, n_picks),
            axis=0,
        ):
            sketch = combine_hashes(sketch, labelled[positions])
        result[row_indices, sketch_index] = sketch
    return result


def _lowest_rank_positions(
    ranks: np.ndarray, offsets: np.ndarray, counts: np.ndarray, n_picks: int
) -> list[np.ndarray]:
    """Return the positions of each text's ``n_picks`` lowest ranks, modifying ``ranks`` in place.

    Texts with too few ranks are padded with their first position.
    """
    positions = []
    for _ in range(n_picks):
        min_positions = np.flatnonzero(
            ranks == np.repeat(np.minimum.reduceat(ranks, offsets), counts)
        )
        positions.append(min_positions[np.searchsorted(min_positions, offsets)])
        ranks[positions[-1]] = np.iinfo(np.uint64).max
    return positions
