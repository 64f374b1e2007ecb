"""Tokenisation of text batches into flat word arrays, and hashing of word sequences."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from termlink.llm.batches import counts_to_offsets

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


class TokenisedTexts:
    """A batch of texts tokenised into one flat sequence of words. ``lower`` affects only ASCII letters.

    Text ``t`` spans the words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive), and word ``i`` is
    ``vocabulary[codes[i]]``.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        utf8_texts = encode_utf8(texts)
        joined = b" ".join([b"", *utf8_texts, b""])
        self._data = joined.lower() if lower else joined
        self._text_starts = (
            counts_to_offsets([len(text) + 1 for text in utf8_texts]) + 1
        )
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), np.bool_)
        boundaries = np.append(
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1, len(is_word_byte)
        )
        self._word_starts = boundaries[:-1:2]

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        self.strings = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        )
        encoded = self.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(self._word_starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes[self.codes]

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= np.repeat(self.offsets[1:], self.counts)
        )

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Hash the window of ``size`` words at each position. Only hashes at ``window_starts`` are valid."""
        hashes = combine_hashes(self.hashes, np.uint64(seed))
        length = 1
        while length < size:
            step = min(length, size - length)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            length = length + step
        return hashes

    def count_by_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the given word positions fall in each text."""
        return np.bincount(self.text_numbers[positions], minlength=len(self.counts))

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted, disjoint word spans and their trailing separators removed."""
        text_indices = self.text_numbers[starts]
        byte_starts = self._word_starts[starts]
        byte_ends = np.minimum(
            np.append(self._word_starts, len(self._data))[ends],
            self._text_starts[text_indices + 1] - 1,
        )
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(self._data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[self._text_starts - 1] = False
        text_sizes = np.diff(self._text_starts) - 1
        np.subtract.at(text_sizes, text_indices, byte_ends - byte_starts)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(text_sizes)),
            pa.py_buffer(np.frombuffer(self._data, np.uint8)[keep_mask]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(text_sizes), buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of each ordered pair of unsigned 64-bit integers."""
    mixed = left * _GAMMA + right
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def label_occurrences(hashes: np.ndarray, text_numbers: np.ndarray) -> np.ndarray:
    """Hash each value with its occurrence index within its text, converting a multiset into a set."""
    keys = combine_hashes(hashes, text_numbers.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(changes(keys[order]))
    occurrence_indices = np.empty(len(keys), np.uint64)
    occurrence_indices[order] = np.arange(len(keys)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(keys))
    )
    return combine_hashes(hashes, occurrence_indices)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
