"""Vectorized tokenization of text batches into offset and hash arrays, with no per-word objects."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_start_mask,
)

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# The odd multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of values, using prefix sums modulo 2**64."""
    powers = np.cumprod(np.full(len(values), GOLDEN))
    inverses = np.cumprod(np.full(len(values), pow(int(GOLDEN), -1, 2**64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def as_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    concatenated = pc.binary_join(to_list_array(texts, [0, len(texts)]), "")[0].as_py()
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


class TokenizedTexts:
    """Texts split into words on ASCII ``separators``, with A-Z lowercased. Nulls have no words.

    ``data`` holds the bytes of all texts, each followed by a newline, and ``starts`` and ``ends``
    are word offsets into it. Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        lines = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.text_bounds = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        raw = lines.buffers()[2][: self.text_bounds[-1]].to_pybytes()
        self.data = np.frombuffer(raw, np.uint8)
        self._lowered = raw.lower() + bytes(8)
        word_byte_table = bytes(code not in separators for code in range(256))
        self._in_word = np.frombuffer(raw.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the lowercased bytes of each word."""
        word_bytes = np.frombuffer(self._lowered, np.uint8, len(self.data)).compress(
            self._in_word
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._lowered, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(blocks + remaining.view(np.uint64) * GOLDEN)

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets,
                self.lengths[word_idx] - block_offsets,
            ),
        )
        return hashes

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code-point offsets within the given texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_bounds[text_indices]
        num_continuations = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return (offsets - text_starts - num_continuations).astype(np.int32)


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated ``width``-word shingle hashes, and per-text offsets.

    A text with at least one but fewer than ``width`` words has one shingle covering all of them.
    """
    word_counts = np.diff(offsets)
    shingles = hashes.copy()
    for step in range(1, width):
        short_text_starts = offsets[:-1][(word_counts > 0) & (word_counts <= step)]
        short_text_hashes = shingles[short_text_starts]
        shingles[:-step] = mix64(shingles[:-step]) + hashes[step:]
        shingles[short_text_starts] = short_text_hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = shingles[concat_ranges(offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
