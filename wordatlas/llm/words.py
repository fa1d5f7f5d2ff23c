"""Vectorized tokenization and word hashing for batches of texts, using NumPy on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordatlas.plans.layout import register_module_by_value

register_module_by_value(__name__)

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
_WORDS_PER_BATCH = 2**17
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A tokenized batch of texts. Text ``i`` has the words at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into a buffer where text ``i`` begins at ``origins[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of about ``CHUNK_BYTES``. Nulls are treated as empty."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + 32
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def build_word_byte_table(separators: bytes) -> bytes:
    """Build a translation table that maps ASCII ``separators`` to 0 and all other bytes to 1."""
    return bytes(value not in separators for value in range(256))


def tokenize_texts(texts: list[bytes], word_byte_table: bytes) -> TokenizedTexts:
    """Lowercase A-Z, split using a ``build_word_byte_table`` table, and hash words to 64 bits."""
    buffer = b" ".join([b"", *texts, b" " * 8]).lower()
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    is_word_byte = np.frombuffer(buffer.translate(word_byte_table), np.bool_)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        hashes[batch] = _hash_words(
            uint64_view, starts[batch], ends[batch] - starts[batch]
        )
    return TokenizedTexts(
        hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


def _hash_words(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing its 8-byte block hashes, each salted with the remaining length."""

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    if len(long_word_indices := np.flatnonzero(lengths > 8)):
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        tail_starts = np.cumsum(tail_block_counts) - tail_block_counts
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        block_offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(tail_starts, tail_block_counts) + 1
        )
        tail_hashes = hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        )
        hashes[long_word_indices] += np.add.reduceat(tail_hashes, tail_starts)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with good avalanche behavior."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
