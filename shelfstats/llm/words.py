"""NumPy-based UTF-8 buffer and tokenization utilities for operators that process Arrow batches."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Code point ranges for Chinese and Japanese, which are written without spaces.
IDEOGRAPHS = (0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_NOT_ASCII_SEPARATOR = _ASCII_ALPHANUMERIC | (np.arange(256) >= 0x80)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and ``len(texts) + 1`` offsets of ``texts``, which must be non-null."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` to bound memory usage. Longer texts are not split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = get_utf8_buffers(batch["text"])
            boundaries = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def generate_hash_multipliers(count: int, seed: str) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh3_64_intdigest(f"{seed} {n}".encode()) | 1 for n in range(count)],
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``codes`` index the lowercased ``vocabulary``, which has one entry per original spelling. The words of text ``n``
    span ``offsets[n]`` to ``offsets[n + 1]``. ``starts`` and ``ends`` are byte offsets into ``get_utf8_buffers`` data.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def parts(self, chunk_size: int = 500) -> Iterator["Words"]:
        """Yield the words in chunks of up to ``chunk_size`` texts."""
        for start in range(0, len(self.offsets) - 1, chunk_size):
            offsets = self.offsets[start : start + chunk_size + 1]
            span = slice(offsets[0], offsets[-1])
            yield Words(
                self.vocabulary,
                self.codes[span],
                offsets - offsets[0],
                self.starts[span],
                self.ends[span],
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = get_utf8_buffers(texts)
    vocabulary, *index_arrays = _extract_word_spans(data, offsets, _NOT_SPACE[data])
    return Words(pc.ascii_lower(vocabulary), *index_arrays)


def split_on_ascii_delimiters(texts: pa.Array) -> Words:
    """Tokenize on non-alphanumeric ASCII characters, lowercasing only ASCII letters."""
    data, offsets = get_utf8_buffers(texts)
    vocabulary, *index_arrays = _extract_word_spans(
        data, offsets, _NOT_ASCII_SEPARATOR[data]
    )
    return Words(pc.ascii_lower(vocabulary), *index_arrays)


def split_unicode_words(texts: pa.Array, *, split_ideographs: bool = False) -> Words:
    """Tokenize into lowercased runs of Unicode letters, marks and digits. Punctuation is a delimiter.

    With ``split_ideographs``, each character in ``IDEOGRAPHS`` becomes a separate word.
    """
    data, offsets = get_utf8_buffers(texts)
    word_mask = _ASCII_ALPHANUMERIC[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_chars, inverse_indices = np.unique(code_points, return_inverse=True)
    is_word_char = np.array(
        [unicodedata.category(chr(char))[0] in "LMN" for char in unique_chars], bool
    )
    word_mask[non_ascii_indices] = is_word_char[inverse_indices][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    split_points = []
    for low, high in IDEOGRAPHS if split_ideographs else ():
        starts = non_ascii_indices[non_ascii_bytes >= 0xC0][
            (code_points >= low) & (code_points <= high)
        ]
        split_points += starts, starts + len(chr(low).encode())
    vocabulary, *index_arrays = _extract_word_spans(
        data, offsets, word_mask, *split_points
    )
    return Words(pc.utf8_lower(vocabulary), *index_arrays)


def _extract_word_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    *split_points: np.ndarray,
) -> tuple:
    """Return the ``Words`` fields for the byte runs selected by ``word_mask``, also splitting at ``split_points``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[np.concatenate([offsets, *split_points])] = True
    bounds = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    word_idx = np.flatnonzero(word_mask[bounds[:-1]])
    words = runs.take(word_idx).dictionary_encode()
    starts = bounds[word_idx]
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        bounds[word_idx + 1],
    )


def byte_to_char_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in ``get_utf8_buffers`` data to code point offsets within the texts at ``text_indices``."""
    data, offsets = get_utf8_buffers(texts)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts = offsets[text_indices]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )
