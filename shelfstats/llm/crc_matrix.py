"""Vectorized CRC-32 for many short strings.

Strings of equal length form the rows of a byte matrix, and one table lookup per column updates all their checksums.
A long string would need a matrix of its own, so only its prefix is processed this way. The remaining full blocks of all
strings share one additional matrix, and because a CRC is linear, their checksums can be combined afterwards.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfstats.llm.words import get_utf8_buffers

# The bit-reversed polynomial used by gzip and PNG.
_POLYNOMIAL = 0xEDB88320
_BLOCK_BYTES = 64


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    return table


_BYTE_TABLE = _build_byte_table()


def _update_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC states after updating each with its row of bytes."""
    for column in np.ascontiguousarray(matrix.T):
        states = _BYTE_TABLE[states.astype(np.uint8) ^ column] ^ (states >> 8)
    return states


# Lookup tables that advance each of a state's four bytes over a block of zeros.
_BLOCK_TABLES = {
    shift: _update_states(
        np.arange(256, dtype=np.uint32) << shift,
        np.zeros((256, _BLOCK_BYTES), np.uint8),
    )
    for shift in (0, 8, 16, 24)
}


def _update_states_by_block(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, n_blocks: np.ndarray
) -> None:
    """Update each state in place with ``n_blocks`` blocks of ``data``, beginning at its offset in ``starts``."""
    first_blocks = np.cumsum(n_blocks) - n_blocks
    offsets = (
        np.repeat(starts - first_blocks * _BLOCK_BYTES, n_blocks)
        + np.arange(n_blocks.sum()) * _BLOCK_BYTES
    )
    block_crcs = _update_states(
        np.zeros(len(offsets), np.uint32),
        sliding_window_view(data, _BLOCK_BYTES)[offsets],
    )
    active_rows = np.arange(len(states))
    for block_index in range(n_blocks.max()):
        active_rows = active_rows[n_blocks[active_rows] > block_index]
        old_states = states[active_rows]
        new_states = block_crcs[first_blocks[active_rows] + block_index]
        for shift, table in _BLOCK_TABLES.items():
            new_states ^= table[(old_states >> shift).astype(np.uint8)]
        states[active_rows] = new_states


def crc32_of(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each string's UTF-8 bytes. The strings must not be null."""
    data, offsets = get_utf8_buffers(strings)
    n_blocks, prefix_lengths = np.divmod(np.diff(offsets), _BLOCK_BYTES)
    states = np.full(len(strings), 0xFFFFFFFF, np.uint32)
    for length in np.flatnonzero(np.bincount(prefix_lengths)[1:]) + 1:
        rows = np.flatnonzero(prefix_lengths == length)
        states[rows] = _update_states(
            states[rows], sliding_window_view(data, length)[offsets[rows]]
        )
    if n_blocks.any():
        _update_states_by_block(states, data, offsets[:-1] + prefix_lengths, n_blocks)
    return ~states
