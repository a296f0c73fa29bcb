"""Varint encoding of unsigned integer lists, to shrink shuffles that move about one integer per word."""

import numpy as np
import pyarrow as pa

from cardmill.llm.arrays import sizes_to_offsets

_VARINT_THRESHOLDS = np.array([1 << 7 * n_bytes for n_bytes in range(1, 10)], np.uint64)


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment delimited by `bounds` as one binary value: seven data bits and a continuation bit a byte."""
    values = values.astype(np.uint64)
    offsets = sizes_to_offsets(np.searchsorted(_VARINT_THRESHOLDS, values, "right") + 1)
    packed = np.empty(offsets[-1], np.uint8)
    write_positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        packed[write_positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(offsets[bounds].astype(np.int32)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original values and bounds."""
    segments = encoded.to_pylist()
    packed = np.frombuffer(b"".join(segments), np.uint8)
    end_positions = np.flatnonzero(packed < 128)
    n_bytes = np.diff(end_positions, prepend=-1)
    values = packed[end_positions].astype(np.uint64)
    for offset_from_end in range(1, n_bytes.max(initial=0)):
        values = np.where(
            n_bytes > offset_from_end,
            values << 7 | packed[end_positions - offset_from_end] & 127,
            values,
        )
    return values, np.searchsorted(
        end_positions, sizes_to_offsets(list(map(len, segments)))
    )


def encode_delta_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each segment before `encode_varints` to save space. Segments must be sorted and non-empty."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return encode_varints(deltas, bounds)


def decode_delta_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_delta_varints` into the original values and bounds."""
    deltas, bounds = decode_varints(encoded)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums - np.repeat((prefix_sums - deltas)[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
