"""Serialize NumPy arrays to compressed blocks, so Spark can store and shuffle thousands of rows as one binary value."""

import io

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_SIZE_BYTES = 8


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays. Matrices are stored in column-major order to keep similar values adjacent."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, np.asfortranarray(array), allow_pickle=False)
    return buffer.tell().to_bytes(_SIZE_BYTES) + pa.compress(
        buffer.getvalue(), _CODEC, asbytes=True
    )


def unpacked(block: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays in a block created by :func:`pack`."""
    packed = memoryview(block.as_buffer())
    size = int.from_bytes(packed[:_SIZE_BYTES].tobytes())
    buffer = io.BytesIO(pa.decompress(packed[_SIZE_BYTES:], size, _CODEC, asbytes=True))
    arrays = []
    while buffer.tell() < size:
        arrays.append(np.load(buffer))
    return arrays


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
