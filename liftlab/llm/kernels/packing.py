"""Pack numeric lists into binary values, which Spark stores and shuffles whole rather than element by element."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack(packed: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Unpack all lists into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def get_list_indices(packed: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Return the index of the parent list of each value that :func:`unpack` returns."""
    return np.repeat(
        np.arange(len(packed)),
        pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize,
    )
