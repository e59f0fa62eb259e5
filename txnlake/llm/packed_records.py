"""Pack many small numeric records into one binary value to avoid shuffling a row per record.

Values are laid out in byte planes: the first byte of every record, then the second, and so on. Bytes that
rarely vary therefore form long runs, which compress well in the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlake.llm.arrays import sizes_to_offsets, concat_ranges

Records = dict[str, np.ndarray]
Fields = dict[str, type]


def _byte_planes(records: Records) -> list[np.ndarray]:
    return [
        plane
        for values in records.values()
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T
    ]


def _offsets_and_strides(
    record_counts: np.ndarray, record_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each record's first byte and the stride between its bytes."""
    return concat_ranges(
        sizes_to_offsets(record_counts)[:-1] * record_size, record_counts
    ), np.repeat(record_counts, record_counts)


def pack(records: Records, group_offsets: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive offsets into one binary value."""
    planes = _byte_planes(records)
    data = np.empty(group_offsets[-1] * len(planes), np.uint8)
    byte_offsets, strides = _offsets_and_strides(np.diff(group_offsets), len(planes))
    for plane in planes:
        data[byte_offsets] = plane
        byte_offsets += strides
    buffers = [None, pa.py_buffer(group_offsets * len(planes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(group_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(values: pa.ChunkedArray, fields: Fields) -> Records:
    """Decode all records from binary values produced by `pack` with the same fields."""
    combined = values.cast(pa.large_binary()).combine_chunks()
    record_size = sum(np.dtype(dtype).itemsize for dtype in fields.values())
    record_counts = pc.binary_length(combined).to_numpy() // record_size
    records = {
        name: np.empty(record_counts.sum(), dtype) for name, dtype in fields.items()
    }
    data, (byte_offsets, strides) = np.frombuffer(
        combined.buffers()[2] or b"", np.uint8
    ), _offsets_and_strides(record_counts, record_size)
    for plane in _byte_planes(records):
        plane[:] = data[byte_offsets]
        byte_offsets += strides
    return records
