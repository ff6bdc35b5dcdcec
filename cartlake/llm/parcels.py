"""Packing numeric values for a shuffle, as one row of binary payloads per target partition.

One row per value would take twice the disk space and many times the processing.
"""

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import to_binary_array, to_byte_buffer


def pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct partition ids, which must be non-negative, and each column's payloads."""
    # A stable sort of narrow integers takes linear time.
    narrow_ids = partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0)))
    order = np.argsort(narrow_ids, kind="stable")
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    offsets = np.append(starts, len(order))
    return partition_ids[order[starts]], {
        name: to_binary_array(values[order].view(np.uint8), offsets * values.itemsize)
        for name, values in columns.items()
    }


def unpack_payloads(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack one or more payloads into a single array of ``dtype``."""
    return np.concatenate([to_byte_buffer(chunk)[0] for chunk in payloads.chunks]).view(
        dtype
    )
