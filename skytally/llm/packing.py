"""Compact binary serialization for shuffles that would otherwise need one row per corpus word."""

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import run_start_mask

_COUNT_BYTES = 4


def pack_table(table: pa.Table) -> bytes:
    """Serialize a small table as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_table(cell: bytes) -> pa.Table:
    """Deserialize the output of `pack_table`."""
    return pa.ipc.open_stream(
        cell, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize uint64 values, sorted or not, as eight byte planes with one zstd frame each.

    The header holds only the value count, because a large model has many small payloads.
    """
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return b"".join(
        [len(values).to_bytes(_COUNT_BYTES), *map(pa.Codec("zstd").compress, planes)]
    )


def unpack_byte_planes(cell: bytes) -> np.ndarray:
    """Deserialize the output of `pack_byte_planes`."""
    count = int.from_bytes(cell[:_COUNT_BYTES])
    planes = np.frombuffer(
        pa.decompress(cell[_COUNT_BYTES:], 8 * count, "zstd"), np.uint8
    )
    return np.column_stack(planes.reshape(8, count)).view("<u8").ravel()


def pack_numbers(values: np.ndarray) -> bytes:
    """Serialize uint64 values, delta-encoding the upper 32 bits. Sorted input compresses best."""
    halves = values.astype("<u8").view("<u4").reshape(-1, 2)
    halves[1:, 1] = np.diff(halves[:, 1])
    return pack_byte_planes(halves.view("<u8").ravel())


def unpack_numbers(cell: bytes) -> np.ndarray:
    """Deserialize the output of `pack_numbers`."""
    halves = unpack_byte_planes(cell).view("<u4").reshape(-1, 2)
    halves[:, 1] = np.cumsum(halves[:, 1], dtype="<u4")
    return halves.view("<u8").ravel()


def pack_pairs(pairs: np.ndarray) -> bytes:
    """Like `pack_numbers`, but also delta-encode lower halves within runs of equal upper halves."""
    halves = pairs.astype("<u8").view("<u4").reshape(-1, 2)
    halves[1:, 0] -= halves[:-1, 0] * (halves[1:, 1] == halves[:-1, 1])
    return pack_numbers(halves.view("<u8").ravel())


def unpack_pairs(cell: bytes) -> np.ndarray:
    """Deserialize the output of `pack_pairs`."""
    halves = unpack_numbers(cell).view("<u4").reshape(-1, 2)
    run_starts = run_start_mask(halves[:, 1])
    prefix_sums = np.cumsum(halves[:, 0], dtype="<u4")
    halves[:, 0] = (
        prefix_sums
        - (prefix_sums - halves[:, 0])[run_starts][np.cumsum(run_starts) - 1]
    )
    return halves.view("<u8").ravel()
