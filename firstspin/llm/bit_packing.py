"""Read and write token id files, bit-packed at the minimum width for the vocabulary.

    blocks   ``block_ids`` ids each (the last may be shorter); LSB first, padded to a byte boundary
    offsets  start of each block, followed by the end of the last block; unsigned 64-bit
    trailer  number of ids (64 bits), ``block_ids`` and bits per id (32 each), ``MAGIC``

All numbers are little-endian. The file is written sequentially, as object stores require.
"""

import struct
from typing import BinaryIO

import numpy as np

MAGIC = b"FSTOKEN1"
BLOCK_IDS = 1 << 16

_TRAILER = struct.Struct("<QII8s")
_OFFSET_TYPE = np.dtype("<u8")


def required_bits(max_id: int) -> int:
    return max(1, max_id.bit_length())


def _id_byte_shifts(bits: int) -> list[tuple[int, int, int]]:
    """Return (lane, byte, shift) for each id/byte overlap when packing 8 ids into ``bits`` bytes.

    The shifts assume that ids have been left-shifted by 8 bits.
    """
    return [
        (lane, byte, 8 * byte + 8 - lane * bits)
        for lane in range(8)
        for byte in range(lane * bits // 8, (lane * bits + bits + 7) // 8)
    ]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Token id {ids.max()} does not fit in {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).T.astype(np.uint64, order="C")
        << 8
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _id_byte_shifts(bits):
        packed[byte] |= (lanes[lane] >> shift).astype(np.uint8)
    return np.ascontiguousarray(packed.T).tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(content: bytes, bits: int, count: int) -> np.ndarray:
    padded = np.frombuffer(content + bytes(-len(content) % bits), np.uint8)
    packed = padded.reshape(-1, bits).T.astype(np.uint64, order="C")
    lanes = np.zeros((8, packed.shape[1]), np.uint64)
    for lane, byte, shift in _id_byte_shifts(bits):
        lanes[lane] |= packed[byte] << shift
    return ((lanes >> 8) & ((1 << bits) - 1)).T.astype("<u4", order="C").ravel()[:count]


class TokenWriter:
    """Appends ids to an open file, buffering less than one block. Call ``finish`` to finalize."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._file.write(np.array(self._offsets, _OFFSET_TYPE).tobytes())
        self._file.write(_TRAILER.pack(self.count, self._block_ids, self._bits, MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        content = pack_ids(block, self._bits)
        self._file.write(content)
        self._offsets.append(self._offsets[-1] + len(content))


class TokenReader:
    """Random-access reader for an open token file. Each read loads only the blocks it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        trailer_start = file.seek(0, 2) - _TRAILER.size
        trailer = (
            self._bytes(trailer_start, _TRAILER.size) if trailer_start >= 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        self.count, self._block_ids, self.bits, _ = _TRAILER.unpack(trailer)
        table_size = (-(-self.count // self._block_ids) + 1) * _OFFSET_TYPE.itemsize
        offset_table = self._bytes(trailer_start - table_size, table_size)
        self._offsets = np.frombuffer(offset_table, _OFFSET_TYPE).tolist()

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at token offset ``start``."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"The file holds {self.count} ids, not {count} from {start} on"
            )
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(
            self._block, range(first_block, -(-(start + count) // self._block_ids))
        )
        return np.concatenate([np.empty(0, "<u4"), *blocks])[offset : offset + count]

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._offsets[block_index : block_index + 2]
        count = min(self._block_ids, self.count - block_index * self._block_ids)
        return unpack_ids(self._bytes(start, stop - start), self.bits, count)

    def _bytes(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)
