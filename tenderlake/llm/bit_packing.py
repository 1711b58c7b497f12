"""Shard file format: blocks of token ids, bit-packed at a fixed width.

All numbers are little-endian. File layout, in order:

    blocks            `BLOCK_IDS` ids each (the last may have fewer), least significant bit first
    block offsets     int64: the byte offset of each block, then the end offset of the last
    document ids      int64, ascending; documents with a null id come last and have no entry
    document offsets  int64: the position of each document's first token, then the total token count
    footer            `_FOOTER`
"""

import struct

import numpy as np
import pyarrow as pa

from tenderlake.llm.arrays import lengths_to_offsets

BLOCK_IDS = 4096
_MAGIC = b"TOKBITS1"
# Magic bytes, bit width, ids per block, block count, non-null document id count, document count.
_FOOTER = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
# A group of eight ids is byte-aligned at any bit width.
_LANES = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack token ids into `bit_width` bits each. Supports widths from 1 to 32."""
    lanes = np.pad(token_ids, (0, -len(token_ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = (lanes[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, first_byte + byte] |= shifted[:, byte]
    return packed.ravel()[: (len(token_ids) * bit_width + 7) // 8].tobytes()


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from `pack_bits` output as unsigned 32-bit integers."""
    lanes = np.empty((-(-count // _LANES), _LANES), "<u4")
    padded = packed + bytes(bit_width + 8)
    for lane in range(_LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        windows = np.ndarray(len(lanes), "<u8", padded, first_byte, strides=bit_width)
        lanes[:, lane] = (windows >> shift) & ((1 << bit_width) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Streams documents to a shard file, buffering only the index and one partial block."""

    def __init__(self, sink: pa.NativeFile, bit_width: int):
        self._sink, self._bits = sink, bit_width
        self._unwritten = np.empty(0, np.int32)
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().astype("<i8"))
        self._lengths.append(lengths)
        token_ids = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_IDS]
        )
        self._sink.write(pack_bits(full_blocks, self._bits))

    def finish(self) -> dict[str, int | None]:
        """Write the last block, index and footer. Return the token count and document id range."""
        self._sink.write(pack_bits(self._unwritten, self._bits))
        data_end = self._sink.tell()
        block_offsets = np.append(
            np.arange(0, data_end, BLOCK_IDS * self._bits // 8), data_end
        )
        doc_ids = np.concatenate(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        self._sink.write(
            np.concatenate([block_offsets, doc_ids, doc_offsets])
            .astype("<i8")
            .tobytes()
        )
        counts = (len(block_offsets) - 1, len(doc_ids), len(doc_offsets) - 1)
        self._sink.write(struct.pack(_FOOTER, _MAGIC, self._bits, BLOCK_IDS, *counts))
        first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        return {
            "n_tokens": int(doc_offsets[-1]),
            "first_doc_id": first_id,
            "last_doc_id": last_id,
        }


class ShardReader:
    """Random-access shard reader that fetches any token range with a single read of its blocks."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.startswith(_MAGIC):
            raise ValueError("the file is not a complete token shard")
        _, self.bits, self._block_ids, num_blocks, num_doc_ids, num_docs = (
            struct.unpack(_FOOTER, footer)
        )
        index_bytes = 8 * (num_blocks + 1 + num_doc_ids + num_docs + 1)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._blocks, self.doc_ids, self.offsets = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_doc_ids]
        )
        self._source = source

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from position `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the shard has no ids {start} to {stop}")
        first_block, offset_in_block = divmod(start, self._block_ids)
        start_byte, end_byte = self._blocks[[first_block, -(-stop // self._block_ids)]]
        packed = self._source.read_at(end_byte - start_byte, start_byte)
        return unpack_bits(packed, self.bits, offset_in_block + stop - start)[
            offset_in_block:
        ]
