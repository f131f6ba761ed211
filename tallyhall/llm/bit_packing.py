"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

    blocks          token ids of whole documents, least significant bit first, padded to a multiple of eight ids
    block offsets   int64: the start byte of each block, followed by the end of the last block
    block bounds    int64: the number of token ids before each block, followed by the total
    bounds          int64: the same for each document
    checksums       int64: the CRC-32 of each block's bytes
    document ids    int64, followed by a null mask with one byte per document (1 if its id is null)
    trailer         uint64: bits per id, block count and document count; then the eight bytes of `MAGIC`

All numbers are little-endian. Eight ids fill exactly `bits` bytes, so any id can be located from its block's offset.
Every bit pattern decodes to ids, so only the checksums detect corruption; they are verified on every full block read.
This module does not require Spark: a training job only needs `TokenFile` to read the files.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhall.llm.words import counts_to_bounds

MAGIC = b"TOKPACK2"
TRAILER_FORMAT = "<3Q8s"
LANES = 8


class TokenBlock(NamedTuple):
    """A block of consecutive documents: their ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def required_bits(max_id: int) -> int:
    if not 0 <= max_id < 1 << 31:
        raise ValueError(f"token ids must lie between 0 and 2**31 - 1: {max_id}")
    return max(max_id.bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into `bits` bits each. Every eighth id has the same shift, so eight vectorized passes are enough."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack ids in complete groups of eight, including any padding."""
    num_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((num_groups, LANES), "<u4")
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(num_groups, "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()


def write_token_file(
    uri: str, blocks: Iterable[TokenBlock], bits: int
) -> tuple[pa.Array, int]:
    """Stream one or more blocks to a token file. Return the document ids and the total token count."""
    filesystem, path = _resolved(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    block_sizes = []
    checksums = []
    doc_ids = []
    lengths = []
    with filesystem.open_output_stream(path) as file:
        for block in blocks:
            block_sizes.append(file.write(packed := pack_ids(block.ids, bits)))
            checksums.append(zlib.crc32(packed))
            # Copy the ids, because a slice would keep its entire batch of texts in memory.
            doc_ids.append(pa.concat_arrays([block.doc_ids]))
            lengths.append(block.lengths)
        all_doc_ids = pa.concat_arrays(doc_ids)
        bounds = counts_to_bounds(np.concatenate(lengths))
        metadata = (
            counts_to_bounds(block_sizes),
            counts_to_bounds([doc_lengths.sum() for doc_lengths in lengths]),
            bounds,
            checksums,
            all_doc_ids.fill_null(0),
        )
        file.write(np.concatenate(metadata, dtype="<i8").tobytes())
        file.write(np.asarray(all_doc_ids.is_null()).tobytes())
        file.write(
            struct.pack(TRAILER_FORMAT, bits, len(block_sizes), len(all_doc_ids), MAGIC)
        )
    return all_doc_ids, int(bounds[-1])


class TokenFile:
    """Token file reader, to be used as a context manager. Only the file's metadata is held in memory."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolved(uri)
        self._uri = uri
        self._file = filesystem.open_input_file(path)
        metadata_end = self._file.size() - struct.calcsize(TRAILER_FORMAT)
        trailer = self._file.read_at(
            struct.calcsize(TRAILER_FORMAT), max(metadata_end, 0)
        )
        if metadata_end < 0 or not trailer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"not a complete token file: {uri}")
        self.bits, num_blocks, num_docs, _ = struct.unpack(TRAILER_FORMAT, trailer)
        array_lengths = [
            num_blocks + 1,
            num_blocks + 1,
            num_docs + 1,
            num_blocks,
            num_docs,
        ]
        metadata_size = 8 * sum(array_lengths) + num_docs
        metadata = self._file.read_at(metadata_size, metadata_end - metadata_size)
        arrays = np.split(
            np.frombuffer(metadata, "<i8", sum(array_lengths)),
            np.cumsum(array_lengths[:-1]),
        )
        self._offsets, self._block_bounds, self.bounds, self._checksums, doc_ids = (
            arrays
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(metadata, bool, offset=8 * sum(array_lengths))
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop), clamped to the file's range. Only the required bytes are read."""
        start = max(start, 0)
        stop = min(stop, int(self.bounds[-1]))
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block_index = np.searchsorted(self._block_bounds, start, side="right") - 1
            group_index, lane = divmod(
                start - int(self._block_bounds[block_index]), LANES
            )
            num_ids = min(stop, int(self._block_bounds[block_index + 1])) - start
            num_bytes = -(-(lane + num_ids) // LANES) * self.bits
            packed = self._file.read_at(
                num_bytes, int(self._offsets[block_index]) + group_index * self.bits
            )
            is_full_block = (
                num_bytes == self._offsets[block_index + 1] - self._offsets[block_index]
            )
            if is_full_block and zlib.crc32(packed) != self._checksums[block_index]:
                raise ValueError(f"block {block_index} is damaged: {self._uri}")
            parts.append(unpack_ids(packed, self.bits)[lane : lane + num_ids])
            start += num_ids
        return np.concatenate(parts)

    def blocks(self) -> Iterator[TokenBlock]:
        for start, end in pairwise(np.searchsorted(self.bounds, self._block_bounds)):
            bounds = self.bounds[start : end + 1]
            yield TokenBlock(
                self.doc_ids[start:end],
                np.diff(bounds),
                self.ids(int(bounds[0]), int(bounds[-1])),
            )


def _resolved(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )
