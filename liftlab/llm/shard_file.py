"""Binary file format for a single shard of token ids.

A file consists of the magic bytes ``LWM1`` followed by a checksummed Zstandard frame containing, in little-endian
order:

* the document count and the distinct token id count, 64 bits each;
* the document ids, followed by the per-document token counts, 64 bits each;
* the bit planes of a wavelet matrix over the token symbols;
* the alphabet, which maps each symbol to its 32-bit token id;
* a null mask with one byte per document, set to 1 if the document id is null.

Symbols are assigned to the shard's distinct token ids in descending order of frequency, which reduces the number of
bit planes and keeps the high-order planes sparse.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

from liftlab.llm.kernels.wavelet import (
    WaveletMatrix,
    build_planes,
    plane_bytes,
    read_planes,
)

MAGIC = b"LWM1"


def _bit_width(num_symbols: int) -> int:
    return max((num_symbols - 1).bit_length(), 1)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, with ``s3a`` for S3) to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


@dataclass(frozen=True)
class Shard:
    """A range of consecutive documents and their tokens. Positions are relative to the shard's first token."""

    doc_ids: pa.Array
    lengths: np.ndarray
    alphabet: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> Shard:
        """Build a shard from concatenated ``token_ids`` and the per-document token counts in ``lengths``."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        return cls(
            doc_ids,
            lengths,
            alphabet.astype("<u4"),
            build_planes(token_to_symbol[token_ids], _bit_width(len(alphabet))),
        )

    @classmethod
    def read(cls, uri: str) -> Shard:
        """Load a shard, raising an error if the file is corrupt or is not a shard file."""
        filesystem, path = _resolve(uri)
        with filesystem.open_input_stream(path, compression=None) as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{uri} is not a token shard")
            reader = pa.BufferReader(
                zstandard.ZstdDecompressor().decompress(file.read())
            )

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(np.dtype(dtype).itemsize * count), dtype
            )

        num_docs, num_symbols = read_array("<i8", 2).tolist()
        doc_ids = read_array("<i8", num_docs)
        lengths = read_array("<i8", num_docs)
        planes = read_array(
            "u1", _bit_width(num_symbols) * plane_bytes(int(lengths.sum()))
        ).reshape(_bit_width(num_symbols), -1)
        alphabet = read_array("<u4", num_symbols)
        return cls(
            pa.array(doc_ids, mask=read_array("?", num_docs)), lengths, alphabet, planes
        )

    def write(self, uri: str) -> int:
        """Write the shard and return its size in bytes. The write is atomic, so task retries are safe."""
        header = np.concatenate(
            [
                [len(self.lengths), len(self.alphabet)],
                self.doc_ids.fill_null(0),
                self.lengths,
            ]
        )
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        payload = b"".join(
            part.tobytes()
            for part in (header.astype("<i8"), self.planes, self.alphabet, null_mask)
        )
        content = MAGIC + zstandard.ZstdCompressor(
            level=1, write_checksum=True
        ).compress(payload)
        filesystem, path = _resolve(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        filesystem.move(temp_path, path)
        return len(content)

    @property
    def size(self) -> int:
        """The number of tokens."""
        return int(self.lengths.sum())

    def ids(self) -> np.ndarray:
        """Decode and return all token ids in order."""
        return self.alphabet[read_planes(self.planes, self.size)]


class ShardIndex:
    """Access, count and occurrence queries on a shard's wavelet matrix, in terms of token ids."""

    def __init__(self, shard: Shard):
        self._matrix = WaveletMatrix(shard.planes, shard.size)
        self._alphabet = shard.alphabet
        self._size = shard.size
        self._symbols = {
            token_id: symbol for symbol, token_id in enumerate(shard.alphabet.tolist())
        }

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        return self._alphabet[self._matrix.access(np.asarray(positions, np.int64))]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, end)``, which defaults to the whole shard."""
        if token_id not in self._symbols:
            return 0
        return self._matrix.count(
            self._symbols[token_id], start, self._size if end is None else end
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        return (
            self._matrix.occurrences(self._symbols[token_id])
            if token_id in self._symbols
            else np.zeros(0, np.int64)
        )
