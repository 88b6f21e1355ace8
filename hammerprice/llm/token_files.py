"""Token ids in seekable zstandard files, one independent frame for each document.

A file holds, in document order, one frame per document with its ids as little-endian
32-bit integers; then a frame with the document keys; then a seek table in a skippable
frame, laid out as in the zstandard seekable format: compressed size, size and the low
32 bits of the XXH64 checksum of every frame.  Any zstandard tool can decompress the
file; a reader of one document fetches the seek table and decompresses that document only.

Tasks write under names of their own and report them; only files in the manifest, which
Spark commits, are ever read, so a lost or repeated task leaves nothing behind that counts.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerprice.llm.tokens import default_tokenizer_path, tokenizer_json, word_encoder
from hammerprice.session import fresh_folder
from hammerprice.sources.tables import read_table

# Constants of the zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = "<IBI"  # frames, flags, magic number
_FOOTER_BYTES = 9
_KEY = np.dtype([("id", "<i8"), ("missing", "u1")])

_READ_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file on any store Arrow can reach."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the keys and the seek table."""

    def __init__(self, path: str):
        store, inner = _open(path)
        self._out = store.open_output_stream(inner, compression=None)
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self._entries: list[tuple[int, int, int]] = []
        self._keys: list[tuple[int, int]] = []

    def _frame(self, data: bytes) -> None:
        packed = self._pack(data)
        self._out.write(packed)
        self._entries.append((len(packed), len(data), _checksum(data)))

    def add(self, key: int | None, ids: bytes) -> None:
        self._frame(ids)
        self._keys.append((key or 0, key is None))

    def close(self) -> None:
        self._frame(np.array(self._keys, _KEY).tobytes())
        table = np.array(self._entries, _ENTRY).tobytes()
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self._out.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, inner = _open(path)
        self._in = store.open_input_file(inner)
        self._unpack = zstandard.ZstdDecompressor().decompress
        end = self._in.size()
        frames, flags, magic = struct.unpack(_FOOTER, self._in.read_at(_FOOTER_BYTES, end - _FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        size = frames * _ENTRY.itemsize
        self._table = np.frombuffer(self._in.read_at(size, end - _FOOTER_BYTES - size), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._table["packed"], dtype=np.int64)])
        self.keys = np.frombuffer(self._check(frames - 1, self._bytes(frames - 1, frames)), _KEY)

    def __len__(self) -> int:
        return len(self.keys)

    def _bytes(self, first: int, stop: int) -> bytes:
        return self._in.read_at(int(self._starts[stop] - self._starts[first]), int(self._starts[first]))

    def _check(self, frame: int, packed: bytes) -> bytes:
        data = self._unpack(packed) if self._table["size"][frame] else b""
        if len(data) != self._table["size"][frame] or _checksum(data) != self._table["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged")
        return data

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position``; nothing else is decompressed."""
        return np.frombuffer(self._check(position, self._bytes(position, position + 1)), "<u4")

    def find(self, key: int) -> int | None:
        """The position of the first document with this key, or None."""
        found = np.flatnonzero((self.keys["id"] == key) & (self.keys["missing"] == 0))
        return int(found[0]) if len(found) else None

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """Key and ids of every document, reading a few megabytes at a time."""
        first = 0
        while first < len(self):
            stop = int(np.searchsorted(self._starts, self._starts[first] + _READ_BYTES, "right")) - 1
            stop = min(max(stop, first + 1), len(self))
            packed, base = self._bytes(first, stop), self._starts[first]
            for k in range(first, stop):
                key = self.keys[k]
                data = self._check(k, packed[self._starts[k] - base : self._starts[k + 1] - base])
                yield (None if key["missing"] else int(key["id"])), data
            first = stop


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, append ``end_id``, and write them in ascending id order.

    ``tokenizer`` is the path of a tokenizers file.  Returns the manifest, which is also
    stored in the folder: ``part, path, documents, tokens``; parts ascend with the ids.
    A null or empty text has the end id only; a null id sorts first; rows with equal ids
    are all kept, in the order of their texts; an empty table gives an empty manifest.
    """
    definition = tokenizer_json(tokenizer)
    end = struct.pack("<I", end_id)
    files = f"{folder}/files"
    store, inner = _open(files)
    store.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, documents, size = word_encoder(definition).encode, None, 0, 0
        path = f"{files}/{uuid.uuid4().hex}.zst"
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                out = out or TokenFileWriter(path)
                ids = encode(text.as_py()) + end
                out.add(key.as_py(), ids)
                documents, size = documents + 1, size + len(ids)
        if out:
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": documents, "tokens": size // 4}])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, "part bigint, path string, documents bigint, tokens bigint").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``id, start, ids`` of every document in the manifest's files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    32-bit integers.  Every frame's checksum is verified.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows, size = row["start"], [], 0
                for key, ids in TokenFile(row["path"]).documents():
                    rows.append((key, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size >= _READ_BYTES:
                        yield _rows(rows)
                        rows, size = [], 0
                yield _rows(rows)

    count = max(1, manifest.count())
    return files.repartitionByRange(count, "start").mapInArrow(read, "id bigint, start bigint, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["id", "start", "ids"])


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back, and list what each document holds."""
    docs = read_table(spark, folder, "documents")
    manifest = write_token_files(docs, fresh_folder(spark, "token-files"), default_tokenizer_path(), end_id=2)
    return read_token_files(manifest).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
