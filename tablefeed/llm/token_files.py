"""Token files whose readers decompress only the documents they ask for.

A file holds one zstandard frame per document, in ascending order of document
id, followed by two skippable frames:

- the document ids, as little-endian 64-bit integers;
- the seek table of the public seekable zstandard format, with each frame's
  compressed size, its size, and the low 32 bits of the XXH64 of its content.

A frame's content is the document's ids as little-endian unsigned 32-bit
integers. Any zstandard tool can decompress the whole file, as skippable frames
hold no content.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.common import run_folder, staged
from tablefeed.llm.tokens import END_ID, encoder, read_vocabulary
from tablefeed.sources.tables import read_table

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
LEVEL = 1
MOST_READERS = 20_000

MANIFEST = "file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, bytes bigint"


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` writes ids and seek table."""

    def __init__(self, stream):
        self.stream = stream
        self.ids: list[int | None] = []
        self.entries: list[tuple[int, int, int]] = []
        self.compress = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True).compress

    def add(self, doc_id: int | None, content: bytes) -> None:
        frame = self.compress(content)
        self.stream.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        missing = np.iinfo(np.int64).min
        ids = np.array([missing if i is None else i for i in self.ids], "<i8").tobytes()
        table = np.array(self.entries, "<u4").tobytes() + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        for magic, content in ((SKIPPABLE_IDS, ids), (SKIPPABLE_SEEK_TABLE, table)):
            self.stream.write(HEADER.pack(magic, len(content)) + content)
        self.stream.close()


class TokenFile:
    """Random access to a token file through a seekable binary stream of ``size`` bytes."""

    def __init__(self, stream, size: int):
        self.stream = stream
        count, _, magic = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token file, or cut short")
        table_at = size - FOOTER.size - 12 * count
        self.entries = np.frombuffer(self._read(table_at, 12 * count), "<u4").reshape(count, 3)
        ids_at = table_at - HEADER.size - 8 * count
        self.doc_ids = np.frombuffer(self._read(ids_at, 8 * count), "<i8")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def __len__(self) -> int:
        return len(self.entries)

    def document_id(self, n: int) -> int | None:
        found = int(self.doc_ids[n])
        return None if found == np.iinfo(np.int64).min else found

    def content(self, n: int) -> bytes:
        """The ids of the file's n-th document; only its own frame is read."""
        _, size, checksum = self.entries[n]
        content = self.decompress(self._read(int(self.offsets[n]), int(self.entries[n, 0]))) if size else b""
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {n} does not match its checksum")
        return content

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id, found by binary search."""
        low, high = np.searchsorted(self.doc_ids, doc_id, "left"), np.searchsorted(self.doc_ids, doc_id, "right")
        return [self.content(n) for n in range(low, high)]


def open_token_file(path: str) -> TokenFile:
    """Open a token file on any storage that pyarrow reaches by path or URI."""
    store, name = fs.FileSystem.from_uri(path)
    return TokenFile(store.open_input_file(name), store.get_file_info(name).size)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode every document and write token files under ``folder``; returns their manifest.

    Files follow each other in ascending order of ``doc_id``, null ids first.
    Each document ends with ``end_id``; null and empty texts hold only that.
    Repeated rows are kept. The manifest has one row per file: its path, first
    and last document id, documents, tokens and bytes.

    Each attempt of a task writes a file with a name of its own, and the
    manifest, written once, lists only files of attempts that succeeded.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        out = None
        for batch in batches:
            texts = batch.column(1)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in texts), strict=True):
                if out is None:
                    store, name = fs.FileSystem.from_uri(folder)
                    store.create_dir(name)
                    file = f"tokens-{uuid.uuid4().hex}.zst"
                    out = TokenFileWriter(store.open_output_stream(f"{name}/{file}", compression=None))
                out.add(doc_id, ids + end)
        if out is not None:
            out.close()
            sizes = np.array(out.entries, np.int64).sum(axis=0)
            row = [f"{folder}/{file}"], [out.ids[0]], [out.ids[-1]], [len(out.ids)], [sizes[1] // 4], [sizes[0]]
            types = (pa.string(), *[pa.int64()] * 5)
            names = ["file", "first_doc_id", "last_doc_id", "documents", "tokens", "bytes"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], names)

    # The second key only splits a document id that many rows share.
    spread = F.xxhash64("text", F.spark_partition_id()).alias("spread")
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text", spread)
        .repartitionByRange("doc_id", "spread")
        .sortWithinPartitions("doc_id", "spread")
        .select("doc_id", "text")
    )
    return staged(ordered.mapInArrow(write, MANIFEST), run_folder(spark, "token-manifest"), "files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is the
    CRC-32 of its ids as stored. Every frame's checksum is verified.
    """
    # Copies of one id may fill several files. The last of these may go on to the next id, so it follows the others.
    order = [F.col("first_doc_id").asc_nulls_first(), F.col("last_doc_id").asc_nulls_first(), "file"]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = open_token_file(path)
                counts = tokens.entries[:, 1].astype(np.int64) // 4
                starts = start + np.cumsum(counts) - counts
                sums = np.fromiter((zlib.crc32(tokens.content(n)) for n in range(len(tokens))), np.int64, len(tokens))
                ids = pa.array([tokens.document_id(n) for n in range(len(tokens))], pa.int64())
                arrays = [ids, pa.array(starts), pa.array(counts), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    # A given number of partitions keeps small rows that stand for large files apart.
    return files.repartition(min(max(manifest.count(), 1), MOST_READERS), "file").mapInArrow(read, schema)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every text of ``documents`` to token files and read them all back."""
    docs = read_table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, f"{run_folder(spark, 'token-files')}"))
