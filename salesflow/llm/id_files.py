"""Token ids in files of byte planes, with an index for reading any part.

Ids are stored in blocks of a fixed size.  A block is transposed, so that the
lowest bytes of all its ids stand together, then the next bytes and so on, and
each such plane is compressed with zstandard.  The file ends with an index: for
every block its place and the sizes of its planes, and for every document its
id and number of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import slices
from salesflow.llm.tokens import encoder, tokenizer_spec
from salesflow.session import work_dir
from salesflow.sources import load

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
SLICE = 2 << 20


class IdWriter:
    """Writes documents' ids to an open binary file."""

    def __init__(self, file: BinaryIO, block_ids: int = BLOCK_IDS):
        self.file, self.block_ids = file, block_ids
        self.pending: list[np.ndarray] = []
        self.waiting = 0
        self.blocks: list[tuple[int, int, list[int]]] = []
        self.documents: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.at = file.write(MAGIC)
        self.compressor = zstandard.ZstdCompressor()

    def add(self, documents: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append ``documents`` (their ids), whose tokens are ``ids`` cut at ``offsets``."""
        self.documents.append(documents)
        self.lengths.append(np.diff(offsets))
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.block_ids:
            ids = np.concatenate(self.pending)
            whole = len(ids) - len(ids) % self.block_ids
            for start in range(0, whole, self.block_ids):
                self._write(ids[start : start + self.block_ids])
            self.pending, self.waiting = [ids[whole:].copy()], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        packed = [self.compressor.compress(plane.tobytes()) for plane in planes]
        self.blocks.append((self.at, len(ids), [len(p) for p in packed]))
        self.at += self.file.write(b"".join(packed))

    def close(self) -> None:
        """Write the last block and the index."""
        if self.waiting:
            self._write(np.concatenate(self.pending))
        blocks = pa.table(
            {
                "at": pa.array([b[0] for b in self.blocks], pa.int64()),
                "n": pa.array([b[1] for b in self.blocks], pa.int64()),
                "planes": pa.array([b[2] for b in self.blocks], pa.list_(pa.int64())),
            }
        )
        lengths = np.concatenate(self.lengths) if self.lengths else np.empty(0, np.int64)
        documents = pa.table({"id": pa.chunked_array(self.documents, None if self.documents else pa.int64()), "n": pa.array(lengths, pa.int64())})
        sizes = []
        for table in (blocks, documents):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            sizes.append(self.file.write(self.compressor.compress(sink.getvalue().to_pybytes())))
        self.file.write(np.array(sizes, "<u8").tobytes() + MAGIC)


class IdReader:
    """Reads a file that :class:`IdWriter` wrote, from any position."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        file.seek(file.size() - 24)
        tail = file.read(24)
        if tail[16:] != MAGIC:
            raise ValueError("not a file of token ids, or not written to its end")
        sizes = np.frombuffer(tail[:16], "<u8").astype(int)
        file.seek(file.size() - 24 - int(sizes.sum()))
        tables = [pa.ipc.open_stream(zstandard.decompress(file.read(int(n)))).read_all() for n in sizes]
        self.blocks = tables[0].to_pylist()
        self.documents = tables[1]
        self.starts = np.concatenate([[0], np.cumsum(tables[0]["n"].to_numpy())]).astype(np.int64)

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        block = self.blocks[number]
        self.file.seek(block["at"])
        planes = [zstandard.decompress(self.file.read(n)) for n in block["planes"]]
        stacked = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
        return np.ascontiguousarray(stacked).view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The file's ids from ``start`` up to ``stop``."""
        first = int(np.searchsorted(self.starts, start, "right")) - 1
        last = int(np.searchsorted(self.starts, stop, "left"))
        parts = [self.block(k) for k in range(first, last)] if stop > start else []
        return np.concatenate(parts)[start - self.starts[first] : stop - self.starts[first]] if parts else np.empty(0, np.uint32)

    def checksums(self) -> Iterator[int]:
        """The CRC-32 of each document's ids (as little-endian 32-bit integers)
        in order, with one block in memory at a time."""
        number, block, at = 0, np.empty(0, np.uint32), 0
        for left in self.documents["n"].to_pylist():
            value = 0
            while left:
                if at == len(block):
                    block, number, at = self.block(number), number + 1, 0
                taken = block[at : at + left]
                value = zlib.crc32(taken.tobytes(), value)
                at, left = at + len(taken), left - len(taken)
            yield value


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow takes it, which calls Spark's s3a:// s3://."""
    return "s3://" + folder[6:] if folder.startswith("s3a://") else folder


def write_id_files(
    docs: DataFrame, folder: str, spec: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode ``docs`` and write their ids to files in ``folder`` in ascending
    order of ``doc_id`` (nulls first), one file for each range of ids.

    ``spec`` is a tokenizer definition.  Returns the list of files: ``file``,
    ``part`` (their order) and ``n_ids``.  It is kept in ``folder`` too and
    names only files of tasks that succeeded: each attempt writes a file of its
    own, so a repeated or lost task does no harm.  A null text is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        store.create_dir(root, recursive=True)
        name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.planes"
        tokens, total = encoder(spec), 0
        with store.open_output_stream(f"{root}/{name}") as file:
            writer = IdWriter(file)
            for batch in batches:
                for at, part in slices(batch.column(1), SLICE):
                    ids, offsets = tokens.encode(part, end_id)
                    writer.add(batch.column(0).slice(at, len(part)), ids, offsets)
                    total += len(ids)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "part": [task.partitionId()], "n_ids": [total]})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(write, "file string, part bigint, n_ids bigint").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_id_files(files: DataFrame, folder: str, doc_id_type: str = "bigint") -> DataFrame:
    """The documents in the files that ``files`` lists: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as file:
                    reader = IdReader(file)
                    lengths = reader.documents["n"].to_numpy()
                    table = pa.table(
                        {
                            "doc_id": reader.documents["id"],
                            "start": row["before"] + np.cumsum(lengths) - lengths,
                            "n_tokens": lengths,
                            "ids_crc32": pa.array(reader.checksums(), pa.int64()),
                        }
                    )
                yield from table.to_batches()

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    tasks = placed.repartition(max(1, files.count()), "file")
    return tasks.mapInArrow(read, f"doc_id {doc_id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files and read them back.

    Returns doc_id, start, n_tokens (with the end id 2) and ids_crc32.
    """
    folder = work_dir(spark, "token-ids")
    docs = load(spark, root, "documents")
    files = write_id_files(docs, folder, tokenizer_spec("byte_bpe_50k.json"), end_id=2)
    return read_id_files(files, folder)
