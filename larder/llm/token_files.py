"""Read and write token ids as memory-mappable Arrow stream files of fixed-length sequences.

Documents are encoded in id order, terminated with an end-of-document token, and packed into files
of bounded size. Each file has two fixed-size list columns, ``input_ids`` and ``mask``. Only the
last sequence in a file is padded, and the mask is false for padding. A Parquet table ``index`` in
the same folder records each document's location; the output is complete once that table exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from larder.llm.arrays import RaggedArray, sizes_to_offsets, find_run_offsets
from larder.llm.documents import DOC_KEY, key_columns, text_or_empty
from larder.llm.tasks import split_batch, distribute_package, iter_text_blocks
from larder.llm.tokenizer import Encoder, broadcast_tokenizer
from larder.llm.working import store
from larder.storage.filesystem import FileSystem, read_paths, unique_name

#: A file with this many 16-bit token ids and their masks takes 136 MiB.
TOKENS_PER_FILE = 2**26
_INDEX_DDL = "doc_id long, file string, file_offset long, n_tokens long, start long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize ``docs`` into a new folder, which must be accessible to pyarrow on every executor.

    Every row is written, including duplicates. Null or empty text produces only ``end_id``. Rows
    with a null id sort last, and rows with the same id are ordered by text hash. Long texts span
    multiple sequences. Empty input produces an empty index and no token files. Columns other than
    ``doc_id`` and ``text`` are ignored, regardless of name.

    Each file holds at most ``file_tokens`` ids plus the remainder of its last document, so it fits
    in memory when memory mapping is unavailable. File names sort in document order.
    """
    if min(sequence_length, file_tokens) < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "lengths must be positive and end_id an unsigned 32-bit number"
        )
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    filesystem.make_folder(folder)
    location = filesystem.absolute(folder)
    get_encoder = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_chunks(batches, get_encoder, end_id, file_tokens)
        for file_number, file_chunks in groupby(chunks, attrgetter("file_number")):
            file_name = f"tokens-{partition_id:08d}-{file_number:08d}.arrows"
            id_type = (
                np.uint16 if max(get_encoder().n_ids - 1, end_id) < 2**16 else np.uint32
            )
            with SequenceWriter(
                f"{location}/{file_name}", sequence_length, id_type
            ) as writer:
                for chunk in file_chunks:
                    index_columns = {
                        "doc_id": chunk.doc_ids,
                        "file": pa.repeat(file_name, len(chunk.starts)),
                        "file_offset": writer.n_tokens + chunk.ids.starts,
                        "n_tokens": chunk.ids.sizes,
                        "start": chunk.starts,
                        "task": pa.repeat(partition_id, len(chunk.starts)),
                    }
                    writer.append(chunk.ids.values)
                    yield pa.record_batch(index_columns)

    distribute_package(spark)
    keyed_docs = docs.select(
        col("doc_id").cast("long"), *key_columns(), text_or_empty().alias("text")
    )
    sorted_docs = keyed_docs.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY)
    task_index = store(
        sorted_docs.mapInArrow(write_partition, f"{_INDEX_DDL}, task long")
    )
    # There is one task per shuffle partition, so the per-task totals are a small table.
    task_sizes = task_index.groupBy("task").agg(F.sum("n_tokens").alias("size"))
    task_offset = F.sum("size").over(Window.orderBy("task")) - col("size")
    index = task_index.join(
        broadcast(task_sizes.select("task", task_offset.alias("before"))), "task"
    )
    index = index.withColumn("start", col("before") + col("start")).drop(
        "task", "before"
    )
    index.write.parquet(f"{folder}/index")


class _EncodedChunk(NamedTuple):
    """Consecutive documents in one file. ``starts`` holds token offsets within the partition."""

    file_number: int
    doc_ids: pa.Array
    starts: np.ndarray
    ids: RaggedArray


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], Encoder],
    end_id: int,
    file_tokens: int,
) -> Iterator[_EncodedChunk]:
    """Encode a partition, assigning files by start offset only so that retries are deterministic."""
    token_offset = 0
    for block in iter_text_blocks(batches):
        ids = get_encoder().encode(block["text"])
        terminated = RaggedArray(
            np.insert(ids.values, ids.bounds[1:], end_id),
            sizes_to_offsets(ids.sizes + 1),
        )
        starts = token_offset + terminated.starts
        file_numbers = starts // file_tokens
        for first, stop in pairwise(find_run_offsets(file_numbers)):
            doc_ids = block["doc_id"][first:stop]
            yield _EncodedChunk(
                file_numbers[first],
                doc_ids,
                starts[first:stop],
                terminated.between(first, stop),
            )
        token_offset += len(terminated.values)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index in ``folder`` and add each document's ``ids`` from the token files.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds little-endian
    unsigned 32-bit integers and includes the end-of-document token.
    """
    location = FileSystem(spark, folder).absolute(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = lru_cache(maxsize=1)(lambda name: TokenFile(f"{location}/{name}"))
        for batch in batches:
            for block in split_batch(batch, 4 * batch["n_tokens"].to_numpy()):
                entries = zip(
                    *(
                        block[column].to_pylist()
                        for column in ("file", "file_offset", "n_tokens")
                    )
                )
                ids = [
                    open_file(name).ids(*span).astype("<u4").tobytes()
                    for name, *span in entries
                ]
                yield block.append_column("ids", pa.array(ids, pa.binary()))

    distribute_package(spark)
    return read_paths(spark, [f"{folder}/index"], _INDEX_DDL).mapInArrow(
        read_partition, f"{_INDEX_DDL}, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str) -> None:
        filesystem, path = _resolve_filesystem(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_stream(path)
        ) as source:
            self._table = pa.ipc.open_stream(source).read_all()
        self._ids = pa.chunked_array(
            [chunk.flatten() for chunk in self._table["input_ids"].chunks]
        )

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's ids and its mask (one bit per token)."""
        ids, mask = (self._table[name][index].values for name in ("input_ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def ids(self, offset: int, count: int) -> np.ndarray:
        """Return ``count`` ids starting at ``offset``, crossing sequence boundaries as needed."""
        return self._ids.slice(offset, count).to_numpy()


class SequenceWriter:
    """Writes a stream of token ids to one file as fixed-length sequences.

    Output goes to a temporary file that is renamed on success. Every task attempt writes the same
    content, so the write is safe under executor loss, retries and speculative execution.
    """

    def __init__(self, location: str, length: int, id_type: type) -> None:
        self._system, self._path = _resolve_filesystem(location)
        self._draft = f"{self._path.rpartition('/')[0]}/_draft-{unique_name()}"
        self._length = length
        self._waiting = np.zeros(0, id_type)
        self.n_tokens = 0
        input_ids_type = pa.list_(pa.from_numpy_dtype(id_type), length)
        mask_type = pa.list_(pa.bool_(), length)
        self._schema = pa.schema({"input_ids": input_ids_type, "mask": mask_type})

    def __enter__(self) -> SequenceWriter:
        self._sink = self._system.open_output_stream(self._draft)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)
        return self

    def append(self, ids: np.ndarray) -> None:
        """Append ids, writing complete sequences and buffering the remainder."""
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids.astype(self._waiting.dtype)])
        complete, self._waiting = np.split(ids, [len(ids) - len(ids) % self._length])
        self._write(complete)

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        with self._sink, self._stream:
            self._write(self._waiting)
        if exc_type is None:
            self._system.move(self._draft, self._path)

    def _write(self, ids: np.ndarray) -> None:
        if len(ids):
            padding = (0, -len(ids) % self._length)
            padded = np.pad(ids, padding), np.pad(np.ones(len(ids), bool), padding)
            columns = [
                pa.FixedSizeListArray.from_arrays(values, self._length)
                for values in padded
            ]
            self._stream.write_batch(pa.record_batch(columns, schema=self._schema))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a pyarrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
