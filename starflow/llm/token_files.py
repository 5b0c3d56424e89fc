"""Token ids in Arrow files of equal-length sequences.

A token file is an Arrow IPC file with these columns, one row per sequence:

* ``ids``: a fixed-size list of unsigned integers, the sequence's token ids;
* ``used``: a fixed-size list of booleans, false where the last sequence of a
  file is padded;
* ``ends``: a fixed-size list of booleans, true at a document's end id;
* ``documents``: the identifiers of the documents that end in the sequence.

Fixed-size lists without compression let a reader map a file into memory and
take any sequence and its masks as Arrow arrays without copying.  Masks are kept
as bits, since bytes would double the files.  Files follow each other in document order;
a manifest table lists the files that belong to the data set, so files left by
a failed task are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starflow.llm.tables import stored
from starflow.llm.tokens import text_encoder, tokenizer_path
from starflow.llm.windows import slices
from starflow.session import new_run_dir, read_table

_MANIFEST = "part int, path string, n_tokens long, n_documents long"
#: Sequences in a record batch of a token file.
BATCH_ROWS = 256


def _schema(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("used", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.bool_(), length)), ("documents", pa.list_(pa.int64()))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, schema: pa.Schema):
        self.schema, self.length = schema, schema[0].type.list_size
        self.writer = pa.ipc.new_file(sink, schema)
        self.ids: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []
        self.held = self.n_tokens = self.n_documents = 0

    def add(self, documents: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        ends = np.zeros(len(ids), dtype=bool)
        ends[np.cumsum(sizes) - 1] = True
        self.ids.append(ids), self.ends.append(ends), self.documents.append(documents)
        self.held, self.n_tokens = self.held + len(ids), self.n_tokens + len(ids)
        self.n_documents += len(documents)
        if self.held >= BATCH_ROWS * self.length:
            self._write(self.held // self.length * self.length)

    def _write(self, n: int) -> None:
        ids, ends, documents = map(np.concatenate, (self.ids, self.ends, self.documents))
        for i in range(0, n, BATCH_ROWS * self.length):
            part, stop = ids[i:min(n, i + BATCH_ROWS * self.length)], ends[i:min(n, i + BATCH_ROWS * self.length)]
            pad = -len(part) % self.length
            used = np.arange(len(part) + pad) < len(part)
            part, stop = np.pad(part, (0, pad)), np.pad(stop, (0, pad))
            done = np.append(0, np.cumsum(stop.reshape(-1, self.length).sum(axis=1)))
            fixed = lambda values, kind: pa.FixedSizeListArray.from_arrays(pa.array(values, kind.value_type), type=kind)
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [fixed(part.astype(self.schema[0].type.value_type.to_pandas_dtype()), self.schema[0].type),
                 fixed(used, self.schema[1].type), fixed(stop, self.schema[2].type),
                 pa.ListArray.from_arrays(pa.array(done, pa.int32()), pa.array(documents[:done[-1]], pa.int64()))],
                schema=self.schema))
            documents = documents[done[-1]:]
        self.ids, self.ends, self.documents, self.held = [ids[n:]], [ends[n:]], [documents], len(ids) - min(n, len(ids))

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, length: int = 2048) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending identifier
    order, a file per task.  Returns the manifest: part, path, n_tokens,
    n_documents and start, the number of ids in all files before.

    A null or empty text is a document of just its end id.  Rows repeated
    under one identifier follow each other.  An empty table gives no files.
    ``folder`` is new or holds no files of the same run; on a cluster it lies
    in a store that all tasks reach.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = text_encoder(tokenizer)
        schema = _schema(length, encoder.tokenizer.get_vocab_size())
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        batches = (x for whole in batches if whole.num_rows for x in slices(whole, "text"))
        if (first := next(batches, None)) is None:
            return
        store, local = _open(path)
        store.create_dir(os.path.dirname(local), recursive=True)
        with store.open_output_stream(local) as sink:
            out = _SequenceWriter(sink, schema)
            while first is not None:
                out.add(first.column("doc_id").to_numpy(zero_copy_only=False), *encoder.encode(first.column("text"), end_id))
                first = next(batches, None)
            out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "n_tokens": [out.n_tokens], "n_documents": [out.n_documents]})

    written = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, _MANIFEST),
                     "token-manifest")
    # one row per file: the running total is small however long the texts are
    before = F.sum("n_tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    return written.withColumn("start", F.coalesce(before, F.lit(0)).cast("long"))


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local token file: the ids are mapped, not
    copied; the mask's bits are unpacked for numpy."""
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(number // BATCH_ROWS)
        row = number % BATCH_ROWS
        return (batch.column("ids")[row].values.to_numpy(),
                batch.column("used")[row].values.to_numpy(zero_copy_only=False))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read documents back from token files: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32, the checksum of the
    document's ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            store, local = _open(path)
            with store.open_input_file(local) as source:
                file, size, crc = pa.ipc.open_file(source), 0, 0
                for k in range(file.num_record_batches):
                    rows = file.get_batch(k)
                    used = rows.column("used").flatten().to_numpy(zero_copy_only=False)
                    data = memoryview(rows.column("ids").flatten().to_numpy()[used].astype("<u4").tobytes())
                    ends = np.flatnonzero(rows.column("ends").flatten().to_numpy(zero_copy_only=False)[used]) + 1
                    sizes, crcs, done = [], [], 0
                    for end in ends.tolist():
                        sizes.append(size + end - done)
                        crcs.append(zlib.crc32(data[4 * done:4 * end], crc))
                        size, crc, done = 0, 0, end
                    size, crc = size + len(data) // 4 - done, zlib.crc32(data[4 * done:], crc)
                    total = np.cumsum(np.array([0, *sizes], dtype=np.int64)) + start
                    start = int(total[-1])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": rows.column("documents").flatten(), "start": pa.array(total[:-1]),
                        "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(crcs, pa.int64())})

    # with a number given, adaptive execution doesn't put all of these few, but heavy, rows into one task
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.select("path", "start").repartition(parts, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back: place, size and checksum of each."""
    manifest = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                 new_run_dir(spark, "token-files"))
    return read_token_files(manifest)
