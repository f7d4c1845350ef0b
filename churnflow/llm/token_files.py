"""Token-id files for training readers: flat unsigned integers plus 64-bit document offsets.

A shard is three files: ``.ids`` holds the ids of its documents back to back
(16 bits each if the vocabulary fits, else 32), ``.offsets`` where each
document starts, with the total at the end, and ``.docs`` the document ids.
All are little-endian and have no header, so a reader maps them into memory.
Shards are in ascending document order; a shard's base is the number of ids
in the shards before it.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.arrays import text_slices
from churnflow.llm.encoding import ENCODED_AT_ONCE, encoder_for
from churnflow.session import file_system

MANIFEST = "shard int, path string, width int, n_docs long, n_ids long"
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _encode_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
                  end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one task's documents as one shard. Each attempt has its own file
    names, and only a finished attempt is listed, so a repeated task harms nothing."""
    encoder = encoder_for(tokenizer)
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    shard = TaskContext.get().partitionId()
    path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}"
    system, local = file_system(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    docs = total = 0
    with (system.open_output_stream(f"{local}.ids") as ids_out, system.open_output_stream(f"{local}.docs") as docs_out,
          system.open_output_stream(f"{local}.offsets") as offsets_out):
        offsets_out.write(np.zeros(1, "<i8").tobytes())
        for batch in batches:
            for rows, texts in text_slices(batch, limit=ENCODED_AT_ONCE):
                ids, starts = encoder.encode(texts)
                ids = np.insert(ids, starts[1:], end_id)
                ends = starts[1:] + np.arange(1, len(texts) + 1)
                ids_out.write(ids.astype(f"<u{width}").tobytes())
                offsets_out.write((ends + total).astype("<i8").tobytes())
                docs_out.write(rows.column("doc_id").to_numpy().astype("<i8").tobytes())
                docs, total = docs + len(texts), total + len(ids)
    if docs:
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [path], "width": pa.array([width], pa.int32()),
             "n_docs": [docs], "n_ids": [total]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``, in ascending doc_id order.

    Null texts count as empty and give the end id alone; rows without a
    doc_id cannot be addressed and are left out. Returns the manifest, which
    is written beside the shards: one row per shard with its ``base``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = rows.mapInArrow(lambda b: _encode_shard(b, f"{folder}/shards", tokenizer, end_id), MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def map_file(path: str, dtype: str) -> np.ndarray:
    """A shard file mapped into memory; one in a remote store is mapped from a passing copy."""
    system, local = file_system(path)
    if system.get_file_info(local).size == 0:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(local, dtype=dtype, mode="r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(local) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype=dtype, mode="r")


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = map_file(f"{shard['path']}.ids", f"<u{shard['width']}")
            ends = map_file(f"{shard['path']}.offsets", "<i8")
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": np.array(map_file(f"{shard['path']}.docs", "<i8")), "start": ends[:-1] + shard["base"],
                 "n_tokens": np.diff(ends), "ids_crc32": pa.array(sums, pa.int64())})


def read_token_spans(manifest: DataFrame) -> DataFrame:
    """Each document's place in the whole id stream and the CRC-32 of its ids
    as 32-bit integers, read back from the shard files."""
    shards = max(1, manifest.count())
    return manifest.repartition(shards).mapInArrow(_read_shards, SPANS)
