"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: each piece goes where the sum of the squared counts
of open sequences per residual gap becomes smallest. That keeps gaps of every
size on offer, so later pieces find exact fits and few sequences stay open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import text_slices
from churnflow.llm.encoding import ENCODED_AT_ONCE, encoder_for
from churnflow.session import run_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"
PIECES_PER_GROUP = 50_000


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(tokenizer)
    for batch in batches:
        for rows, texts in text_slices(batch, limit=ENCODED_AT_ONCE):
            ids, starts = encoder.encode(texts)
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            lengths = np.diff(starts)
            counts = -(-lengths // size)
            owner = np.repeat(np.arange(len(texts)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = piece * size
            length = np.minimum(size, lengths[owner] - begin)
            at = starts[owner] + begin
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                 "start": begin, "length": length, "ids_crc32": pa.array(sums, pa.int64())})


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed longest first."""
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, dtype=np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Moving one sequence from gap g to gap g - n changes the sum by 2 * (counts[g - n] - counts[g] + 1).
        change = counts[:size + 1 - n] - counts[n:]
        change[counts[n:] == 0] = np.iinfo(np.int64).max
        gap = n + int(change.argmin())
        if counts[gap]:
            at = open_at[gap].pop()
            counts[gap] -= 1
        else:
            at, gap, made = made, size, made + 1
        sequence[i], offset[i] = at, size - gap
        if gap > n:
            open_at[gap - n].append(at)
            counts[gap - n] += 1
    return sequence, offset


def _place(group: pa.Table, size: int) -> pa.Table:
    order = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    sequence, offset = sum_of_squares(order["length"].to_numpy(), size)
    own = order["group"].to_numpy().astype(np.int64) << 32
    return order.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + own)).append_column(
        "offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``size`` tokens.

    Only documents longer than ``size`` are cut. Null texts count as empty
    and hold the end id alone. Pieces are dealt at random into groups of
    about ``PIECES_PER_GROUP``, which are packed side by side; each group
    leaves a few sequences part-filled.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(lambda b: _cut(b, tokenizer, size, end_id), PIECES).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(lambda t: _place(t, size), PACKED)
