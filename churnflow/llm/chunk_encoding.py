"""Byte-level BPE with reuse of content-defined chunks.

A rolling hash over the bytes cuts texts where their content says so, hence
a passage that several documents share falls into the same chunks in each.
A chunk is encoded once per worker. Chunk ends may split a token, so the
stretch around each join is encoded again, and it grows until both its ends
lie where a token must end whatever follows: there it agrees with the
encodings on either side.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import gather, starts_of, string_bytes, text_slices
from churnflow.llm.encoding import IdRuns, TextEncoder, byte_characters

CODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
CHUNK_BITS = 8
MAX_CHUNKS = 60_000
# The end of a token run: a visible ASCII character with a space after it.
FIRST_END = re.compile(rb"[!-~](?= )")
LAST_END = re.compile(rb"(?s).*[!-~](?= )")


def chunk_ends(raw: np.ndarray, starts: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Where chunks end: at a 16-byte rolling hash with ``bits`` zero bits, between characters, and at text ends."""
    table = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
    rolled = table[raw]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    ends = np.flatnonzero((rolled >> np.uint32(32 - bits)) == 0) + 1
    ends = ends[ends < len(raw)]
    ends = ends[(raw[ends] & 0xC0) != 0x80]
    text = np.searchsorted(starts, ends, side="right") - 1
    return np.unique(np.concatenate([ends[ends - starts[text] >= 16], starts[1:]]))


class ChunkEncoder:
    """Encodes texts chunk by chunk; remembers up to ``max_chunks`` chunks."""

    def __init__(self, path: str, max_chunks: int = MAX_CHUNKS):
        self.words = TextEncoder(path)
        self.max_chunks = max_chunks
        self._forget()
        own = {c: b for b, c in byte_characters().items()}
        size = self.words.tokenizer.get_vocab_size()
        tokens = [self.words.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.token_bytes = self._table(
            [bytes(own[c] for c in t) if all(c in own for c in t) else t.encode() for t in tokens])
        self.decimals = self._table([b"%d," % i for i in range(size)])

    @staticmethod
    def _table(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(values), np.uint8), starts_of(np.array([len(v) for v in values]))

    def _forget(self) -> None:
        self.chunks: dict[bytes, tuple[bytes, int, bytes]] = {}
        self.bodies = IdRuns()

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode unseen chunks between their first and last sure token ends."""
        if len(self.chunks) + len(chunks) > self.max_chunks:
            self._forget()
        new = [c for c in dict.fromkeys(chunks) if c not in self.chunks]
        bodies, parts = [], []
        for chunk in new:
            first = FIRST_END.search(chunk)
            if first:
                a, b = first.end(), LAST_END.match(chunk).end()
                parts.append((chunk[:a], self.bodies.runs + len(bodies), chunk[b:]))
                bodies.append(chunk[a:b])
            else:
                parts.append((chunk, -1, b""))
        ids, starts = self.words.encode(pa.array(bodies, pa.large_binary()).cast(pa.large_string()))
        self.bodies.add(ids, np.diff(starts))
        self.chunks.update(zip(new, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and each text's start in them (one more than texts)."""
        raw, starts = string_bytes(texts)
        data, ends = raw.tobytes(), chunk_ends(raw, starts) if len(raw) else starts[:0]
        cuts = [0, *ends.tolist()]
        chunks = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        self._learn(chunks)
        last_of_text = set(starts[1:].tolist())
        joins: list[str] = []
        runs: list[int] = []  # even places: a join, odd places: the body after it, or none
        per_text = {}
        open_part = b""
        for chunk, end in zip(chunks, cuts[1:]):
            head, body, tail = self.chunks[chunk]
            open_part += head
            if body >= 0:
                joins.append(open_part.decode())
                runs.append(body)
                open_part = tail
            if end in last_of_text:
                joins.append(open_part.decode())
                runs.append(-1)
                per_text[end] = len(runs)
                open_part = b""
        join_slots = self.words.slots(joins)
        own, kept = self.words.kept, self.bodies
        body = np.array(runs, dtype=np.int64)
        first, length = np.zeros((2, len(body), 2), dtype=np.int64)
        first[:, 0], length[:, 0] = own.starts[join_slots], own.lengths(join_slots)
        there = body >= 0
        first[there, 1], length[there, 1] = own.used + kept.starts[body[there]], kept.lengths(body[there])
        pool = np.concatenate([own.pool[:own.used], kept.pool[:kept.used]])
        ids = gather(pool, first.ravel(), length.ravel())
        marks = np.array([0] + [per_text.get(e, 0) for e in starts[1:].tolist()], dtype=np.int64)
        return ids, starts_of(length.sum(axis=1))[np.maximum.accumulate(marks)]

    def render(self, ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
        """Each id's bytes from ``table``, back to back, and where each id's bytes start."""
        pool, starts = table
        lengths = starts[ids + np.uint32(1)] - starts[ids]
        return gather(pool, starts[ids], lengths).tobytes(), starts_of(lengths)


_ENCODERS: dict[str, ChunkEncoder] = {}


def _digests(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    coder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, ChunkEncoder(tokenizer))
    for batch in batches:
        for rows, texts in text_slices(batch, limit=4 << 20):
            ids, starts = coder.encode(texts)
            shas = []
            for table, drop in ((coder.decimals, 1), (coder.token_bytes, 0)):
                data, ends = coder.render(ids, table)
                at = ends[starts].tolist()
                shas.append([hashlib.sha256(data[a:max(a, b - drop)] if drop else data[a:b].decode(
                    "utf-8", "replace").encode()).hexdigest() for a, b in zip(at, at[1:])])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "n_tokens": np.diff(starts), "ids_sha256": shas[0],
                 "decoded_sha256": shas[1]})


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), decode the ids again, and return digests of both.

    Null texts count as empty; an empty text has no ids, and both digests
    are then those of no bytes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda b: _digests(b, tokenizer), CODED)
