"""Benchmark questions and answers that occur in documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern,
and one Aho-Corasick automaton holds all of them. A text is scanned once,
whatever the number of patterns, and each match is mapped back to its words
and to its bytes in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import byte_set, find_words, gather, lower_ascii, starts_of, string_bytes, text_column, text_slices
from churnflow.session import run_folder

FOUND = "doc_id long, n_words long, spans array<struct<first:long,stop:long,begin:long,end:long>>, items array<string>"
WORD = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# One automaton takes some 100 bytes of memory for each byte of benchmark text.
BLOCK_BYTES = 1 << 20


@dataclass
class Spelling:
    """Short strings that stand for words: a capital and small letters for each known word, a space for any other.

    The automaton searches the followers of a state one by one, so letters
    keep it fast where a symbol for each word would give thousands of them.
    """

    words: pa.Array
    letters: np.ndarray
    size: int

    @classmethod
    def of(cls, words: pa.Array) -> Spelling:
        size = max(1, (max(1, len(words)) - 1).bit_length() + 3 >> 2)
        digits = np.arange(len(words))[:, None] >> 4 * np.arange(size)[::-1] & 15
        letters = digits + np.where(np.arange(size), ord("a"), ord("A"))
        return cls(words, np.append(letters.astype(np.uint8).ravel(), np.uint8(ord(" "))), size)

    def spell(self, words: pa.Array) -> tuple[str, np.ndarray]:
        """All words in one string, and where each of them starts in it (one more than words)."""
        codes = pc.fill_null(pc.index_in(words, value_set=self.words), len(self.words)).to_numpy()
        lengths = np.where(codes < len(self.words), self.size, 1)
        return gather(self.letters, codes.astype(np.int64) * self.size, lengths).tobytes().decode("ascii"), starts_of(lengths)


@dataclass
class Patterns:
    """Patterns as spelled words, and the items that hold each of them."""

    spelling: Spelling
    keys: list[str]
    items: list[str]
    holders: np.ndarray
    starts: np.ndarray


def cut_patterns(items: pa.Table, window: int) -> Patterns:
    """Patterns of the items (item_id, text); one with fewer words than ``window`` is a pattern as a whole."""
    texts = text_column(items.combine_chunks().to_batches()[0]) if len(items) else pa.array([], pa.large_string())
    raw, starts = string_bytes(texts)
    raw = lower_ascii(raw)
    words, _, _, owner = find_words(raw, starts, WORD[raw])
    spelling = Spelling.of(words.unique())
    (spelled, at_word), ends = spelling.spell(words), starts_of(np.bincount(owner, minlength=len(texts)))
    held: dict[str, set[int]] = {}
    for item, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        for at in range(begin, max(end - window, begin) + 1 if end > begin else begin):
            held.setdefault(spelled[at_word[at]:at_word[min(at + window, end)]], set()).add(item)
    return Patterns(spelling, list(held), items["item_id"].to_pylist(),
                    np.array([i for s in held.values() for i in sorted(s)], np.int64),
                    starts_of(np.array([len(s) for s in held.values()], np.int64)))


def _scan(batches: Iterator[pa.RecordBatch], patterns: Patterns, fields: list[str]) -> Iterator[pa.RecordBatch]:
    """Add the matches of ``patterns`` to the spans and items that each row has already."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, key in enumerate(patterns.keys):
        automaton.add_word(key, number)
    automaton.make_automaton()
    sizes = np.array([len(k) // patterns.spelling.size for k in patterns.keys], np.int64)
    for batch in batches:
        for rows, texts in text_slices(batch):
            raw, starts = string_bytes(texts)
            raw = lower_ascii(raw)
            words, first, stop, owner = find_words(raw, starts, WORD[raw])
            counts = np.bincount(owner, minlength=len(texts))
            spelled, at_word = patterns.spelling.spell(words)
            found = np.array(list(automaton.iter(spelled)) if patterns.keys and spelled else [], np.int64).reshape(-1, 2)
            last, number = np.searchsorted(at_word, found[:, 0], side="right") - 1, found[:, 1]
            start = last - sizes[number] + 1
            whole = owner[start] == owner[last]  # a match may not run on into the next text
            start, last, number = start[whole], last[whole], number[whole]
            edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(last + 1, minlength=len(words) + 1)
            hit = np.cumsum(edge)[:-1] > 0
            opens, closes = hit.copy(), hit.copy()
            same = owner[1:] == owner[:-1]
            opens[1:] &= ~(hit[:-1] & same)
            closes[:-1] &= ~(hit[1:] & same)
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
            text, base = owner[opens], starts_of(counts)
            spans = np.stack([opens - base[text], closes + 1 - base[text], first[opens] - starts[text], stop[closes] - starts[text]], 1)
            pairs = np.unique(np.stack([owner[start], number], 1), axis=0)
            amount = np.diff(patterns.starts)[pairs[:, 1]]
            held = np.unique(np.stack([np.repeat(pairs[:, 0], amount),
                                       gather(patterns.holders, patterns.starts[pairs[:, 1]], amount)], 1), axis=0)
            out = {"doc_id": rows.column("doc_id"), "n_words": pa.array(counts, pa.int64())}
            known_spans, known_items = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
            for i, span in zip(text.tolist(), spans.tolist()):
                known_spans[i].append(dict(zip(("first", "stop", "begin", "end"), span)))
            for i, item in held.tolist():
                known_items[i].append(patterns.items[item])
            out["spans"] = pa.array([join_spans(s) for s in known_spans], rows.schema.field("spans").type)
            out["items"] = pa.array([sorted(set(i)) for i in known_items], rows.schema.field("items").type)
            yield pa.RecordBatch.from_pydict({f: out[f] if f in out else rows.column(f) for f in fields})


def join_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in text order, with overlapping and adjacent ones joined."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["stop"])):
        if out and span["first"] <= out[-1]["stop"]:
            if span["stop"] > out[-1]["stop"]:
                out[-1] |= {"stop": span["stop"], "end": span["end"]}
        else:
            out.append(dict(span))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in a run of ``window`` words of a ``benchmark`` item (item_id, text).

    Words are runs of digits, letters and all characters beyond ASCII, with
    A-Z in lower case; an item with fewer words matches as a whole. Returns
    one row per document, repeated rows included: doc_id, n_words, the
    matched ``spans`` (as words ``first`` to ``stop`` and as UTF-8 bytes
    ``begin`` to ``end`` of the text) and the ids of the matched ``items`` as
    sorted strings. Null and blank texts have no words and match nothing;
    items without an id are left out, and an empty benchmark matches nothing.

    A benchmark of up to ``block_bytes`` is one automaton. A larger one is
    taken in blocks of about that size, each with a scan of its own, so that
    memory stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    empty = [F.lit(None).cast("long").alias("n_words"), F.array().cast(FOUND.split("spans ")[1].split(", items")[0]).alias("spans"),
             F.array().cast("array<string>").alias("items")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", *empty)
    for block in range(blocks):
        if block:
            folder = run_folder(docs.sparkSession, "benchmark-blocks")
            rows.write.parquet(folder)
            rows = docs.sparkSession.read.schema(rows.schema).parquet(folder)
        patterns = cut_patterns(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow(), window)
        schema = FOUND if block == blocks - 1 else FOUND + ", text string"
        fields = ["doc_id", "n_words", "spans", "items", "text"][:4 if block == blocks - 1 else 5]
        rows = rows.mapInArrow(lambda b, p=patterns, f=fields: _scan(b, p, f), schema)
    return rows
