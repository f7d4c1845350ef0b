"""Removal of byte passages that an earlier document already holds.

Suffixes are sorted by a difference-cover algorithm: sampled triples are
sorted and named, the names are sorted by recursion, and the other suffixes
are merged in. Suffixes with the same first ``length`` bytes are then
neighbours, and comparing adjacent prefixes finds every repeated string.

To spread the work, each string of ``length`` bytes has a sign: the smallest
hash of the short strings in it. Equal strings have equal signs, so only text
whose sign occurs in two documents is sorted at all, and texts are dealt to
tasks by their signs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnflow.llm.arrays import gather, starts_of, string_bytes, text_slices
from churnflow.llm.id_filter import split_by_ids
from churnflow.session import run_folder

PACKED = "deal int, docs binary, signs binary"
SHARED = "doc_id long, sign int"
FRAGMENTS = "deal int, docs binary, places binary, sizes binary, bytes binary"
REMOVALS = "doc_id long, begin long, end long"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
SHORT = 20
BYTES_PER_DEAL = 6 << 20
SLICE = 2 << 20  # hashing takes some 60 bytes of memory for each byte of text
BASE = 0x9E3779B97F4A7C15


def sign_runs(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes with one sign: text, first start, number of strings, sign."""
    short = min(SHORT, length)
    empty = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    if len(raw) < length:
        return empty
    # Hashes of 1, 2, 4, ... bytes give that of ``short`` bytes by its binary digits.
    power = lambda n: np.uint64(pow(BASE, n, 1 << 64))
    part, size, done, hashed = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, 0, None
    while size <= short:
        if short & size:
            tail = part[done:]
            hashed = tail if hashed is None else hashed[:len(tail)] * power(size) + tail
            done += size
        part = part[:-size] * power(size) + part[size:]
        size *= 2
    hashed = hashed[:len(raw) - short + 1]
    hashed = hashed ^ (hashed >> np.uint64(31))
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(29)
    low, size, width = hashed, 1, length - short + 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < width:
        low = np.minimum(low[:len(hashed) - width + 1], low[width - size:])
    counts = np.maximum(np.diff(starts) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - np.repeat(starts_of(counts)[:-1] - starts[:-1], counts)
    sign = low[at]
    new = np.ones(len(at), bool)
    new[1:] = (sign[1:] != sign[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], at[first], np.diff(np.append(first, len(at))), sign[first]


def _by_deal(deal: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(deal, kind="stable")
    cuts = np.flatnonzero(np.diff(deal[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(deal[rows[0]]), rows


def _signs(batches: Iterator[pa.RecordBatch], length: int, deals: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, limit=SLICE):
            text, _, _, sign = sign_runs(*string_bytes(texts), length)
            docs = rows.column("doc_id").to_numpy()[text]
            out = [(d, docs[r].tobytes(), sign[r].tobytes()) for d, r in _by_deal((sign >> np.uint64(20)) % np.uint64(deals))]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))], ["deal", "docs", "signs"])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _shared_signs(group: pa.Table) -> pa.Table:
    """Document and last 32 bits of the sign, wherever a sign occurs in two or more documents."""
    docs, signs = _joined(group["docs"], np.int64), _joined(group["signs"], np.uint64)
    order = np.lexsort((docs, signs))
    docs, signs = docs[order], signs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (signs[1:] != signs[:-1]) | (docs[1:] != docs[:-1])
    docs, signs = docs[new], signs[new]
    same = signs[1:] == signs[:-1]
    shared = np.append(same, False) | np.append(False, same)
    return pa.table({"doc_id": docs[shared], "sign": signs[shared].astype(np.uint32).view(np.int32)})


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """For each value the number of different smaller ones. Small numbers are looked up in a table, which saves sorting them."""
    size = int(values.max()) + 1
    if size > 4 * len(values):
        return np.unique(values, return_inverse=True)[1]
    found = np.zeros(size, bool)
    found[values] = True
    return (np.cumsum(found) - 1)[values]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of an integer text (symbols from 1) in ascending order, by the difference cover {1, 2} modulo 3."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    s = np.concatenate([text, np.zeros(3, np.int64)]).astype(np.int64)
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    first = dense_ranks(s)
    base = int(first.max()) + 1
    pairs = first[sample] * base + first[sample + 1]
    if base > 1 << 20:
        pairs = dense_ranks(pairs)
    names = dense_ranks(pairs * base + first[sample + 2])
    if names.max() + 1 < len(sample):
        order = suffix_order(names + 1)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(len(sample))
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    sampled = sample[order]
    rest = np.arange(0, n, 3)
    span = len(sample) + 2
    pair_key = lambda i: s[i] * span + rank[i + 1]
    rest = rest[np.argsort(pair_key(rest), kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    # Symbol pairs are ranked first, so that a pair and a name fit one integer.
    both = dense_ranks(first[:-1] * base + first[1:])
    triple_key = lambda i: both[i] * span + rank[i + 2]
    before = np.searchsorted(pair_key(ones), pair_key(rest)) + np.searchsorted(triple_key(twos), triple_key(rest))
    out = np.full(len(rest) + len(sampled), -1, np.int64)
    at = before + np.arange(len(rest))
    out[at] = rest
    free = np.ones(len(out), bool)
    free[at] = False
    out[free] = sampled
    return out[out < n]


def earliest_holders(raw: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes in the fragments: its fragment, and the smallest document that holds it."""
    starts = starts_of(sizes + 1)
    text = np.zeros(starts[-1], np.int64)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) + np.repeat(starts[:-1] - starts_of(counts)[:-1], counts)
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = False
    text[inside] = raw.astype(np.int64) + 2
    text[~inside] = 1
    number = np.full(len(text), -1, np.int64)
    number[at] = np.arange(len(at))
    order = number[suffix_order(text)]
    order = order[order >= 0]
    # Neighbours are compared by words of up to eight bytes; ``raw`` lacks the ends of the fragments.
    where, width, words = (at - owner)[order], 1, raw.astype(np.uint64)
    while 2 * width <= min(8, length):
        words, width = words[:-width] | words[width:] << np.uint64(8 * width), 2 * width
    equal = np.ones(max(0, len(where) - 1), bool)
    for i in [*range(0, length - width, width), length - width]:
        word = words[where + i]
        equal &= word[:-1] == word[1:]
    group = np.concatenate([[0], np.cumsum(~equal)]) if len(where) else np.zeros(0, np.int64)
    low = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(np.append(True, ~equal))) if len(where) else docs[:0]
    holder = np.empty(len(at), np.int64)
    holder[order] = low[group]
    return owner, holder


def _fragments(batches: Iterator[pa.RecordBatch], length: int, deals: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, limit=SLICE):
            raw, starts = string_bytes(texts)
            text, at, count, sign = sign_runs(raw, starts, length)
            listed = rows.column("signs")
            shared = listed.flatten().to_numpy().view(np.uint32)
            of_text = np.repeat(np.arange(len(texts)), listed.value_lengths().to_numpy())
            both = lambda t, s: t.astype(np.uint64) << np.uint64(32) | s.astype(np.uint32)
            keep = np.isin(both(text, sign), both(of_text, shared))
            text, at, size, sign = text[keep], at[keep], count[keep] + length - 1, sign[keep]
            docs, places = rows.column("doc_id").to_numpy()[text], at - starts[text]
            out = [(d, docs[r].tobytes(), places[r].tobytes(), size[r].tobytes(), gather(raw, at[r], size[r]).tobytes())
                   for d, r in _by_deal((sign >> np.uint64(20)) % np.uint64(deals))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(),) + (pa.binary(),) * 4)],
                                                 ["deal", "docs", "places", "sizes", "bytes"])


def _removals(group: pa.Table, length: int) -> pa.Table:
    """Byte ranges of each document covered by strings that an earlier one holds."""
    docs, places, sizes = (_joined(group[c], np.int64) for c in ("docs", "places", "sizes"))
    raw = _joined(group["bytes"], np.uint8)
    starts = starts_of(sizes)
    data = raw.tobytes()
    # Equal fragments are sorted once, for the first document that holds them.
    order = np.argsort(docs, kind="stable")
    seen: dict[bytes, int] = {}
    number = np.empty(len(docs), np.int64)
    for i in order.tolist():
        number[i] = seen.setdefault(data[starts[i]:starts[i + 1]], i)
    first = np.unique(number)
    # A fragment can only share a string with another of its sign, so one alone with its sign needs no sorting.
    sign = sign_runs(gather(raw, starts[first], sizes[first]), starts_of(sizes[first]), length)[3]
    _, kind, kinds = np.unique(sign, return_inverse=True, return_counts=True)
    first = first[kinds[kind] > 1]
    owner, holder = earliest_holders(gather(raw, starts[first], sizes[first]), sizes[first], docs[first], length)
    copy = docs[number] < docs
    hit = holder < docs[first][owner]
    place = np.arange(len(owner)) - np.repeat(starts_of(sizes[first] - length + 1)[:-1], sizes[first] - length + 1)
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    # A run of repeated strings ends where the next fragment begins.
    begins = np.flatnonzero(hit & ((edge[:-1] == 1) | (place == 0)))
    last = np.append(place[1:] == 0, True)
    ends = np.flatnonzero(hit & ((edge[1:] == -1) | last))
    ranges = [(docs[copy], places[copy], places[copy] + sizes[copy])]
    own = first[owner[begins]]
    ranges.append((docs[own], places[own] + place[begins], places[own] + place[ends] + length))
    # Within equal fragments of one document each copy after the first needs the same ranges.
    again = np.flatnonzero((docs[number] == docs) & (number != np.arange(len(docs))))
    if len(again):
        runs = np.argsort(own, kind="stable")
        low, high = np.searchsorted(own[runs], number[again]), np.searchsorted(own[runs], number[again], side="right")
        rows = np.repeat(again, high - low)
        run = runs[gather(np.arange(len(runs)), low, high - low)]
        ranges.append((docs[rows], places[rows] + place[begins[run]], places[rows] + place[ends[run]] + length))
    return pa.table(dict(zip(("doc_id", "begin", "end"), map(np.concatenate, zip(*ranges)))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, limit=SLICE):
            out = []
            for doc_id, text, begins, ends in zip(rows.column("doc_id").to_pylist(), texts.to_pylist(),
                                                  rows.column("begins"), rows.column("ends")):
                data, kept, at, spans, removed = text.encode(), [], 0, 0, 0
                if begins.is_valid:
                    begin, end = (np.array(x.values.to_numpy()) for x in (begins, ends))
                    order = np.argsort(begin, kind="stable")
                    begin, end = begin[order], np.maximum.accumulate(end[order])
                    new = np.append(True, begin[1:] > end[:-1])
                    stops = end[np.append(new[1:], True)]
                    for a, b in zip(begin[new].tolist(), stops.tolist()):
                        kept.append(data[at:a])
                        at, spans, removed = b, spans + 1, removed + b - a
                kept.append(data[at:])
                left = b"".join(kept)
                out.append((doc_id, len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            found = dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"), map(list, zip(*out))))
            if "carried" in rows.schema.names:
                found["carried"] = rows.column("carried")
            yield pa.RecordBatch.from_pydict(found)


def remove_repeats(docs: DataFrame, length: int = 50, carried: Column | None = None) -> DataFrame:
    """Remove from each row of ``docs`` (doc_id, text) every byte covered by a string of
    ``length`` bytes that also starts in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes, as they came in; null texts count as
    empty. Returns sizes, the SHA-256 of the bytes kept, and ``kept_text``,
    where characters cut in two are dropped. Rows without a doc_id are left out.
    The value of ``carried`` for each row, if given, is returned with it.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    deals = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_DEAL + 1
    signs = rows.mapInArrow(lambda b: _signs(b, length, deals), PACKED)
    signs.groupBy("deal").applyInArrow(_shared_signs, SHARED).write.parquet(f"{folder}/signs")
    shared = spark.read.schema(SHARED).parquet(f"{folder}/signs")
    # Both lists grow with the texts, so they are never broadcast. Only texts that may be in them are shuffled.
    signed, _ = split_by_ids(rows, shared, "doc_id")
    suspect = signed.join(shared.groupBy("doc_id").agg(F.collect_list("sign").alias("signs")).hint("merge"), "doc_id")
    fragments = suspect.mapInArrow(lambda b: _fragments(b, length, deals), FRAGMENTS)
    fragments.groupBy("deal").applyInArrow(lambda t: _removals(t, length), REMOVALS).write.parquet(f"{folder}/removals")
    removals = spark.read.schema(REMOVALS).parquet(f"{folder}/removals")
    ranges = removals.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("r")).select(
        "doc_id", F.col("r.begin").alias("begins"), F.col("r.end").alias("ends"))
    result = StructType.fromDDL(RESULT)
    if carried is not None:
        rows = docs.select(F.col("doc_id").cast("long"), "text", carried.alias("carried")).where("doc_id is not null")
        result = result.add(rows.schema["carried"])
    hit, whole = split_by_ids(rows, removals, "doc_id")
    none = F.lit(None).cast("array<bigint>")
    return hit.join(ranges.hint("merge"), "doc_id", "left").unionByName(
        whole.withColumns({"begins": none, "ends": none})).mapInArrow(_cut, result)
