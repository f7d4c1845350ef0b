"""Frequent phrases of two to five words, scored by how much more often they occur than chance would have it.

Frequent phrases are found in Misra-Gries summaries, one for each hash
partition: bounded sets of counters that can be merged, and that lose no key
which occurs more often than the counted mass divided by their capacity. A
phrase can only be frequent if all its word pairs are, so the first reading
counts pairs, the second longer phrases made of surviving pairs, and the third
counts the survivors exactly. A last one counts the single words they are compared with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.arrays import byte_set, find_words, lower_ascii, string_bytes, text_slices
from churnflow.session import run_folder

BREAKS = byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
WORD = ~(BREAKS | np.isin(np.arange(256), [0x20, 0x09]))
SUMMARIES = "part int, keys binary, counts binary"
PHRASES = "lang string, phrase string, n long"
MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE = 4 << 20
BYTES_PER_PART = 32 << 20
# Counters in a summary for each one that the threshold asks for; more of them make the estimates closer.
SPARE = 4
MERGED_AT_ONCE = 1 << 20
FILTER_BITS = 1 << 28
CHUNK_BITS = 1 << 20


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of a slice of texts, and which of them follow each other directly within a piece."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        raw, starts = string_bytes(texts)
        raw = lower_ascii(raw)
        words, first, _, owner = find_words(raw, starts, WORD[raw])
        coded = words.dictionary_encode()
        self.dictionary = coded.dictionary.to_pylist()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.langs = sorted(set(langs))
        self.lang = np.searchsorted(self.langs, np.array(langs, dtype=object))[owner].astype(np.int64)
        piece = np.cumsum(BREAKS[raw], dtype=np.int32)[first]
        self.joined = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.dictionary), np.uint64, len(self.dictionary))
        seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs), np.uint64, len(self.langs))
        self.keys = _mix(hashes[self.codes] ^ seeds[self.lang])

    def grow(self, at: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases of ``size`` words at ``at`` with one more word each, where their piece has one: which, where, and their keys."""
        more = np.flatnonzero(at + size < len(self.codes))
        more = more[self.joined[at[more] + size - 1]]
        return more, at[more], _mix(keys[more] + _mix(self.keys[at[more] + size]))


def parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def filter_place(part: np.ndarray | int, keys: np.ndarray, bits: int) -> np.ndarray:
    """Bit of the survivor filter for each 32-bit key of a partition."""
    return (_mix(keys.astype(np.uint64) + np.uint64(1) + (np.asarray(part).astype(np.uint64) << np.uint64(32))) % np.uint64(bits)).astype(np.int64)


class Survivors:
    """A bitmap of fixed size of the keys that may be frequent. More of them only make it let through more of the others."""

    def __init__(self, parts: int, bitmap: np.ndarray):
        self.parts, self.bitmap = parts, bitmap

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = filter_place(parts_of(keys, self.parts), keys & np.uint64(0xFFFFFFFF), len(self.bitmap) << 3)
        return self.bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def pair_links(words: Words, survivors: Survivors) -> tuple[np.ndarray, np.ndarray]:
    """Where surviving word pairs start, and their keys."""
    _, at, keys = words.grow(np.arange(len(words.codes)), words.keys, 1)
    good = survivors.passes(keys)
    return at[good], keys[good]


def _keys_to_count(words: Words, survivors: Survivors | None, longest: int) -> np.ndarray:
    """Keys of all pairs, or, with the surviving pairs known, of all longer phrases made of them."""
    if survivors is None:
        return words.grow(np.arange(len(words.codes)), words.keys, 1)[2]
    at, keys = pair_links(words, survivors)
    linked, found = np.zeros(len(words.codes) + 1, bool), [np.zeros(0, np.uint64)]
    linked[at] = True
    for size in range(2, longest):
        good = linked[at + size - 1]
        _, at, keys = words.grow(at[good], keys[good], size)
        found.append(keys)
    return np.concatenate(found)


def _count_slices(batches: Iterator[pa.RecordBatch], parts: int, survivors: Broadcast | None, longest: int) -> Iterator[pa.RecordBatch]:
    """For each slice and partition one summary, still exact: 32-bit keys in order, and how often each occurs."""
    for batch in batches:
        for rows, texts in text_slices(batch, limit=SLICE):
            keys = _keys_to_count(Words(texts, rows.column("lang").to_pylist()), survivors and survivors.value, longest)
            # Sorted by partition first, then by key.
            keys, counts = np.unique(parts_of(keys, parts).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF),
                                     return_counts=True)
            cuts = np.searchsorted(keys >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            # Nearly all counts of a slice fit one byte.
            out = [(p, keys[a:b].astype(np.uint32).tobytes(), counts[a:b].astype(np.min_scalar_type(counts[a:b].max())).tobytes())
                   for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                                                 ["part", "keys", "counts"])


class Summary:
    """A Misra-Gries summary of weighted keys that keeps every key which occurs ``least`` times or more.

    It has more counters than the counted mass divided by ``least``. ``lost``
    bounds how much a key's counter, or a missing one, falls short of the true
    count. A cut that would raise it to ``least`` waits until there are more counters.
    """

    def __init__(self, least: int):
        self.least, self.mass, self.lost = least, 0, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.mass += int(counts.sum(dtype=np.int64))
        capacity = SPARE * (self.mass // self.least + 1)
        keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([self.counts, counts]), minlength=len(keys)).astype(np.int64)
        if len(keys) > capacity:
            cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            if self.lost + cut < self.least:
                self.lost += cut
                keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts


def survivors_of_part(least: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that merges one partition's summaries as they come in and returns the filter bits of the
    keys that may occur ``least`` times or more."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part, waiting, size = Summary(least), 0, [], 0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                keys = np.frombuffer(keys.as_buffer(), np.uint32)
                waiting.append((keys, np.frombuffer(counts.as_buffer(), f"<u{counts.as_buffer().size // len(keys)}")))
                size += len(keys)
                if size > MERGED_AT_ONCE:
                    summary.merge(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        kept = summary.keys[summary.counts + summary.lost >= least]
        yield pa.RecordBatch.from_pydict({"place": np.unique(filter_place(part, kept, bits))})

    return merge


def _fill_chunk(group: pa.Table) -> pa.Table:
    """One chunk of the bitmap, with the given bits set."""
    chunk = np.zeros(CHUNK_BITS, np.uint8)
    chunk[group["place"].to_numpy() % CHUNK_BITS] = 1
    return pa.table({"chunk": group["chunk"][:1], "bits": pa.array([np.packbits(chunk, bitorder="little").tobytes()], pa.binary())})


def gather_bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """The bitmap with the bits at ``places`` set. Only the bitmap itself reaches the driver, in chunks."""
    chunks = places.withColumn("chunk", F.expr(f"place div {CHUNK_BITS}")).groupBy("chunk").applyInArrow(
        _fill_chunk, "chunk long, bits binary").collect()
    bitmap = np.zeros((bits // CHUNK_BITS, CHUNK_BITS >> 3), np.uint8)
    for row in chunks:
        bitmap[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _count_phrases(batches: Iterator[pa.RecordBatch], survivors: Broadcast, sizes: range) -> Iterator[pa.RecordBatch]:
    """Counts per slice of all words (as an empty phrase), and of the surviving phrases whose number of words is in ``sizes``."""
    for batch in batches:
        for rows, texts in text_slices(batch, limit=SLICE):
            words = Words(texts, rows.column("lang").to_pylist())
            langs, phrases, counts = [], [], []
            at, keys, size = np.arange(len(words.codes)), words.keys, 1
            name = words.lang * len(words.dictionary) + words.codes
            while True:
                if size in sizes:
                    good = survivors.value.passes(keys)
                    at, keys, name = at[good], keys[good], name[good]
                if not len(at):
                    break
                _, first, name, n = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
                if size in sizes:
                    langs.append(words.lang[at[first]])
                    counts.append(n)
                    phrases += [b" ".join([words.dictionary[w] for w in run]).decode()
                                for run in words.codes[at[first][:, None] + np.arange(size)].tolist()]
                if size == sizes[-1]:
                    break
                # A phrase's exact name is that of the shorter one together with the new word.
                more, at, keys = words.grow(at, keys, size)
                name, size = name[more] * len(words.dictionary) + words.codes[at + size], size + 1
            if 1 not in sizes:
                totals = np.bincount(words.lang, minlength=len(words.langs))
                langs, phrases, counts = [*langs, np.arange(len(totals))], phrases + [""] * len(totals), [*counts, totals]
            lang = np.concatenate([np.zeros(0, np.int64), *langs])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([words.langs[i] for i in lang.tolist()], pa.string()),
                                              "phrase": pa.array(phrases, pa.string()), "n": np.concatenate([lang[:0], *counts])})


def _word_places(batches: Iterator[pa.RecordBatch], parts: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Filter bits of the first and last words of phrases."""
    for batch in batches:
        edges = [w for phrase in batch.column("phrase").to_pylist() for w in (phrase.partition(" ")[0], phrase.rpartition(" ")[2])]
        keys = Words(pa.array(edges, pa.large_string()), [lang for lang in batch.column("lang").to_pylist() for _ in range(2)]).keys
        yield pa.RecordBatch.from_pydict({"place": np.unique(filter_place(parts_of(keys, parts), keys & np.uint64(0xFFFFFFFF), bits))})


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact counts, per language, of all phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Returns lang, phrase (its words joined by spaces) and n, also for the
    single words that start or end such a phrase; the empty phrase has the
    number of all words. Words and pieces are cut as :func:`mine_collocations` says.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PART + 1
    share = lambda bitmap: spark.sparkContext.broadcast(Survivors(parts, bitmap))

    def survivors_among(known: Broadcast | None) -> np.ndarray:
        summaries = texts.mapInArrow(lambda b: _count_slices(b, parts, known, longest), SUMMARIES)
        return gather_bitmap(summaries.groupBy("part").applyInArrow(survivors_of_part(least, filter_bits), "place long"), filter_bits)

    def count(known: Broadcast, sizes: range, name: str) -> DataFrame:
        counted = texts.mapInArrow(lambda b: _count_phrases(b, known, sizes), PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counted.where(F.expr(f"n >= {least} or phrase = ''")).write.parquet(f"{folder}/{name}")
        return spark.read.schema(PHRASES).parquet(f"{folder}/{name}")

    pairs = survivors_among(None)
    phrases = count(share(pairs | survivors_among(share(pairs))), range(2, longest + 1), "phrases")
    edges = phrases.where("phrase != ''").mapInArrow(lambda b: _word_places(b, parts, filter_bits), "place long")
    return phrases.union(count(share(gather_bitmap(edges, filter_bits)), range(1, 2), "words"))


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang) that stick together most.

    A-Z become lower case, and texts are cut at ``.,;:!?`` and line ends into
    pieces, and those at spaces and tabs into words; phrases do not leave their piece.
    A phrase of 2 to ``longest`` words with ``a >= least`` occurrences is cut into
    two parts, which occur ``l`` and ``r`` times among ``n`` words in all. Its score is ``1000 * a * n / (l * r)``,
    rounded down, at the cut where this is lowest (the first of those). A
    phrase that never occurs outside one longer phrase is left out.

    Returns lang, rank, phrase, a, l, r, n and score, by score, then a, both
    descending, then phrase. Null texts are empty, a null language is ``und``,
    repeated rows count each time, and an empty table gives no rows.
    """
    counts = count_phrases(docs, longest, least)
    sizes = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    found = phrases.where("size(words) > 1")
    # If a longer phrase occurs as often, so does the one with just one word more.
    shorter = F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))"))
    covers = found.where("size(words) > 2").select("lang", shorter.alias("part"), "n").select(
        "lang", F.array_join("part", " ").alias("phrase"), "n")
    covers = covers.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    found = found.join(covers, ["lang", "phrase"], "left").where("inside is null or inside < n")
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
                       F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.join(sizes, "lang").withColumn("above", 1000 * wide("a") * wide("total")).withColumn("below", wide("l") * wide("r"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(
        F.expr("above div below").alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    # Each share of a language is cut to its own first rows before the language is ranked as a whole.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", share], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
