"""Similarity join of documents by the Jaccard similarity of their word shingles.

Sets that could be similar at all are first found by their rarest shingles:
similar sets always share one of them. Sets that share one are compared by
sketches, a few bits for each shingle, which never rule out a similar set but
tell apart texts that have only a passage in common. A token-group
matrix then decides inside each family of sets that are left: similar sets form small
groups with a stored token union, the overlap of a set with a union bounds
its overlap with every member, and only groups that qualify are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.arrays import starts_of, string_bytes, text_slices
from churnflow.llm.components import connected_components, tile_labels
from churnflow.llm.host_rules import BLANKS
from churnflow.llm.id_filter import split_by_ids
from churnflow.session import run_folder

SETS = "doc_id long, n_shingles long, set_key binary, keys array<long>, sketch binary"
CLASSES = "set_key binary, set_id long, size long, sketch binary"
# A block of a family holds about so many sets and shingles at most; every set is sent once for each block.
BLOCK_SETS = 800
BLOCK_SHINGLES = 2_000_000
TILE_SLICE = 4 << 20
GROUP_SETS = 32
COLUMNS = 4096
KEYS_AT_ONCE = 1 << 20
CELLS = 1 << 22
RANGES = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as 64-bit hashes in ascending order,
    back to back, and where each text's set starts (one more than texts).

    Words are runs of visible characters with A-Z in lower case. A text with
    fewer words than ``size`` has its whole word sequence as its only shingle.
    """
    raw, starts = string_bytes(texts)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    visible = ~BLANKS[raw]
    filled = np.diff(starts) > 0
    begins, ends = visible.copy(), visible.copy()
    begins[1:] &= ~visible[:-1]
    begins[starts[:-1][filled]] = visible[starts[:-1][filled]]
    ends[:-1] &= ~visible[1:]
    ends[starts[1:][filled] - 1] = visible[starts[1:][filled] - 1]
    first, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(starts_of(stop - first)), pa.py_buffer(raw[visible])])
    words = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    codes = hashes[words.indices.to_numpy()]
    owner = np.searchsorted(starts, first, side="right") - 1
    counts = np.bincount(owner, minlength=len(texts))
    word_starts = starts_of(counts)
    at = np.flatnonzero(np.arange(len(codes)) + size <= word_starts[owner + 1])
    found, owners = np.zeros(len(at), np.uint64), owner[at]
    for i in range(size):
        found = _mix(found ^ codes[at + i])
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = counts[short] > i
        whole[more] = _mix(whole[more] ^ codes[word_starts[short[more]] + i])
    found, owners = np.concatenate([found, whole]), np.concatenate([owners, short])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], starts_of(np.bincount(owners[new], minlength=len(texts)))


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """About how many sets hold the shingles of each of ``CELLS`` hash ranges, counted over all texts.

    Every task counts into one array of fixed size. The arrays are added up range by
    range as they stream in, so neither the tasks nor the result grow with the table.
    """
    width = CELLS // RANGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch):
                cells, more = np.unique(_cells(shingle_sets(texts, size)[0]), return_counts=True)
                counts[cells] += more
        # Small counts take few bytes each once the empty upper halves are compressed.
        found = [(i, part.tobytes()) for i, part in enumerate(np.minimum(counts, 65535).astype("<u2").reshape(RANGES, width)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int32()), pa.array([c for _, c in found], pa.binary())],
                                         ["range", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("range").to_pylist(), batch.column("counts").to_pylist()):
                sums.setdefault(i, np.zeros(width, np.int64))
                sums[i] += np.frombuffer(counts, "<u2")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())],
                                         ["range", "counts"])

    kind = "range int, counts binary"
    total = np.zeros((RANGES, width), np.int64)
    for i, counts in docs.select("text").mapInArrow(count, kind).repartition("range").mapInArrow(add, kind).collect():
        total[i] = np.frombuffer(counts, np.int64)
    return total.ravel()


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles // np.uint64(2 ** 64 // CELLS)).astype(np.int64)


def rare_shingles(shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, as many as leave fewer than ``percent`` per cent of it, and where each set's start.

    Similar sets share at least ``percent`` per cent of either. With all shingles in one
    order, the first one that they share is therefore among these of both sets,
    whatever the order. Rare ones first keeps apart texts that share only common passages.
    """
    sizes = np.diff(starts)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((counts[_cells(shingles)], owners))  # stable: equal counts stay in hash order
    chosen = np.where(sizes > 0, sizes + (-sizes * percent) // 100 + 1, 0)
    first = np.arange(len(shingles)) - starts[owners] < chosen[owners]
    return shingles[order[first]].view(np.int64), starts_of(chosen)


def sketches(shingles: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A bit string for each set: every shingle flips one bit, so two sets differ in at least as many shingles as bits.

    It has two to four bits for each shingle, at least 256, in a power of two: folding a longer one in half gives the shorter one.
    """
    sizes = np.diff(starts)
    bits = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 256))).astype(np.int64)
    begins = starts_of(bits)
    at = np.repeat(begins[:-1], sizes) + (shingles & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    flipped = np.packbits((np.bincount(at, minlength=begins[-1]) & 1).astype(bool), bitorder="little")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(begins // 8), pa.py_buffer(flipped)]).cast(pa.binary())


def _sets(batches: Iterator[pa.RecordBatch], size: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            shingles, starts = shingle_sets(texts, size)
            runs = zip(starts[:-1].tolist(), starts[1:].tolist())
            keys, ends = rare_shingles(shingles, starts, counts, percent)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "n_shingles": np.diff(starts),
                 "set_key": pa.array([xxhash.xxh3_128_digest(shingles[a:b].tobytes()) if b > a else None for a, b in runs], pa.binary()),
                 "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys)), "sketch": sketches(shingles, starts)})


def thin_keys(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of fewer ``keys`` that connect the same ids; ``ids`` ascend and have ``counts`` keys each.

    Every key keeps its smallest id. Any other id keeps one of the keys that
    it shares with the same smallest id, chosen by hash, so that a key that
    very many ids hold is passed on about once.
    """
    place = np.argsort(keys, kind="stable")
    keys, owners = keys[place], np.repeat(ids, counts)[place]
    head = np.ones(len(keys), bool)
    head[1:] = keys[1:] != keys[:-1]
    low = owners[np.flatnonzero(head)][np.cumsum(head) - 1]
    rest = np.flatnonzero(owners != low)
    rest = rest[np.lexsort((_mix(keys[rest].view(np.uint64) ^ owners[rest].view(np.uint64)), low[rest], owners[rest]))]
    new = np.ones(len(rest), bool)
    new[1:] = (owners[rest[1:]] != owners[rest[:-1]]) | (low[rest[1:]] != low[rest[:-1]])
    return place[np.concatenate([np.flatnonzero(head), rest[new]])]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each slice of the sets, with equal sets taken once."""
    for batch in batches:
        ends = np.cumsum(batch.column("keys").value_lengths().to_numpy())
        cuts = np.flatnonzero(np.diff(ends // KEYS_AT_ONCE)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            rows = batch.slice(begin, end - begin).sort_by("doc_id")
            first = {key: i for i, key in reversed(list(enumerate(rows.column("set_key").to_pylist())))}
            rows = rows.take(pa.array(sorted(first.values()), pa.int64()))
            counts = rows.column("keys").value_lengths().to_numpy()
            ids, sizes = (np.repeat(rows.column(c).to_numpy(), counts) for c in ("doc_id", "n_shingles"))
            yield pa.RecordBatch.from_arrays([rows.column("keys").flatten(), pa.array(ids), pa.array(sizes)], ["key", "id", "size"])


def _runs(keys: DataFrame, percent: int) -> DataFrame:
    """``keys`` with a ``run`` number: sorted by size, the sets of one key fall apart where the next one
    is too large to be similar to the one before it, and so to all smaller ones.
    """
    by_size = Window.partitionBy("key").orderBy("size", "id")
    apart = F.coalesce(100 * F.lag("size").over(by_size) < percent * F.col("size"), F.lit(False))
    return keys.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_size))


def near_by_sketch(sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """A number for each set, equal where sets are connected by pairs that may be similar by size and sketch.

    ``sizes`` ascend. A set that is connected once is not compared with the others of its
    number again, so many near copies of one text cost little more than one comparison each.
    """
    words = np.array([len(b) // 8 for b in bits])
    first = {w: int(np.searchsorted(words, w)) for w in np.unique(words).tolist()}
    folded = {w: np.stack([np.bitwise_xor.reduce(np.frombuffer(b, "<u8").reshape(-1, w)) for b in bits[i:]]) for w, i in first.items()}
    numbers, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        number, open_sets, left = left[0], [left[0]], left[1:]
        while open_sets and len(left):
            one = open_sets.pop()
            low, high = -(-percent * sizes[one] // 100), 100 * sizes[one] // percent
            begin, end = np.searchsorted(sizes[left], low), np.searchsorted(sizes[left], high, side="right")
            others = left[begin:end]
            if not len(others):
                continue
            width = int(words[min(one, others[0])])
            rows, skipped = folded[width], first[width]
            apart = np.bitwise_count(rows[others - skipped] ^ rows[one - skipped]).sum(axis=1, dtype=np.int64)
            # Similar sets differ in at most this share of the shingles of both.
            near = (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[one])
            numbers[others[near]] = number
            open_sets += others[near].tolist()
            left = np.delete(left, begin + np.flatnonzero(near))
    return numbers


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``group``, cut anew so that no group is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        if not len(groups):
            continue
        cut = int(np.searchsorted(groups, groups[-1]))
        if held and (cut or held[-1].column("group")[0].as_py() != groups[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A key for all sets of a group that may be similar by their sketches, thinned among sets of one size."""
    for table in _whole_groups(batches):
        groups, ids, sizes = (table[c].to_numpy() for c in ("group", "id", "size"))
        bits = table["sketch"].to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        numbers = np.concatenate([a + near_by_sketch(sizes[a:b], bits[a:b], percent) for a, b in zip(cuts, cuts[1:])])
        shared = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
        shared = shared[np.argsort(ids[shared], kind="stable")]
        ids, sizes = ids[shared], sizes[shared]
        keys = _mix(groups[shared].view(np.uint64) ^ _mix(numbers[shared].astype(np.uint64)))
        if len(ids):
            kept = thin_keys(*np.unique(ids, return_counts=True), _mix(keys ^ _mix(sizes.view(np.uint64))).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(a[kept]) for a in (keys.view(np.int64), ids, sizes)], ["key", "id", "size"])


def near_sets(keys: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of the ``keys`` (key, id, size) that are left, under new names, once sketches have told their sets apart.

    Near copies share many keys, so each group of sets is compared once, whatever the number of its keys.
    """
    groups = _runs(keys, percent).groupBy("key", "run").agg(F.sort_array(F.collect_set("id")).alias("ids")).where("size(ids) > 1")
    members = groups.select("ids").distinct().select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))
    sketched = members.join(classes.select(F.col("set_id").alias("id"), "size", "sketch"), "id")
    return sketched.repartition("group").sortWithinPartitions("group", "size", "id").select("group", "id", "size", "sketch").mapInArrow(
        lambda b: _near(b, percent), "key long, id long, size long")


def related_sets(keys: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets that share a key and may be similar by their sizes."""
    runs = _runs(keys, percent)
    low = F.min("id").over(Window.partitionBy("key", "run"))
    return runs.withColumn("low", low).where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()


def similar_in_tile(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right``, by a token-group matrix over ``right``."""
    sizes = [np.array([len(s) for s in side], dtype=np.int64) for side in (left, right)]
    order = np.lexsort(([int(s[0]) for s in right], [int(s[len(s) // 2]) for s in right]))
    groups = [order[i:i + GROUP_SETS] for i in range(0, len(order), GROUP_SETS)]
    # Only tokens on both sides can be shared; they are taken in slices, so that the matrices stay small.
    tokens = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
    held = []
    for side, count in zip((left, right), sizes):
        flat, owner = np.concatenate(side), np.repeat(np.arange(len(side)), count)
        at = np.searchsorted(tokens, flat)
        good = at < len(tokens)
        good[good] = tokens[at[good]] == flat[good]
        by = np.argsort(at[good], kind="stable")
        held.append((at[good][by], owner[good][by]))

    def cells(side: int, start: int) -> np.ndarray:
        at, owner = held[side]
        a, b = np.searchsorted(at, (start, start + COLUMNS))
        out = np.zeros((len(sizes[side]), COLUMNS), dtype=np.float32)
        out[owner[a:b], at[a:b] - start] = 1
        return out

    slices = range(0, len(tokens), COLUMNS)
    bound = np.zeros((len(left), len(groups)), dtype=np.float32)
    for start in slices:
        members = cells(1, start)
        bound += cells(0, start) @ np.stack([members[g].max(axis=0) for g in groups]).T
    # Similar sets share at least ``percent`` of either, so a smaller overlap with the union rules a group out.
    opened = 100 * bound >= percent * sizes[0][:, None]
    rows, columns = np.flatnonzero(opened.any(axis=1)), np.sort(np.concatenate([np.zeros(0, np.int64)] + [
        g for g, some in zip(groups, opened.any(axis=0)) if some]))
    shared = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for start in slices if len(rows) else ():
        shared += cells(0, start)[rows] @ cells(1, start)[columns].T
    union = sizes[0][rows][:, None] + sizes[1][columns][None, :] - shared
    similar = np.zeros((len(left), len(right)), dtype=bool)
    similar[np.ix_(rows, columns)] = 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)
    return similar


def _links(tile: pa.Table, size: int, percent: int) -> pa.Table:
    """Links in one tile, as the smallest set that each of its sets is connected to."""
    ids, own = tile["set_id"].to_numpy(), tile["own_block"].to_numpy()
    sets = []
    for batch in tile.to_batches():
        for _, texts in text_slices(batch, limit=TILE_SLICE):
            shingles, starts = shingle_sets(texts, size)
            sets += [shingles[i:j] for i, j in zip(starts[:-1].tolist(), starts[1:].tolist())]
    first, second = tile["left_block"][0].as_py(), tile["right_block"][0].as_py()
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    if not len(left) or not len(right):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    linked = similar_in_tile([sets[i] for i in left], [sets[i] for i in right], percent)
    rows, columns = tile_labels(linked, ids[left], ids[right])
    found = np.unique(np.stack([np.concatenate([ids[left], ids[right]]), np.concatenate([rows, columns])]), axis=1)
    found = found[:, found[0] != found[1]]
    return pa.table({"a": found[0], "b": found[1]})


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are similar, directly or through others.

    Two sets link if their intersection holds at least ``percent`` per cent of
    their union. Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable. Null and blank texts link with nothing. Rows without a
    doc_id are left out. Equal sets are compared once, whatever their number.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard")
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    counts = count_shingles(rows, size)
    rows.mapInArrow(lambda b: _sets(b, size, percent, counts), SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}/sets")

    filled = sets.where("set_key is not null")
    filled.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.max("n_shingles").alias("size"), F.first("sketch").alias("sketch")).write.parquet(f"{folder}/classes")
    classes = spark.read.schema(CLASSES).parquet(f"{folder}/classes")
    keys = filled.select("doc_id", "set_key", "n_shingles", "keys").mapInArrow(_keys, "key long, id long, size long")
    pairs = related_sets(near_sets(keys, classes, percent), percent)
    families = connected_components(pairs).join(classes.select(F.col("set_id").alias("id"), "size"), "id")

    # Similar sets are in the same size class or in neighbouring ones, so in a component of more than one block each
    # set meets only those of its own class and the next.
    small = families.groupBy("component").agg(((F.count("*") <= BLOCK_SETS) & (F.sum("size") <= BLOCK_SHINGLES)).alias("small"))
    level = F.floor(F.log("size") / -np.log(percent / 100) + 1e-9) if percent < 100 else F.col("size")
    levels = F.when(F.col("small"), F.array(F.lit(-1).cast("bigint"))).otherwise(F.array(level, level + 1))
    families = families.join(small, "component").withColumn("level", F.explode(levels)).select(
        "id", "size", F.xxhash64("component", "level").alias("family"))
    blocks = families.groupBy("family").agg(F.count("*").alias("sets"), F.sum("size").alias("sizes")).where("sets > 1").select(
        "family", F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("sizes") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    families.join(blocks, "family").groupBy(F.col("id").alias("doc_id")).agg(F.collect_list(F.struct(
        "family", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))).alias("places")).write.parquet(
            f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    # Texts are sent, not their shingles: they are smaller and compress well.
    members = split_by_ids(rows, chosen, "doc_id")[0].join(chosen, "doc_id").select(F.col("doc_id").alias("set_id"), "text", F.explode("places").alias("p")).select(
        "set_id", "text", "p.family", F.col("p.block").alias("own_block"), F.explode(F.expr("sequence(0, p.blocks - 1)")).alias("other"))
    tiles = members.select("family", F.least("own_block", "other").alias("left_block"), F.greatest("own_block", "other").alias("right_block"),
                           "set_id", "own_block", "text").groupBy("family", "left_block", "right_block")
    links = tiles.applyInArrow(lambda t: _links(t, size, percent), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "set_id")
    reached = classes.select("set_key", "set_id").join(found, "set_id", "left").select(
        "set_key", F.coalesce("component", "set_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(reached, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
