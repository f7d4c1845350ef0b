"""A Merkle manifest: one digest for a whole table, and a proof for every row.

The rows of each group, in key order, are the leaves of a tree in which up
to eight neighbouring digests are hashed into their parent. The groups' top
digests are the leaves of one more tree, whose top is the table's root.

Each parent keeps a copy of its hash state from before each child. To see
what the root becomes if a row changes, the matching state is resumed with
the new digest and the siblings to its right; what lies to the left is never
hashed again.

Trees are built in blocks of neighbouring nodes, one task's work each. Their
tops are the nodes of the next, much smaller tier, and every row's proof is
put together on the way back down.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from churnflow.session import run_folder

FANOUT = 8
LEVELS = 4  # a block holds up to FANOUT ** LEVELS neighbouring nodes
DIGEST = 64  # characters of a SHA-256 digest in hex
PATH = "path array<struct<slot:int,children:string>>, subroot string, root string"
TIER = "grp string, pos long, n long, key string, digest string"
PROOF = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: for each column its size in UTF-8 bytes, a colon and its value as text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node with its children's digests and the hash state from before each of them."""

    __slots__ = ("children", "states", "digest")

    def __init__(self, children: bytes):
        state, self.children, self.states = sha256(), children, []
        for at in range(0, len(children), DIGEST):
            self.states.append(state.copy())
            state.update(children[at:at + DIGEST])
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[:slot * DIGEST] + self.children[(slot + 1) * DIGEST:]

    def fold(self, slot: int, digest: bytes) -> bytes:
        """This node's digest if the child in ``slot`` had another one."""
        state = self.states[slot].copy()
        state.update(digest + self.children[(slot + 1) * DIGEST:])
        return state.hexdigest().encode()


def tree_over(digests: list[bytes], n: int, height: int) -> list[list[Parent]]:
    """Up to ``height`` levels of parents above the nodes of one block, in a group of ``n`` nodes."""
    levels: list[list[Parent]] = []
    while n > 1 and len(levels) < height:
        levels.append([Parent(b"".join(digests[i:i + FANOUT])) for i in range(0, len(digests), FANOUT)])
        digests, n = [p.digest for p in levels[-1]], -(-n // FANOUT)
    return levels


def _nodes(block: pa.Table, height: int) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    block = block.sort_by("pos")
    digests = [d.encode() for d in block["digest"].to_pylist()]
    return block, digests, tree_over(digests, block["n"][0].as_py(), height)


def _top(block: pa.Table, height: int) -> pa.Table:
    """The top of one block, as a node of the next tier."""
    block, digests, levels = _nodes(block, height)
    top = levels[-1][0].digest if levels else digests[0]
    width = FANOUT ** height
    return pa.table({"grp": block["grp"][:1], "pos": [block["pos"][0].as_py() // width], "n": [-(-block["n"][0].as_py() // width)],
                     "key": pa.array([None], pa.string()), "digest": [top.decode()]})


def _place(levels: list[list[Parent]], node: int) -> list[tuple[Parent, int]]:
    """The parents above a node of a block, each with the slot that leads to the node."""
    return [(level[node // FANOUT ** (i + 1)], node // FANOUT ** i % FANOUT) for i, level in enumerate(levels)]


def _paths(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """The way from each node of a block to the root."""
    block, digests, levels = _nodes(block, height)
    top = above.select(["path", "subroot", "root"]).to_pylist()[0]
    ways = [[{"slot": s, "children": p.children.decode()} for p, s in _place(levels, i)] + top["path"] for i in range(len(digests))]
    rows = len(digests)
    return pa.table({"grp": block["grp"], "pos": block["pos"], "key": block["key"], "digest": block["digest"],
                     "path": pa.array(ways, above.schema.field("path").type), "subroot": pa.array([top["subroot"]] * rows, pa.string()),
                     "root": pa.array([top["root"]] * rows, pa.string())})


def _proofs(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Proof of each leaf of a block, and the root that its claimed digest leads to."""
    block, digests, levels = _nodes(block, height)
    top = above.select(["path", "subroot", "root"]).to_pylist()[0]
    upper = [(Parent(step["children"].encode()), step["slot"]) for step in top["path"]]
    upper_siblings = b"".join(p.siblings(s) for p, s in upper)
    proofs, folded = [], []
    for i, claimed in enumerate(block["claimed"].to_pylist()):
        way = _place(levels, i)
        proofs.append(sha256(b"".join([p.siblings(s) for p, s in way]) + upper_siblings).hexdigest())
        digest = claimed.encode() if claimed else digests[i]
        for parent, slot in way + upper:
            digest = parent.fold(slot, digest)
        folded.append(digest.decode())
    rows = len(digests)
    return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": [top["subroot"]] * rows, "root": [top["root"]] * rows,
                     "proof_sha256": proofs, "folded_root": folded})


def number_nodes(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` (grp, key, digest, ...) with their place ``pos`` in their group, by key and digest, and the group's size ``n``."""
    spark = nodes.sparkSession
    order = ["grp", "key", "digest"]
    # Written once, so that the places in the sorted partitions are settled.
    nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(
        f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("part", "grp").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("grp")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("part", "grp", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("size").over(group).alias("n"))
    return rows.join(runs, ["part", "grp"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _by_block(tier: DataFrame, height: int) -> GroupedData:
    return tier.withColumn("block", F.expr(f"pos div {FANOUT ** height}")).groupBy("grp", "block")


def build_tiers(leaves: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """The numbered leaves, the tops of their blocks, the tops of those and so on, up to one node for each group."""
    spark = leaves.sparkSession
    tiers = [number_nodes(leaves, f"{folder}/leaves")]
    while len(tiers) == 1 or not tiers[-1].where("n > 1").isEmpty():
        _by_block(tiers[-1].select("grp", "pos", "n", "digest"), height).applyInArrow(lambda t: _top(t, height), TIER).write.parquet(f"{folder}/{len(tiers)}")
        tiers.append(spark.read.schema(TIER).parquet(f"{folder}/{len(tiers)}"))
    return tiers


def _descend(tier: DataFrame, above: DataFrame, height: int, step: Callable[[pa.Table, pa.Table, int], pa.Table],
             schema: str) -> DataFrame:
    above = above.select("grp", F.col("pos").alias("block"), "path", "subroot", "root").groupBy("grp", "block")
    return _by_block(tier, height).cogroup(above).applyInArrow(lambda nodes, top: step(nodes, top, height), schema)


def prove_rows(rows: DataFrame, key: str, group: str, digest: str = "digest", claimed: str = "claimed",
               height: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and return each row's proof against it.

    ``digest`` is the row's SHA-256 in hex and ``claimed`` another one to
    test in its place, or null for the same. Within a group rows are ordered by
    ``key`` (any type that sorts; null first), equal keys by digest; groups by their text in UTF-8 byte order, null first.
    Returns the key, the row's ``leaf``, its group's ``subroot``, the ``root``,
    ``proof_sha256`` over all siblings on the way up, and ``folded_root``, the root that the claimed digest leads to.
    Repeated rows are leaves of their own. An empty table has no rows and no root.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "manifest")
    # A leading mark tells a null group from an empty one and sorts it first.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("grp"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.col(claimed).alias("claimed"))
    # Sorting reads its input twice, so the rows are hashed before it.
    leaves.write.parquet(f"{folder}/digests")
    tiers = build_tiers(spark.read.schema(leaves.schema).parquet(f"{folder}/digests"), f"{folder}/rows", height)
    groups = build_tiers(tiers[-1].select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest"), f"{folder}/groups", height)

    paths = groups[-1].select("grp", "pos", F.array().cast("array<struct<slot:int,children:string>>").alias("path"),
                              F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    step = f"grp string, pos long, key string, digest string, {PATH}"
    for tier in groups[-2::-1]:
        paths = _descend(tier.select("grp", "pos", "n", "key", "digest"), paths, height, _paths, step)
    paths = paths.select(F.col("key").alias("grp"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    for tier in tiers[-2:0:-1]:
        paths = _descend(tier, paths, height, _paths, step)
    kind = rows.schema[key].dataType.simpleString()
    return _descend(tiers[0], paths, height, _proofs, f"key {kind}, {PROOF}").withColumnRenamed("key", key)
