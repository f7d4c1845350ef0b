"""WARC archives of web pages, and a Merkle fixity audit of their replicas.

An archive is a set of WARC files with one gzip member per record, plus an
index of each record's file, offset and length. The audit hashes the byte
range of every record into a tree per replica, compares the roots, and goes
down only where they differ, to the records that are damaged.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.session import run_folder

INDEX = "page_id long, url string, file string, ordinal long, offset long, length long"
LEAVES = "file string, node long, page_id long, url string, offset long, length long, hash binary"
RECORDS = "file string, offset long, url string, html string"
FAN_OUT = 64
FILE_BYTES = 64 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path inside it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def warc_record(url: str, html: str, date: str) -> bytes:
    """One compressed ``resource`` record."""
    body = html.encode()
    head = ("WARC/1.0\r\nWARC-Type: resource\r\n"
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, url)}>\r\n"
            f"WARC-Target-URI: {' '.join(url.split())}\r\nWARC-Date: {date}\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def _write_files(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, local = open_store(folder)
    system.create_dir(local, recursive=True)
    out, name, rows = None, "", []
    offset = ordinal = 0
    try:
        for batch in batches:
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset, ordinal = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{local}/{name}", compression=None)
                record = warc_record(url or "", html or "", date)
                out.write(record)
                rows.append((page_id, url, name, ordinal, offset, len(record)))
                offset, ordinal = offset + len(record), ordinal + 1
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(
                    ("page_id", "url", "file", "ordinal", "offset", "length"), map(list, zip(*rows)))))
                rows = []
    finally:
        if out:
            out.close()


def write_warc(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder`` and return their index.

    Null urls and pages are written as empty. A repeated task writes new
    files; those of a lost attempt are in no index.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    rows.mapInArrow(lambda b: _write_files(b, f"{folder}/data", date), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Records of an archive read back by their index: file, offset, url, html."""
    def read(group: pa.Table) -> pa.Table:
        system, local = open_store(folder)
        out = []
        with system.open_input_file(f"{local}/data/{group['file'][0].as_py()}") as source:
            for row in group.select(["file", "offset", "length"]).to_pylist():
                source.seek(row["offset"])
                head, _, body = gzip.decompress(source.read(row["length"])).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                out.append((row["file"], row["offset"], fields["WARC-Target-URI"],
                            body[:int(fields["Content-Length"])].decode()))
        return pa.table(dict(zip(("file", "offset", "url", "html"), map(list, zip(*out)))))

    return index.groupBy("file").applyInArrow(read, RECORDS)


def _leaves(index: DataFrame, folder: str) -> DataFrame:
    """Hash of each indexed byte range; the hash is null where the file is missing."""
    def hashes(group: pa.Table) -> pa.Table:
        system, local = open_store(folder)
        group = group.sort_by("ordinal")
        path = f"{local}/data/{group['file'][0].as_py()}"
        found = [None] * len(group)
        if system.get_file_info(path).type == fs.FileType.File:
            with system.open_input_file(path) as source:
                for i, (offset, length) in enumerate(zip(group["offset"].to_pylist(), group["length"].to_pylist())):
                    source.seek(min(offset, source.size()))
                    found[i] = hashlib.sha256(source.read(length)).digest()
        return group.rename_columns({"ordinal": "node"}).append_column(
            "hash", pa.array(found, pa.binary())).select(["file", "node", "page_id", "url", "offset", "length", "hash"])

    return index.groupBy("file").applyInArrow(hashes, LEAVES)


def _parents(level: DataFrame) -> DataFrame:
    """The next level up: each node hashes its ordered range of ``FAN_OUT`` children."""
    child = F.struct("node", F.coalesce(F.hex("hash"), F.lit("")).alias("hash"))
    return level.groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
        F.unhex(F.sha2(F.concat_ws(",", F.transform(F.sort_array(F.collect_list(child)), lambda c: c["hash"])), 256)).alias("hash"))


def merkle_levels(index: DataFrame, folder: str) -> list[DataFrame]:
    """One replica's hash tree, leaves first, up to one root per file.

    Every level is written, since the audit reads a few of its nodes again.
    """
    spark = index.sparkSession
    place = run_folder(spark, "merkle")
    most = index.agg(F.max("ordinal")).first()[0] or 0
    levels: list[DataFrame] = []
    while not levels or most > 0:
        made = _parents(levels[-1]) if levels else _leaves(index, folder)
        most = most // FAN_OUT if levels else most
        made.write.parquet(f"{place}/{len(levels)}")
        levels.append(spark.read.schema(made.schema).parquet(f"{place}/{len(levels)}"))
    return levels


def audit_replicas(index: DataFrame, first: str, second: str) -> DataFrame:
    """Records whose bytes differ between the replicas of one archive in two folders.

    Both are hashed along the same index, so damage inside a record, a cut
    file and a missing file are all found. Equal replicas give no rows.
    """
    ours, theirs = merkle_levels(index, first), merkle_levels(index, second)
    open_nodes = None
    for mine, other in zip(reversed(ours), reversed(theirs)):
        pair = mine.withColumn("parent", F.floor(F.col("node") / FAN_OUT))
        if open_nodes is not None:
            pair = pair.join(open_nodes, ["file", "parent"], "left_semi")
        pair = pair.join(other.select("file", "node", F.col("hash").alias("other_hash")), ["file", "node"])
        differing = pair.where(~F.col("hash").eqNullSafe(F.col("other_hash")))
        open_nodes = differing.select("file", F.col("node").alias("parent"))
    return differing.select(
        "page_id", "url", "file", "offset", "length", F.hex("hash").alias("first_sha256"),
        F.hex("other_hash").alias("second_sha256"))
