"""Quality rules per document and per host.

Each document is judged by simple counts over its words and lines. Failures
are then added up per host, each host's failure rate is shrunk towards the
rate usual for all hosts, and documents of hosts that mostly fail go too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import starts_of, string_bytes, text_slices
from churnflow.session import run_folder

COUNTS = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_RATE = 0.5
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every entry whose value occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts of each text."""
    raw, starts = string_bytes(texts)
    n = len(texts)
    owner_of = lambda at: np.searchsorted(starts, at, side="right") - 1
    visible = ~BLANKS[raw]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    inner = starts[:-1][np.diff(starts) > 0]
    begins[inner] = visible[inner]
    ends = visible.copy()
    ends[:-1] &= ~visible[1:]
    last = starts[1:][np.diff(starts) > 0] - 1
    ends[last] = visible[last]
    first, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = owner_of(first)
    sums = lambda flags: np.diff(starts_of(flags)[starts])
    out = {"n_words": np.bincount(owner, minlength=n), "word_chars": sums(visible & ((raw & 0xC0) != 0x80)),
           "n_symbols": sums(SYMBOLS[raw])}

    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(starts_of(stop - first)), pa.py_buffer(raw[visible])])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeated = np.zeros(len(codes) + WINDOW, dtype=bool)
    if len(codes) >= WINDOW:
        size = len(codes) - WINDOW + 1
        whole = owner[:size] == owner[WINDOW - 1:]
        # A window's key: the text it lies in, mixed with its word codes in order.
        mixed = (owner[:size].astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        for i in range(WINDOW):
            mixed = (mixed ^ codes[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        at = np.flatnonzero(whole)
        twice = at[_repeated(mixed[at])]
        for i in range(WINDOW):
            repeated[twice + i] = True
    out["n_repeat_words"] = np.bincount(owner, weights=repeated[:len(codes)], minlength=n).astype(np.int64)

    lines = pc.split_pattern(texts, "\n")
    of_text = np.repeat(np.arange(n), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    flat = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(flat.dictionary, "[^\\x09-\\x0d ]").to_numpy(zero_copy_only=False)
    line = flat.indices.to_numpy().astype(np.int64)
    has = worded[line] if len(line) else np.zeros(0, bool)
    key = of_text[has] * max(1, len(worded)) + line[has]
    _, once = np.unique(key, return_index=True)
    out["n_dup_lines"] = np.bincount(of_text[has], minlength=n) - np.bincount(of_text[has][once], minlength=n)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "host": rows.column("host"),
                 **{k: counts[k].astype(np.int64) for k in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}})


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Failure rate per ``host`` of ``judged`` (host, base_failed), shrunk by an empirical beta prior.

    The prior's mean and weight come from the mean and variance of the rates
    of all hosts with two or more documents (method of moments), so a host
    with few documents stays near the usual rate. Documents without a host
    form one group, which is never rejected.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.when(F.col("n_docs") > 1, F.col("n_failed") / F.col("n_docs"))
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"),
                      (F.sum("n_failed") / F.sum("n_docs")).alias("overall"))
    mean = F.coalesce("mean", "overall")
    weight = F.coalesce(F.when(F.col("spread") > 0, F.greatest(F.lit(1.0), mean * (1 - mean) / F.col("spread") - 1)),
                        F.lit(10.0))
    prior = prior.select(mean.alias("prior_mean"), weight.alias("prior_weight"))
    # The prior is one row.
    return hosts.crossJoin(F.broadcast(prior)).withColumn(
        "failure_rate", (F.col("n_failed") + F.col("prior_mean") * F.col("prior_weight"))
        / (F.col("n_docs") + F.col("prior_weight"))).withColumn(
        "host_kept", F.col("host").isNull() | (F.col("failure_rate") <= MAX_HOST_RATE))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdicts for every row of ``docs`` (doc_id, text and a host column).

    A document fails by itself with under 10 words, or if over a fifth of its
    words lie in five-word windows that occur twice or more in it. It is kept
    if neither it nor its host fails. Null texts have no words and fail.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col(host).cast("string").alias("host"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Written once, since both the host totals and the result read the counts.
    folder = run_folder(docs.sparkSession, "host-rules")
    rows.mapInArrow(_count, COUNTS).write.parquet(folder)
    judged = docs.sparkSession.read.schema(COUNTS).parquet(folder).withColumn("base_failed", failed)
    verdicts = host_verdicts(judged).where("not host_kept").select("host", F.lit(False).alias("host_kept"))
    return judged.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).drop("host_kept")
