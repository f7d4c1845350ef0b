"""Benchmark passages, frequent phrases and the Merkle manifest, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnflow.llm import collocations, decontamination, manifest
from churnflow.session import let_workers_import

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key long, digest long, n long, spans long, part long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chance = random.Random(5)
    words = "The cat sat on a Mat über 42 x-ray don't été".split()
    made = [" ".join(chance.choices(words, k=chance.randint(1, 60))) + chance.choice([".", " , end", "\n\tline"]) for _ in range(120)]
    return made + made[:4] + [None, "", "  \t ", "...", "cat", "cat " * 70_000, "　\x00 cat\x0bsat"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Those texts with a clash of extra column names, nulls in every column but the id, and one row repeated."""
    let_workers_import(spark)
    rows = [(i, t, [None, "", "de", "en", "en", "en"][i % 6], None if i % 7 else "a", i if i % 5 else None, 1, 2, 3, 4, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4], DOCS).repartition(5)


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_text_equals_brute_force(spark, docs, texts, block_bytes):
    items = [(i, t) for i, t in enumerate([*texts[5:40:3], "CAT!", "sat on", None, "", "- -", "cat " * 12])] + [(0, texts[5]), (None, "cat")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_text(docs, benchmark, 4, block_bytes).collect()
    cut = lambda t: list(re.finditer(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t)))
    windows = defaultdict(set)
    for item, text in items:
        own = [w.group() for w in cut(text)]
        for run in runs(own, min(4, len(own))) if own and item is not None else ():
            windows[run].add(str(item))
    assert len(found) == docs.count()
    for row in found:
        words = cut(texts[row.doc_id])
        names, hit, held = [w.group() for w in words], set(), set()
        for size in range(1, 5):
            for at, run in enumerate(runs(names, size)):
                if run in windows:
                    hit |= set(range(at, at + size))
                    held |= windows[run]
        assert (row.n_words, row["items"]) == (len(words), sorted(held))
        assert {i for s in row.spans for i in range(s.first, s.stop)} == hit
        data = (texts[row.doc_id] or "").encode()
        for span in row.spans:
            assert data[span.begin:span.end].decode().lower().startswith(names[span.first])
            assert data[span.begin:span.end].decode().lower().endswith(names[span.stop - 1])


def test_nothing_matches_an_empty_benchmark_and_an_empty_table_gives_no_rows(spark, docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_text(docs, empty).where("size(spans) > 0 or size(items) > 0").isEmpty()
    assert decontamination.find_benchmark_text(docs.limit(0), empty).isEmpty()


def brute_force_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, run) for size in range(1, 6) for run in runs(words, size))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = {(lang, part) for (lang, run), a in frequent.items() for size in range(2, len(run)) for part in runs(list(run), size)
              if a >= frequent[lang, part]}
    ranked = defaultdict(list)
    for (lang, run), a in frequent.items():
        if (lang, run) not in inside:
            score, k = min((1000 * a * sizes[lang] // (counts[lang, run[:k]] * counts[lang, run[k:]]), k) for k in range(1, len(run)))
            ranked[lang].append((-score, -a, " ".join(run).encode(), counts[lang, run[:k]], counts[lang, run[k:]]))
    return sorted((lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score)
                  for lang, found in ranked.items() for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("least, top", [(3, 2000), (12, 7)])
def test_collocations_equal_brute_force(docs, least, top):
    found = sorted(tuple(r) for r in collocations.mine_collocations(docs, least=least, top=top).collect())
    assert found and found == brute_force_phrases([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, top)


def test_a_filter_that_lets_much_through_changes_nothing(docs):
    count = lambda bits: sorted(map(tuple, collocations.count_phrases(docs, least=20, filter_bits=bits).collect()))
    assert count(1 << 20) == count(1 << 28)


def test_an_empty_table_has_no_phrases(docs):
    assert collocations.mine_collocations(docs.limit(0)).isEmpty()


def test_summaries_never_lose_a_frequent_key():
    chance = np.random.default_rng(1)
    summary, true = collocations.Summary(150), Counter()
    for _ in range(30):
        keys, counts = np.unique((chance.zipf(1.4, 900) % 5000).astype(np.uint32), return_counts=True)
        summary.merge(keys, counts)
        true.update(dict(zip(keys.tolist(), counts.tolist())))
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert 0 < summary.lost < 150 and len(kept) < len(true) / 2
    assert all(kept.get(k, 0) <= n <= kept.get(k, 0) + summary.lost for k, n in true.items())


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_brute_force(docs, height):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    claimed = F.when(F.col("doc_id") % 3 == 0, manifest.row_digest([*columns[:4], F.lower("text")]))
    found = manifest.prove_rows(docs.select("doc_id", "lang", manifest.row_digest(columns).alias("digest"), claimed.alias("claimed")),
                                "doc_id", "lang", height=height).collect()
    leaf = lambda row: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups = defaultdict(list)
    for row in sorted(docs.select(columns).collect(), key=lambda r: r.doc_id):
        groups[row.lang].append(row)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: levels_over([leaf(r) for r in groups[g]]) for g in names}
    top = levels_over([trees[g][-1][0] for g in names])
    expected = []
    for number, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            folded, siblings = trees[name][0][place], []
            if row.doc_id % 3 == 0:
                folded = leaf([*row[:4], row.text and row.text.lower()])
            for tree, at in ((trees[name], place), (top, number)):
                for level in tree[:-1]:
                    run, slot = level[at // 8 * 8:at // 8 * 8 + 8], at % 8
                    siblings += run[:slot] + run[slot + 1:]
                    folded = digest(*run[:slot], folded, *run[slot + 1:])
                    at //= 8
            expected.append((row.doc_id, trees[name][0][place], trees[name][-1][0], top[-1][0], digest(*siblings), folded))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_an_empty_table_has_no_proofs(docs):
    rows = docs.limit(0).select("doc_id", "lang", F.lit("").alias("digest"), F.lit("").alias("claimed"))
    assert manifest.prove_rows(rows, "doc_id", "lang").isEmpty()
