"""The corpus operators on small made-up rows, against brute force, round trips and the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from churnflow.llm import (chunk_encoding, host_rules, html_text, jaccard_join, packing, passage_dedup, token_files, toxicity,
                           vector_join, warc)
from churnflow.llm.components import connected_components
from churnflow.llm.encoding import TextEncoder, tokenizer_path

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, sign long, block long"
WORDS = "the of Alpha beta, gamma. delta über été niño x1 ### don't 42".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, empty and odd ones."""
    chance = random.Random(3)
    base = [" ".join(chance.choices(WORDS, k=chance.randint(1, 90)) + [str(i)] * 2) for i in range(40)]
    near = [b.replace("beta,", "BETA,", 1) + " end" * (i % 3) for i, b in enumerate(base[:15])]
    passage = " ".join(chance.choices(WORDS, k=30))
    shared = [f"{i} before {passage} after {i}" for i in range(6)]
    odd = [None, "", " ", "  two  spaces \n\n here ", "a", "é" * 60, "\u3000wide\x1c", "<|endoftext|> x", "y " * 3000]
    return base + near + base[:5] + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Those texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, i, 0) for i, t in enumerate(texts)], DOCS).repartition(5)


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    encoder = TextEncoder(tokenizer_path(name), max_bytes=10_000)
    for some in (texts, texts[::-1], texts[:1]):
        values = [t or "" for t in some]
        ids, starts = encoder.encode(pa.array(values, pa.large_string()))
        expected = [e.ids for e in encoder.tokenizer.encode_batch(values, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected


@needs_tokenizers
def test_long_texts_without_spaces_do_not_pile_up_in_memory():
    encoder, chance = TextEncoder(tokenizer_path("byte_bpe_50k.json"), max_bytes=1 << 20), random.Random(8)
    for _ in range(20):
        texts = ["".join(chance.choices("日本語の文章を書く", k=2000)) for _ in range(30)]
        ids, starts = encoder.encode(pa.array(texts, pa.large_string()))
        assert encoder.held < 2 << 20 and encoder.kept.used < 1 << 18
        for i in (0, 29):
            assert ids[starts[i]:starts[i + 1]].tolist() == encoder.tokenizer.encode(texts[i], add_special_tokens=False).ids


@needs_tokenizers
def test_chunks_encode_exactly_and_decode_back(spark, docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = TextEncoder(path).tokenizer
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in chunk_encoding.encode_and_decode(docs, path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha(",".join(map(str, ids)))
        assert row.decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False))


@needs_tokenizers
def test_token_files_hold_all_documents_in_order(docs, texts, scratch):
    manifest = token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_path("byte_bpe_50k.json"), 2)
    rows = token_files.read_token_spans(manifest).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]


@needs_tokenizers
def test_packing_fills_sequences_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 128).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places)][:-1]
        assert sum(p[1] for p in places) <= 128
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len(by) <= -(-sum(r.length for r in rows) // 128) + 2


def test_suffix_order_equals_plain_sorting():
    chance = random.Random(0)
    for n in range(60):
        text = np.array([chance.randint(1, 3) for _ in range(n)], dtype=np.int64)
        assert passage_dedup.suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_dense_ranks_of_small_and_large_numbers():
    chance = np.random.default_rng(4)
    for most in (1, 7, 300, 10 ** 12):
        values = chance.integers(0, most, 60)
        assert passage_dedup.dense_ranks(values).tolist() == np.unique(values, return_inverse=True)[1].tolist()


@pytest.mark.parametrize("length", [1, 3, 8, 13, 50])
def test_earliest_holders_for_every_length(length):
    chance = np.random.default_rng(length)
    raw = chance.integers(97, 99, 900).astype(np.uint8)
    raw[400:600] = raw[:200]
    sizes, docs = np.array([300, 100, 200, 300]), np.array([7, 3, 5, 1])
    parts = np.split(raw, np.cumsum(sizes)[:-1])
    strings = [(i, p[a:a + length].tobytes()) for i, p in enumerate(parts) for a in range(len(p) - length + 1)]
    first: dict[bytes, int] = {}
    for i, string in strings:
        first[string] = min(first.get(string, 9), int(docs[i]))
    owner, holder = passage_dedup.earliest_holders(raw, sizes, docs, length)
    assert owner.tolist() == [i for i, _ in strings] and holder.tolist() == [first[s] for _, s in strings]


def test_repeated_passages_equal_brute_force(docs, texts):
    found = {r.doc_id: r for r in passage_dedup.remove_repeats(docs, 50).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, part in enumerate(own):
            if part in seen:
                gone[j:j + 50] = b"1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (sum(map(bool, gone)), hashlib.sha256(kept).hexdigest()), i


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_jaccard_join_equals_brute_force(docs, texts, size, percent):
    found = {r.doc_id: r for r in jaccard_join.join_similar(docs, size, percent).collect()}
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, label)]


def test_pipeline_stages_with_a_repeated_row(spark):
    unique = lambda name: " ".join(f"{name}{i}" for i in range(40))
    passage = unique("shared")
    first, second = f"{unique('a')} A{passage}", f"{unique('b')} B{passage}C {unique('c')}"
    rows = [(1, "x", first, len(first))] + [(2, "y", second, len(second))] * 3
    rows += [(3, None, None, None), (4, "z", passage, len(passage)), (None, "n", "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int")
    once = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, once), key=repr) == sorted(set(rows), key=repr)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    left = f"{unique('b')} BC {unique('c')}"
    found = sorted(map(tuple, cut.collect()), key=repr)
    assert found == sorted([rows[0], *[(2, "y", left, len(left))] * 3, rows[4], rows[6]], key=repr)


def test_documents_are_dropped_without_shuffling_the_kept_texts(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.host_rules, "judge_documents", lambda docs: docs.selectExpr("doc_id", "doc_id != 7 as kept"))
    rows = [(i, f"text {i}") for i in range(200)] + [(7, "again"), (8, "again"), (None, "no id"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([r for r in rows if r[0] != 7], key=str)
    kept.write.format("noop").mode("overwrite").save()
    # One branch of the plan, the one of surely kept rows, has no join by id.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("LeftAnti") == 1


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_every_pair_at_the_bound_shares_a_rare_shingle(percent):
    chance = np.random.default_rng(4)
    counts = chance.integers(0, 4, jaccard_join.CELLS)
    for shared in np.repeat([1, 3, 9, 12, 40, 100], 200).tolist():
        other = shared * (100 - percent) // percent
        cut = int(chance.integers(0, other + 1))
        hashes = chance.integers(0, 1 << 64, shared + other, dtype=np.uint64)
        sets = [np.sort(np.delete(hashes, np.s_[a:b])) for a, b in ((shared, shared + cut), (shared + cut, shared + other))]
        sizes = np.array([0, *(len(s) for s in sets)])
        rare, starts = jaccard_join.rare_shingles(np.concatenate(sets), np.array([0, *sizes.cumsum()]), counts, percent)
        assert starts[1] == 0 and len(np.intersect1d(rare[:starts[2]], rare[starts[2]:]))


def test_shingles_are_counted_over_all_texts(docs, texts):
    counts = jaccard_join.count_shingles(docs, 3)
    shingles, _ = jaccard_join.shingle_sets(pa.array([t or "" for t in texts], pa.large_string()), 3)
    expected = np.bincount((shingles // np.uint64(2 ** 64 // jaccard_join.CELLS)).astype(np.int64), minlength=jaccard_join.CELLS)
    assert (counts == expected).all()


def test_thinned_keys_connect_the_same_ids():
    def groups(pairs):
        label = {i: i for _, i in pairs}
        for _ in label:
            low = {}
            for part, i in pairs:
                low[part] = min(low.get(part, label[i]), label[i])
            for part, i in pairs:
                label[i] = min(label[i], low[part])
        return label

    draw = np.random.default_rng(3)
    for most in (3, 40, 400):
        counts = draw.integers(0, 5, 60)
        counts[0] = 1
        ids, parts = np.arange(60, dtype=np.int64) * 7, draw.integers(-most, most, counts.sum())
        full = list(zip(parts.tolist(), np.repeat(ids, counts).tolist()))
        thin = [full[i] for i in jaccard_join.thin_keys(ids, counts, parts)]
        assert set(thin) <= set(full) and groups(thin) == groups(full)


def test_sets_of_one_key_fall_apart_by_size(spark):
    rows = [(7, 1, 100), (7, 5, 125), (7, 3, 156), (7, 2, 300), (7, 4, 374), (7, 9, 1000), (8, 9, 1000), (8, 4, 374)]
    links = jaccard_join.related_sets(spark.createDataFrame(rows, "key long, id long, size long"), 80)
    assert {tuple(r) for r in links.collect()} == {(5, 1), (3, 1), (4, 2)}


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sketches_part_texts_with_one_passage_in_common_but_no_similar_sets(percent):
    chance = np.random.default_rng(5)
    for shared in [1, 3, 9, 40, 130, 700, 3000]:
        other = shared * (100 - percent) // percent
        core, own = chance.integers(0, 1 << 64, shared, dtype=np.uint64), chance.integers(0, 1 << 64, other, dtype=np.uint64)
        passage = [np.append(core[:shared // 5], chance.integers(0, 1 << 64, shared, dtype=np.uint64)) for _ in range(4)]
        sets = sorted([np.append(core, own[:other // 2]), np.append(core, own[other // 2:]), *passage], key=len)
        bits = jaccard_join.sketches(np.concatenate(sets), np.array([0, *np.cumsum([len(x) for x in sets])])).to_pylist()
        found = jaccard_join.near_by_sketch(np.array([len(x) for x in sets]), bits, percent)
        similar = [i for i, x in enumerate(sets) if np.isin(core, x).all()]
        assert len(similar) == 2 and len(set(found[similar])) == 1
        assert percent == 50 or shared < 9 or len(set(found)) == 5


def test_groups_stay_whole_when_batches_are_cut_anew():
    groups = np.repeat([-4, 0, 1, 5, 9], [3, 1, 7, 2, 4])
    for rows in (1, 2, 3, 5, 17):
        batches = [pa.record_batch({"group": groups[i:i + rows]}) for i in range(0, len(groups), rows)]
        tables = [t["group"].to_pylist() for t in jaccard_join._whole_groups(iter(batches)) if len(t)]
        assert sum(tables, []) == groups.tolist() and all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))


def test_tables_without_words_have_no_similar_documents(spark):
    rows = [(1, None), (2, " "), (3, "")]
    for some in (rows, []):
        found = jaccard_join.join_similar(spark.createDataFrame(some, "doc_id long, text string")).collect()
        assert sorted(map(tuple, found)) == [(i, 0, i) for i, _ in some]


def test_components_of_a_chain_and_of_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)}
    assert connected_components(chain.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    chance = np.random.default_rng(1)
    base = chance.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + chance.normal(size=(30, 16)) * 0.1), base[0], base[0] * 3]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in vector_join.join_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert sum(found[i].n_links for i in range(len(vectors))) >= 0.98 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(len(vectors)))
    assert all(found[i].kept and not found[i].n_links for i in range(len(vectors), len(rows)))


def test_links_found_from_one_side_count_for_both(spark, monkeypatch):
    fit = vector_join.fit_index
    monkeypatch.setattr(vector_join, "CELL_VECTORS", 4)
    monkeypatch.setattr(vector_join, "fit_index", lambda *a: vector_join.MultiIndex(fit(*a).codes, 0.02))
    chance = np.random.default_rng(2)
    base = chance.normal(size=(200, 16))
    vectors = np.concatenate([base, base + chance.normal(size=base.shape) * 0.15])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_join.join_vectors(rows).collect()}
    pairs = [(found[i].n_links, found[i + 200].n_links) for i in range(200) if found[i + 200].component_id == i]
    assert len(pairs) > 50 and set(pairs) == {(1, 1)}


def test_host_rules_count_and_judge(spark):
    good = " ".join(f"word{i}" for i in range(20))
    rows = [(i, good, "good") for i in range(9)] + [(9, "a b c d e " * 4, "good")]
    rows += [(i, "short", "bad") for i in range(10, 40)] + [(40, good, "bad"), (41, None, None), (42, f"{good}\n{good}\n#", None)]
    out = {r.doc_id: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0].kept and not out[9].kept and out[9].n_repeat_words == 20
    assert not out[40].base_failed and not out[40].kept
    assert out[41].base_failed and out[41].n_words == 0
    assert (out[42].n_dup_lines, out[42].n_symbols) == (1, 1)


def test_toxicity_finds_unseen_forms():
    chance = random.Random(0)
    # Made-up insults stand for toxic words.
    text = lambda bad: " ".join(chance.choices(WORDS, k=40) + [f"grumblo{chance.choice('abcdefgh')}"] * bad)
    labels = np.array([i % 4 == 0 for i in range(400)])
    model = toxicity.train([text(2 * int(t)) for t in labels], labels)
    scores = model.score(pa.array([text(0), text(0) + " grumblozz grumbloyy", "", " "], pa.large_string()))
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3]


def test_page_text_of_marked_and_unmarked_articles():
    chance = random.Random(0)
    article = ["Title", "Yes.", "No more", "A short line.", "A longer sentence of the text is here, with more words."]
    other = ["Home", "Log in", "© 2026", "We use cookies.", "Read our letter every week, and never miss a story again."]
    model = html_text.fit_field([html_text.made_up_page(article, other, chance) for _ in range(200)])
    for tag in ("article", "main"):
        page = (f"<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><{tag}><h1>A &amp; B</h1>"
                f"<p>One  <b>bold</b>\n line.<script>x</script><p>Two.</{tag}><div class='comments'><p>I agree.</p></div><footer>© me</footer>")
        blocks = html_text.page_blocks(page)
        assert [b.text for b, keep in zip(blocks, model.label(blocks)) if keep] == ["A & B", "One bold line.", "Two."]
    assert html_text.page_blocks(None) == [] and model.label([]) == []


@pytest.mark.parametrize("start", ["<body>", "", "<img src='a.png'>", "<body class='x'><br>"])
def test_page_text_without_a_closed_head(start):
    page = (f"<html><head><title>T</title><meta charset='utf-8'><noscript><img src='b'>off</noscript>{start}"
            "<article><p>Let <math><mi>x</mi></math> be 1.</article>")
    assert [(b.text, "article" in b.ancestors) for b in html_text.page_blocks(page)] == [("Let x be 1.", True)]
    assert [b.text for b in html_text.page_blocks("<head><title>T</title>\nPlain text<p>More")] == ["Plain text", "More"]


def test_page_text_learns_the_end_of_long_pages(spark):
    body = "".join(f"<p>Paragraph {i}.</p>" for i in range(250))
    page = f"<body><article>{body}</article><div class='colophon'>Set in lead.</div>"
    model = html_text.train_on_pages(spark.createDataFrame([(i, page) for i in range(3)], "page_id long, html string"))
    assert model.weights[".colophon"] < 0


def test_archive_round_trip_and_audit(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", f"<p>{i} é</p>\r\n\r\n") for i in range(150)] + [(150, None, None)],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_warc(pages, f"{scratch}/a")
    assert {(r.url, r.html) for r in warc.read_warc(index, f"{scratch}/a").collect()} == {(r.url or "", r.html or "") for r in pages.collect()}
    assert warc.audit_replicas(index, f"{scratch}/a", f"{scratch}/a").count() == 0
    os.makedirs(f"{scratch}/b/data")
    hit = index.where("page_id = 77").first()
    for name in os.listdir(f"{scratch}/a/data"):
        if not name.startswith("."):
            data = bytearray(open(f"{scratch}/a/data/{name}", "rb").read())
            if name == hit.file:
                data[hit.offset + 20] ^= 1  # damage made for the test
            open(f"{scratch}/b/data/{name}", "wb").write(data)
    assert [r.page_id for r in warc.audit_replicas(index, f"{scratch}/a", f"{scratch}/b").collect()] == [77]
