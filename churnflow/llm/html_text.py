"""Main text of web pages, by a linear-chain conditional random field over DOM leaf blocks.

A page becomes the sequence of its text blocks. Each block is described by
the tags and class names of its ancestors and by a few traits of its text;
the field learns from labelled pages which blocks belong to the article and
how such blocks follow each other, and Viterbi decoding labels a new page.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.arrays import starts_of

TEXTS = "page_id long, url string, text string, n_chars long"
MAX_LABELLED = 200
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style noscript template svg iframe textarea select object canvas audio video".split())
# Its end tag may be left out: a head ends where text or any element but these begins.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCK = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead title tr ul""".split())
# Elements whose text is never part of an article, for labelling pages that mark their article.
ASIDE = set("nav header footer aside form button menu dialog".split())
# Made-up layouts for training: containers of the article, and of everything else.
ARTICLE_IN = ["article", "main", "div .content", "div .post", "div .entry", "section .article", "div .story main",
              "div .article article", "td .text", "div .body article", "main section", "div"]
OTHER_IN = ["nav ul li", "header div", "header nav li", "footer", "footer div", "aside", "aside div", "div .ad", "div .ads",
            "div .advert", "div .advertisement", "div .sponsored", "div .banner", "div .promo", "div .sidebar",
            "div .menu li", "div .navigation li", "div .breadcrumb", "form", "form div", "form button", "div .newsletter form",
            "div .cookie", "div .cookie .notice", "div .notice", "div .consent", "div .popup", "dialog", "div .related li",
            "div .share", "div .social", "div .footer", "div .header", "div .copyright", "div .subscribe", "div .login form"]
COMMENTS_IN = ["div .comments", "section .comments", "div .comments div .comment", "ol .comments li", "ul .comment-list li .comment",
               "div .comment", "section .comments article .comment", "div .replies", "div .disqus", "div .discussion"]


@dataclass
class Block:
    text: str
    ancestors: frozenset[str]
    linked: int = 0  # characters inside links


@dataclass
class _Blocks(HTMLParser):
    """Cuts a page into text blocks at block-level tags; hidden elements and comments leave no text."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1][1] if self.open else frozenset(), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.open.pop()
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK:
            self.flush()
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt") and self.open and self.open[-1][0] == tag:
                self.open.pop()
        if tag not in VOID:
            names = {f".{n}" for k, v in attrs if k in ("class", "id", "role") and v
                     for n in v.lower().replace("_", "-").split()}
            names |= {f".{part}" for n in names for part in n[1:].split("-") if part}
            above = self.open[-1][1] if self.open else frozenset()
            self.open.append((tag, above | names | {tag}))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        above = self.open[-1][1] if self.open else frozenset()
        if above.isdisjoint(HIDDEN):
            self.parts.append(data)
            self.linked += len(data) * ("a" in above)


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in page order; a broken page gives what can be read of it."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def traits(block: Block) -> list[str]:
    """Features of a block's own text."""
    size = len(block.text)
    return [f"length {min(9, size.bit_length())}", f"links {4 * min(block.linked, size) // size}",
            f"sentence {block.text[-1] in '.!?:'}", f"sign {'©' in block.text}", "any"]


@dataclass
class BlockField:
    """Feature weights for article blocks and the scores of label pairs."""

    weights: dict[str, float]
    moves: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a whole page, by Viterbi decoding."""
        get, (stay0, start), (end, stay1) = self.weights.get, self.moves[0].tolist(), self.moves[1].tolist()
        best0 = best1 = 0.0
        back = []
        for i, block in enumerate(blocks):
            score = sum(get(f, 0.0) for f in block.ancestors) + sum(get(f, 0.0) for f in traits(block))
            if i:
                from0, from1 = best1 + end > best0 + stay0, best1 + stay1 >= best0 + start
                back.append((from0, from1))
                best0, best1 = max(best0 + stay0, best1 + end), max(best0 + start, best1 + stay1)
            best1 += score
        labels = [best1 > best0] if blocks else []
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return labels[::-1]


def marked_page(blocks: list[Block]) -> list[bool] | None:
    """Labels of a page that marks its article with an ``article`` or ``main`` element, else None."""
    labels = [not {"article", "main"}.isdisjoint(b.ancestors) and ASIDE.isdisjoint(b.ancestors)
              and not any("comment" in a for a in b.ancestors) for b in blocks]
    return labels if any(labels) else None


def made_up_page(article: list[str], other: list[str], chance: random.Random) -> tuple[list[Block], list[bool]]:
    """The texts of a labelled page set in another layout, with labels known by construction."""
    home = chance.choice(ARTICLE_IN).split()
    blocks, labels = [], []

    def add(texts: list[str], within: list[str], label: bool) -> None:
        for i, text in enumerate(texts):
            tag = {"h1"} if label and not i else chance.choice([{"p"}, {"p"}, set()])
            links = len(text) * (not label and "li" in within)
            blocks.append(Block(text, frozenset({"html", "body", *within, *tag}), links))
            labels.append(label)

    def extras(most: int, around: list[str] = []) -> None:
        for _ in range(chance.randint(0, most)):
            add(chance.choices(other, k=chance.randint(1, 4)), around + chance.choice(OTHER_IN).split(), False)

    extras(4)
    middle = chance.randint(1, len(article))
    add(article[:middle], home, True)
    if chance.random() < 0.4:
        extras(1, home)
    add(article[middle:], home, True)
    if chance.random() < 0.5:
        around = home if chance.random() < 0.5 else []
        add(chance.choices(article + other, k=chance.randint(1, 4)), around + chance.choice(COMMENTS_IN).split(), False)
    extras(4)
    return blocks, labels


def fit_field(pages: list[tuple[list[Block], list[bool]]], epochs: int = 150, rate: float = 0.1,
              shrink: float = 1e-3) -> BlockField:
    """Maximise the likelihood of the labelled pages by Adam, over all pages side by side.

    Memory follows the number of blocks in all pages: the first blocks of all
    pages come first, then their second ones and so on, with longer pages ahead.
    """
    pages = sorted(pages, key=lambda page: -len(page[0]))
    lengths = np.array([len(b) for b, _ in pages])
    active = [int((lengths > t).sum()) for t in range(lengths.max(initial=0))]
    starts = starts_of(np.array(active, np.int64)).tolist()
    found = [[*b[t].ancestors, *traits(b[t])] for t, n in enumerate(active) for b, _ in pages[:n]]
    truth = np.array([labels[t] for t, n in enumerate(active) for _, labels in pages[:n]], dtype=np.int64)
    names = sorted({f for features in found for f in features})
    place = {f: i for i, f in enumerate(names)}
    held = np.array([place[f] for features in found for f in features], dtype=np.int64)
    counts = np.array([len(features) for features in found])
    first = starts_of(counts)[:-1]
    # Places of every block that has one before it, and of the one before.
    later = np.arange(starts[1], starts[-1])
    earlier = later - np.repeat(active[:-1], active[1:])
    seen = np.bincount(2 * truth[earlier] + truth[later], minlength=4).reshape(2, 2)
    values, mean, square = np.zeros(len(names) + 4), 0.0, 0.0
    for step in range(1, epochs + 1):
        moves = values[-4:].reshape(2, 2)
        scores = np.zeros((len(found), 2))
        scores[:, 1] = np.add.reduceat(values[held], first)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(active)):
            before = ahead[starts[t - 1]:starts[t - 1] + active[t]]
            ahead[starts[t]:starts[t + 1]] += np.logaddexp(before[:, :1] + moves[0], before[:, 1:] + moves[1])
        for t in range(len(active) - 1, 0, -1):
            after = scores[starts[t]:starts[t + 1]] + behind[starts[t]:starts[t + 1]]
            behind[starts[t - 1]:starts[t - 1] + active[t]] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        belief = ahead + behind
        total = np.logaddexp(belief[:, 0], belief[:, 1])
        expected = np.exp(belief[:, 1] - total)
        pairs = np.exp(ahead[earlier][:, :, None] + moves + (scores + behind)[later][:, None, :] - total[later][:, None, None]).sum(axis=0)
        own = np.bincount(held, np.repeat(expected - truth, counts), len(names))
        slope = np.concatenate([own, (pairs - seen).ravel()]) / len(pages) + shrink * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return BlockField(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2))


def train_on_pages(pages: DataFrame, max_labelled: int = MAX_LABELLED) -> BlockField:
    """Train on up to ``max_labelled`` pages that mark their article, each also in two made-up layouts.

    Pages are learned whole, whatever their length.
    """
    sample = pages.select("page_id", "html").where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(max_labelled)
    chance = random.Random(0)
    examples = []
    for row in sample.collect():
        blocks = page_blocks(row["html"])
        labels = marked_page(blocks)
        if labels:
            examples.append((blocks, labels))
            article = [b.text for b, keep in zip(blocks, labels) if keep]
            other = [b.text for b, keep in zip(blocks, labels) if not keep] or ["Home"]
            examples += [made_up_page(article, other, chance) for _ in range(2)]
    return fit_field(examples or [made_up_page(["A title", "Some text of an article."], ["Home"], chance) for _ in range(200)])


def extract_text(pages: DataFrame, model: BlockField) -> DataFrame:
    """Article text of every row of ``pages`` (page_id, url, html): its blocks in page order, one per line.

    Null and empty pages, and pages without an article, give an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                blocks = page_blocks(html.as_py())
                texts.append("\n".join(b.text for b, keep in zip(blocks, model.label(blocks)) if keep))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                              "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(extract, TEXTS)
