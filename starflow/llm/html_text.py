"""Main text of web pages.

A page is parsed into its text blocks in order.  Each block becomes a vector
of its tag path (element names, classes and ids of everything around it) and
its hashed words, and a recurrent labeller that reads the whole page decides
which blocks are the article.

The labeller is trained on pages laid out at random from known parts, such as
articles, menus, notices and reader comments, so that it needs no labelled
corpus; training takes seconds and gives the same model each time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.block_labeller import BlockLabeller, pad, train
from starflow.llm.windows import slices
from starflow.session import read_table

PATH_FEATURES, WORD_FEATURES = 512, 96
TRAINING_PAGES = 600

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as text of the page.
_HIDDEN = frozenset("head script style noscript template svg iframe object textarea select".split())
#: Elements that can stand in a page's head; any other ends it, as text does.
_IN_HEAD = frozenset("head base basefont bgsound link meta title script style noscript noframes template".split())
#: Elements that stand inside a line of text; all others end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph, which needs no end tag.
_END_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())
_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"\w+")


class _Blocks(HTMLParser):
    """Collects (tag path, text, characters in links) of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.parts: list[str] = []
        self.path: tuple[str, ...] = ()
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.path, text, self.linked))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        """A head and a body need no tags of their own."""
        if self.open and self.open[-1][0] == "head":
            self._close("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag not in _INLINE:
            self.end_block()
            if tag in _END_PARAGRAPH and any(t == "p" for t, _ in self.open):
                self._close("p")
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
                self._close(tag)
            if tag == "body":
                self._close("head")
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        names = tuple(f"{kind}:{n}" for kind, value in attrs if kind in ("class", "id", "role")
                      for n in _NAME.findall((value or "").lower()))
        self.open.append((tag, (tag, *names)))
        self.hidden += tag in _HIDDEN
        self.links += tag == "a"

    def _close(self, tag: str) -> None:
        if any(t == tag for t, _ in self.open):
            while True:
                last = self.open.pop()[0]
                self.hidden -= last in _HIDDEN
                self.links -= last == "a"
                if last == tag:
                    return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.hidden:
            return
        if not self.parts:
            self.path = tuple(n for _, names in self.open for n in names)
        elif self.path[-1:] == () and data.strip():
            self.path = tuple(n for _, names in self.open for n in names)
        self.parts.append(data)
        self.linked += len(data) if self.links else 0


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order; white space is one space, and
    character references are decoded."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=1 << 17)
def _slot(text: str, n: int) -> int:
    return zlib.crc32(text.encode(errors="replace")) % n


def block_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A vector for each block: tag path, hashed words, length and links."""
    x = np.zeros((len(blocks), PATH_FEATURES + WORD_FEATURES + 3), dtype=np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, (path, text, linked) in zip(x, blocks):
        if path not in paths:
            paths[path] = [_slot(name, PATH_FEATURES) for name in path]
        row[paths[path]] = 1
        words = _WORD.findall(text.lower())
        if words:
            counts = np.bincount([_slot(word, WORD_FEATURES) for word in words], minlength=WORD_FEATURES)
            row[PATH_FEATURES:PATH_FEATURES + WORD_FEATURES] = counts / len(words)
        row[-3:] = np.log1p(len(words)) / 5, linked / max(1, len(text)), text[-1] in ".!?"
    return x


def _layout(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A page made up of random words in known parts, and whether each of its
    blocks is main text."""
    out, labels = [], []
    pick = lambda names: str(rng.choice(names.split()))
    words = lambda low, high: " ".join("".join(rng.choice(list("aeioustrnlmd"), rng.integers(1, 9)))
                                       for _ in range(rng.integers(low, high)))

    def put(html: str, *marks: int) -> None:
        out.append(html)
        labels.extend(marks)

    def paragraphs(n: int, mark: int) -> None:
        for _ in range(n):
            form = rng.integers(8)
            text = words(1, 60) + pick(". . . ! ?")
            if form == 0:
                put(f"<{(h := pick('h2 h3 h4'))}>{words(1, 8)}</{h}>", mark)
            elif form == 1:
                put(f"<ul><li>{text}</li><li>{text}</li></ul>", mark, mark)
            elif form == 2:
                put(f"<p><b>{text}<br>", mark)
            elif form == 3:
                put(f"<blockquote>{text}</blockquote>", mark)
            elif form == 4:
                put(f'<p>{words(1, 20)} <a href="/">{words(1, 4)}</a> {text}</p>', mark)
            else:
                put(f"<p>{text}</p>", mark)

    def part(kind: str) -> None:
        if kind == "menu":
            tag, n = pick("nav nav ul div"), int(rng.integers(2, 9))
            put(f'<{tag} class="{pick("menu nav navigation links breadcrumb")}"><ul>' if tag != "nav" or rng.integers(2) else "<nav><ul>")
            put("".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(n)) + f"</ul></{tag}>", *[0] * n)
        elif kind == "box":
            name = pick("ad ad ad ads advert advertisement banner promo sponsored sponsor cookie consent notice alert newsletter "
                        "subscribe popup modal share social related recommended sidebar widget disclaimer")
            tag = pick("div div section aside")
            put(f'<{tag} {pick("class class id")}="{name}">')
            put(words(1, 30) + pick(". .") if rng.integers(3) else f"<p>{words(2, 30)}.</p>", 0)
            put(f"</{tag}>")
        elif kind == "aside":
            put("<aside>"), paragraphs(int(rng.integers(1, 4)), 0), put("</aside>")
        elif kind == "form":
            put(f'<form><label>{words(1, 4)}</label><input name="q"><button>{words(1, 3)}</button></form>', 0, 0)
        elif kind == "comments":
            tag = pick("section div ol")
            put(f'<{tag} {pick("id class")}="{pick("comments comments comment-list responses replies discussion")}">')
            for _ in range(rng.integers(1, 5)):
                put(f'<div class="{pick("comment comment reply comment-body")}">'), paragraphs(int(rng.integers(1, 3)), 0), put("</div>")
            put(f"</{tag}>")

    def some(kinds: str, most: int) -> None:
        for _ in range(rng.integers(0, most + 1)):
            part(pick(kinds))

    put("<html><head><title>x</title></head><body>")
    if rng.integers(2):
        put(f'<header{pick("| |class=header |id=top").replace("|", " ")}>{words(1, 8)}</header>', 0)
    some("menu menu box box form", 4)
    tag = pick("article article article main div section")
    name = pick("content article post entry story article-body main-content text")
    put(f"<{tag}>" if tag in ("article", "main") and rng.integers(3) else f'<{tag} {pick("class id")}="{name}">')
    if rng.integers(8):
        put(f"<h1>{words(1, 12)}</h1>", 1)
    for _ in range(rng.integers(1, 4)):
        paragraphs(int(rng.integers(0, 8)), 1)
        if not rng.integers(4):
            part(pick("box aside form"))
    put(f"</{tag}>")
    some("comments box aside menu form", 3)
    if rng.integers(6):
        put(pick("<footer> <footer> <div|class=footer>").replace("|", " "))
        put(f"{words(1, 20)}" if rng.integers(2) else f"<p>{words(1, 20)}.</p>", 0)
        put("</footer>" if rng.integers(2) else "")
    return "".join(out), labels


def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 11) -> BlockLabeller:
    """A labeller trained on random layouts."""
    rng, x, y = np.random.default_rng(seed), [], []
    while len(x) < pages:
        html, labels = _layout(rng)
        blocks = text_blocks(html)
        if blocks and len(blocks) == len(labels):
            x.append(block_vectors(blocks)), y.append(np.array(labels, dtype=np.float32))
    return train(x, y)


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page, one line per block."""
    blocks = [text_blocks(html) for html in pages]
    texts = [""] * len(pages)
    # pages of like length together, so that little is padded
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        n = max(1, min(64, 20_000 // len(blocks[order[min(63, len(order) - 1)]])))
        some, order = order[:n], order[n:]
        keep = labeller.label(*pad([block_vectors(blocks[i]) for i in some])) >= 0.5
        for i, marks in zip(some, keep):
            texts[i] = "\n".join(text for (_, text, _), on in zip(blocks[i], marks) if on)
    return texts


def extract_texts(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the page's main text.

    Null and empty pages, and pages without main text, give empty text.  Pages
    are read whole, however broken their markup is.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*others).withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in slices(whole, html_col)):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 pa.array(main_texts(batch.column(html_col).to_pylist(), labeller), pa.string())], names=[*others, "text"])

    return pages.select(*others, html_col).mapInArrow(run, schema)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_texts(pages, trained_labeller()).withColumn("n_chars", F.length("text").cast("long"))
