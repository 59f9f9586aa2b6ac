"""Main text of web pages by a linear-chain conditional random field.

A page is a row of text blocks. What a block is shows in the elements around it, the
words of their class and id names and the shape of its text; what its neighbours are
helps where that is not enough. The model learns from labelled pages, which
`example_pages` lays out the way sites do, and Viterbi decoding picks the best labels of
each page as a whole.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                   "img small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends when another of its kind begins.
SELF_ENDING = frozenset("dd dt li option p td th tr".split())

_NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SPACE = re.compile(r"\s+")
_COMMENT_END = re.compile("--!?>")


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class _BlockParser(HTMLParser):
    """Collects the text blocks of a page with their features, of `known` ones if given.

    `open` holds each open element with all features from there outwards.
    """

    def __init__(self, known: Container[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known, self.times_open = known, Counter()
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.hidden = self.linked = self.in_link = 0

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            words = text.count(" ") + 1
            shape = {"text:" + ("short" if words < 5 else "line" if words < 20 else "long"),
                     "text:" + ("sentence" if text[-1] in ".!?…\"”'" else "open")}
            if 2 * self.linked > len(text):
                shape.add("text:links")
            self.blocks.append(Block(text, (self.open[-1][1] if self.open else frozenset()) | shape))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.in_link += tag == "a"
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in SELF_ENDING and self.open and self.open[-1][0] == tag:
            self.close_last()
        names = {"in:" + tag}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update("name:" + word.lower() for word in _NAME_WORD.findall(value))
        if self.known is not None:
            names = {name for name in names if name in self.known}
        around = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, around if names <= around else around | names))
        self.times_open[tag] += 1
        self.hidden += tag in HIDDEN

    def close_last(self) -> None:
        tag = self.open.pop()[0]
        self.times_open[tag] -= 1
        self.hidden -= tag in HIDDEN

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        self.end_block()
        if self.times_open[tag]:
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    # A page comes in one piece, so markup that has no end by now has none: it takes the rest.

    def _or_rest(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i):
        return self._or_rest(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._or_rest(super().parse_endtag(i))

    def parse_pi(self, i):
        return self._or_rest(super().parse_pi(i))

    def parse_comment(self, i, report=True):
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Skip a document type or anything else that begins with `<!`."""
        return self._or_rest(self.rawdata.find(">", i)) + 1

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data)


def page_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The visible text blocks of a page in order; white space is single spaces.

    Any text is a page: markup that makes no sense is skipped. With `known`, blocks have
    only features among these.
    """
    parser = _BlockParser(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class PageModel(NamedTuple):
    """Per feature the score of main text over other text, and the scores of a label
    after another, [before][after] with 1 for main text."""

    weights: dict[str, float]
    steps: np.ndarray


# Names that sites give to parts that are not the article, and to parts that are or
# surround it.
OTHER_NAMES = (
    "ad ads advert advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead topbar footer copyright legal sidebar aside widget related recommended popular trending more "
    "share social follow comment comments reply replies discussion responses respond disqus cookie cookies consent "
    "gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search form pagination "
    "pager tags toolbar skip").split()
MAIN_NAMES = "article content main post entry story body text page document prose".split()
OTHER_ELEMENTS = "nav header footer aside form".split()
PLAIN_NAMES = ["", "", " box", " wrap", " inner", " row"]


def example_pages(count: int = 1_000, seed: int = 1) -> Iterator[list[tuple[frozenset[str], int]]]:
    """Labelled pages: (features, label) per block, label 1 for main text.

    Each page has an article in a container that names it or not, with other parts
    before, after and inside. Words are made up, as only the shape of text counts.
    """
    rng = random.Random(seed)

    def text(low: int, high: int, label: int) -> str:
        mark = "\N{PILCROW SIGN}" if label else ""
        return mark + " ".join(["word"] * rng.randint(low, high)) + rng.choice("..!? " if label else ".. ").strip()

    def other() -> str:
        tag, name = rng.choice([*OTHER_ELEMENTS, *["div", "section", "ul"] * 3]), rng.choice(OTHER_NAMES)
        named = f' class="{name}{rng.choice(PLAIN_NAMES)}"' if tag not in OTHER_ELEMENTS or rng.random() < 0.5 else ""
        inner = rng.choice(["<p>{}</p>", "<li><a>{}</a></li>", "{}", "<div><p>{}</p></div>", "<h3>{}</h3>"])
        parts = "".join(inner.format(text(1, rng.choice([3, 12, 60]), 0)) for _ in range(rng.randint(1, 5)))
        return f"<{tag}{named}>{parts}</{tag}>"

    for _ in range(count):
        main = [f"<h1>{text(2, 12, 1)}</h1>"] * rng.randint(0, 1)
        for _ in range(rng.randint(1, 12)):
            tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "td", "pre"])
            main.append(f"<{tag}>{text(1, rng.choice([8, 40, 120]), 1)}</{tag}>")
            if rng.random() < 0.1:
                main.append(other())
        if rng.random() < 0.3:
            main.append(other())
        tag = rng.choice(["article"] * 3 + ["main", "div", "div", "section"])
        name = f' class="{rng.choice(MAIN_NAMES)}{rng.choice(PLAIN_NAMES)}"' if rng.random() < 0.5 else ""
        page = "".join([*(other() for _ in range(rng.randint(0, 3))), f"<{tag}{name}>", *main, f"</{tag}>",
                        *(other() for _ in range(rng.randint(0, 3)))])
        yield [(b.features, int(b.text.startswith("\N{PILCROW SIGN}"))) for b in page_blocks(f"<body>{page}</body>")]


def fit(pages: Iterable[list[tuple[frozenset[str], int]]], rounds: int = 250, penalty: float = 1e-5) -> PageModel:
    """Train on labelled pages by the likelihood of their label sequences."""
    pages = [p for p in pages if p]
    names = sorted({f for page in pages for features, _ in page for f in features})
    index = {name: i for i, name in enumerate(names)}
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), len(names)), dtype=np.float32)
    y, there = np.zeros((longest, len(pages)), dtype=int), np.zeros((longest, len(pages)), dtype=bool)
    for p, page in enumerate(pages):
        for t, (features, label) in enumerate(page):
            x[t, p, [index[f] for f in features]] = 1
            y[t, p], there[t, p] = label, True
    flat, total = x[there], there.sum()
    both = there[1:] & there[:-1]
    true_steps = np.zeros((2, 2))
    np.add.at(true_steps, (y[:-1][both], y[1:][both]), 1)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    mean, spread = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for n in range(1, rounds + 1):
        scores = np.zeros((longest, len(pages), 2))
        scores[there, 1] = flat @ weights
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            came = np.logaddexp(*(forward[t - 1, :, i, None] + steps[i] for i in (0, 1))) + scores[t]
            forward[t] = np.where(there[t, :, None], came, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            goes = backward[t + 1] + scores[t + 1]
            onward = np.logaddexp(*(steps[None, :, i] + goes[:, i, None] for i in (0, 1)))
            backward[t] = np.where(there[t + 1, :, None], onward, 0)
        whole = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        chance = np.exp(forward[..., 1] + backward[..., 1] - whole)
        pairs = np.exp(forward[:-1, :, :, None] + steps + (backward[1:] + scores[1:])[:, :, None, :]
                       - whole[None, :, None, None])[both].sum(axis=0)
        gradient = np.concatenate([(chance - y)[there] @ flat, (pairs - true_steps).ravel()]) / total
        gradient += penalty * np.concatenate([weights, steps.ravel()])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
        weights, steps = weights - change[:-4], steps - change[-4:].reshape(2, 2)
    return PageModel(dict(zip(names, weights.tolist(), strict=True)), steps)


def label_blocks(blocks: list[Block], model: PageModel) -> list[bool]:
    """The most likely labels of a whole page, True for main text."""
    (stay_out, enter), (leave, stay_in) = model.steps.tolist()
    out, inside, choices = 0.0, 0.0, []
    for i, block in enumerate(blocks):
        score = sum(model.weights.get(f, 0.0) for f in block.features)
        if i:
            from_in = inside + leave > out + stay_out, inside + stay_in > out + enter
            out, inside = max(inside + leave, out + stay_out), max(inside + stay_in, out + enter)
            choices.append(from_in)
        inside += score
    labels = [inside > out] if blocks else []
    for from_in in reversed(choices):
        labels.append(from_in[labels[-1]])
    return labels[::-1]


def main_text(html: str, model: PageModel) -> str:
    """The main text of a page, blocks joined by single spaces; empty if there is none."""
    blocks = page_blocks(html, model.weights)
    return " ".join(b.text for b, keep in zip(blocks, label_blocks(blocks, model), strict=True) if keep)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages`, whole pages read.

    A null page has an empty text. Without a model, one is trained on `example_pages`.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or fit(example_pages()))

    @F.arrow_udf("string")
    def text_of(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", shared.value) for page in html], pa.string())

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark, extract_dir: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return extract_main_text(spark.read.parquet(f"{extract_dir}/pages.parquet"))
