"""Main text of web pages by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelcart.llm.labelled_pages import labelled_page
from reelcart.llm.tables import read_texts

#: Elements inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title textarea select svg math iframe object canvas".split())
#: Elements that hold one paragraph or line, so that the element around them says more.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd figcaption center font".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open or closed element: the one around it, and how many elements of each kind lie directly in it."""

    __slots__ = ("parent", "kind", "kinds")

    def __init__(self, parent: Element | None, kind: str):
        self.parent, self.kind, self.kinds = parent or self, kind, {}
        self.parent.kinds[kind] = self.parent.kinds.get(kind, 0) + 1

    def alike(self) -> int:
        """How many elements beside this one, itself included, have its tag and names."""
        return self.parent.kinds[self.kind]


class Block(NamedTuple):
    """Text between two block-level tags, with the features of the elements around it."""

    text: str
    linked: int
    tag: str
    around: tuple[str, ...]
    element: Element


@lru_cache(maxsize=50_000)
def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = (n for found in _NAMES.findall(attributes) for n in _WORD.findall("".join(found)))
    return (f"in {tag}", *(f"name {n.lower()}" for n in names))


def text_blocks(page: str) -> Iterator[Block]:
    """The leaf blocks of a page in order; white space inside a block becomes one space."""
    open_tags: list[tuple[str, tuple[str, ...], Element]] = [("", (), Element(None, ""))]
    parts: list[str] = []
    at = linked = 0
    in_link = False

    def block() -> Iterator[Block]:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            yield Block(text, linked, *open_tags[-1])
        parts.clear()
        linked = 0

    while found := _TAG.search(page, at):
        if found.start() > at:
            parts.append(page[at: found.start()])
            if in_link:
                linked += found.start() - at
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
        else:
            yield from block()
            in_link = False
            if closing:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                if depth:
                    del open_tags[depth:]
            elif tag not in VOID:
                if open_tags[-1][0] == "p" or open_tags[-1][0] == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                    open_tags.pop()
                _, around, parent = open_tags[-1]
                found = _element_features(tag, attributes)
                open_tags.append((tag, around + tuple(f for f in found if f not in around), Element(parent, " ".join(found))))
    parts.append(page[at:])
    yield from block()


def _shape(block: Block) -> tuple[str, int, bool]:
    """Length class, share of linked text in thirds, and whether the text ends like a sentence."""
    words = block.text.count(" ") + 1
    length = "short" if words < 4 else "line" if words < 12 else "long"
    return length, round(3 * min(1.0, block.linked / len(block.text))), block.text[-1] in ".!?:\"'”»…。！？"


def page_features(blocks: list[Block]) -> list[tuple[str, ...]]:
    """What the model sees of each block of a page.

    This is the elements around it and their names, its own length, links and
    punctuation, and the layout, which needs no names: whether it lies in the
    element that holds most running text, before or after that text, in one of
    several elements that look alike, and what its neighbours are like.
    """
    shapes = [_shape(b) for b in blocks]
    holders = [b.element.parent if b.tag in LINES else b.element for b in blocks]
    prose: dict[Element, float] = {}
    for block, (length, links, sentence), holder in zip(blocks, shapes, holders):
        if length != "short" and sentence and not links:
            for share in (1.0, 0.8, 0.6):
                prose[holder] = prose.get(holder, 0.0) + share * len(block.text)
                holder = holder.parent
    best = max(prose, key=prose.__getitem__, default=None)
    levels = [next((i for i, e in enumerate((h, h.parent, h.parent.parent, h.parent.parent.parent)) if e is best), 9) for h in holders]
    running = [i for i, (level, shape) in enumerate(zip(levels, shapes)) if level < 9 and shape[2] and shape[0] != "short"]
    first, last = (running[0], running[-1]) if running else (0, len(blocks))

    edge = ("none", 0, False)
    found = []
    for i, (block, shape, holder, level) in enumerate(zip(blocks, shapes, holders, levels)):
        length, links, sentence = shape
        before, after = shapes[i - 1] if i else edge, shapes[i + 1] if i + 1 < len(shapes) else edge
        side = "above" if i < first else "below" if i > last else "amid"
        alike = min(3, max(holder.alike(), holder.parent.alike()))
        found.append((
            *block.around, f"tag {block.tag}", f"links {links}", f"{length} {sentence}", f"{length} {block.tag}", "any",
            f"level {level} {side}", f"level {level} alike {alike}", f"{side} {length} {links}",
            f"before {before[0]} {before[1]}", f"after {after[0]} {after[1]}", f"sign {'©' in block.text}"))
    return found


class MainTextModel:
    """Conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, pages: list[list[tuple[tuple[str, ...], int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4):
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]
        squares: Counter = Counter()
        order = random.Random(1)
        for _ in range(rounds):
            for page in order.sample(pages, len(pages)):
                slopes = self._slopes(page)
                for name, slope in slopes.items():
                    slope -= decay * self._get(name)
                    squares[name] += slope * slope
                    self._add(name, rate * slope / math.sqrt(squares[name] + 1e-8))

    def _get(self, name) -> float:
        return self.steps[name[0]][name[1]] if isinstance(name, tuple) else self.weights.get(name, 0.0)

    def _add(self, name, change: float) -> None:
        if isinstance(name, tuple):
            self.steps[name[0]][name[1]] += change
        else:
            self.weights[name] = self.weights.get(name, 0.0) + change

    def score(self, found: tuple[str, ...]) -> float:
        """How much the features speak for main text."""
        get = self.weights.get
        return sum([get(f, 0.0) for f in found])

    def _slopes(self, page: list[tuple[tuple[str, ...], int]]) -> Counter:
        """Gradient of the log-likelihood of the page's labels, by the forward-backward algorithm."""
        chances = [(1.0, math.exp(min(30.0, self.score(found)))) for found, _ in page]
        step = [[math.exp(s) for s in row] for row in self.steps]
        forward, backward = [], [(1.0, 1.0)]
        last = None
        for chance in chances:
            now = [chance[y] * (1.0 if last is None else last[0] * step[0][y] + last[1] * step[1][y]) for y in (0, 1)]
            total = sum(now)
            last = (now[0] / total, now[1] / total)
            forward.append(last)
        for chance in reversed(chances[1:]):
            after = backward[-1]
            now = [sum(step[y][z] * chance[z] * after[z] for z in (0, 1)) for y in (0, 1)]
            backward.append((now[0] / sum(now), now[1] / sum(now)))
        backward.reverse()
        slopes: Counter = Counter()
        for i, (found, label) in enumerate(page):
            both = [f * b for f, b in zip(forward[i], backward[i])]
            surprise = label - both[1] / sum(both)
            for name in found:
                slopes[name] += surprise
            if i:
                pairs = {(y, z): forward[i - 1][y] * step[y][z] * chances[i][z] * backward[i][z] for y in (0, 1) for z in (0, 1)}
                total = sum(pairs.values())
                for pair, weight in pairs.items():
                    slopes[pair] += (pair == (page[i - 1][1], label)) - weight / total
        return slopes

    def decode(self, blocks: list[tuple[str, ...]]) -> list[int]:
        """The most likely labels of a page's blocks, by the Viterbi algorithm."""
        (a, b), (c, d) = self.steps
        other, main, came = 0.0, self.score(blocks[0]) if blocks else 0.0, []
        for found in blocks[1:]:
            came.append((int(main + c > other + a), int(main + d > other + b)))
            other, main = max(other + a, main + c), max(other + b, main + d) + self.score(found)
        labels = [int(main > other)] if blocks else []
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """The blocks of main text, joined by one space."""
        blocks = list(text_blocks(page or ""))
        return " ".join(b.text for b, main in zip(blocks, self.decode(page_features(blocks))) if main)


def label_blocks(pieces: list[tuple[str, bool]]) -> list[tuple[tuple[str, ...], int]]:
    """Features and labels of the blocks of a page given as labelled pieces."""
    marked = "".join(re.sub(r"(^|>)([^<]+)", "\\1\\2\x02", piece) if main else piece for piece, main in pieces)
    blocks = list(text_blocks(marked))
    found = page_features([b._replace(text=b.text.replace("\x02", "") or "-") for b in blocks])
    return [(f, int("\x02" in b.text)) for f, b in zip(found, blocks)]


@lru_cache(maxsize=1)
def train_main_text(pages: int = 2000, seed: int = 1) -> MainTextModel:
    """Fit the model on labelled example pages."""
    draw = random.Random(seed)
    return MainTextModel([label_blocks(labelled_page(draw)) for _ in range(pages)])


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    ``text`` is the article without menus, page headers and footers, sidebars,
    notices, adverts, forms and reader comments; it is empty for NULL or empty
    pages and where nothing is main text. Other columns are ignored.
    """
    known = pages.sparkSession.sparkContext.broadcast(model)
    key = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [known.value.main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string, n_chars bigint")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_texts(spark, base_dir, "pages"), train_main_text())
