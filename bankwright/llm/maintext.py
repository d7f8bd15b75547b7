"""Extract a page's main text by tag-path ratios.

Every stretch of text on a page hangs on a path of tags from the root.  Text
of an article keeps to a few paths that hold much text and punctuation per
occurrence and few links; menus and notices spread little text over many.
Each path's ratios are smoothed with those of its neighbours in the same
article or under the same parent and fused into one score.  Paths that reach a
share of the best show where the content is; the part of the page that holds
them is then kept, with its headings, lists and tables, however short.  Lists
that hold nothing but links have no text of their own and go, also there.
Menus, footers and the like never compete, and readers' comments only where a
page has little else.  Names of a class, id or role, and forms, are weaker
signs: they count against an element only if most of the text lies outside
elements with such signs.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from .frames import with_arrow_columns

# Share of the best path's score that a content path reaches at least.
THRESHOLD = 0.15

# A tag ends before the next one starts, quoted values aside, so an open tag never reads on to the end of the page.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|select|iframe|svg|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*)({_ATTRIBUTES})>"
    r"|<[!?/][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?]")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("head nav aside footer button dialog menu".split())
# Words in a class, id or role that can name page furniture.
_FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer header login "
    "menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that leave the meaning of such a name as it is: "top-banner" is a banner, "banner-ships" need not be.
_NEUTRAL = frozenset(
    "area bar block bottom box btn button buttons container content entry form global group icons inner item items js left link links list main "
    "media outer page post posts primary right secondary section site slot text top unit widgets wrap wrapper".split()
)
_ARTICLE = frozenset(("article", "main"))
_COMMENTS = frozenset("comment comments replies reply".split())
# Share of the text outside comments from which it, and not the comments, is what a page without articles is about.
LEAST_OUTSIDE_COMMENTS = 0.1
# Share of its usual score that a path outside articles keeps for each element whose name holds a furniture word.
DOUBTED = 0.1
# Elements that are parts of a text; what stands beside them belongs to the same text.
_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr blockquote pre figure figcaption section header hr".split())


@dataclass(eq=False, slots=True)
class _Element:
    """An open or closed element; what it inherits is kept with it, so no question walks up the page."""

    tag: str
    parent: _Element | None
    number: int = 0
    # Number of the first element after it.
    end: float = float("inf")
    # Numbers of its tag path, and of the one that its text is smoothed with.
    path: int = 0
    near: int = 0
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_title: bool = False
    in_comments: bool = False
    # Elements down to this one that are named as furniture, and those whose names only hold such a word.
    named: int = 0
    doubted: int = 0
    # The nearest element, itself included, that starts a new line; that holds parts of a text; that is a list.
    block: _Element = field(init=False)
    container: _Element = field(init=False)
    list: _Element | None = field(init=False)

    def __post_init__(self) -> None:
        parent = self.parent or self
        self.block = self if self.tag not in _INLINE or not self.parent else parent.block
        self.container = self if self.tag not in _PARTS | _INLINE or not self.parent else parent.container
        self.list = self if self.tag in ("ul", "ol") else self.parent and parent.list

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number < self.end


@dataclass(slots=True)
class _Block:
    element: _Element
    text: str
    linked: int

    @property
    def prose(self) -> int:
        """Characters outside links."""
        return max(len(self.text) - self.linked, 0)


def _signs(tag: str, attributes: str, in_article: bool) -> tuple[int, int, bool]:
    """Whether an element is named as page furniture, whether its name only holds a word for it, and whether it holds comments."""
    if tag == "form":
        return 1, 0, False
    if tag in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6"):
        return 0, 0, False
    doubted = 0
    found = [(kind.lower(), "".join(names).lower()) for kind, *names in _NAMES.findall(attributes)]
    # The id of a section is made from its heading.
    titled = tag in _PARTS or any(kind == "class" and "section" in names.split() for kind, names in found)
    for kind, names in found:
        if kind == "id" and titled:
            continue
        for name in names.split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if not words.isdisjoint(_COMMENTS) and words <= _COMMENTS | _NEUTRAL:
                return 0, 0, True
            if tag not in _ARTICLE and not words.isdisjoint(_FURNITURE):
                # An article's own header holds its title.
                if words <= _FURNITURE | _NEUTRAL and not (in_article and words <= {"header"} | _NEUTRAL):
                    return 1, 0, False
                doubted = 1
    return 0, doubted, False


def _blocks(page: str) -> list[_Block]:
    """Each block of text outside the tags of page furniture, in page order."""
    out: list[_Block] = []
    top = _Element("", None)
    stack = [top]
    open_tags: dict[str, int] = defaultdict(int)
    paths: dict[tuple[int, str], int] = {}
    parts: list[str] = []
    linked = number = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(_Block(stack[-1].block, text, linked))
        parts.clear()
        linked = 0

    def pop() -> _Element:
        element = stack.pop()
        element.end = number + 1
        open_tags[element.tag] -= 1
        return element

    at = 0
    for m in _TOKEN.finditer(page):
        last = stack[-1]
        if m.start() > at and not last.hidden:
            parts.append(page[at : m.start()])
            if last.in_link:
                linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        block = tag not in _INLINE
        if block:
            close_block()
        if m[2]:
            if open_tags[tag] > 0:
                while pop().tag != tag:
                    pass
        elif tag not in _VOID and not m[4].rstrip().endswith("/"):
            # A new block ends an open paragraph, and a new item the one before it.
            around = last.block
            if block and (around.tag == "p" or (around.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"))):
                while pop() is not around:
                    pass
            if tag in ("body", "main"):
                # Neither can lie in furniture, so what is open there was never closed.
                while stack[-1].hidden:
                    pop()
            last = stack[-1]
            named, doubted, comments = _signs(tag, m[4], last.in_article) if m[4] or tag == "form" else (0, 0, False)
            number += 1
            in_article = last.in_article or tag in _ARTICLE
            path = paths.setdefault((last.path, tag), len(paths) + 1) if block else last.path
            element = _Element(
                tag,
                last,
                number=number,
                path=path,
                near=last.near if last.in_article or not block else path if in_article else last.path,
                hidden=last.hidden or tag in _FURNITURE_TAGS or (tag == "header" and not last.in_article),
                in_link=last.in_link or tag == "a",
                in_article=in_article,
                in_title=last.in_title or tag == "h1",
                in_comments=last.in_comments or comments,
                named=last.named + named,
                doubted=last.doubted + doubted,
            )
            stack.append(element)
            open_tags[tag] += 1
    if at < len(page) and not stack[-1].hidden:
        parts.append(page[at:])
    close_block()
    return out


def _usual(blocks: list[_Block], signs: Callable[[_Element], int]) -> int:
    """The fewest signs of furniture within which most of the text lies, or most of the articles' if there are any."""
    articles = [b for b in blocks if b.element.in_article]
    scope = articles if any(b.prose for b in articles) else blocks
    total: dict[int, int] = defaultdict(int)
    for b in scope:
        total[signs(b.element)] += b.prose
    half, reached = sum(total.values()) / 2, 0
    for n in sorted(total):
        reached += total[n]
        if reached >= half:
            return n
    return 0


def _on_content_paths(blocks: list[_Block]) -> list[bool]:
    """For each block whether the score of its tag path reaches a share of the best."""
    # Per path and per neighbourhood: occurrences, characters outside links, punctuation.
    own: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    near: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        marks = len(_PUNCTUATION.findall(b.text))
        for table, key in ((own, b.element.path), (near, b.element.near)):
            n = table[key]
            n[0] += 1
            n[1] += b.prose
            n[2] += marks

    def ratio(n: list[float]) -> float:
        return n[1] / n[0] * (1 + n[2] / n[0])

    # Articles that hold little of the text are teasers, which must not outdo the content.
    weight = 10 if 2 * sum(b.prose for b in blocks if b.element.in_article) >= sum(b.prose for b in blocks) else 1
    usual = _usual(blocks, lambda e: e.doubted)
    scores = []
    for b in blocks:
        smooth = max(ratio(own[b.element.path]), ratio(near[b.element.near]))
        scores.append(smooth * (weight if b.element.in_article else DOUBTED ** max(b.element.doubted - usual, 0)))
    least = THRESHOLD * max(scores)
    return [x >= least for x in scores]


def _without_menus(blocks: list[_Block]) -> list[_Block]:
    """``blocks`` without lists of two or more items whose text is all links."""
    held: dict[_Element, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        if b.element.list:
            n = held[b.element.list]
            n[0] += 1
            n[1] += b.prose
            n[2] += len(b.text)
    menus = {e for e, (n, prose, chars) in held.items() if n > 1 and 10 * prose <= chars}
    return [b for b in blocks if b.element.list not in menus]


def _content(blocks: list[_Block]) -> list[_Block]:
    """The blocks of all articles, and of the smallest element that holds the content outside them."""
    likely = _on_content_paths(blocks)
    kept = [b.element.in_article for b in blocks]
    found = [i for i, b in enumerate(blocks) if likely[i] and not b.element.in_article]
    if found:
        root = blocks[found[0]].element.container
        for i in found:
            while root.parent and not root.holds(blocks[i].element):
                root = root.parent.container
        whole_page = root.tag in ("", "html", "body")
        around = {blocks[i].element.container for i in found}
        for i, b in enumerate(blocks):
            if b.element.in_article or not root.holds(b.element):
                continue
            # With no element to set the content apart, what comes before and after it counts only beside it, and menus do not.
            beside = 2 * b.linked < len(b.text) and b.element.container in around
            kept[i] = not whole_page or found[0] <= i <= found[-1] or likely[i] or beside
    # The title often stands above the element that holds the text.
    first = kept.index(True)
    if not any(k and b.element.in_title for k, b in zip(kept, blocks, strict=True)):
        for i in range(first - 1, -1, -1):
            if blocks[i].element.in_title and 2 * blocks[i].linked < len(blocks[i].text):
                kept[i] = True
                break
    return [b for k, b in zip(kept, blocks, strict=True) if k]


def main_text(page: str | None) -> str:
    """The page's main text, a line per block; empty if there is none."""
    blocks = _blocks(page or "")
    outside = [b for b in blocks if not b.element.in_comments]
    in_articles = any(b.prose and b.element.in_article for b in outside)
    if in_articles or sum(b.prose for b in outside) >= LEAST_OUTSIDE_COMMENTS * sum(b.prose for b in blocks):
        blocks = outside
    usual = _usual(blocks, lambda e: e.named)
    blocks = _without_menus([b for b in blocks if b.element.named <= usual])
    return "\n".join(b.text for b in _content(blocks)) if blocks else ""


def extract_main_text(pages: DataFrame, *, html_column: str = "html", keep: list[str] | None = None, name: str = "text") -> DataFrame:
    """Add each page's main text; a column of that name is replaced.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line break.  A null or empty page, or
    one that is all furniture, gives an empty text.  Broken markup never
    fails: open elements end with the page.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(x.as_py()) for x in batch.column(html_column)], pa.string())]

    return with_arrow_columns(pages, [StructField(name, StringType())], compute, keep)
