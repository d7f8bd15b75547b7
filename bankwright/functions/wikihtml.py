"""Reading one wiki page: the small per-page helper behind the extraction job.

This module is plain Python on purpose: it runs inside ``mapInArrow`` tasks,
one call per page, and holds no Spark code.  It builds a light element tree
with the standard library's ``html.parser`` and answers the questions the
extraction job asks of a page:

* is there an article container (``div`` whose classes include
  ``mw-parser-output``)?
* the text of the problem section, of the first solution and of the whole
  container, where an image with alt text reads as that alt text (formula
  images carry their LaTeX in ``alt``);
* the images of the problem section, which the job turns into the diagram
  flag with Column expressions.

Tree rules follow what a lenient HTML reader does with broken markup: void
tags never open, an end tag closes back to the nearest open tag of the same
name, a stray end tag is ignored, and text inside ``script``, ``style`` and
``template`` or comments is never page text.

Most markup is plain, and one regular expression reads it several times faster
than the standard parser, which takes over at the first markup that is not.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content, so a start tag does not open them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is code or markup, never page text.
NON_TEXT_TAGS = frozenset(("script", "style", "template"))

CONTAINER_CLASS = "mw-parser-output"
# MediaWiki puts an "[edit]" link inside section headings; it is page chrome, not heading text.
EDIT_LINK_CLASS = "mw-editsection"

# Heading patterns of the problem and of the first solution (matched ignoring case).
PROBLEM_HEADING = r"^Problem(\s+\d+)?$"
SOLUTION_HEADING = r"^Solution(\s+1)?(\s*\(.+\))?$"

_PROBLEM_RE = re.compile(PROBLEM_HEADING, re.IGNORECASE)
_SOLUTION_RE = re.compile(SOLUTION_HEADING, re.IGNORECASE)

# Text up to the next tag or comment, and that tag or comment, where every reader agrees on what it is:
# names of letters and digits, attributes without a value or with one in double quotes, closed scripts and styles.
_ATTRIBUTES = r'((?:[ \t\n]+[a-zA-Z][-a-zA-Z0-9_:]*(?:="[^"]*")?)*)[ \t\n]*'
_PLAIN = re.compile(
    r"([^<]*)<(?:"
    r"/([a-zA-Z][a-zA-Z0-9]*)>"
    rf"|(?!(?i:script|style)[ \t\n/>])([a-zA-Z][a-zA-Z0-9]*){_ATTRIBUTES}(/?)>"
    rf"|(script|style){_ATTRIBUTES}>[^<]*(?:<(?!/\s*(?i:script|style)|!--)[^<]*)*</\6>"
    r"|!--[^<>-]*(?:-[^<>-]+)*-->"
    r"|!(?:DOCTYPE|doctype) [^<>]*>)"
)
_ATTRIBUTE = re.compile(r'([a-zA-Z][-a-zA-Z0-9_:]*)(?:="([^"]*)")?')


class Element:
    """An element with its attributes, which may be given as plain text and are then read when first asked for."""

    __slots__ = ("name", "_attrs", "kids")

    def __init__(self, name: str, attrs: dict | str):
        self.name = name
        self._attrs = attrs
        self.kids: list = []

    @property
    def attrs(self) -> dict:
        if isinstance(self._attrs, str):
            self._attrs = {k.lower(): unescape(v) for k, v in _ATTRIBUTE.findall(self._attrs)}
        return self._attrs

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def elements(self):
        """Child elements (text children skipped)."""
        return [k for k in self.kids if isinstance(k, Element)]

    def descendants(self):
        """Descendant elements in document order, without recursion."""
        stack = list(reversed(self.elements()))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed(el.elements()))


class _ContainerClosed(Exception):
    """Stops the reader once the article container has closed: nothing later can change it."""


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.container: Element | None = None
        self.container_depth: int | None = None

    def read_plain(self, html: str) -> int:
        """Take the page's leading plain markup; returns where it ends."""
        at = 0
        while found := _PLAIN.match(html, at):
            text, closed, opened, attrs, slash, code, _ = found.groups()
            if text:
                self.handle_data(unescape(text))
            if opened:
                self._open(opened.lower(), attrs, push=not slash)
            elif closed:
                self.handle_endtag(closed.lower())
            elif code:
                self._open(code, "", push=False)
            at = found.end()
        return at

    def _open(self, tag: str, attrs, push: bool) -> None:
        el = Element(tag, attrs if isinstance(attrs, str) else {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].kids.append(el)
        if self.container is None and tag == "div" and CONTAINER_CLASS in el.classes():
            self.container = el
            self.container_depth = len(self.stack)
        if push and tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, push=True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, push=False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name == tag:
                del self.stack[i:]
                if self.container_depth is not None and len(self.stack) <= self.container_depth:
                    raise _ContainerClosed
                return

    def parse_marked_section(self, i, report=1):
        # Browsers read any marked section in HTML as a comment; the base class fails on unknown ones.
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        top = self.stack[-1]
        if top.name not in NON_TEXT_TAGS:
            top.kids.append(data)


def parse(html: str) -> _TreeBuilder:
    """Build the tree up to the end of the article container (the footer and menus after it are skipped).

    Once the container's end tag is read, its subtree is final: later
    elements attach to its ancestors, so reading on cannot change any answer.
    """
    builder = _TreeBuilder()
    try:
        builder.feed(html[builder.read_plain(html):])
        builder.close()
    except _ContainerClosed:
        pass
    return builder


def _strings(el: Element, images_as_alt: bool, skip_edit_links: bool):
    """Stripped, non-empty text pieces under ``el`` in document order."""
    stack = [el]
    out = []
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            s = node.strip()
            if s:
                out.append(s)
            continue
        if node.name in NON_TEXT_TAGS:
            continue
        if node.name == "img" and images_as_alt:
            alt = node.attrs.get("alt", "").strip()
            if alt:
                out.append(alt)
            continue
        if skip_edit_links and EDIT_LINK_CLASS in node.classes():
            continue
        stack.extend(reversed(node.kids))
    return out


def element_text(el: Element) -> str:
    """Text of an element: images read as their alt text, white space collapsed."""
    return " ".join(" ".join(_strings(el, True, False)).split())


def heading_text(el: Element) -> str:
    """Text of a heading, pieces joined without a separator, edit links left out."""
    return "".join(_strings(el, False, True))


def _headings(container: Element) -> list[tuple[str, str, list[Element]]]:
    """Name, text and following sibling elements of each ``h2`` and ``h3``, in document order."""
    out = []
    stack = [(container.elements(), 0)]
    while stack:
        kids, i = stack.pop()
        if i == len(kids):
            continue
        el = kids[i]
        stack.append((kids, i + 1))
        if el.name in ("h2", "h3"):
            out.append((el.name, heading_text(el), kids[i + 1:]))
        if el.kids:
            stack.append((el.elements(), 0))
    return out


def _section(headings: list[tuple[str, str, list[Element]]], names: tuple[str, ...], pattern: re.Pattern) -> list[Element] | None:
    """Elements from the first heading that matches up to the next one of ``names``; None without such a heading."""
    after = next((after for name, text, after in headings if name in names and pattern.match(text)), None)
    if after is None:
        return None
    return after[:next((i for i, el in enumerate(after) if el.name in names), len(after))]


def _section_text(section: list[Element] | None) -> str:
    parts = (element_text(el) for el in section or [])
    return " ".join(p for p in parts if p)


def _image_row(img: Element) -> dict:
    a = img.attrs
    return {
        "src": a.get("src", ""),
        "alt": a.get("alt", ""),
        "cls": a.get("class", ""),
        "width": a.get("width"),
        "height": a.get("height"),
    }


def read_page(html: str) -> dict:
    """Everything the extraction job needs from one page.

    ``problem_text`` is the text under the first ``h2`` titled like
    "Problem" or "Problem 7", up to the next ``h2`` (so a solution under an
    ``h3`` inside it is part of it).  ``solution_text`` is the text under the
    first ``h2``/``h3`` titled "Solution", "Solution 1" or "Solution 1 (...)",
    up to the next ``h2``/``h3``.  ``images`` are the images of the problem
    section bounded by ``h2``/``h3``, or of the whole container when there is
    no such heading or nothing follows it.
    """
    tree = parse(html)
    box = tree.container
    if box is None:
        return {"has_content": False, "has_problem_heading": False, "problem_text": "", "solution_text": "",
                "full_text": "", "images": []}
    headings = _headings(box)
    problem = _section(headings, ("h2",), _PROBLEM_RE)
    solution = _section(headings, ("h2", "h3"), _SOLUTION_RE)
    scope = _section(headings, ("h2", "h3"), _PROBLEM_RE) or [box]
    images = []
    for el in scope:
        if el.name == "img":
            images.append(_image_row(el))
        else:
            images.extend(_image_row(d) for d in el.descendants() if d.name == "img")
    return {
        "has_content": True,
        "has_problem_heading": problem is not None,
        "problem_text": _section_text(problem),
        "solution_text": _section_text(solution),
        "full_text": element_text(box),
        "images": images,
    }
