"""The main text of web pages, by scoring the tree of their elements.

Every paragraph earns points for its length and commas and passes them up: all to its
container, half to the one above, a third to the next, and so on. A container's points
are discounted by the share of its text that is links. The best container is kept, with
those of its siblings that look like more of the same.

Words in a class or id mark sidebars, comments and the like, which are left out. Themes
put the same words on wrappers of the main text, so a word that would take most of a
page's text says nothing on that page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm import words
from tickwork.session import prepare
from tickwork.sources.tables import read_table

#: A quote opens a value only right after "=". Without a ">" behind it a tag reaches to the page's end.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?][^>]*+|(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+))(>|\Z)""", re.S)
#: Levels that a paragraph's points are passed up.
LEVELS = 50
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
#: Ends of the elements whose content is skipped; a "<" before them starts nothing.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold a piece of a text; what is around them is its container.
PARTS = {"p", "li", "dt", "dd", "td", "th", "tr", "pre", *HEADINGS}
#: Elements that never hold main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words in a class or id that mark an element as something beside the main text.
MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of text by readers, which may well outgrow the main text.
BY_READERS = {"comment", "comments", "disqus", "replies", "reply"}
#: Part of a page's points that elements with a mark may hold. The second is for text by readers
#: and for boxes of up to FEW points, which outgrow a very short main text.
MOST, NEARLY_ALL, FEW = 0.5, 0.9, 10
#: Names that speak of what is beside an element, like has-sidebar.
BESIDE = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z]+")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements closed by the start of another of their kind.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    aside: bool = False
    #: Whether it lies in an article.
    within: bool = False
    marks: set[str] = field(default_factory=set)
    #: Text blocks and elements in page order.
    inside: list = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    points: float = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))


def is_aside(tag: str, parent: Element) -> bool:
    if tag in ASIDE or parent.aside:
        return True
    return tag == "header" and not parent.within


def marks_of(tag: str, attributes: str) -> set[str]:
    if tag in ("body", "html", "article", "main"):
        return set()
    names = (BESIDE.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()) for value in NAMED.findall(attributes))
    return {word for name in names for word in re.split(r"[^a-z]+", name)} & MARKS


@dataclass
class Block:
    """Size of a text block, and the element that holds it."""

    owner: Element
    chars: int
    linked: int
    points: float


def outermost_marked(texts: list[Block]) -> list[Element | None]:
    """For each block, the outermost element with a mark around it."""
    known: dict[Element | None, Element | None] = {None: None}
    for text in texts:
        path, above = [], text.owner
        while above not in known:
            path.append(above)
            above = above.parent
        found = known[above]
        for element in reversed(path):
            found = known[element] = found or (element if element.marks else None)
    return [known[text.owner] for text in texts]


def drop_marked(texts: list[Block]) -> list[Block]:
    """Set the elements with a mark aside, and return the blocks that are left.

    A mark on elements that hold most of the text is taken off them; what is marked inside
    them is then looked at in the same way.
    """
    worth = [t.points * (1 - t.linked / t.chars) for t in texts]
    while True:
        around = outermost_marked(texts)
        held = dict.fromkeys(sorted({mark for e in around if e for mark in e.marks}), 0.0)
        for e, points in zip(around, worth):
            for mark in e.marks if e else ():
                held[mark] += points
        wrong = {m for m, points in held.items() if points > (NEARLY_ALL if m in BY_READERS or points <= FEW else MOST) * sum(worth)}
        if not wrong:
            break
        for e in around:
            if e:
                e.marks -= wrong
    for e in around:
        if e:
            e.aside = True
    return [t for t, e in zip(texts, around) if not e]


def tree(html: str) -> Element:
    """The elements of a page with their text blocks; a block ends where a block-level element
    begins or ends. Missing end tags are filled in."""
    root = here = Element("html")
    held: list[str] = []
    texts: list[Block] = []
    elements: list[Element] = []
    #: Open elements by tag, to look only for those that there are.
    open_: Counter[str] = Counter()
    linked = end = 0

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            owner = here
            while owner.tag in INLINE and owner.parent:
                owner = owner.parent
            if not owner.aside:
                owner.inside.append(text)
                texts.append(Block(owner, len(text), min(linked, len(text)), 1 + text.count(",") + min(len(text) / 100, 3)))
        linked = 0

    def leave(element: Element):
        nonlocal here
        open_.subtract(e.tag for e in up_to(here, element))
        here = element.parent

    while m := TAG.search(html, end):
        if m[4] == "":  # no tag, as nothing closes it
            break
        if m.start() > end:
            held.append(html[end : m.start()])
            linked += (m.start() - end) * (open_["a"] > 0)
        end = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in VOID:
            held.append(" " if tag in ("br", "hr", "img") else "")
            continue
        if m[1]:
            match = here if open_[tag] else None
            while match and match.tag != tag:
                match = match.parent if match.tag not in SCOPES or tag in SCOPES else None
            if match and match.parent:
                if tag not in INLINE:
                    close_block()
                leave(match)
            continue
        if tag in RAW:
            if not m[3].endswith("/"):
                close = RAW_END[tag].search(html, end)
                end = close.end() if close else len(html)
            continue
        if tag in ("html", "body"):
            close_block()
            continue
        if tag not in INLINE:
            close_block()
            # A new block ends an open paragraph, a new item the one before it.
            closes = CLOSED_BY.get(tag, set()) | {"p"} | (HEADINGS if tag in HEADINGS else set())
            match = here if any(open_[t] for t in closes) else root
            while match.parent and match.tag not in closes and match.tag not in SCOPES:
                match = match.parent
            if match.tag in closes and match.parent:
                leave(match)
        open_[tag] += 1
        child = Element(tag, here, is_aside(tag, here), here.within or tag in ("article", "main"), marks_of(tag, m[3]))
        here.inside.append(child)
        elements.append(child)
        here = child
    if end < len(html):
        held.append(html[end:])
    close_block()
    for text in drop_marked(texts):
        pass_up(text)
    for element in reversed(elements):  # each comes after those around it
        element.parent.chars += element.chars
        element.parent.linked += element.linked
    return root


def pass_up(text: Block) -> None:
    """Add a block's size to its element, and its points to those around it."""
    above = text.owner
    above.chars += text.chars
    above.linked += text.linked
    while above.tag in PARTS and above.parent:
        above = above.parent
    share = 1
    while above and share <= LEVELS:
        above.points += text.points / share
        share, above = share + 1, above.parent


def up_to(low: Element, high: Element):
    while low is not high:
        yield low
        low = low.parent
    yield high


def blocks(element: Element) -> list[str]:
    """All text blocks of an element in page order."""
    out, open_ = [], [element]
    while open_:
        now = open_.pop()
        if isinstance(now, str):
            out.append(now)
        elif not now.aside:
            open_.extend(reversed(now.inside))
    return out


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, one per line; empty if it has none."""
    root = tree(html or "")
    best, open_ = root, [root]
    while open_:
        now = open_.pop()
        open_.extend(e for e in now.inside if isinstance(e, Element) and not e.aside)
        if now.tag not in INLINE | PARTS and (now.score(), now.tag in ("article", "main")) > (best.score() if best is not root else 0, False):
            best = now
    if best is root or not best.parent:
        return "\n".join(blocks(root))
    # Wrappers around nothing else: the rest of the text is beside the outermost of them.
    while best.parent.parent and best.parent.chars == best.chars:
        best = best.parent
    kept = []
    for e in best.parent.inside:
        alike = isinstance(e, Element) and (
            e.score() >= 0.2 * best.score() or e.tag in {"p", *HEADINGS} and e.chars and e.linked < e.chars / 4
        )
        if e is best or alike:
            kept += blocks(e)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages`` (with ``html``). Null and empty pages
    have an empty text; other columns are ignored."""

    def rows(batches):
        for batch in words.slices(batches, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each row of ``pages``."""
    return extract(read_table(prepare(spark), folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
