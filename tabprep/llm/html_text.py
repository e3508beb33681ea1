"""Render web pages as the text a reader sees, keeping its layout.

Markup is read into a tree, with the end tags that HTML lets authors leave out
put in. Elements that browsers don't show are left out. Blocks stand on lines of
their own, paragraphs and headings after a blank line; list items get a bullet
or number and are indented by depth; short table cells are padded to aligned
columns, longer ones stand on lines of their own; white space runs are one space,
except in ``pre``.

No visible text is dropped, whatever its place on the page. A null or empty page
gives an empty text. Broken markup never fails: unmatched end tags are ignored,
open elements end with the page, and a last tag without its ``>`` is text. Time
and result grow in proportion to the page, whatever it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is raw text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template noscript title iframe noembed noframes object audio video canvas annotation "
                   "annotation-xml datalist desc defs metadata symbol".split())
#: The only elements that can stand in a head; anything else, or text, begins the body.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tr ul "
                   "caption text".split())
SPACED = frozenset("article blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre section table ul".split())
#: An opening tag ends these elements, if one is open inside the nearest of the containers.
IMPLIED = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th", "caption"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
    "tbody": (("thead", "tbody", "tr", "td", "th"), ("table",)), "thead": (("caption",), ("table",)),
    "tfoot": (("thead", "tbody", "tr", "td", "th"), ("table",)), "option": (("option",), ("select",)),
    "body": (("head",), ("html",)),
}
_P_ENDS = BLOCKS - {"body", "html", "li", "dt", "dd", "tr", "caption", "legend", "summary", "text"}
#: Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512
#: The longest table cell that is padded, and the deepest indentation.
WIDEST = 40
_START = re.compile(r"<(?:!--|[!?]|(/?)([A-Za-z][^\s/>]*))")
_TAG_END = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_MAY_HIDE = re.compile("hidden|style|katex-mathml", re.I)
_CHOSEN = re.compile(r"(?:^|\s)selected\b", re.I)
_SHOWS_ALL = re.compile(r"(?:^|\s)multiple\b", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def _tags(html: str) -> Iterator[tuple[int, int, str | None, str | None, str]]:
    """Start, end, slash, name and attributes of each tag in a page; comments have no name. ``send`` moves on to a later place."""
    at, quotes = 0, True
    while start := _START.search(html, at):
        at = start.end()
        if start[2] is None:
            mark = "-->" if start[0] == "<!--" else ">"
            end = html.find(mark, at)
            end = len(html) if end < 0 else end + len(mark)
        else:
            closed = _TAG_END.match(html, at) if quotes else None
            # Where a quote hides every > up to the page's end, quotes have no meaning from there on.
            quotes = closed is not None
            end = closed.end() if closed else html.find(">", at) + 1
            if not end:
                return
        at = (yield start.start(), end, start[1], start[2], html[at:end - 1]) or end


def parse(html: str) -> Element:
    """The page as a tree of elements and strings."""
    root = Element("html")
    path, at, open_tags = [root], 0, Counter()

    def leave(i: int):
        open_tags.subtract(e.tag for e in path[i:])
        del path[i:]

    def close(tags, within=()):
        if not any(open_tags[t] > 0 for t in tags):
            return
        for i in range(len(path) - 1, 0, -1):
            if path[i].tag in tags:
                # The outermost of the elements that end here, below the container.
                while i > 1 and path[i - 1].tag in tags:
                    i -= 1
                return leave(i)
            if path[i].tag in within:
                return

    def text(s: str):
        if path[-1].tag == "head" and s.strip(" \t\n\f\r"):
            leave(-1)
        path[-1].children.append(unescape(s))

    tags, on = _tags(html), None
    while True:
        try:
            start, end, slash, tag, attributes = tags.send(on)
        except StopIteration:
            break
        if start > at:
            text(html[at:start])
        at, on = end, None
        if tag is None:
            continue
        tag = tag.lower()
        if slash:
            if tag not in ("html", "body"):
                close((tag,), () if tag in ("table", "div", "ul", "ol") else ("table", "td", "th") if tag not in (
                    "td", "th", "tr", "tbody", "thead", "tfoot") else ("table",))
            continue
        if tag == "html":
            continue
        if path[-1].tag == "head" and tag not in IN_HEAD:
            leave(-1)
        if tag in _P_ENDS:
            close(("p",), ("td", "th", "li", "div", "table", "button"))
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if len(path) > DEEPEST:
            leave(-1)
        element = Element(tag, attributes)
        path[-1].children.append(element)
        if tag in RAW:
            found = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = on = found.start() if found else len(html)
            element.children.append(unescape(html[end:at]) if tag == "textarea" else html[end:at])
        if tag not in VOID:
            path.append(element)
            open_tags[tag] += 1
    if at < len(html):
        text(html[at:])
    return root


def _display(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element's own attributes take it off the page, and whether they hide or show its text, if they say so."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    style = {}
    for rule in values.get("style", "").lower().split(";"):
        name, _, value = rule.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    # KaTeX writes each formula twice and shows only the copy that isn't in this class; ``aria-hidden`` hides nothing.
    gone = "hidden" in values or style.get("display") == "none" or "katex-mathml" in values.get("class", "").split()
    return gone, {"hidden": True, "collapse": True, "visible": False}.get(style.get("visibility"))


def _chosen(select: Element) -> list:
    """The options that a closed list shows: the selected one, else the first; all of a list for several choices."""
    options = [o for c in select.children if isinstance(c, Element) for o in (c.children if c.tag == "optgroup" else [c])
               if isinstance(o, Element) and o.tag == "option"]
    if not _SHOWS_ALL.search(select.attributes):
        options = ([o for o in options if _CHOSEN.search(o.attributes)] or options[:1])[-1:]
    return [x for o in options for x in (" ", o, " ")]


def keep_visible(root: Element) -> Element:
    """Take out of a tree what browsers don't show. Hidden text may hold elements that are visible again."""
    todo = [(root, False)]
    while todo:
        e, hidden = todo.pop()
        kept = []
        for c in _chosen(e) if e.tag == "select" else e.children:
            if isinstance(c, str):
                kept += [] if hidden else [c]
            elif c.tag not in HIDDEN:
                gone, own = _display(c.attributes) if _MAY_HIDE.search(c.attributes) else (False, None)
                if not gone:
                    kept.append(c)
                    todo.append((c, hidden if own is None else own))
        e.children = kept
    return root


class _Lines:
    """Text under construction: finished lines and the parts of the open one."""

    def __init__(self):
        self.done, self.open, self.after_space, self.gap = [], [], True, False

    def text(self, s: str):
        s = _SPACE.sub(" ", s)
        s = s[1:] if self.after_space and s[:1] == " " else s
        if s:
            self.open.append(s)
            self.after_space = s[-1] == " "

    def end(self):
        line = "".join(self.open).strip(" ")
        if line:
            self.line(line)
        self.open, self.after_space = [], True

    def line(self, s: str):
        if self.gap and self.done:
            self.done.append("")
        self.gap = False
        self.done.append(s)


def _table(table: Element, depth: int) -> list[str]:
    rows, out = [], []

    def collect(e: Element):
        for c in e.children:
            if isinstance(c, str):
                out.extend([c.strip()] if c.strip() else [])
            elif c.tag == "tr":
                rows.append([_render([x], depth) for x in c.children if isinstance(x, Element) or x.strip()])
            elif c.tag in ("thead", "tbody", "tfoot"):
                collect(c)
            elif c.tag in ("td", "th"):
                rows.append([_render([c], depth)])
            else:
                out.extend(_render([c], depth))

    collect(table)
    widths: Counter = Counter()
    for cells in rows:
        for i, cell in enumerate(cells[:-1]):
            if len(cell) == 1 and len(cell[0]) <= WIDEST:
                widths[i] = max(widths[i], len(cell[0]))
    for cells in rows:
        line = []
        for i, cell in enumerate(cells):
            last = i == len(cells) - 1
            apart = len(cell) > 1 or not last and len("".join(cell)) > WIDEST
            if not apart:
                line.append("".join(cell) if last else "".join(cell).ljust(widths[i]))
            if apart or last:
                joined = "  ".join(line).rstrip()
                out += [joined] if joined else []
                line = []
            if apart:
                out += cell
    return out


def _render(nodes: list, depth: int) -> list[str]:
    out = _Lines()

    def walk(nodes: list, depth: int):
        for e in nodes:
            if isinstance(e, str):
                out.text(e)
            elif e.tag == "br":
                out.end()
            elif e.tag in BLOCKS:
                out.end()
                out.gap |= e.tag in SPACED
                if depth > 200:
                    # Deeper nesting than any layout keeps its text, without its own lines.
                    flat(e)
                elif e.tag == "pre":
                    inner = "".join(strings(e)).strip("\n")
                    for line in inner.split("\n") if inner.strip() else []:
                        out.line(line.rstrip())
                elif e.tag == "table":
                    for line in _table(e, depth + 1):
                        out.line(line)
                elif e.tag in ("ul", "ol", "menu"):
                    number = 0
                    for item in e.children:
                        if isinstance(item, Element) and item.tag == "li":
                            number += 1
                            mark = f"{number}. " if e.tag == "ol" else "- "
                            for i, line in enumerate(_render(item.children, depth + 1)):
                                ahead = mark if i == 0 else "" if line[:WIDEST].isspace() else " " * len(mark)
                                out.line(ahead + line if line else line)
                        else:
                            walk([item], depth + 1)
                            out.end()
                else:
                    walk(e.children, depth + 1)
                out.end()
                out.gap |= e.tag in SPACED
            elif depth > 200:
                flat(e)
            else:
                walk(e.children, depth + 1)

    def strings(e: Element) -> Iterator[str]:
        todo = [e]
        while todo:
            x = todo.pop()
            if isinstance(x, str):
                yield x
            elif x.tag == "br":
                yield "\n"
            else:
                todo += reversed(x.children)

    def flat(e: Element):
        for s in strings(e):
            out.text(s + " ")

    walk(nodes, depth)
    out.end()
    return out.done


def page_text(html: str | None) -> str:
    return "\n".join(_render(keep_visible(parse(html or "")).children, 0))


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and the visible ``text`` of every page; pages stay where they are read."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = pa.array([page_text(x.as_py()) for x in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), texts], names=[key, "text"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, F.col(html).alias("html")).mapInArrow(render, f"`{key}` {kind}, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, base_dir, "pages"))
