"""The visible text of web pages, laid out roughly as a browser shows it.

Tags build a tree, with end tags implied where HTML leaves them out. Hidden elements give nothing;
blocks start new lines, paragraphs stand apart, list items get their marks, and table cells are
aligned in columns.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from candlestack.llm.words import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg object iframe audio video datalist".split())
RAW = frozenset("script style textarea title".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr figure".split())
BLOCKS = APART | frozenset(
    "html body div section article header footer nav main aside address li dt dd tr caption option form fieldset legend figcaption details summary".split()
)
# An opening tag ends open elements of these names, up to the nearest one that holds them.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr", "td", "th", "caption"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"},
    "thead": {"caption", "colgroup"},
    "tfoot": {"thead", "tbody", "tr", "td", "th"},
    "body": {"head"},
}
HOLDERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select", "datalist"}}
DEPTH = 512  # elements nested deeper become siblings, as in browsers
ALIGNED = 40  # characters up to which a column is padded

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'][^\s]*+)))?+""")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    name: str
    rest: str = ""
    children: list = field(default_factory=list)


class OpenElements(list):
    """The path from the root to the element being read."""

    def __init__(self, path):
        super().__init__(path)
        self.names = Counter()

    def open(self, element: Element) -> None:
        self.append(element)
        self.names[element.name] += 1

    def close(self, names: set[str], holders: set[str] = frozenset(), all_of_them: bool = False) -> None:
        """End the innermost element with one of these names, or the outermost one within its
        holder, and everything in it."""
        if not any(self.names[name] for name in names):
            return
        found = None
        for i in range(len(self) - 1, 0, -1):
            if self[i].name in names:
                found = i
                if not all_of_them:
                    break
            elif self[i].name in holders:
                break
        if found:
            self.names.subtract(element.name for element in self[found:])
            del self[found:]


def build_tree(html: str) -> Element:
    """Parse a page; the children of an element are elements and strings."""
    root = Element("#page")
    path, at = OpenElements([root]), 0
    while tag := _TAG.search(html, at):
        if tag[0][-1] != ">" and not tag[0].startswith("<!--"):
            break  # never closed: the rest of the page is text
        if tag.start() > at:
            path[-1].children.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            path.close({name})
            continue
        if name in BLOCKS and name not in ("html", "body"):
            path.close({"p"}, {"table", "td", "th", "button"})
        if name in ENDS:
            path.close(ENDS[name], HOLDERS.get(name, {"table"}), all_of_them=True)
        element = Element(name, tag["rest"])
        path[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            element.children.append(unescape(html[at:stop]))
            at = stop
        if name not in VOID and len(path) < DEPTH:
            path.open(element)
    path[-1].children.append(unescape(html[at:]))
    return root


class Layout:
    """Lines of text; runs of white space count as one space except in preformatted text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = ""
        self.mark = ""

    def text(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *more = text.split("\n")
            self.line.append(first)
            for line in more:
                self.end_line(keep=True)
                self.line.append(line)
            return
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] in (" ", "")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, apart: bool = False, keep: bool = False) -> None:
        line = "".join(self.line).rstrip()
        self.line = []
        if line or keep:
            self.lines.append(self.indent + self.mark + line if line else "")
            self.indent += " " * len(self.mark)
            self.mark = ""
        if apart and self.lines and self.lines[-1]:
            self.lines.append("")

    def result(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def attributes(rest: str) -> dict[str, str]:
    """Names and values of a tag's attributes; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _number(element: Element, attribute: str, default: int) -> int:
    """The whole number an attribute begins with."""
    if attribute not in element.rest.lower():
        return default
    found = _NUMBER.match(attributes(element.rest).get(attribute, ""))
    return int(found[1]) if found else default


def _visible(element: Element, inherited: bool) -> bool | None:
    """Whether the element's own text shows, or None if nothing in it can.

    Its name, its attribute ``hidden`` and the style ``display:none`` hide all of it; ``visibility``
    passes on to inner elements, which may set it anew.
    """
    if element.name in HIDDEN:
        return None
    if "hidden" not in (rest := element.rest.lower()) and "style" not in rest:
        return inherited
    found = attributes(element.rest)
    style = {}
    for declaration in _COMMENT.sub("", found.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    if "hidden" in found or style.get("display") == "none":
        return None
    return {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility"), inherited)


def _shown_children(element: Element) -> list:
    """The children, of which closed details show only their first summary."""
    if element.name != "details" or "open" in attributes(element.rest):
        return element.children
    return [c for c in element.children if isinstance(c, Element) and c.name == "summary"][:1]


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, in columns."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            width = min(ALIGNED, max(map(len, cell), default=0))
            if i == len(widths):
                widths.append(width)
            widths[i] = max(widths[i], width)
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)]
            lines.append("  ".join(parts).rstrip())
    return lines


def render(root: Element) -> str:
    """Lay the visible text of a tree out, without recursion, as pages may nest deeply."""
    layouts, tables, lists = [Layout()], [], []
    work: list[tuple] = [(root, False, True)]
    preformatted = 0
    while work:
        item, leave, shown = work.pop()
        out = layouts[-1]
        if isinstance(item, str):
            if shown:
                out.text(item, as_is=preformatted > 0)
            continue
        if isinstance(item, tuple):  # the end of a list item
            out.end_line()
            out.indent, out.mark = item
            continue
        name = item.name
        if not leave:
            shown = _visible(item, shown)
            if shown is None:
                continue
            if name == "br":
                out.end_line(keep=True)
                continue
            if name in ("td", "th") and tables:
                layouts.append(Layout())
            elif name in BLOCKS:
                out.end_line(apart=name in APART and not (name in ("ul", "ol") and lists))
            if name == "table":
                tables.append([])
            elif name == "tr" and tables:
                tables[-1].append([])
            elif name in ("ul", "ol", "menu"):
                lists.append([name == "ol", _number(item, "start", 1), out.indent])
            elif name == "li":
                work.append(((out.indent, ""), True, shown))
                if lists:
                    lists[-1][1] = _number(item, "value", lists[-1][1])
                    out.mark = f"{lists[-1][1]}. " if lists[-1][0] else "- "
                    lists[-1][1] += 1
            elif name in ("pre", "textarea"):
                preformatted += 1
            if name != "li":
                work.append((item, True, shown))
            work.extend((child, False, shown) for child in reversed(_shown_children(item)))
            continue
        if name in ("td", "th") and tables:
            cell = layouts.pop().result()
            if not tables[-1]:
                tables[-1].append([])
            # A cell over several columns leaves the others empty; HTML allows 1,000.
            tables[-1][-1] += [cell] + [[]] * (min(_number(item, "colspan", 1), 1000) - 1)
        elif name == "table":
            out.end_line()
            out.lines += [out.indent + line if line else "" for line in _table(tables.pop())]
            out.end_line(apart=True)
        elif name in BLOCKS:
            out.end_line(apart=name in APART and not (name in ("ul", "ol") and len(lists) > 1))
        if name in ("ul", "ol", "menu"):
            out.indent = lists.pop()[2]
        elif name in ("pre", "textarea"):
            preformatted -= 1
    return "\n".join(layouts[0].result())


def visible_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` to each page: all its visible text. A null page has a null text.

    Anything parses: unknown tags are inline, stray end tags are ignored, and what is still open
    at the end is closed there. A column ``text`` of ``pages`` is replaced.
    """
    columns = [c for c in pages.columns if c != "text" or c == html_col]
    schema = pages.select(columns).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b, html_col)):
            texts = [None if h is None else render(build_tree(h)) for h in part.column(html_col).to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return pages.select(columns).mapInArrow(run, schema)
