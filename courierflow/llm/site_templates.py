"""Main text of web pages, without the parts that a site repeats on its pages.

Each element's source is hashed, and Spark counts amid how many different texts of a
host each hash occurs.  Elements that recur are template: they are deleted with all they
hold.  Copies of a page count once, so an article that a host has at many addresses stays.
Prose (paragraphs, headings, quotations, code) is never template, as pages may quote
each other.  What is left of menus, adverts and the like on hosts with few pages is
known by element and class names, unless it holds an article or a main heading.
"""

from __future__ import annotations

import html
import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.workers import prepare_workers

#: An element is template if it occurs on at least this many pages of a host with different texts.
TEMPLATE_PAGES = 5
#: Template hashes that are broadcast, 8 bytes each; more are joined to the pages' elements.
BROADCAST_TEMPLATES = 1_000_000

# A quote opens a value only behind an equals sign.  A page that is cut off inside a tag ends with it.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)"
    r"(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "td", "th", "dt", "dd", "br",
          "article", "main", "body", "html"} | _INLINE
_DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog", "object",
            "canvas", "audio", "video", "map"} | _RAW
_DROPPED_NAMES = re.compile(
    r"(?:^|\s)(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|sidebar|"
    r"footer|header|masthead|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|social|"
    r"related|comments?|respond|login|search)(?:$|\s)", re.I)
#: No element that holds one of these is dropped by name.
_MAIN = {"article", "main", "h1"}
#: A new element of these kinds ends an open one of the same group that was never closed.
_ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"},
         "dd": {"dt", "dd"}, "option": {"option"}} | {f"h{i}": {"p"} for i in range(1, 7)}
_HOLDS = {"article", "main", "section", "div", "body", "table", "ul", "ol", "dl", "blockquote", "aside", "nav"}


class Element:
    """An element's name, place in the source, parent, and whether it is dropped."""

    __slots__ = ("name", "start", "end", "parent", "dropped", "article", "holds_main")

    def __init__(self, name: str, start: int, parent: Element | None, names: str):
        self.name, self.start, self.end, self.parent = name, start, start, parent
        self.article = bool(parent and parent.article) or name in ("article", "main")
        self.holds_main = False
        self.dropped = (name in _DROPPED or name == "header" and not self.article
                        or bool(names) and name not in ("html", "body") and bool(_DROPPED_NAMES.search(names)))


def parse(source: str, by_name: bool = True) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """The elements of a page, and its texts in order with their elements; None marks a block's end.

    Missing and stray end tags are put up with; elements left open end with the
    page.  Unless ``by_name``, only elements without visible text are dropped.
    """
    root = Element("html", 0, None, "")
    stack, elements, texts, at = [root], [], [], 0
    open_names = Counter(["html"])
    for match in iter(lambda: _MARKUP.search(source, at), None):
        if match.start() > at:
            texts.append((stack[-1], source[at:match.start()]))
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            texts.append((stack[-1], None))
        if match["close"]:
            if open_names[name] > (name == "html"):
                while (last := stack.pop()).name != name:
                    last.end = match.start()
                    open_names[last.name] -= 1
                last.end = at
                open_names[name] -= 1
            continue
        for depth in range(len(stack) - 1 if name in _ENDS else 0, 0, -1):
            if stack[depth].name in _ENDS[name]:
                for open_one in stack[depth:]:
                    open_one.end = match.start()
                    open_names[open_one.name] -= 1
                del stack[depth:]
                break
            if stack[depth].name in _HOLDS:
                break
        if name in _VOID:
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(match["attributes"])) if match["attributes"] else ""
        element = Element(name, match.start(), stack[-1], names)
        elements.append(element)
        holder = element.parent if name in _MAIN else None
        while holder and not holder.holds_main:
            holder.holds_main, holder = True, holder.parent
        if name in _RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            element.end = at = close.end() if close else len(source)
        else:
            stack.append(element)
            open_names[name] += 1
    if at < len(source):
        texts.append((stack[-1], source[at:]))
    for element in stack:
        element.end = len(source)
    for element in elements:  # parents come first
        named = element.dropped and not element.holds_main if by_name else element.name in _RAW | {"head"}
        element.dropped = element.parent.dropped or named
    return elements, texts


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _element_hash(source: str, element: Element, host: int) -> int:
    """The same source has another hash on every host."""
    return _hash(source[element.start:element.end]) ^ host


def element_hashes(source: str, elements: list[Element], host: int) -> set[int]:
    """Hashes of the page's elements that can be template; ``host`` is the hash of the host's name."""
    return {_element_hash(source, e, host) for e in elements if e.name not in _PROSE and e.name not in _RAW | {"head"}}


class SortedHashes:
    """A collection of hashes that takes 8 bytes for each."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = array("q", np.sort(hashes).tobytes())

    def __len__(self) -> int:
        return len(self.hashes)

    def __iter__(self) -> Iterator[int]:
        return iter(self.hashes)

    def __contains__(self, wanted: int) -> bool:
        at = bisect_left(self.hashes, wanted)
        return at < len(self.hashes) and self.hashes[at] == wanted


def main_text(source: str, templates: Collection[int], host: int = 0, by_name: bool = True) -> str:
    """The page's blocks of text, one a line, without template, dropped elements and markup.

    If an article is left, only its text counts.
    """
    elements, texts = parse(source, by_name)
    if templates:
        for element in elements:
            element.dropped |= element.parent.dropped or (
                element.name not in _PROSE and _element_hash(source, element, host) in templates)
    return _visible(texts)


def _visible(texts: list[tuple[Element, str | None]]) -> str:
    """The blocks of text that are not dropped, one a line."""
    kept = [(e, t) for e, t in texts if t is None or not e.dropped]
    if any(e.article and t and t.strip() for e, t in kept):
        kept = [(e, t) for e, t in kept if t is None or e.article]
    blocks, block = [], []
    for _, text in [*kept, (None, None)]:
        if text is not None:
            block.append(text)
        elif block:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def _list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per element that can be template, with its page's key and the hash of the page's text."""
    for batch in batches:
        rows, hashes, texts = [], [], []
        for row, (host, source) in enumerate(zip(batch.column("_host").to_pylist(), batch.column("html").to_pylist())):
            elements, own = parse(source or "")
            found = element_hashes(source or "", elements, _hash(host))
            rows += [row] * len(found)
            hashes += found
            texts += [_hash(_visible(own))] * len(found)
        yield pa.RecordBatch.from_arrays([batch.column("page").take(pa.array(rows, pa.int32())),
                                          pa.array(hashes, pa.int64()), pa.array(texts, pa.int64())],
                                         names=["page", "element", "text"])


def _elements(pages: DataFrame, page: Column) -> DataFrame:
    return pages.select(page.alias("page"), "_host", "html").mapInArrow(
        _list_elements, "page string, element bigint, text bigint")


def site_templates(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The hashes ``element`` of all elements that recur on a host's pages.

    ``pages`` has ``_host`` and ``html``; pages of the same text count as one.
    """
    prepare_workers(pages.sparkSession)
    return (_elements(pages, F.lit("")).select("element", "text").distinct()
            .groupBy("element").count().where(F.col("count") >= min_pages).select("element"))


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the ``_templates`` on each page: joined by element, so no host's templates are held together."""
    page = F.sha2(F.concat_ws("\n", "_host", "html"), 256)
    found = (_elements(pages, page).join(templates, "element", "left_semi")
             .groupBy("page").agg(F.collect_set("element").alias("_templates"))
             .withColumnRenamed("page", "_page"))
    return pages.withColumn("_page", page).join(found, "_page", "left").select(*pages.columns, "_templates")


def extract_main_text(pages: DataFrame, min_pages: int = TEMPLATE_PAGES,
                      broadcast_templates: int = BROADCAST_TEMPLATES, by_name: bool = True) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; all other columns stay.

    The host comes from ``url``; pages without one count as one host.  A null or
    empty page has an empty text.  A column ``text`` of the input is replaced.
    Unless ``by_name``, menus and the like go only where the host repeats them.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(*kept, "html", host.alias("_host"))
    schema = T.StructType([*pages.schema.fields[:-2], T.StructField("text", T.StringType())])
    templates = site_templates(pages, min_pages).checkpoint()
    shared = None
    if templates.count() <= broadcast_templates:
        shared = pages.sparkSession.sparkContext.broadcast(SortedHashes(templates.toArrow()["element"].to_numpy()))
        pages = pages.withColumn("_templates", F.lit(None).cast("array<bigint>"))
    else:
        pages = _join_templates(pages, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                sources, hosts, own = (part.column(c).to_pylist() for c in ("html", "_host", "_templates"))
                texts = [main_text(source or "", shared.value if shared else set(found or ()), _hash(host), by_name)
                         for source, host, found in zip(sources, hosts, own)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-3], pa.array(texts, pa.string())],
                                                 names=schema.names)

    return pages.mapInArrow(run, schema)
