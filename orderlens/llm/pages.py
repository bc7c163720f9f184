"""The main text of web pages.

A page is read into lines, one per block of text; those inside navigation, forms, adverts, notices or
comments are left out. Every page is then compared with the nearest different pages on the same host: their
lines are aligned by longest common subsequence, and lines that both have, such as a menu or an imprint, are
deleted. Copies and near copies of a page tell nothing about it and are passed over.

Different articles may share a paragraph or a title. So where a page marks its article, that markup checks
what the comparison found: shared prose in the article stays, shared lines of nothing but links go, and so
does all that is outside.
"""

from __future__ import annotations

import re
from html import unescape
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.llm.corpus import read_table, stored
from orderlens.llm.lcs import common_positions

# A tag ends before the next "<" outside quotes, so unclosed tags are not read again and again.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?/][^<>]*+>""", re.S)
# Their content is not text, and may hold anything that looks like markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "noembed", "xmp"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
# Elements of these kinds belong to no main text, whatever is in them. Others may be wrapped around it.
NEVER_MAIN = {"nav", "footer", "aside", "head"}
# A class, id or role counts if it consists of these words only: "cookie-banner" does, "has-sidebar" doesn't.
ASIDE_WORDS = re.compile(
    r"(?:(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|newsletter|subscri\w+|popup|modal"
    r"|sidebar|menu|nav|navigation|breadcrumbs?|pagination|footer|masthead|comments?|respond|share|sharing|social|related|widgets?"
    r"|site|list|area|box|bar|slot)(?:[-_]+|$))+"
)
PLAIN_WORDS = re.compile(r"(?:(?:site|list|area|box|bar|slot)(?:[-_]+|$))+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "ruby",
    "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Pages that share this part of their lines are copies with small changes.
ALIKE = 0.9


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    if name in ASIDE or name == "header" and not in_main:
        return True
    if name in MAIN | {"body", "html"} and "comment" not in attributes:
        return False
    tokens = [token for value in NAMES.findall(attributes) for token in value.lower().strip("\"'").split()]
    return any(ASIDE_WORDS.fullmatch(token) and not PLAIN_WORDS.fullmatch(token) for token in tokens)


def page_lines(html: str) -> tuple[list[str], bool]:
    """The lines of text outside menus and the like, and whether they are those of a marked article."""
    lines, in_article, _ = _lines_and_places(html)
    return ([line for line, inside in zip(lines, in_article) if inside], True) if any(in_article) else (lines, False)


def _tags(html: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; a raw element counts as one tag."""
    tags, at, unclosed = [], 0, set()
    while tag := TAG.search(html, at):
        start, at, name = tag.start(), tag.end(), (tag[2] or "").lower()
        closes = bool(tag[1])
        if name in RAW and not closes and not tag[3].endswith("/") and name not in unclosed:
            if close := re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at):
                at, name = close.end(), "#raw"
            else:
                unclosed.add(name)
        tags.append((start, at, name, closes, tag[3] or ""))
    return tags


def _ends(tags: list[tuple[int, int, str, bool, str]]) -> dict[int, int]:
    """For each tag that opens an element, the place of the one that closes it."""
    opened: dict[str, list[int]] = {}
    ends = {}
    for i, (_, _, name, closes, attributes) in enumerate(tags):
        if not closes and name not in VOID and not attributes.endswith("/"):
            opened.setdefault(name, []).append(i)
        elif closes and opened.get(name):
            ends[opened[name].pop()] = i
    return ends


def _lines_and_places(html: str) -> tuple[list[str], list[bool], list[bool]]:
    """The lines of text outside menus and the like, whether each is in a marked article, and whether it is only links.

    Character references are decoded, and white space within a line becomes single spaces. An element
    that is never closed hides nothing, nor does a wrapper with an article in it, whatever its name. Marks
    between links, such as bars, don't count as text beside them; a heading that is a link counts as a heading.
    """
    tags = _tags(html)
    ends = _ends(tags)
    articles = np.cumsum([0] + [name in MAIN and not closes and "comment" not in attributes for _, _, name, closes, attributes in tags])
    lines, in_article, only_links, current, linked = [], [], [], [], []

    def add(text: str) -> None:
        current.append(text)
        if place <= link_end:
            linked.append(len(current) - 1)

    def end_line() -> None:
        line = " ".join(unescape("".join(current)).split())
        if line:
            lines.append(line)
            in_article.append(depth > 0)
            beside = set(range(len(current))).difference(linked) if linked and place > heading_end + 1 else None
            only_links.append(beside is not None and not any(c.isalnum() for i in beside for c in unescape(current[i])))
        current.clear()
        linked.clear()

    at, depth, place, link_end, heading_end = 0, 0, 0, -1, -1
    while place < len(tags):
        start, end, name, closes, attributes = tags[place]
        add(html[at:start])
        at, place = end, place + 1
        if not name:
            continue
        if name not in INLINE:
            end_line()
        if closes:
            depth -= name in MAIN and depth > 0
        elif name not in VOID and not attributes.endswith("/"):
            last = ends.get(place - 1)
            if last is not None and _is_aside(name, attributes, depth > 0) and (name in NEVER_MAIN or depth or articles[last] == articles[place]):
                at, place = tags[last][1], last + 1
            elif name in MAIN:
                depth += 1
            elif last is not None and name == "a" and "href" in attributes.lower():
                link_end = max(link_end, last)
            elif last is not None and name in HEADINGS:
                heading_end = max(heading_end, last)
    add(html[at:])
    end_line()
    return lines, in_article, only_links


Page = tuple[str, list[int]]  # host, and a hash of each line


def _alike(a: Page, b: Page) -> bool:
    one, other = set(a[1]), set(b[1])
    return a[0] == b[0] and len(one & other) >= ALIKE * max(len(one), len(other))


def _passed(near: list[Page], page: Page) -> list[Page]:
    """The page passed last and the nearest one before it that is not like it, after ``page`` is passed too."""
    return [page, *(near[1:] if near and _alike(near[0], page) else near[:1])]


def _shared(near: list[Page], page: Page) -> set[int]:
    """The places of the lines that ``page`` shares with the nearest different page of its host."""
    other = next((x for x in near if x[0] == page[0] and not _alike(x, page)), None)
    return {i for i, _ in common_positions(page[1], other[1])} if other else set()


def _rows(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            yield from batch.slice(first, 500).to_pylist()


def _edges(batches):
    """Of each part, its last and its first page, each with the nearest page that is not like it."""
    for part, rows in groupby(_rows(batches), lambda row: row["part"]):
        first, last = [], []
        for row in rows:
            page = (row["host"], row["keys"])
            if not first or len(first) == 1 and not _alike(last[0], page):
                first.append(page)
            last = _passed(last, page)
        found = [{"part": part, "last": end is last, "host": host, "keys": keys} for end in (first, last) for host, keys in end]
        yield pa.RecordBatch.from_pylist(found, pa.schema([("part", pa.int32()), ("last", pa.bool_()), ("host", pa.string()), ("keys", pa.list_(pa.int64()))]))


def _beside(edges: list, last: bool, parts: list[int]) -> dict[int, list[Page]]:
    """What a walk through ``parts`` has passed when it comes to each of them."""
    ends: dict[int, list[Page]] = {}
    for row in edges:
        if row["last"] == last:
            ends.setdefault(row["part"], []).append((row["host"], row["keys"]))
    near, out = [], {}
    for part in parts:
        out[part] = near
        near = reduce(_passed, reversed(ends[part]), near)
    return out


def _shared_lines(ordered: DataFrame) -> DataFrame:
    """``ordered`` with ``shared``: the places of the lines that a page has in common with the different pages nearest to it.

    ``part`` numbers consecutive ranges of the pages in order. Two pages at each end of a range are handed
    to the ranges beside it, so the ranges do not show in the result.
    """
    order = ["part", "host", "path", "page_id", "keys"]
    edges = ordered.select(*order).repartitionByRange("part").sortWithinPartitions(*order).mapInArrow(_edges, "part int, last boolean, host string, keys array<bigint>").collect()
    parts = sorted({row["part"] for row in edges})

    def walk(pages: DataFrame, near_at: dict[int, list[Page]]) -> DataFrame:
        fields = to_arrow_schema(pages.schema)

        def run(batches):
            out = []
            for part, rows in groupby(_rows(batches), lambda row: row["part"]):
                near = near_at[part]
                for row in rows:
                    page = (row["host"], row["keys"])
                    row["shared"] = sorted(_shared(near, page).union(row["shared"]))
                    near = _passed(near, page)
                    out.append(row)
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, schema=fields)
                        out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=fields)

        return pages.mapInArrow(run, pages.schema)

    pages = ordered.withColumn("shared", F.array().cast("array<int>")).repartitionByRange("part")
    down = walk(pages.sortWithinPartitions(*order), _beside(edges, True, parts))
    return walk(down.sortWithinPartitions(*(F.desc(c) for c in order)), _beside(edges, False, parts[::-1]))


def _compared_lines(batches):
    """Of each page with text, a hash of every line, and the places of the lines that go if another page shares them."""
    for row in _rows(batches):
        lines, in_article, only_links = _lines_and_places(row.pop("html") or "")
        if lines:
            marked = any(in_article)
            doubtful = [i for i, (inside, links) in enumerate(zip(in_article, only_links)) if not marked or inside and links]
            yield row | {"lines": lines, "doubtful": doubtful}


def _texts(batches):
    for row in _rows(batches):
        lines, in_article, _ = _lines_and_places(row.pop("html") or "")
        left_out = set(row.pop("left_out") or [])
        marked = any(in_article)
        yield row | {"text": "\n".join(line for i, line in enumerate(lines) if i not in left_out and (in_article[i] or not marked))}


def _map_rows(df: DataFrame, function, ddl: str, *kept: str) -> DataFrame:
    """The rows that ``function`` makes of those of ``df``: the columns ``kept``, then those of ``ddl``."""
    schema = StructType([*(df.schema[c] for c in kept), *StructType.fromDDL(ddl).fields])
    fields = to_arrow_schema(schema)

    def run(batches):
        rows = function(batches)
        while some := list(islice(rows, 500)):
            yield pa.RecordBatch.from_pylist(some, schema=fields)

    return df.mapInArrow(run, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row: the page's lines, joined by line feeds.

    A null or empty ``html`` gives the empty text. All pages are compared with the nearest different pages
    before and after them in the order of host and path; a page without a different one on its host shares
    no lines, and pages with a null ``url`` count as one host's. Repeated rows give repeated results.

    Only hashes of lines are sorted and compared. What is to be left out then meets the pages again by a hash
    of the whole row, so the pages themselves stay where they are while few of them lose a line.
    """
    row = ["page_id", "url", "html"]
    rows = pages.select(*row, F.xxhash64(*row).alias("row"), F.hash(*row).alias("row_check"))
    address = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    compared = _map_rows(rows, _compared_lines, "lines array<string>, doubtful array<int>", "page_id", "url", "row", "row_check").select(
        "page_id",
        "row",
        "row_check",
        F.regexp_extract(address, r"//([^/]*)", 1).alias("host"),
        F.regexp_extract(address, r"//[^/]*(.*)", 1).alias("path"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("keys"),
        "doubtful",
    )
    ordered = stored(compared.repartitionByRange("host", "path", "page_id", "keys").withColumn("part", F.spark_partition_id()), "pages-in-order")
    left_out = _shared_lines(ordered).select("row", "row_check", F.array_intersect("shared", "doubtful").alias("left_out")).where(F.size("left_out") > 0)
    found = stored(left_out.groupBy("row", "row_check").agg(F.first("left_out").alias("left_out")), "shared-lines")
    return _map_rows(rows.join(found, ["row", "row_check"], "left"), _texts, "text string", "page_id", "url")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
