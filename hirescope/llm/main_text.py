"""The main text of web pages, by wrappers inferred for each host.

A page is read as a stream of block elements and texts. Streams of one host are aligned
one after the other into a wrapper, a regular expression without alternatives: what only
some pages have becomes an optional group, an element or a row of elements that follows
itself becomes a repeated group, and texts that differ become slots, while a text that
stays the same on nearly all pages is part of the template. Each page is then read again.
Its main text is what stands in slots of its article (or main element), or, if it has no
text there, in all slots outside menus, headers, footers and the like. An article whose
texts all belong to the template, while paragraphs elsewhere differ, is a notice and not
the host's article.

Each task aligns the pages that it has, and wrappers are merged by host as they stream
in, so a host with very many pages is spread over tasks.

Defined results: null and empty pages and pages without main text give an empty text;
pages without a host form one host; markup that is cut off or not closed ends with the
page; repeated rows give equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Callable, Iterator
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.rows import packed, quoted
from hirescope.session import cut_lineage

#: Elements whose content is no text of the page.
SILENT = "script|style|template|noscript|iframe|object|svg|math|textarea|select|button|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>|([^<]+|<)""",
    re.S | re.I,
)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
#: Elements that a sibling of the same kind ends; a paragraph ends at any block.
ENDED_BY_SIBLING = {"p", "li", "dt", "dd", "tr", "td", "th"}
VOID = {"hr"}
MAIN = {"article", "main"}
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in a class, id or role that mark what stands around the main text.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo"
    " promoted related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget alert".split()
)
#: Pages that must have a text, always the same, if it is to belong to the template, and their share of the host's.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9
#: Elements in a row that can repeat together.
GROUP_SIZE = 6
#: Hosts whose wrappers a task keeps before it hands them on.
HOSTS_HELD = 5000

# A wrapper's node is [label, repeat mark, children], with "()" as the label of several
# elements that repeat together; a text is
# ["#", mark, its beginning or None for a slot, pages that have it, digest of all of it].


def label_of(tag: str, attributes: str) -> str:
    """The element's name, with ``!`` if it stands around the main text."""
    if tag in ASIDE:
        return tag + "!"
    for match in ROLE.finditer(attributes):
        value = next(g for g in match.groups() if g is not None).lower()
        if tag not in MAIN | {"body", "html"} and ASIDE_WORDS.intersection(re.split(r"[^a-z]+", value)):
            return tag + "!"
    return tag


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The texts of a page with the labels of the elements around them, in page order."""
    path: list[str] = []
    parts: list[str] = []

    def block() -> list[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return [(tuple(path), text)] if text else []

    for match in TOKEN.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
            continue
        tag = (tag or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        names = [label.rstrip("!") for label in path]
        if closing:
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if names and (names[-1] == "p" or names[-1] == tag and tag in ENDED_BY_SIBLING):
            path.pop()
        if tag not in VOID:
            path.append(label_of(tag, attributes))
    yield from block()


def digest_of(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def stream_of(page: str) -> list:
    """The page as a wrapper that fits it alone."""
    root: list = []
    open_: list[tuple[str, list]] = []
    for path, text in text_blocks(page):
        same = 0
        while same < min(len(path), len(open_)) and open_[same][0] == path[same]:
            same += 1
        if same == len(path) and open_ and same and open_[same - 1][1] and path[-1] in ENDED_BY_SIBLING:
            same -= 1  # a paragraph holds one text, so this is another one
        del open_[same:]
        for label in path[same:]:
            children: list = []
            (open_[-1][1] if open_ else root).append([label, "", children])
            open_.append((label, children))
        (open_[-1][1] if open_ else root).append(["#", "", text[:200], 1, digest_of(text)])
    return folded(root)


def folded(nodes: list) -> list:
    """Neighbours of one kind become a repeated group."""
    out: list = []
    for node in nodes:
        if node[0] != "#":
            node = [node[0], node[1], folded(node[2])]
        if out and out[-1][0] == node[0]:
            out[-1] = united(out[-1], node)
            out[-1][1] = mark_of(out[-1][1], "+")
        else:
            out.append(node)
    return grouped(out)


def labels_of(nodes: list) -> list[str]:
    return [node[0] for node in nodes]


def grouped(nodes: list) -> list:
    """Rows of up to ``GROUP_SIZE`` elements that follow themselves become repeated groups."""
    out: list = []
    for node in nodes:
        out.append(node)
        for size in range(2, min(GROUP_SIZE, len(out) - 1) + 1):
            row, known = out[-size:], out[-size - 1]
            if known[0] == "()" and labels_of(known[2]) == labels_of(row):
                before, start = known[2], -size - 1
            elif labels_of(out[-2 * size : -size]) == labels_of(row):
                before, start = out[-2 * size : -size], -2 * size
            else:
                continue
            out[start:] = [["()", "+", [united(a, b) for a, b in zip(before, row, strict=True)]]]
            break
    return out


def mark_of(*marks: str) -> str:
    """The repeat mark of a group that is optional or repeated if any of these is."""
    optional, repeated = (any(m and m in kind for m in marks) for kind in ("?*", "+*"))
    return "*" if optional and repeated else "?" if optional else "+" if repeated else ""


def united(a: list, b: list, pages: Callable[[int, int], int] = max) -> list:
    """One node for both; ``pages`` counts the pages of a text, ``max`` if both are of the same pages."""
    mark = mark_of(a[1], b[1])
    if a[0] == "#":
        return ["#", mark, a[2] if a[4] == b[4] else None, pages(a[3], b[3]), a[4] if a[4] == b[4] else None]
    return [a[0], mark, aligned(a[2], b[2], pages)]


def aligned(a: list, b: list, pages: Callable[[int, int], int] = add) -> list:
    """One sequence that fits both: common nodes are united, all others become optional."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [united(x, y, pages) for x, y in zip(a, b, strict=True)]
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            same = a[i][0] == b[j][0]
            longest[i][j] = longest[i + 1][j + 1] + 1 if same else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(united(a[i], b[j], pages))
            i, j = i + 1, j + 1
            continue
        take_a = j == len(b) or (i < len(a) and longest[i + 1][j] >= longest[i][j + 1])
        node = a[i] if take_a else b[j]
        i, j = i + take_a, j + (not take_a)
        out.append([node[0], mark_of(node[1], "?"), *node[2:]])
    return folded(out)


def pattern(nodes: list) -> str:
    """A wrapper in the usual notation, for reading."""
    parts = []
    for label, mark, inner, *_ in nodes:
        if label == "#":
            body = inner or "#text"
        else:
            body = pattern(inner) if label == "()" else f"<{label}>{pattern(inner)}</{label}>"
        parts.append(f"({body}){mark}" if mark else body)
    return "".join(parts)


def main_slots(wrapper: list, pages: int) -> list[str]:
    """Paths of the slots that hold main text, in the article or, for pages without one, elsewhere."""
    found: list[tuple[tuple[str, ...], bool]] = []

    def walk(nodes: list, path: tuple[str, ...]) -> None:
        for label, _, inner, *seen in nodes:
            if label == "#":
                found.append((path, inner is not None and seen[0] >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages)))
            elif not label.endswith("!"):
                walk(inner, path if label == "()" else (*path, label))

    walk(wrapper, ())
    articles = [fixed for path, fixed in found if MAIN.intersection(path)]
    elsewhere = any(not fixed and "p" in path for path, fixed in found if not MAIN.intersection(path))
    notice = all(articles) and elsewhere
    return sorted({"/".join(path) for path, fixed in found if not fixed or MAIN.intersection(path) and not notice})


def aligned_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges (host, pages, wrapper) rows; a wrapper is JSON, or a page yet to be read if pages is 0."""
    held: dict[str | None, tuple[int, list]] = {}

    def handed_on() -> pa.RecordBatch:
        rows = [(host, pages, json.dumps(w)) for host, (pages, w) in held.items()]
        held.clear()
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        types = [pa.string(), pa.int64(), pa.string()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=["host", "pages", "wrapper"])

    for batch in batches:
        for host, pages, text in zip(*batch.columns, strict=True):
            host, pages, text = host.as_py(), pages.as_py(), text.as_py()
            wrapper = json.loads(text) if pages else stream_of(text or "")
            if not wrapper:
                continue  # a page without text says nothing about the template
            if host in held:
                before, known = held[host]
                held[host] = before + max(pages, 1), aligned(known, wrapper)
            else:
                if len(held) >= HOSTS_HELD:
                    yield handed_on()
                held[host] = max(pages, 1), wrapper
    yield handed_on()


WRAPPER = "host string, pages long, wrapper string"


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def wrappers(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``host``, ``pages`` and ``wrapper`` (as JSON) for every host."""
    read = pages.select(host_of(quoted(url)).alias("host"), F.lit(0).cast("long").alias("pages"), quoted(page))
    parts = read.mapInArrow(aligned_by_host, WRAPPER)
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(aligned_by_host, WRAPPER)


@F.arrow_udf(T.ArrayType(T.StringType()))
def slots_of(wrapper: pa.Array, pages: pa.Array) -> pa.Array:
    rows = zip(wrapper.to_pylist(), pages.to_pylist(), strict=True)
    return pa.array([main_slots(json.loads(w), n) for w, n in rows], pa.list_(pa.string()))


def text_in_slots(page: str | None, slots: list[str] | None) -> str:
    """The texts in the page's article or, if it has none there, in all of the slots."""
    wanted = set(slots or ())
    found = [(path, text) for path, text in text_blocks(page or "") if "/".join(path) in wanted]
    inside = [text for path, text in found if MAIN.intersection(path)]
    return "\n\n".join(inside or [text for _, text in found])


@F.arrow_udf(T.StringType())
def main_text(pages: pa.Array, slots: pa.Array) -> pa.Array:
    return pa.array([text_in_slots(p.as_py(), s.as_py()) for p, s in zip(pages, slots, strict=True)], pa.string())


def extract(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """Each page as ``row`` with its main ``text``."""
    slots = wrappers(pages, page, url).select("host", slots_of("wrapper", "pages").alias("slots"))
    # One row a host: small enough to broadcast as a rule; if not, Spark sorts and splits hot hosts.
    slots = cut_lineage(slots.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots")))
    joined = packed(pages, host=host_of(quoted(url)), html=quoted(page)).join(slots, "host", "left")
    return joined.select("row", main_text("html", "slots").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars")
    )
