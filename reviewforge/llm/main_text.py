"""Extract the main text of web pages with wrappers induced for each host.

A page becomes a tree of its block elements.  Trees of one host are aligned by simple
tree matching: two nodes match if their names do, and their children are paired in order so
that most nodes match.  The aligned trees add up to the host's wrapper, in which blocks
with the same text on every page are template and the others are slots.  The main text is what
stands in the slots of the subtree that holds most of the varying text, less menus,
notices, adverts, forms, comments and the like, which elements and class names tell.

Every task adds up the pages it reads, so only wrappers are shuffled, never pages.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm.url_filter import url_host
from reviewforge.session import checkpointed

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "center", "table", "tbody", "tr", "td"}
BLOCKS = CONTAINERS | {"address", "aside", "blockquote", "dd", "details", "dialog", "dl", "dt", "fieldset", "figcaption", "figure",
                       "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "li", "menu", "nav", "ol", "p", "pre",
                       "summary", "tfoot", "th", "thead", "ul"}
#: Elements that never hold main text.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select",
         "style", "svg", "template", "textarea", "title"}
#: Words in class, id or role that mark such parts.  Some do so only alone, at the end of a name or before a part of a page.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter"
    r"|popup|promo\w*|repl(?:y|ies)|sharing|sidebar|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])"
    r"|(?:notice|related|share)(?:$|\s|[-_](?:articles|bar|box|buttons?|content|icons?|items|links|list|news|pages|posts|products|stories|topics)(?:$|[^a-z])))")
#: Distinct pages that must agree on a text before it counts as template.
AGREEING = 5
#: Blocks nested deeper are read as text of the block at this depth.
DEEPEST = 100
#: Wrapper nodes found on fewer pages of a host are left out once the wrappers of all its pages are merged.
RARE = 0.01
#: Wrappers of all hosts are broadcast up to this size; beyond it pages and wrappers are shuffled by host.
BROADCAST_CHARS = 50_000_000


class Node:
    """A block element: its name, its children in order (nodes and texts), whether it is aside and whether it lies in such a one."""

    __slots__ = ("name", "tag", "children", "aside", "hidden")

    def __init__(self, name: str, tag: str, aside: bool) -> None:
        self.name, self.tag, self.aside, self.hidden = name, tag, aside, aside
        self.children: list[Node | str] = []


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open, self.text = [self.root], []
        self.opened = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # not a section that the parser knows
            return self.parse_bogus_comment(i)

    def flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.open[-1].children.append(text)
        self.text.clear()

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.flush()
            return
        if tag not in BLOCKS and tag not in ASIDE:
            return
        self.flush()
        if self.open[-1].tag == "p" and tag in BLOCKS or self.open[-1].tag == tag in ("li", "dd", "dt", "tr", "td"):
            self.opened[self.open.pop().tag] -= 1
        marks = " ".join(value for key, value in attrs if value and key in ("class", "id", "role")).lower() if attrs else ""
        in_article = self.opened["article"] or self.opened["main"]
        aside = tag in ASIDE or tag == "header" and not in_article or bool(marks and tag not in ("html", "body") and ASIDE_WORDS.search(marks))
        node = Node(f"{tag} {re.sub(r'[0-9]+', '', marks)}".strip(), tag, aside)
        above = self.open[-1]
        node.hidden = above.hidden or aside
        if len(self.open) < DEEPEST or aside and not above.hidden:
            above.children.append(node)
        else:
            node.children = above.children
        self.open.append(node)
        self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("iframe", "object", "svg", "template"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCKS and tag not in ASIDE:
            return
        self.flush()
        while self.opened[tag]:
            closed = self.open.pop().tag
            self.opened[closed] -= 1
            if closed == tag:
                return


def parse_page(html: str) -> Node:
    """The tree of a page; broken markup gives the tree of what can be told."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.flush()
    return builder.root


def texts_of(node: Node, template: frozenset[int] = frozenset()) -> Iterator[str]:
    """The texts under a node in page order, without aside and template nodes."""
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif not child.aside and id(child) not in template:
            yield from texts_of(child, template)


def own_text(node: Node) -> int:
    """A checksum of the text right under a node."""
    return zlib.crc32(" ".join(child for child in node.children if isinstance(child, str)).encode())


def wrapper_of(node: Node) -> dict:
    """A page as a wrapper: name, texts (checksums that all its pages have), size of the text
    outside aside nodes, pages, children.  Neighbours of one name without blocks inside are one node."""
    size, children = 0, []
    for child in node.children:
        if isinstance(child, str):
            size += len(child)
            continue
        made = wrapper_of(child)
        size += made["size"]
        if children and children[-1]["name"] == made["name"] and not made["children"] and not children[-1]["children"]:
            children[-1]["texts"] = sorted({*children[-1]["texts"], *made["texts"]})
            children[-1]["size"] += made["size"]
        else:
            children.append(made)
    return {"name": node.name, "texts": [] if children else [own_text(node)], "size": 0 if node.aside else size, "pages": 1, "children": children}


def _matches(a: dict, b: dict) -> int:
    """How many nodes of two trees simple tree matching pairs."""
    if a["name"] != b["name"]:
        return 0
    return 1 + (_pairs(a["children"], b["children"])[0] if a["children"] and b["children"] else 0)


def _pairs(a: list[dict], b: list[dict]) -> tuple[int, list[tuple[int, int]]]:
    """Pair two lists of nodes in order so that most nodes below them match."""
    if [x["name"] for x in a] == [x["name"] for x in b]:
        return len(a), [(k, k) for k in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    gain = [[_matches(x, y) for y in b] for x in a]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + gain[i][j] if gain[i][j] else 0)
    i = j = 0
    pairs = []
    while i < len(a) and j < len(b):
        if gain[i][j] and best[i][j] == best[i + 1][j + 1] + gain[i][j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return best[0][0], pairs


def merge_wrappers(a: dict, b: dict) -> dict:
    """Align two wrappers of one host and add them up."""
    children, i, j = [], 0, 0
    for k, m in [*_pairs(a["children"], b["children"])[1], (len(a["children"]), len(b["children"]))]:
        children += a["children"][i:k] + b["children"][j:m]
        if k < len(a["children"]):
            children.append(merge_wrappers(a["children"][k], b["children"][m]))
        i, j = k + 1, m + 1
    return {"name": a["name"], "texts": sorted({*a["texts"]} & {*b["texts"]}), "size": a["size"] + b["size"],
            "pages": a["pages"] + b["pages"], "children": children}


def _common(wrapper: dict, least: float) -> dict:
    return wrapper | {"children": [_common(child, least) for child in wrapper["children"] if child["pages"] >= least]}


def _stored(wrapper: dict, seen: set[int], least: float = 0) -> tuple[str, list[int]]:
    return json.dumps(_common(wrapper, least * wrapper["pages"])), sorted(seen)[:AGREEING]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hosts: dict[str, tuple[dict, set[int]]] = {}

    def stored() -> pa.RecordBatch:
        rows = [(host, *_stored(*found)) for host, found in hosts.items()]
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], pa.string()),
                                           pa.array([row[2] for row in rows], pa.list_(pa.int64()))], ["host", "wrapper", "seen"])

    for batch in batches:
        for host, html in zip(batch.column("host"), batch.column("html")):
            host, tree = host.as_py(), parse_page(html.as_py())
            made, mark = wrapper_of(tree), zlib.crc32(" ".join(texts_of(tree)).encode())
            known = hosts.get(host)
            seen = (known[1] if known else set()) | {mark}
            hosts[host] = (merge_wrappers(known[0], made) if known else made, seen if len(seen) <= AGREEING else set(sorted(seen)[:AGREEING]))
        if len(hosts) > 5000:
            yield stored()
            hosts.clear()
    yield stored()


def _merge_rows(rows: pd.DataFrame, least: float = 0) -> pd.DataFrame:
    merged, seen = None, set()
    for text, marks in sorted(zip(rows["wrapper"], map(tuple, rows["seen"]))):
        merged = json.loads(text) if merged is None else merge_wrappers(merged, json.loads(text))
        seen |= {int(mark) for mark in marks}
    return pd.DataFrame([(rows["host"].iloc[0], *_stored(merged, seen, least))], columns=["host", "wrapper", "seen"])


def induce_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """(host, wrapper, seen) from all rows of (host, html); ``seen`` marks up to AGREEING distinct pages.

    Wrappers of a host are merged ``fan_in`` tasks at a time before they meet.
    """
    schema = "host string, wrapper string, seen array<long>"
    parts = pages.select("host", "html").mapInArrow(_add_up, schema).withColumn("part", F.floor(F.spark_partition_id() / fan_in))
    merged = parts.groupBy("host", "part").applyInPandas(lambda rows: _merge_rows(rows), schema)
    return merged.groupBy("host").applyInPandas(lambda rows: _merge_rows(rows, RARE), schema)


def main_text(tree: Node, wrapper: dict, distinct: int) -> str:
    """The texts of a page in the slots of its host's main part."""
    template: set[int] = set()

    def align(slot: dict, node: Node) -> None:
        blocks = [child for child in node.children if isinstance(child, Node)]
        runs: list[list[Node]] = []
        for child in blocks:
            plain = not any(isinstance(x, Node) for x in child.children)
            if runs and plain and runs[-1][0].name == child.name and not any(isinstance(x, Node) for x in runs[-1][0].children):
                runs[-1].append(child)
            else:
                runs.append([child])
        made = [wrapper_of(run[0]) for run in runs]
        for k, m in _pairs(slot["children"], made)[1]:
            below = slot["children"][k]
            if distinct >= AGREEING and below["texts"] and not below["children"] and below["pages"] > 0.9 * wrapper["pages"]:
                template.update(id(node) for node in runs[m] if own_text(node) in below["texts"])
            if len(runs[m]) == 1:
                main[id(below)] = runs[m][0]
            if below["children"]:
                align(below, runs[m][0])

    main: dict[int, Node] = {id(wrapper): tree}
    align(wrapper, tree)
    part = wrapper
    while part["name"].split(" ")[0] not in ("article", "main"):
        inner = [child for child in part["children"] if child["name"].split(" ")[0] in CONTAINERS and 2 * child["size"] > part["size"]]
        if not inner or id(inner[0]) not in main:
            break
        part = inner[0]
    return " ".join(texts_of(main[id(part)], frozenset(template)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html).

    Blocks are joined by one space, as is white space inside them; character references are decoded.
    A null or empty page has an empty text.  Pages without a host share one wrapper.
    Repeated rows are kept; other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), url_host(F.col("url")).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for html, stored, seen in zip(batch.column("html"), batch.column("wrapper"), batch.column("seen")):
                stored = stored.as_py()
                if stored not in known:
                    if len(known) > 5000:
                        known.clear()
                    known[stored] = json.loads(stored)
                texts.append(main_text(parse_page(html.as_py()), known[stored], len(seen)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    wrappers = checkpointed(induce_wrappers(pages))
    size = wrappers.agg(F.sum(F.length("host") + F.length("wrapper"))).first()[0] or 0
    # Few enough wrappers go to every task, which spares a shuffle of all pages.
    wrappers = F.broadcast(wrappers) if size <= BROADCAST_CHARS else wrappers
    return (pages.join(wrappers, "host").select(F.col("page_id").cast("long"), "url", "html", "wrapper", "seen")
            .mapInArrow(extract, "page_id long, url string, text string"))


def extract_main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
