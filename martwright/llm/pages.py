"""Main text of web pages by wrapper induction.

A few pages of every host are parsed and their trees aligned by simple tree matching. Nodes that are
the same on all of them are the host's template; the part of the tree that holds the varying slots is where
the host keeps its articles. That place, and the template nodes inside it, are the host's wrapper. Every page
then gives the text of that place, without the elements that never hold article text. Template text is left out
only if nearly all pages of the host have it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.text import steps, text_steps, with_columns

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.S | re.I)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of these ends an open one of its kind, and a block tag ends an open paragraph.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in class, id or role, that mark what isn't article text.
OUTSIDE = set("head nav footer aside form menu dialog noscript template iframe object svg canvas button select".split())
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer masthead menu "
    "modal nav navbar navigation newsletter notice popup promo promotion related reply replies share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}
#: The share of a host's pages that must have a text for it to count as template.
NEARLY_ALL = 0.9
#: Characters of drawn pages that a task holds before it passes them on.
HELD_CHARS = 20_000_000


class Node:
    """An element that isn't inline: its label, own text in runs, and child elements, in page order."""

    __slots__ = ("children", "items", "label", "outside", "tag")

    def __init__(self, tag: str, rest: str, inside: bool):
        hints = " ".join(filter(None, (x for m in HINT.findall(rest) for x in m))).lower()
        self.tag, self.label, self.items, self.children = tag, f"{tag} {hints}".strip(), [], []
        self.outside = tag in OUTSIDE or tag == "header" and not inside or (
            tag not in ("html", "body") and not OUTSIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", hints)))

    def text(self) -> str:
        return " ".join(x for x in self.items if isinstance(x, str))


def parse(page: str) -> Node:
    """The page as a tree; tags that are missing or left open are made up for as browsers do in common cases."""
    root = Node("page", "", False)
    stack, run, at = [root], [], 0

    def close_run() -> None:
        if text := " ".join("".join(run).split()):
            stack[-1].items.append(text)
        run.clear()

    skip = 0  # inline elements that aren't article text, such as advert links, are open this deep
    for token in TOKEN.finditer(page):
        if not skip:
            run.append(html.unescape(page[at:token.start()]))
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br" and not skip:
                run.append(" ")
            elif skip:
                skip += 0 if tag in EMPTY else -1 if token["end"] else 1
            elif not token["end"] and tag not in EMPTY and "=" in token["rest"] and Node(tag, token["rest"], True).outside:
                skip = 1
            continue
        close_run()
        skip = 0
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag in SIBLINGS.get(tag, ()):
            stack.pop()
        node = Node(tag, token["rest"], any(x.tag in ARTICLE for x in stack))
        stack[-1].items.append(node)
        stack[-1].children.append(node)
        if tag not in EMPTY and not token["rest"].endswith("/"):
            stack.append(node)
    if not skip:
        run.append(html.unescape(page[at:]))
    close_run()
    return root


def _groups(node: Node) -> list[list[Node]]:
    """Children with neighbours of the same label together, as a list or a run of paragraphs is one slot."""
    found: list[list[Node]] = []
    for child in node.children:
        if found and found[-1][0].label == child.label and not child.children:
            found[-1].append(child)
        else:
            found.append([child])
    return found


def align(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of equally labelled nodes that keep parents and order, and those pairs."""
    if one.label != other.label:
        return 0, []
    left, right = _groups(one), _groups(other)
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            size, pairs = align(a[0], b[0])
            above, before = best[i - 1][j], best[i][j - 1]
            skipped = above if above[0] >= before[0] else before
            matched = best[i - 1][j - 1][0] + size
            if size and matched > skipped[0]:
                best[i][j] = (matched, (best[i - 1][j - 1][1], pairs + list(zip(a[1:], b[1:]))))
            else:
                best[i][j] = skipped
    size, chain = best[-1][-1]
    pairs = [(one, other)]
    while chain:
        chain, more = chain
        pairs += more
    return size + 1, pairs


def _size(node: Node, fixed: set[int]) -> int:
    """Characters in varying slots below a node that can hold article text."""
    if node.outside:
        return 0
    return sum(0 if id(node) in fixed else len(x) if isinstance(x, str) else 0 for x in node.items) + sum(_size(c, fixed) for c in node.children)


def induce(samples: list[str]) -> str:
    """The wrapper of a host from some of its pages, as JSON: ``place`` (labels from the top) and ``template`` texts in it.

    With fewer than three different pages nothing in the place counts as template, nor if most of
    it would: then the pages are copies of each other rather than of one template.
    """
    trees = [parse(s) for s in dict.fromkeys(samples)]
    one, fixed = trees[0], None
    for other in trees[1:]:
        same = {id(a) for a, b in align(one, other)[1] if a.text() and a.text() == b.text()}
        fixed = same if fixed is None else fixed & same
    fixed = fixed or set()
    node, place = one, []
    while node.tag not in ARTICLE:
        inner = [c for c in node.children if c.children or c.tag in ARTICLE]
        largest = max(inner, key=lambda c: (_has_article(c), _size(c, fixed)), default=None)
        if largest is None or not _has_article(largest) and _size(largest, fixed) < _size(node, fixed):
            break
        node = largest
        place.append(node.label)
    texts, below = [], [node]
    while below:
        x = below.pop()
        below += x.children
        texts += [x.text()] if id(x) in fixed and not x.outside else []
    few = len(trees) >= 3 and sum(map(len, texts)) <= 0.3 * sum(len(t) for _, t in blocks(node))
    return json.dumps({"place": place, "template": sorted(set(texts)) if few else []})


def _has_article(node: Node) -> bool:
    return not node.outside and (node.tag in ARTICLE or any(_has_article(c) for c in node.children))


def blocks(node: Node) -> Iterator[tuple[Node, str]]:
    """The runs of text below a node in page order, without elements that hold no article text."""
    todo: list = [(node, x) for x in reversed(node.items)]
    while todo:
        owner, item = todo.pop()
        if isinstance(item, str):
            yield owner, item
        elif not item.outside:
            todo += [(item, x) for x in reversed(item.items)]


def _places(node: Node, labels: list[str]) -> list[Node]:
    for label in labels:
        node = next((c for c in node.children if c.label == label), None)
        if node is None:
            return []
    return [node]


def _articles(node: Node) -> list[Node]:
    if node.outside:
        return []
    return [node] if node.tag in ARTICLE else [x for c in node.children for x in _articles(c)]


def main_text(page: str, wrapper: str | None) -> str:
    """The article of a page. Where the host's wrapper doesn't fit, its article elements or else its whole body serve."""
    known, root = json.loads(wrapper) if wrapper else {"place": [], "template": []}, parse(page)
    places = (_places(root, known["place"]) if known["place"] else []) or _articles(root) or [root]
    template = set(known["template"])
    return "\n".join(text for place in places for owner, text in blocks(place) if text not in template or owner.text() not in template)


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]+)", 1)), F.lit(""))


def _draw(frames: Iterator[pd.DataFrame], samples: int) -> Iterator[pd.DataFrame]:
    """Up to ``samples`` different pages of each host, those whose hash comes first, or more if not all fit in memory."""
    def held() -> pd.DataFrame:
        return pd.DataFrame([(h, *page) for h, pages in drawn.items() for page in pages.items()], columns=["host", "hash", "text"])

    drawn: dict[str, dict[int, str]] = {}
    size = 0
    for frame in frames:
        for name, key, text in zip(frame["host"], frame["hash"], frame["text"]):
            pages = drawn.setdefault(name, {})
            if key in pages or len(pages) == samples and key > max(pages):
                continue
            if len(pages) == samples:
                size -= len(pages.pop(max(pages)))
            pages[key] = text
            size += len(text)
            if size > HELD_CHARS:
                yield held()
                drawn, size = {}, 0
    yield held()


def _by_host(frames: Iterator[pd.DataFrame], samples: int) -> Iterator[tuple[str, list[str]]]:
    """Each host with its first ``samples`` different pages, from rows in order of host and hash."""
    current, pages = None, {}
    for frame in frames:
        for name, key, text in zip(frame["host"], frame["hash"], frame["text"]):
            if name != current:
                if pages:
                    yield current, list(pages.values())
                current, pages = name, {}
            if len(pages) < samples:
                pages.setdefault(key, text)
    if pages:
        yield current, list(pages.values())


def _key(name: str, text: str) -> int:
    """Stands for a text on a host; with empty text, for the host's pages."""
    return int.from_bytes(hashlib.blake2b(f"{name}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _wrappers(rows: DataFrame, samples: int, largest: int) -> DataFrame:
    """``host`` and ``wrapper``: induced from some pages, its template texts confirmed by a count over all pages of the host."""
    def induced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts = _by_host(frames, samples)
        while part := list(islice(hosts, 100)):
            found = [(name, json.loads(induce(pages))) for name, pages in part]
            yield pd.DataFrame([(name, w["place"], text, _key(name, text)) for name, w in found for text in ["", *w["template"]]],
                               columns=["host", "place", "block", "key"])

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in steps(frames):
            yield pd.DataFrame({"key": [key for name, page in zip(part["host"], part["text"]) for key in {
                _key(name, ""), *(_key(name, text) for owner, text in blocks(parse(page)) if text == owner.text())}]}, dtype="int64")

    filled = rows.where("text != ''").select("host", "text")
    drawn = filled.where(F.length("text") <= largest).withColumn("hash", F.xxhash64("text")).mapInPandas(
        lambda frames: _draw(frames, samples), "host string, hash long, text string")
    texts = drawn.repartition("host").sortWithinPartitions("host", "hash").mapInPandas(
        induced, "host string, place array<string>, block string, key long")
    counts = filled.mapInPandas(keys, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    found = texts.join(counts, "key").groupBy("host").agg(
        F.any_value("place").alias("place"), F.max(F.when(F.col("block") == "", F.col("n"))).alias("pages"),
        F.collect_list(F.struct("block", "n")).alias("found"))
    template = F.transform(F.filter("found", lambda x: (x["block"] != "") & (x["n"] >= NEARLY_ALL * F.col("pages"))), lambda x: x["block"])
    return found.select("host", F.to_json(F.struct("place", template.alias("template"))).alias("wrapper"))


def extract(pages: DataFrame, page_id: Column, url: Column, page: Column, *, samples: int = 4, largest: int = 200_000) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (blocks joined by line ends, empty if none) of every page; NULL counts as an empty page.

    Wrappers are induced from up to ``samples`` different pages a host, of at most ``largest`` characters each. Pages without a
    host share one wrapper.
    """
    rows = pages.select(page_id.alias("page_id"), url.alias("url"), F.coalesce(page, F.lit("")).alias("text"), host(url).alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_steps(batches):
            found = (main_text(page, wrapper.as_py()) for page, wrapper in zip(texts, part.column("wrapper")))
            yield with_columns(part, ["text", "wrapper"], text=pa.array(found, pa.string()))

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(_wrappers(rows, samples, largest), "host", "left").select("page_id", "url", "text", "wrapper").mapInArrow(run, f"page_id {kind}, url string, text string")
