"""Main text of web pages, by site style trees.

The DOMs of one host are merged: nodes with the same path of tags and
classes count as one. A node whose content and layout repeat over the
host's pages has low entropy and so low importance: it is template, not
text. Such nodes are taken out of each page, inside articles too, along with
the elements whose tag, role or class says that they are no part of the article.
Of what is left, the article elements or the rest of the page make the text,
whichever holds more.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import ship_code, written
from voucherlake.operators.skew import broadcast_if_small

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # a host with fewer distinct pages tells nothing about a node
CONTENT_WEIGHT = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_NOT_TEXT = set("nav footer aside button dialog menu input".split())
# Class, id and role names that mark what surrounds an article: whole names made of these words, and of words of place and form.
# The first kind never holds the article; the second may be a frame around it.
_SURE = (r"(?:ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|newsletter|nav|navbar|navigation|menu|breadcrumbs?|footer|share|sharing|social|"
         r"related|recommend\w*|comments?|disqus|replies|pagination|pager|contentinfo)")
_MARKS = (rf"(?:{_SURE}|promo\w*|banner|notice|alert|subscri\w+|signup|sidebar|masthead|popup|modal|overlay|login|search|widget|toolbar|"
          r"complementary|skip|paywall)")
_PLACES = r"(?:site|main|page|global|top|bottom|left|right|primary|secondary|box|block|bar|container|wrapper|wrap|inner|area|section|list|links?|items?|posts|articles|stories|buttons?|icons?|form|thread|\d+)"
_NOT_TEXT_NAMES = re.compile(rf"(?<!\S)(?:{_PLACES}[_-]+)*{_MARKS}(?:[_-]+(?:{_MARKS}|{_PLACES}))*(?!\S)", re.I)
_SURE_NAMES = re.compile(rf"(?<!\S)(?:(?:{_PLACES}|{_MARKS})[_-]+)*{_SURE}(?:[_-]+(?:{_MARKS}|{_PLACES}))*(?!\S)", re.I)
_CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def read_blocks(page: str | None) -> list[tuple[int, int, bool, str]]:
    """Text blocks of a page outside marked surroundings, in page order.

    Each is (hash of the path of tags and classes, hash of the parent's
    path, whether it stands inside an article or main element, text). A name
    that may also mark a frame does not take out a branch with most of the
    page's text, nor does a form that is wrapped around the article.
    """
    blocks, frames = _parse(page, frozenset())
    return _parse(page, frames)[0] if frames else blocks


def _parse(page: str | None, kept: frozenset[int]) -> tuple[list[tuple[int, int, bool, str]], frozenset[int]]:
    """The blocks, and the positions of marked branches that are frames around the article.

    Branches at the positions ``kept`` stay in spite of their mark.
    """
    blocks, parts, sizes, total, forms, around = [], [], {}, 0, set(), set()
    # Tag, path, skipped, inside the article, skipped for more than a name, position if marked by name, text before it.
    stack = [("", "", False, False, False, None, 0)]

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            owner = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in _BLOCKS), 0)
            blocks.append((xxhash.xxh3_64_intdigest(stack[owner][1]) >> 1,
                           xxhash.xxh3_64_intdigest(stack[max(owner - 1, 0)][1]) >> 1, stack[owner][3], text))

    def leave(i: int) -> None:
        sizes.update((at, total - before) for *_, at, before in stack[i:] if at is not None)
        del stack[i:]

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                leave(i)
                return
            if stack[i][0] in within:
                return

    for token in _TOKEN.finditer(page or ""):
        if token["text"]:
            if not stack[-1][4]:
                total += len(token["text"].strip())
            if not stack[-1][2]:
                parts.append(token["text"])
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in _BLOCKS:
            flush()
        if token["end"]:
            close({tag}, set())
            continue
        if tag in _EMPTY:
            if tag == "br":
                parts.append(" ")
            continue
        if tag in _BLOCKS:
            close({"p"}, _BLOCKS - {"p"})
            if tag in _CLOSES_ITSELF:
                close(_CLOSES_ITSELF[tag], {"ul", "ol", "dl", "table"})
        _, path, skipped, inside, barred, _, _ = stack[-1]
        names = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(token["attrs"])} if token["attrs"] else {}
        label = " ".join(names[k] for k in ("class", "id", "role") if names.get(k))
        core = tag in ("article", "main")
        if core:
            around.update(at for *_, at, _ in stack if at in forms)
        other = (tag in _NOT_TEXT or tag == "header" and not inside or "hidden" in names
                 or names.get("aria-hidden") == "true" or "display:none" in names.get("style", "").replace(" ", ""))
        named = bool(label) and tag != "body" and bool(_NOT_TEXT_NAMES.search(label))
        other = other or named and bool(_SURE_NAMES.search(label))
        marked = named or tag == "form"
        if tag == "form":
            forms.add(token.start())
        skipped = skipped or other or marked and token.start() not in kept
        if not token["attrs"].endswith("/"):
            stack.append((tag, f"{path}/{tag}.{names.get('class', '')}", skipped, inside or core, barred or other,
                          token.start() if marked else None, total))
    flush()
    leave(1)
    return blocks, frozenset(around | {at for at, size in sizes.items() if 2 * size > total and at not in forms})


def main_text(page: str | None, dull: set[int]) -> str:
    """The article of a page, given the nodes of its site that are template."""
    size = lambda blocks: sum(len(text) for *_, text in blocks)
    blocks = read_blocks(page)
    article, rest = ([b for b in blocks if b[2] == inside] for inside in (True, False))
    own = [b for b in article if b[0] not in dull]
    if 2 * size(own) >= size(article):  # otherwise the site shows this article on most of its pages
        article = own
    rest = [b for b in rest if b[0] not in dull]
    return "\n\n".join(text for *_, text in (article if article and size(article) >= size(rest) else rest))


def dull_nodes(pages: DataFrame) -> DataFrame:
    """Nodes of low importance, as one array of path hashes per ``host``.

    ``pages`` has ``host`` and ``html``. A node's importance is the entropy
    of its contents over the host's distinct pages, and to a small part the
    entropy of its parent's layouts, each divided by the greatest possible.
    """
    ship_code(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, whole, nodes, contents, kinds = [], [], [], [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found, layouts = read_blocks(page), {}
                for path, parent, _, text in found:
                    nodes.append(path), contents.append(xxhash.xxh3_64_intdigest(text) >> 1), kinds.append(parent)
                    layouts.setdefault(parent, []).append(path)
                for parent, children in layouts.items():
                    nodes.append(parent), contents.append(xxhash.xxh3_64_intdigest(str(children)) >> 1), kinds.append(None)
                new = len(nodes) - len(hosts)
                hosts += [host] * new
                whole += [xxhash.xxh3_64_intdigest(page or "") >> 1] * new
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *[pa.array(x, pa.int64()) for x in (whole, nodes, contents, kinds)]],
                ["host", "page", "node", "content", "parent"])

    seen = pages.select("host", "html").mapInArrow(read, "host string, page long, node long, content long, parent long").distinct()
    counts = seen.groupBy("host", "node", "parent", "content").agg(F.count(F.lit(1)).alias("n"))
    entropy = counts.groupBy("host", "node", "parent").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn")).withColumn(
        "importance", F.when(F.col("pages") > 1, 1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))).otherwise(1.0))
    layout = entropy.filter("parent IS NULL").select("host", F.col("node").alias("parent"), F.col("importance").alias("of_layout"))
    low = (entropy.filter(f"parent IS NOT NULL AND pages >= {LEAST_PAGES}").join(layout, ["host", "parent"], "left")
           .filter(CONTENT_WEIGHT * F.col("importance") + (1 - CONTENT_WEIGHT) * F.coalesce("of_layout", F.lit(0.0)) < LEAST_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_set("node").alias("dull"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Blocks are joined by an empty line; a page without text, or with null
    html, gives an empty string. Pages with the same html count once for a
    site's template, and an article that a site repeats on most pages stays
    whole. Repeated rows give repeated results; other columns are ignored.
    """
    ship_code(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    dull = broadcast_if_small(written(dull_nodes(pages), "dull-nodes"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, set(nodes or ())) for page, nodes in
                     zip(batch.column("html").to_pylist(), batch.column("dull").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.join(dull, "host", "left").select("page_id", "url", "html", "dull").mapInArrow(
        extract, "page_id long, url string, text string")
