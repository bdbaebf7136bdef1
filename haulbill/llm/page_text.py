"""Main text of web pages, by a site style tree.

The pages of a host are laid out alike. Merged into one tree, whose nodes are chains
of tags with their classes, they show what belongs to the site and what to a page:

* a piece of text is important as far as it is rare. If ``n`` of the host's ``m`` pages
  with a node hold it there, its importance is ``log(m / n) / log(m)``: 1 for text of one
  page, 0 for text of all;
* a node is as important as its pieces are on average, which is the entropy of what it
  shows. A notice that few pages reword falls with its node.

Branches below ``LEAST`` are removed from each page. Branches that say what they are,
by tag (``nav``, ``footer``, ``form``, ...), role or class (``ad``, ``cookie-bar``,
``comments``, ...), have no importance whatever they hold. Of the rest, a page's text is
what stands in its ``article``, else in ``main``, else in the body without lists of links.

Copies of a page on one host look like its layout. So where removal by rarity would take
more than half of a page's text, the page keeps all of it. Hosts with fewer than
``FEW`` pages, and pages without a host, are judged by tags and classes only.

White space in a block becomes one space, and blocks are joined by line feeds. NULL and
empty pages have an empty text. Rows are independent: repeated rows and ids stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbill.llm.text import broadcast_if_small
from haulbill.session import stored

LEAST, FEW = 0.05, 8
#: Pages handed on at a time.
SLICE = 256

#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol optgroup option "
    "p pre search section select summary svg table tbody td template tfoot th thead tr ul button object".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that never hold a page's main text.
CHROME = frozenset("aside button dialog footer form head iframe menu nav noscript object search select svg template".split())
CHROME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or an id that name such a part of the page.
CHROME_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: An element whose end is implied by the start of another of its kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements whose open parts an end tag inside them can't close.
WALLS = frozenset(("table", "td", "th", "caption"))

# Comments, elements of raw text, tags (an open quote runs to the end, as in browsers), declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|xmp)\b.*?(?:</(?P=raw)[^>]*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Class names that tell what a wrapper has, not what it is.
ABOUT = re.compile(r"(?:has|with|no|without|is|show|hide)[-_]", re.IGNORECASE)
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def _is_chrome(tag: str, attributes: str, inside: bool) -> tuple[bool, str]:
    """Whether an element belongs to the layout, and its style: the tag with its classes."""
    if tag in CHROME or (tag == "header" and not inside):
        return True, tag
    if not attributes or tag in ("html", "body", "main"):
        return False, tag
    style = tag
    for match in NAMES.finditer(attributes):
        name, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if name == "hidden" or (name == "role" and value.lower() in CHROME_ROLES):
            return True, tag
        if name in ("class", "id"):
            for one in value.split():
                if not ABOUT.match(one) and not CHROME_WORDS.isdisjoint(w.lower() for w in WORDS.findall(one)):
                    return True, tag
        if name == "class":
            style = f"{tag}.{value}"
    return False, style


def blocks(page: str) -> list[tuple[int, str]]:
    """The main text's candidate blocks in order: the hash of their node in the style tree, and their text."""
    found: tuple[list, list, list] = ([], [], [])
    # Open elements: tag, part of the layout, place (0 body, 1 main, 2 article), hash of the chain of styles.
    stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked, chars, link, at = 0, 0, False, 0

    def flush() -> None:
        nonlocal linked, chars
        if text:
            words = " ".join("".join(text).split())
            tag, _, place, node = stack[-1]
            if words and (place or linked < 0.8 * chars or tag in HEADINGS):
                found[place].append((node, words))
            text.clear()
            linked = chars = 0

    def close(tags: tuple[str, ...]) -> None:
        """Close the innermost of ``tags`` with all in it, unless a wall stands before."""
        if any(opened[t] for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in tags:
                    opened.subtract(s[0] for s in stack[i:])
                    del stack[i:]
                    return
                if stack[i][0] in WALLS and not WALLS.intersection(tags) and "tr" not in tags:
                    return

    def take(piece: str) -> None:
        nonlocal linked, chars
        if piece and not stack[-1][1]:
            piece = html.unescape(piece) if "&" in piece else piece
            text.append(piece)
            size = len(piece.strip())
            chars += size
            linked += size if link else 0

    for match in MARKUP.finditer(page):
        take(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not match["end"]
        elif tag in BLOCKS:
            flush()
            if match["end"]:
                close((tag,))
                continue
            if stack[-1][0] == "p":
                close(("p",))
            if tag in SIBLINGS:
                close(SIBLINGS[tag])
            if tag != "hr":
                _, layout, place, node = stack[-1]
                chrome, style = _is_chrome(tag, match["rest"], place > 0)
                place = max(place, {"main": 1, "article": 2}.get(tag, 0))
                stack.append((tag, layout or chrome, place, xxhash.xxh3_64_intdigest(style, node)))
                opened[tag] += 1
    take(page[at:])
    flush()
    return found[2] or found[1] or found[0]


def _parse(pages: DataFrame) -> DataFrame:
    """Each page's candidate blocks: ``nodes``, their ``pieces`` (hash of node and text) and ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = pa.list_(pa.int64())
        narrow = lambda h: h - 2**64 if h >= 2**63 else h
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                cut = [blocks(page or "") for page in part.column(2).to_pylist()]
                nodes = pa.array([[narrow(n) for n, _ in page] for page in cut], signed)
                pieces = pa.array([[narrow(xxhash.xxh3_64_intdigest(t, n)) for n, t in page] for page in cut], signed)
                texts = pa.array([[t for _, t in page] for page in cut], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), nodes, pieces, texts], ["page_id", "url", "nodes", "pieces", "texts"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = rows.mapInArrow(run, "page_id long, url string, nodes array<long>, pieces array<long>, texts array<string>")
    return parsed.withColumn("host", F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST, 1))


def unimportant(parsed: DataFrame) -> DataFrame:
    """For each host with any: ``low``, the hashes of nodes and pieces below ``LEAST``.

    A host's list is short, as each of its entries stands on nearly all of the host's pages.
    """
    held = parsed.filter("host <> ''").select("host", F.explode(F.array_distinct(F.arrays_zip("nodes", "pieces"))).alias("b"))
    pieces = held.groupBy("host", F.col("b.nodes").alias("node"), F.col("b.pieces").alias("piece")).agg(F.count(F.lit(1)).alias("n"))
    with_node = parsed.filter("host <> ''").select("host", F.explode(F.array_distinct("nodes")).alias("node"))
    pages = with_node.groupBy("host", "node").agg(F.count(F.lit(1)).alias("m")).filter(F.col("m") >= FEW)
    rarity = F.log(F.col("m") / F.col("n")) / F.log("m")
    # Most pieces stand on one page: nodes take them as a sum, and only frequent ones are looked at.
    sums = pieces.groupBy("host", "node").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("logs"))
    nodes = pages.join(sums, ["host", "node"]).filter(F.log("m") - F.col("logs") / F.col("all") < LEAST * F.log("m"))
    frequent = pieces.filter(F.col("n") >= FEW // 2).join(pages, ["host", "node"]).filter(rarity < LEAST)
    low = frequent.select("host", F.col("piece").alias("hash")).union(nodes.select("host", F.col("node").alias("hash")))
    return low.groupBy("host").agg(F.collect_set("hash").alias("low"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    parsed = stored(_parse(pages), "page_text")
    low = broadcast_if_small(stored(unimportant(parsed), "page_text"))
    known = parsed.join(low, "host", "left").withColumn("low", F.coalesce("low", F.array().cast("array<long>")))
    stays = lambda b: ~F.array_contains("low", b["pieces"]) & ~F.array_contains("low", b["nodes"])
    rest = F.when(F.size("low") > 0, F.transform(F.filter(F.arrays_zip("nodes", "pieces", "texts"), stays), lambda b: b["texts"]))
    whole = F.array_join("texts", "\n")
    return known.select("page_id", "url", whole.alias("whole"), F.array_join(rest, "\n").alias("rest")).select(
        "page_id", "url", F.when(2 * F.length("rest") >= F.length("whole"), F.col("rest")).otherwise(F.col("whole")).alias("text")
    )


def page_text_report(pages: DataFrame) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
