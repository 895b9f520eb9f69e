"""Main text of web pages by a site style tree.

The pages of one host are merged into a tree of their elements. What a branch
holds is worth the information it carries among the host's pages: text found on
most of them is part of the site's frame, text found on one is an article's.
The mean of this importance over the pages is the branch's normalised entropy.
Pages with the same text count once, so copies of an article do not make it
look like a frame. Elements that declare themselves part of the frame (``nav``,
a class such as ``ad``) are cut too, unless they enclose the page's main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.storage import stored

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>"""
    r"""|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
NUMBER = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
CLOSED_BY_NEXT = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
                  "th": ("tr", "table"), "option": ("select",)}
MAIN = frozenset("article main".split())
FRAME_TAGS = frozenset("nav footer aside form button select dialog menu".split())
# Names of classes, ids and roles that declare something other than the article.
FRAME_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs colophon comment comments complementary
consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices notification
popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar
widget""".split())
# Words that say how something is laid out, not what it is: "comment-list" is about comments, "social-history" about history.
LAYOUT_NAMES = frozenset("""area bar block body bottom box button buttons col column container content form group icons inner
item items left links list main outer panel right row section signup slot top unit wrap wrapper""".split())
# Both written as one word, as in "commentlist" and "cookiebar".
JOINED_NAMES = frozenset(about + layout for about in FRAME_NAMES for layout in LAYOUT_NAMES)
# Names of a site's header. An article may have a header of its own, which stays.
HEADER_NAMES = frozenset("header masthead".split())
# Running text, labels and cells belong to the block around them and are not judged alone.
PARTS = INLINE | frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup label legend li summary tbody td tfoot th "
                           "thead tr".split())
MOST = 2 / 3
NODE = "host string, page long, nodes array<struct<path: long, content: long, layout: long, running: boolean>>"


class Element:
    """An open element: its place in the style tree, a running hash of what it holds, and its amounts of text."""

    __slots__ = ("tag", "path", "parent", "frame", "main", "inside_main", "judged", "running", "content", "layout", "size",
                 "clear", "core")

    def __init__(self, tag: str, path: int, parent: int, frame: bool, main: bool, inside_main: bool, judged: bool,
                 running: bool = False):
        self.tag, self.path, self.parent, self.frame, self.running = tag, path, parent, frame, running
        self.main, self.inside_main, self.judged = main, inside_main, judged
        self.content = self.layout = 0
        # Characters in all, outside frame elements below, and of these in an article.
        self.size = self.clear = self.core = 0


def signed_hash(text: str, seed: int = 0) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed & 0xFFFFFFFFFFFFFFFF)
    return value - (value >> 63 << 64)


def names_frame(names: str) -> bool:
    """True if what one of the names is about, its last word that tells more than layout, is a part of the frame."""
    for name in names.lower().split():
        telling = [word for word in NAME_PART.findall(name) if word not in LAYOUT_NAMES]
        if telling and (telling[-1] in FRAME_NAMES or telling[-1] in JOINED_NAMES):
            return True
    return False


def read_page(html: str) -> tuple[list[tuple[int, str]], list[Element]]:
    """The page's texts, each with the number of its element, and its elements in page order.

    A single space with the number 0 parts blocks. Element 0 is the page.
    """
    texts: list[tuple[int, str]] = []
    elements = [Element("", 0, 0, False, False, False, False)]
    stack = [0]

    def add_text(text: str) -> None:
        if text:
            texts.append((stack[-1], unescape(text) if "&" in text else text))
            words = text.strip()
            if words:
                top = elements[stack[-1]]
                top.content = (top.content * 31 + crc32(words.encode("utf-8", "replace"))) & 0xFFFFFFFFFFFF
                top.size += len(words)
                top.clear += len(words)

    def close() -> None:
        done = elements[stack.pop()]
        parent = elements[done.parent]
        parent.content = (parent.content * 31 + done.content) & 0xFFFFFFFFFFFF
        parent.layout = (parent.layout * 31 + crc32(done.tag.encode("utf-8", "replace"))) & 0xFFFFFFFFFFFF
        parent.size += done.size
        if not done.frame:
            parent.clear += done.clear
            parent.core += done.clear if done.main else done.core

    def close_open(tag: str, scope: tuple[str, ...]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            open_tag = elements[stack[i]].tag
            if open_tag == tag:
                while len(stack) > i:
                    close()
                return
            if open_tag in scope:
                return

    at, size = 0, len(html)
    while at < size:
        found = TAG.search(html, at)
        if found is None:
            add_text(html[at:])
            break
        add_text(html[at:found.start()])
        at, tag = found.end(), found[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            texts.append((0, " "))
        if found[1]:
            close_open(tag, ())
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            if not found[3].endswith("/"):
                ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = ending.end() if ending else size
            continue
        if tag not in INLINE:
            close_open("p", ("td", "th", "li", "div", "article", "section", "main", "table", "button"))
        if tag in CLOSED_BY_NEXT:
            close_open(tag, CLOSED_BY_NEXT[tag])
        top = elements[stack[-1]]
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(found[3])} if found[3] else {}
        main = tag in MAIN or names.get("role") == "main"
        inside, named = top.inside_main or main, " ".join(names.values())
        frame = tag not in INLINE and (tag in FRAME_TAGS or names_frame(named) or (
            not inside and (tag == "header" or not HEADER_NAMES.isdisjoint(NAME_PART.findall(named.lower())))))
        # Numbers in class names tell single elements apart, not kinds of elements.
        kind = NUMBER.sub("", names.get("class", ""))
        elements.append(Element(tag, signed_hash(f"{tag}.{kind}", top.path), stack[-1], frame, main, inside and not frame,
                                tag not in PARTS, tag == "p" and not kind))
        stack.append(len(elements) - 1)
    while len(stack) > 1:
        close()
    return texts, elements


def frame_elements(elements: list[Element], repeated: frozenset[int]) -> list[bool]:
    """For each element, whether it declares itself part of the frame or lies in one that does.

    An element around most of the page's text is no frame, whatever its name,
    unless its content is ``repeated`` or an article stands outside it.
    """
    cut = [False] * len(elements)
    around = [0] * len(elements)  # the nearest element that was taken for a frame by name only
    for i, e in enumerate(elements[1:], 1):
        cut[i], around[i] = cut[e.parent], around[e.parent]
        if e.frame and not cut[i]:
            beside = elements[around[i]].core
            if 2 * e.size > elements[0].size and 20 * beside < e.size and node_key(e) not in repeated:
                around[i] = i
            else:
                cut[i] = True
    return cut


def node_key(element: Element) -> int:
    """One number for an element's place in the style tree and its content."""
    return element.path ^ (element.content << 15)


def page_text(html: str, repeated: frozenset[int] = frozenset()) -> tuple[str, list[Element]]:
    """The page's text outside its frame, and the elements that text lies in.

    ``repeated`` holds the keys of nodes with low importance. Where they hold
    most of the text that is left, the page is a copy of others with small
    changes, and they stay.
    """
    texts, elements = read_page(html)
    cut = frame_elements(elements, repeated)
    if repeated:
        without = cut.copy()
        for i, e in enumerate(elements[1:], 1):
            without[i] = cut[i] or without[e.parent] or (e.judged and node_key(e) in repeated)
        left = sum(len(text.strip()) for i, text in texts if not cut[i])
        if sum(len(text.strip()) for i, text in texts if not without[i]) >= (1 - MOST) * left:
            cut = without
    return (" ".join("".join(text for i, text in texts if not cut[i]).split()),
            [e for e, gone in zip(elements, cut) if e.judged and e.content and not gone])


def style_tree(pages: DataFrame, layout_share: float = 0.1) -> DataFrame:
    """The merged elements of each host: ``host``, ``node``, ``pages``, ``of_pages``, ``running`` and ``importance`` (0 to 1).

    ``pages`` has ``host`` and ``html``. A node is an element's place together
    with its content, found on ``pages`` of the ``of_pages`` distinct pages
    that have the place. Importance is the information of the content, and for
    ``layout_share`` the entropy of the place's layout, as a share of the
    highest possible. ``running`` marks paragraphs without a class, which hold
    an article's running text as well as notices.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                text, kept = page_text(html)
                if kept:
                    nodes = sorted({(e.path, e.content, e.layout, e.running) for e in kept})
                    rows.append((host, signed_hash(text), [dict(zip(("path", "content", "layout", "running"), n)) for n in nodes]))
            yield pd.DataFrame(rows, columns=["host", "page", "nodes"])

    distinct = pages.select("host", "html").mapInPandas(read, NODE).groupBy("host", "page").agg(F.min("nodes").alias("nodes"))
    # Each page counts once for a place, for its content there, and for its layout there.
    seen = F.array_distinct(F.flatten(F.transform("nodes", lambda n: F.array(
        F.struct(n["path"].alias("path"), F.lit(0).alias("feature"), F.lit(0).cast("long").alias("value")),
        F.struct(n["path"].alias("path"), F.when(n["running"], 3).otherwise(1).alias("feature"), n["content"].alias("value")),
        F.struct(n["path"].alias("path"), F.lit(2).alias("feature"), n["layout"].alias("value"))))))
    counted = (distinct.select("host", F.explode(seen).alias("x")).groupBy("host", "x.path", "x.feature", "x.value")
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("feature").isin(0, 2) | (F.col("n") > 1)))
    counted = stored(counted, "style-tree-counts")
    layouts, spread = F.sum(F.when(F.col("feature") == 2, F.col("n"))), F.sum(F.when(F.col("feature") == 2, F.col("n") * F.log("n")))
    places = (counted.where("feature in (0, 2)").groupBy("host", "path")
              .agg(F.max(F.when(F.col("feature") == 0, F.col("n"))).alias("of_pages"),
                   F.when(layouts > 1, (F.log(layouts) - spread / layouts) / F.log(layouts)).otherwise(1.0).alias("layout"))
              .where("of_pages > 1"))
    information = 1 - F.log("n") / F.log("of_pages")
    return (counted.where("feature in (1, 3)").join(places, ["host", "path"])
            .select("host", F.col("path").bitwiseXOR(F.shiftleft("value", 15)).alias("node"), F.col("n").alias("pages"), "of_pages",
                    (F.col("feature") == 3).alias("running"),
                    ((1 - layout_share) * information + layout_share * F.col("layout")).alias("importance")))


def extract_text(pages: DataFrame, min_importance: float = 0.3, min_pages: int = 5, running_share: float = 0.8) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Elements that declare nothing are cut only if at least ``min_pages``
    distinct pages of the host, and a twentieth of those with such an element,
    have them with the same content. Articles quote the same passages, so a
    paragraph without a class is cut only if it is on ``running_share`` of the
    pages with such paragraphs. Character references are decoded, white
    space is one space, and blocks are joined by one space. NULL or empty pages
    have empty text; pages without a URL form one host; repeated rows are kept.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    sources = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # A page has a bounded number of nodes on a twentieth of all pages, so a host's list does not grow with its pages.
    cut = stored(style_tree(sources)
                 .where((F.col("importance") < min_importance) & (F.col("pages") >= min_pages)
                        & (F.col("pages") >= F.when(F.col("running"), running_share).otherwise(0.05) * F.col("of_pages")))
                 .groupBy("host").agg(F.collect_set("node").alias("cut")), "style-tree")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            texts = [page_text(html, frozenset(nodes.tolist() if nodes is not None else ()))[0]
                     for html, nodes in zip(batch["html"], batch["cut"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (sources.join(cut, "host", "left").select("page_id", "url", "html", "cut")
            .mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long"))
