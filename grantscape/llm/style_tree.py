"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: a node is a place in the markup, the chain
of elements and classes down to it.  A node matters if its pages differ there.  Its
content importance is 1 less the entropy of each of its texts over the pages, so a text
on every page counts nothing; its presentation importance is the entropy of the layouts
that its parent shows.  Near copies of a page count as one page, or a reprinted article
would look like what a site repeats.  Branches of low importance are removed from every
page, and so are elements that name themselves navigation, advertising, comments and the
like.  A marked article keeps the headings and lines that its site repeats beside other
text; only elements without anything of importance are removed from it.

Parsing takes time in line with a page's length, however broken or deeply nested it is.

Pages are parsed where they lie; only hashes of texts and places are shuffled to build
the trees, so a host with a third of all pages makes no large group anywhere.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from grantscape.llm.hosts import url_host
from grantscape.llm.texts import slices
from grantscape.storage import materialize, new_run_dir

#: Nodes with less importance are removed.
LEAST_IMPORTANCE = 0.2
#: Share of content, against presentation, in a node's importance.
CONTENT_SHARE = 0.9
#: Two pages of a host that share this part of their texts, by length, are copies of one page.
COPY_SHARE = 0.8

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_TAG_END = re.compile(r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?<![\w-])(hidden)\b""", re.I)
_SPACE = re.compile(r"\s+")
_WORDS = re.compile(r"[-_]+")

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
#: Elements that are never main text.
FUNCTIONAL = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "canvas", "audio", "video", *RAW}
#: Elements that hold the whole page or mark its article; their names tell of what else is on the page.
ARTICLE = {"article", "main"}
WHOLE = {"html", "body", *ARTICLE}
#: A class, id or role made of these words alone names something other than main text.
NAMES = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
         "cookies", "copyright", "disclaimer", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
         "promotion", "recommended", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets"}
_ENDS_PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


def _describe(name: str, attributes: str) -> tuple[str, bool]:
    """An element's label in the tree, and whether it names itself as no main text."""
    words, hidden = [], False
    for kind, a, b, c, flag in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = (a or b or c).lower()
        hidden |= bool(flag) or name not in WHOLE and any(NAMES.issuperset(_WORDS.split(x)) for x in value.split())
        if kind.lower() == "class":
            words = value.split()
    return ".".join([name, *words]), hidden


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text, seed) - (1 << 63)


def tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Each tag's slash, lower-case name and attributes after the text before it; at last the text behind all tags.

    A ``>`` inside quotes ends no tag, up to the first tag that would never end that way.
    The content of RAW elements is left out.
    """
    at, start, last, quotes, text = 0, 0, page.rfind(">"), True, []
    while (start := page.find("<", start)) >= 0 and start < last:
        if page.startswith("<!--", start):
            text.append(page[at:start])
            end = page.find("-->", start + 4)
            at = start = end + 3 if end >= 0 else len(page)
            continue
        found = _NAME.match(page, start)
        if not found and page[start + 1] not in "!?":
            start += 1
            continue
        text.append(page[at:start])
        if not found:
            at = start = page.index(">", start) + 1
            continue
        ended = _TAG_END.match(page, found.end()) if quotes else None
        quotes = ended is not None
        at = ended.end() if ended else page.index(">", found.end()) + 1
        name, attributes = found[2].lower(), page[found.end():at - 1]
        yield found[1], name, attributes, "".join(text)
        text.clear()
        if name in RAW and not found[1]:
            closing = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
            at = page.find(">", closing.end()) + 1 or len(page) if closing else len(page)
        start = at
    text.append(page[at:])
    yield "", "", "", "".join(text)


class Element(NamedTuple):
    """An open element, with what holds for all of its ancestors too."""

    name: str
    label: str
    parent: int  # places are hashes of all labels down to them
    place: int
    article: bool = False
    noise: bool = False  # left out, as far as its article reaches
    enclosed: bool = False  # its article lies in something left out


class Block(NamedTuple):
    text: str
    place: int
    parent: int
    label: str
    article: bool


def parse(page: str) -> list[Block]:
    """A page's blocks of text in order.

    Articles also stand in the lists of related pages and comments, so one inside an element
    that is left out counts only if the page has no other, and less text elsewhere.
    """
    blocks: list[Block] = []
    enclosed: list[Block] = []  # in articles inside elements that are left out
    stack, names, text = [Element("", "", 0, 0)], Counter(), []

    def close_block() -> None:
        if text:
            top = stack[-1]
            if (found := _SPACE.sub(" ", entities.unescape("".join(text))).strip()) and not top.noise:
                (enclosed if top.enclosed else blocks).append(Block(found, top.place, top.parent, top.label, top.article))
            text.clear()

    def push(name: str, noise: bool, label: str | None) -> None:
        top = stack[-1]
        parent, place = (top.parent, top.place) if label is None else (top.place, _hash(label, top.place & 0xFFFFFFFFFFFFFFFF))
        if name in ARTICLE:
            stack.append(Element(name, label, parent, place, True, noise, top.enclosed or top.noise))
        else:
            stack.append(Element(name, top.label if label is None else label, parent, place, top.article, top.noise or noise, top.enclosed))
        names[name] += 1

    def pop() -> str:
        name = stack.pop().name
        names[name] -= 1
        return name

    for slash, name, attributes, before in tags(page):
        if before:
            text.append(before)
        if name in INLINE:
            if name == "br":
                text.append(" ")
            elif not slash and name not in VOID:
                if _describe(name, attributes)[1]:  # only an element that is left out needs to be remembered
                    close_block()
                    push(name, True, None)
            elif slash and stack[-1].name == name:
                close_block()
                pop()
            continue
        close_block()
        if slash:
            if names[name]:
                while pop() != name:
                    pass
        elif name and name not in VOID and name not in RAW and not attributes.endswith("/"):
            while stack[-1].name in _ENDS_PARAGRAPH or stack[-1].name == name == "li":
                pop()  # a paragraph or list item ends where the next block begins
            label, noise = _describe(name, attributes)
            push(name, noise or name in FUNCTIONAL or name == "header" and not stack[-1].article, label)
    if any(x.article for x in blocks):
        blocks = [x for x in blocks if x.article]  # a page that marks its article says what is main text
    elif sum(len(x.text) for x in enclosed) > sum(len(x.text) for x in blocks):
        blocks = enclosed
    return blocks


def _layouts(blocks: list[Block]) -> dict[int, int]:
    """For every parent a hash of its children's labels, where equal neighbours count once."""
    children: dict[int, list[str]] = {}
    for x in blocks:
        if (labels := children.setdefault(x.parent, []))[-1:] != [x.label]:
            labels.append(x.label)
    return {parent: _hash(" ".join(labels)) for parent, labels in children.items()}


_BLOCK = {"place": pa.int64(), "parent": pa.int64(), "layout": pa.int64(), "article": pa.bool_(), "text": pa.string()}
_TEXT = {"text": pa.int64(), "size": pa.int64()}


def page_blocks(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """``page_id``, ``url``, ``host`` and ``blocks`` of text with their ``place``, its ``parent``, ``layout`` (the parent's children) and whether in an ``article``.

    For comparing pages, ``page`` is a hash of all texts, ``texts`` has each text's hash and
    size, and ``heads`` the longest texts: two pages with COPY_SHARE of their texts in common
    share the longest of these, and less than the rest of a page's length is longer.
    """
    schema = pa.schema([("page", pa.int64()), ("heads", pa.list_(pa.int64())), ("texts", pa.list_(pa.struct(list(_TEXT.items())))), ("blocks", pa.list_(pa.struct(list(_BLOCK.items()))))])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "html")):
            rows = []
            for page in part.column("html").to_pylist():
                found = parse(page or "")
                layouts = _layouts(found)
                texts = sorted({(-len(x.text), _hash(x.text)) for x in found})
                heads, longer, total = [], 0, -sum(size for size, _ in texts)
                for size, text in texts:
                    if longer > (1 - COPY_SHARE) * total:
                        break
                    heads.append(text)
                    longer -= size
                rows.append((_hash("\n".join(x.text for x in found)), heads, [{"text": text, "size": -size} for size, text in texts],
                             [{"place": x.place, "parent": x.parent, "layout": layouts[x.parent], "article": x.article, "text": x.text} for x in found]))
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in ("page_id", "url", "host")), *(pa.array(x, t) for x, t in zip(zip(*rows), schema.types))], ["page_id", "url", "host", *schema.names])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(html).alias("html"))
    return rows.mapInArrow(parsed, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, host string, page long, heads array<long>, "
                                   "texts array<struct<text: long, size: long>>, blocks array<struct<place: long, parent: long, layout: long, article: boolean, text: string>>")


def page_copies(blocks: DataFrame) -> DataFrame:
    """``host``, ``page`` and ``original``, for every page that is a near copy of another of its host, the one of these with the least hash."""
    heads = blocks.select("host", "page", F.explode("heads").alias("head"))
    least = heads.groupBy("host", "head").agg(F.min("page").alias("original"), F.max("page").alias("last")).where("original < last")
    alike = heads.join(least, ["host", "head"]).where("page != original").select("host", "page", "original").distinct()
    texts = blocks.groupBy("host", "page").agg(F.first("texts").alias("texts"))  # only those of pages that share a head are compared
    both = alike.join(texts, ["host", "page"]).join(texts.select("host", F.col("page").alias("original"), F.col("texts").alias("others")), ["host", "original"])
    size = lambda texts: F.aggregate(texts, F.lit(0).cast("long"), lambda n, x: n + x["size"])
    shared = size(F.array_intersect("texts", "others"))
    near = both.where(shared >= COPY_SHARE * (size(F.col("texts")) + size(F.col("others")) - shared))
    return near.groupBy("host", "page").agg(F.min("original").alias("original"))


def importance(blocks: DataFrame) -> DataFrame:
    """``host``, ``place``, ``parent``, ``pages`` and ``importance`` of every node; of equal pages of a host, and of near copies, one counts."""
    nodes = F.transform("blocks", lambda b: F.struct(b["place"].alias("place"), b["parent"].alias("parent"), b["layout"].alias("layout"), F.xxhash64(b["text"]).alias("text")))
    pages = blocks.groupBy("host", "page").agg(F.min(nodes).alias("nodes")).join(page_copies(blocks), ["host", "page"], "left_anti")
    facts = F.flatten(F.transform("nodes", lambda n: F.array(*(F.struct(n["place"].alias("place"), F.lit(x).alias("kind"), n[x].alias("value")) for x in ("parent", "text", "layout")))))
    counts = pages.select("host", F.explode(F.array_distinct(facts)).alias("fact")).groupBy("host", "fact.place", "fact.kind", "fact.value").agg(F.count("*").alias("c"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    c = F.col("c")
    # A text on c of m pages is spread evenly over the c: its entropy to base m is log c / log m.
    both = counts.groupBy("host", "place").agg(F.max(of("parent", F.col("value"))).alias("parent"), F.sum(of("parent", c)).alias("pages"), F.avg(of("text", F.log(c))).alias("spread"),
                                               F.sum(of("layout", c)).alias("n"), F.sum(of("layout", c * F.log(c))).alias("clogc"))
    content = 1 - F.col("spread") / F.log("pages")
    presentation = (F.log("n") - F.col("clogc") / F.col("n")) / F.log("pages")
    value = F.when(F.col("pages") > 1, CONTENT_SHARE * content + (1 - CONTENT_SHARE) * F.least(presentation, F.lit(1.0))).otherwise(1.0)
    return both.select("host", "place", "parent", "pages", value.alias("importance"))


def unimportant(nodes: DataFrame, least: float) -> DataFrame:
    """``site`` and its places of less than the ``least`` importance: ``low`` all of them, ``bare`` those with nothing important beside or right below them."""
    around = nodes.groupBy("host", F.col("parent").alias("element")).agg(F.max("importance").alias("most"))
    beside, below = (around.select("host", F.col("element").alias(key), F.col("most").alias(name)) for key, name in (("parent", "beside"), ("place", "below")))
    low = nodes.where(F.col("importance") < least).join(beside, ["host", "parent"]).join(below, ["host", "place"], "left")
    bare = F.greatest("beside", "below") < least
    return low.groupBy(F.col("host").alias("site")).agg(F.collect_list("place").alias("low"), F.collect_list(F.when(bare, F.col("place"))).alias("bare"))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row: blocks in order, one a line.

    Character references are decoded and white space inside a block is one space.  Null
    and empty pages have an empty text; repeated pages keep a row each; pages without a
    host form one site.
    """
    spark = pages.sparkSession
    blocks = materialize(page_blocks(pages, page_id, url, html), new_run_dir(spark, "style_tree"))
    low = materialize(unimportant(materialize(importance(blocks), new_run_dir(spark, "style_tree")), least), new_run_dir(spark, "style_tree"))
    found = blocks.join(low, F.col("host") == F.col("site"), "left")
    left_out = lambda b: F.when(b["article"], F.array_contains("bare", b["place"])).otherwise(F.array_contains("low", b["place"]))
    kept = F.filter("blocks", lambda b: ~F.coalesce(left_out(b), F.lit(False)))
    return found.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
