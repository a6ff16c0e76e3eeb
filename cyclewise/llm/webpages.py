"""Extract the main text of web pages with a style tree of each site.

Pages of a host share templates. Their element trees are merged: branches with the same tags and
styles down from the page's root are one node. A node whose content and layout hardly differ from
page to page is boilerplate, and its branches are removed. Where markup says what a branch is, such
as an article or a menu, its importance is known and needs no comparison. Containers inside an article
say nothing about themselves, so they are compared like those of pages without a marked article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.markup import Branch, parse
from cyclewise.llm.scratch import materialise

MAIN, NOISE, UNKNOWN = 1, 0, -1
MAIN_TAGS = frozenset("article main".split())
NOISE_TAGS = frozenset("nav footer aside form menu dialog button select header".split())
# Words in class names, ids and roles that name parts which are no part of the main text.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that do not say what they hold. All others in an article, such as paragraphs, are its text.
CONTAINERS = frozenset("div section".split())
# A name such as "has-sidebar" describes what stands beside the branch.
BESIDE = frozenset("has with without no is".split())

MASK = 2**64 - 1


def _declared(branch: Branch, in_main: bool) -> int:
    """What the markup says about a branch."""
    if branch.tag in ("html", "body"):
        return UNKNOWN
    names = [re.findall("[a-z]+", name) for name in branch.style.split()]
    if any(words and words[0] not in BESIDE and NOISE_WORDS.intersection(words) for words in names):
        return NOISE
    if branch.tag in MAIN_TAGS or ["main"] in names:
        return MAIN
    # An article's own header holds its title.
    return NOISE if branch.tag in NOISE_TAGS and not (in_main and branch.tag == "header") else UNKNOWN


def importance_by_markup(branches: list[Branch]) -> list[int]:
    """MAIN, NOISE or UNKNOWN for every branch; what is inside a known branch is like it."""
    known: list[int] = []
    articles = [0]  # how many articles begin before each branch
    for b in branches:
        articles.append(articles[-1] + (b.tag in MAIN_TAGS))
    for k, b in enumerate(branches):
        around = known[b.parent] if k else UNKNOWN
        own = _declared(b, around == MAIN)
        if b.tag == "form" and articles[b.end] > articles[k]:
            own = UNKNOWN  # a form around the whole page
        known.append(around if around == NOISE or own == UNKNOWN else own)
    return known


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little")


def _signed(number: int) -> int:
    return (number & MASK) - (number & 2**63) * 2


def analyse(html: str) -> tuple[list[str], list[dict[str, int]]]:
    """The blocks of the article that the markup names, or else all that may be the main text, and the
    branches whose importance is open: their node in the site's tree, digests of content and layout,
    and the range of blocks that go with them. The range is empty if the branch must stay."""
    branches, blocks = parse(html)
    known = importance_by_markup(branches)
    role = [UNKNOWN] * len(blocks)
    for b, importance in zip(branches, known):
        if importance != (known[b.parent] if b.parent >= 0 else UNKNOWN):
            role[b.first_block : b.end_block] = [importance] * (b.end_block - b.first_block)
    wanted = MAIN if MAIN in role else UNKNOWN
    place, size = [0], [0]  # how many kept blocks stand before each block, and their length
    content, layout = [0], [0]  # sums of digests, so that any range has one
    for text, r in zip(blocks, role):
        place.append(place[-1] + (r == wanted))
        size.append(size[-1] + len(text) * (r == wanted))
        content.append(content[-1] + (_hash(text) if r != NOISE else 0))
    for b in branches:
        layout.append(layout[-1] + _hash(b.tag, b.style))

    def is_open(b: Branch, importance: int) -> bool:
        if importance != MAIN:
            return importance == UNKNOWN
        # What holds most of an article is the article, even if the site repeats it.
        small = 2 * (size[b.end_block] - size[b.first_block]) < size[-1]
        return small and b.tag in CONTAINERS and _declared(b, True) == UNKNOWN

    nodes: list[int] = []
    found = []
    for k, b in enumerate(branches):
        nodes.append(_hash(nodes[b.parent] if k else 0, b.tag, b.style))
        if content[b.end_block] != content[b.first_block] and is_open(b, known[k]):
            # What stands around an article does not take it away.
            end = place[b.end_block] if known[k] == wanted else place[b.first_block]
            found.append({
                "node": _signed(nodes[k]), "content": _signed(content[b.end_block] - content[b.first_block]),
                "layout": _signed(layout[b.end] - layout[k]), "first": place[b.first_block], "end": end,
            })
    return [t for t, r in zip(blocks, role) if r == wanted], found


def node_importance(branches: DataFrame, content_share: float) -> DataFrame:
    """``importance`` from 0 to 1 of every ``host`` and ``node``: the entropy of its contents and
    layouts over the site's different pages. A node of one page has an importance of 1."""
    # Copies of a page count once.
    pages = branches.select("host", "node", "content", "layout", "page").distinct()
    views = F.explode(F.array(
        F.struct(F.lit(content_share).alias("share"), F.col("content").alias("value")),
        F.struct(F.lit(1 - content_share).alias("share"), F.col("layout").alias("value")),
    ))
    same = pages.select("host", "node", views.alias("v")).groupBy("host", "node", "v").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n").cast("double")
    sums = same.groupBy("host", "node", "v.share").agg(F.sum(n).alias("m"), F.sum(n * F.log(n)).alias("s"))
    entropy = F.when(F.col("m") == 1, 1.0).otherwise(1 - F.col("s") / F.col("m") / F.log("m"))
    return sums.groupBy("host", "node").agg(F.sum(F.col("share") * entropy).alias("importance"))


def extract_main_text(pages: DataFrame, least: float = 0.3, content_share: float = 0.9) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``page_id`` and ``url`` of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. The text is the page's
    marked article, or else the whole page, without declared menus, headers, footers, sidebars, notices,
    adverts, forms and comments and without all branches with an importance below ``least``.
    Blocks are joined by line feeds. Null and empty pages have an empty text, pages without a url
    form a site of their own, and repeated rows stay apart. An empty table gives an empty result.
    """
    rows = pages.select("page_id", "url", F.col("html").alias("text"))
    kind = rows.schema["page_id"].dataType.simpleString()
    branch = "node: bigint, content: bigint, layout: bigint, first: int, end: int"
    types = pa.list_(pa.struct([
        ("node", pa.int64()), ("content", pa.int64()), ("layout", pa.int64()), ("first", pa.int32()), ("end", pa.int32()),
    ]))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "blocks", "branches"]
        for batch in batches:
            for k in range(0, batch.num_rows, 100):
                part = batch.slice(k, 100)
                blocks, branches = zip(*(analyse(t.as_py() or "") for t in part["text"]))
                columns = [pa.array(blocks, pa.list_(pa.string())), pa.array(branches, types)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], *columns], names)

    found = rows.mapInArrow(parsed, f"page_id {kind}, url string, blocks array<string>, branches array<struct<{branch}>>")
    host = F.lower(F.regexp_extract("url", "^[^/?#]*//([^/?#]*)", 1))
    # Written once: the numbers tell equal rows apart, and both passes below read only what they need.
    found = materialise(
        found.select("*", F.coalesce(host, F.lit("")).alias("host"), F.monotonically_increasing_id().alias("row")), "parsed-pages"
    )
    branches = found.select("row", "host", F.element_at("branches", 1)["content"].alias("page"), F.explode("branches").alias("b"))
    branches = branches.select("row", "host", "page", "b.*")
    boilerplate = node_importance(branches, content_share).where(F.col("importance") < least).select("host", "node")
    removed = (
        branches.where("first < end").join(boilerplate, ["host", "node"], "left_semi")
        .groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("removed"))
    )

    def rest(block, k):
        return ~F.exists("removed", lambda r: (r["first"] <= k) & (k < r["end"]))

    # Pages on which no block can go need not be looked up.
    may_lose = F.exists("branches", lambda b: b["first"] < b["end"])
    open_pages = found.where(may_lose).join(removed, "row", "left")
    open_pages = open_pages.withColumn("blocks", F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(F.filter("blocks", rest)))
    texts = found.where(~may_lose).select("page_id", "url", "blocks").unionByName(open_pages.select("page_id", "url", "blocks"))
    return texts.select("page_id", "url", F.array_join("blocks", "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
