"""Main text of web pages.

Every page is compared with the pages whose URL paths stand next to its own on
the same host: their text lines are aligned by longest common subsequence, and
the lines they share, the site's furniture, are deleted. Where a page marks its
article (``article``, ``main`` or ``role="main"``), that mark then corrects the
comparison: shared lines inside the article come back, and other lines go.
Elements that never hold article text are left out beforehand: menus, page
headers and footers, sidebars, forms, scripts, and elements whose class or id
names adverts, notices or reader comments. Such a name never hides an article or
what contains one, except that comments may be articles of their own.

Null and empty pages have empty text. Pages that are copies of their neighbour
keep their lines. A null URL belongs to no host, so nothing is compared there.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelytics.session import fresh_state_path
from edgelytics.session import stored as written

# Only a quote right after an equals sign opens a value. Every part takes all it can and gives nothing back, so that
# broken tags cost no more than whole ones.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=(?:\s*+(?:\"[^\"]*+\"|'[^']*+'))?+)*+)>",
    re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr", "br",
}
FURNITURE = {"nav", "footer", "aside", "form", "head", "button", "select", "svg", "menu", "dialog", "object"}
#: Whole classes and ids of reader comments.
COMMENT_NAMES = {
    "comment", "comments", "comment-list", "comments-area", "comments-section", "disqus", "disqus_thread", "respond",
}
#: Whole classes and ids that name something other than article text.
FURNITURE_NAMES = COMMENT_NAMES | {
    "ad", "ads", "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "advert", "advertisement", "alert",
    "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies", "cookie-banner", "cookie-consent",
    "cookie-notice", "footer", "main-menu", "menu", "modal", "nav", "navbar", "nav-menu", "navigation", "newsletter",
    "newsletter-signup", "notice", "pagination", "popup", "promo", "related", "related-posts", "share",
    "share-buttons", "sharing", "sidebar", "site-footer", "social", "social-links", "social-share", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget", "widget-area",
}


def page_blocks(page: str | None, shown: frozenset[int] = frozenset()) -> tuple[bool, list[str], list[bool]]:
    """Whether the page marks its article, its text blocks in order, and whether each is inside the article.

    ``shown`` has the places of tags that contain an article, whatever their names say.
    """
    page = page or ""
    blocks: list[str] = []
    inside: list[bool] = []
    current: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, furniture, article
    named: list[tuple[int, int, bool]] = []  # tags hidden by name: depth, place, comments
    holders: set[int] = set()
    at = hidden = article = 0
    marked = False
    # Markup ends with the last ">", so nothing is looked for behind it but a comment without an end.
    markup_end = page.rfind(">") + 1

    def flush() -> None:
        text = " ".join("".join(current).split())
        if text:
            blocks.append(text)
            inside.append(article > 0)
        current.clear()

    while at < len(page):
        found = MARKUP.search(page, at, markup_end)
        if not hidden:
            text = page[at : found.start()] if found else page[at:].partition("<!--")[0]
            current.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if found[2] is None:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                break
            continue
        name = found[2].lower()
        if name not in INLINE:
            flush()
        elif name == "br" and not hidden:
            current.append(" ")
        if found[1]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                for _, was_hidden, was_article in open_tags[depth:]:
                    hidden -= was_hidden
                    article -= was_article
                del open_tags[depth:]
                while named and named[-1][0] >= depth:
                    named.pop()
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            given = {n[0].lower(): (n[1] or n[2] or n[3]).lower() for n in NAMES.findall(found[3])} if found[3] else {}
            names = {*given.get("class", "").split(), *given.get("id", "").split()}
            is_main = name == "main" or given.get("role") == "main"
            is_article = is_main or (name == "article" and names.isdisjoint(COMMENT_NAMES))
            if is_article:
                holders.update(place for _, place, comments in named if is_main or not comments)
            by_name = not (is_article or name == "body" or found.start() in shown or names.isdisjoint(FURNITURE_NAMES))
            if by_name:
                named.append((len(open_tags), found.start(), not names.isdisjoint(COMMENT_NAMES)))
            is_hidden = name in FURNITURE or (name == "header" and not article) or by_name
            if is_hidden and not hidden:
                flush()
            is_article = is_article and not is_hidden and not hidden
            marked |= is_article
            hidden += is_hidden
            article += is_article
            open_tags.append((name, is_hidden, is_article))
    if holders:
        return page_blocks(page, shown | holders)
    flush()
    return marked, blocks, inside


def text_blocks(page: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the text blocks of the article or else of the page."""
    marked, blocks, inside = page_blocks(page)
    return marked, [block for block, within in zip(blocks, inside, strict=True) if within or not marked]


def common_lines(left: list[str], right: list[str]) -> tuple[list[int], list[int]]:
    """Places of a longest common subsequence in both lists.

    A common subsequence is a rising run of matching places, so the longest
    comes from one pass that keeps the lowest end of a run of each length.
    """
    places = defaultdict(list)
    for j, line in enumerate(right):
        places[line].append(j)
    ends: list[int] = []
    runs: list[tuple] = []
    for i, line in enumerate(left):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            run = (i, j, runs[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                runs.append(run)
            else:
                ends[k], runs[k] = j, run
    found, run = [], runs[-1] if runs else None
    while run:
        found.append(run[:2])
        run = run[2]
    return [i for i, _ in reversed(found)], [j for _, j in reversed(found)]


def page_lines(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([page_blocks(p) for p in pages], columns=["marked", "lines", "inside"])


def shared_lines(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Places of shared lines; none where one page repeats the other."""
    found = []
    for a, b in zip(left, right, strict=True):
        pair = common_lines(list(a), list(b))
        found.append(pair if len(pair[0]) < min(len(a), len(b)) else ([], []))
    return pd.DataFrame(found, columns=["left", "right"])


def neighbours_lines(pages: DataFrame) -> DataFrame:
    """``key, shared``: places of the lines that a page (``key``, ``url``, ``lines``) shares with its neighbours by URL path.

    Lines are compared by their hashes, so that no text is moved. Pages without shared lines have no row.

    Pages are range-sorted by host and path, which spreads a large host over
    many tasks, and numbered; each is then joined with the one before it.
    """
    spark, path = pages.sparkSession, fresh_state_path(pages.sparkSession, "page-lines")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:www\.)?([^/?#]+)", 1)).alias("host")
    address = F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]+([^?#]*)", 1).alias("path")
    placed = pages.select("key", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"), host, address)
    ordered = placed.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    ordered.select("key", "host", "lines", F.monotonically_increasing_id().alias("place")).write.parquet(path)
    rows = spark.read.schema("key long, host string, lines array<long>, place long").parquet(path)
    part = F.shiftright("place", 33)
    # One row per sorted part: where it begins, and where the part before it ends.
    ends = rows.groupBy(part.alias("part")).agg(F.min("place").alias("place"), F.max("place").alias("end"))
    seams = ends.select("place", F.lag("end").over(Window.orderBy("part")).alias("seam"))
    after = rows.join(seams, "place", "left").select(
        "place", F.coalesce("seam", F.col("place") - 1).alias("before"), "host", "lines"
    )
    pairs = after.alias("a").join(
        rows.alias("b"), (F.col("a.before") == F.col("b.place")) & (F.col("a.host") == F.col("b.host"))
    )
    shared = pairs.where("a.host != ''").select(
        F.col("a.place").alias("right_place"),
        F.col("b.place").alias("left_place"),
        F.pandas_udf(shared_lines, "left array<int>, right array<int>")("b.lines", "a.lines").alias("shared"),
    )
    sides = shared.select(
        F.explode(
            F.array(
                F.struct(F.col("left_place").alias("place"), F.col("shared.left").alias("found")),
                F.struct(F.col("right_place").alias("place"), F.col("shared.right").alias("found")),
            )
        ).alias("side")
    ).select("side.*")
    found = sides.where(F.size("found") > 0).groupBy("place").agg(F.collect_list("found").alias("found"))  # two at most
    return rows.select("key", "place").join(found, "place").select(
        "key", F.array_distinct(F.flatten("found")).alias("shared")
    )


def main_text(pages: DataFrame) -> DataFrame:
    """Text of rows with ``page_id``, ``url`` and ``html``.

    Adds ``text`` (blocks joined by newlines), ``n_chars`` and ``n_shared_lines``, the lines that neighbouring pages have too.
    """
    spark, path = pages.sparkSession, fresh_state_path(pages.sparkSession, "pages")
    blocks = F.pandas_udf(page_lines, "marked boolean, lines array<string>, inside array<boolean>")("html")
    parsed = pages.select("page_id", "url", blocks.alias("found")).select("page_id", "url", "found.*")
    parsed.withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # Written first: by its size Spark then sees whether the texts can stay where they are.
    compared = stored.join(written(neighbours_lines(stored), "shared-lines"), "key", "left")
    kept = F.expr("filter(lines, (line, i) -> if(marked, inside[i], shared is null or not array_contains(shared, i)))")
    text = F.array_join(kept, "\n")
    shared = F.when(F.col("shared").isNull(), 0).otherwise(F.size("shared")).cast("long")
    return compared.select("page_id", "url", text.alias("text"), shared.alias("n_shared_lines")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
