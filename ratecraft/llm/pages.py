"""Extracts the main text of web pages.

Markup tells menus, footers, forms and the like apart from content. What markup leaves is compared
among the pages of a host: their words are joined to streams and the suffixes sorted, so that runs of
words which stand on many distinct pages lie side by side. Runs that stand on many pages of the whole host
belong to the site, not to an article, and are cut out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.words import BETWEEN_SPACES, Hasher, Words, runs
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

RUN = 8  # words that a repeated run has at least; a power of 2
FEWEST_PAGES = 5  # a run on fewer pages is never the site's
SLICE_CHARS = 4_000_000  # pages of a host compared at once, by the length of their markup

# elements that never hold the article, those that do, and those that begin a new block of text
CHROME = set("nav footer aside script style noscript template iframe svg button select textarea head title dialog menu canvas".split())
CONTENT = {"article", "main"}
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# an element ends where one of these begins inside it, unless one of the latter lies between
ROWS = {"tbody", "thead", "tfoot"}
FLOW = BLOCKS - {"address", "div", "p"}
SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
ENDS = {
    "li": ({"li"}, FLOW - {"li"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, FLOW - {"dd", "dt"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"td", "th", "tr"}, {"table"}),
    **dict.fromkeys(ROWS, ({"td", "th", "tr", *ROWS}, {"table"})),
}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# classes, ids and roles that mark an element as something other than the article
CHROME_NAMES = set(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead complementary "
    "contentinfo search comment comments disqus replies respond share sharing social related recommended newsletter subscribe "
    "subscription signup login pagination pager widget cookie-banner cookie-notice cookie-consent site-footer page-footer site-header "
    "main-menu main-nav nav-menu site-navigation search-form comment-list comments-area share-buttons social-share social-links "
    "related-posts related-articles newsletter-signup".split()
)

# words that mark an element as part of a longer name, such as ad-slot or comment-12, and those that deny it
CHROME_PARTS = set(
    "ad ads advert adverts advertisement sponsored promo cookie cookies consent gdpr comment comments disqus newsletter "
    "sidebar breadcrumb breadcrumbs popup pagination".split()
)
DENIALS = set("no not non has have with without hide hidden is".split())

# a quote opens a value only after an equals sign; nothing is read twice
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[/a-zA-Z][^>]*+>|<[!?][^>]*+>""", re.S
)
OPEN_TAG = re.compile("<[/a-zA-Z!?]")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


def is_marked(tag: str, attributes: str, in_content: bool, small: bool) -> bool:
    """Whether markup names the element as something other than the article; ``small`` if it can't be most of one."""
    if tag in ("form", "object") or (tag == "header" and not in_content):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = {x for m in NAMED.finditer(attributes) for x in m[1].strip("\"'").lower().split()}
    if not names.isdisjoint(CHROME_NAMES) or HIDDEN.search(attributes) or (not in_content and "header" in names):
        return True
    parts = [set(re.split("[-_]+", name)) for name in names]
    return small and any(not part.isdisjoint(CHROME_PARTS) and part.isdisjoint(DENIALS) for part in parts)


def element_ends(tags: list[re.Match]) -> list[int]:
    """For each start tag the tag at which its element ends: its own end tag, or one that implies it."""
    ends = [len(tags)] * len(tags)
    names: list[str] = []
    starts: list[int] = []
    count: Counter[str] = Counter()

    def end(wanted: set[str], barriers: set[str], at: int) -> None:
        if not any(count[x] for x in wanted):
            return
        found = None
        for i in range(len(names) - 1, -1, -1):
            if names[i] in wanted:
                found = i
                if len(wanted) < 3:  # a row or group of rows ends its cell and all around that
                    break
            elif names[i] in barriers:
                break
        while found is not None and len(names) > found:
            count[names.pop()] -= 1
            ends[starts.pop()] = at

    for at, m in enumerate(tags):
        tag = (m[2] or "").lower()
        if not tag or tag in VOID - {"hr"}:
            continue
        if m[1]:
            tabular = tag == "table" or tag in ROWS or tag in ("td", "th", "tr")
            end({tag}, {"table"} if tabular else {"table", "td", "th"} if tag in BLOCKS or tag in CHROME else BLOCKS, at)
            continue
        if tag in ENDS:
            end(*ENDS[tag], at)
        if tag in BLOCKS:
            end({"p"}, SCOPE, at)
        if tag != "hr":
            names.append(tag)
            starts.append(at)
            count[tag] += 1
    return ends


def blocks_of(page: str) -> list[tuple[str, bool]]:
    """The text blocks of a page outside its chrome, and whether each lies in an article element.

    An element that is, or holds, the article is never chrome by its name alone. Articles inside an
    article are such things as comments, and may be.
    """
    if unclosed := OPEN_TAG.search(page, page.rfind(">") + 1):  # a tag that never ends takes the rest with it
        page = page[: page.rfind("<!--") if page.rfind("<!--") > page.rfind("-->") else unclosed.start()]
    found: list[tuple[str, bool]] = []
    parts: list[str] = []
    tags = list(iter_tags(page))
    ends = element_ends(tags)
    holders = [i for i, m in enumerate(tags) if not m[1] and (m[2] or "").lower() in CONTENT]
    i = at = content = article = whole = 0  # content and article: the tags at which these end; whole: its length

    def close(in_content: bool) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, in_content))
        parts.clear()

    while i < len(tags):
        m = tags[i]
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in BLOCKS or tag in CHROME:
            close(i <= content and content > 0)
        elif tag == "br":
            parts.append(" ")
        if tag and not m[1] and tag not in VOID:
            holds = i >= article and bisect_left(holders, ends[i]) > bisect_left(holders, i)
            size = (tags[ends[i]].start() if ends[i] < len(tags) else len(page)) - m.start()
            small = size < 0.5 * (whole if i < content else len(page))
            if tag in CHROME or (not holds and is_marked(tag, m[3], i < content, small)):
                close(i < content)
                i = ends[i]
                if i == len(tags):
                    return found
                own = tags[i][1] and tags[i][2].lower() == tag
                at = tags[i].end() if own else tags[i].start()
                i += bool(own)
                continue
            if tag in CONTENT:
                if i >= content:
                    whole = size
                content = max(content, ends[i])
                article = max(article, ends[i]) if tag == "article" else article
        i += 1
    parts.append(page[at:])
    close(len(tags) <= content and content > 0)
    return found


def iter_tags(page: str) -> Iterator[re.Match]:
    """Tags and comments in order; what scripts and styles hold is no markup. The page must end its last tag."""
    at = 0
    while m := TAG.search(page, at):
        yield m
        at = m.end()
        if m[2] and not m[1] and m[2].lower() in ("script", "style", "textarea", "title"):
            end = re.compile(rf"</{m[2]}\s*>|\Z", re.I).search(page, at)
            at = end.start()
            if at == len(page):
                return


def page_text(page: str) -> tuple[str, bool]:
    """The blocks of the page's article elements, one a line, or of all of it if it has none; and whether it has."""
    blocks = blocks_of(page)
    inside = [text for text, in_content in blocks if in_content]
    return "\n".join(inside or [text for text, _ in blocks]), bool(inside)


def repeated_runs(words: np.ndarray, page: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of RUN words that stand on at least so many distinct pages, and on how many each does.

    Suffixes are ranked by their first 1, 2, 4, ... RUN words; equal ranks are neighbours in the sorted
    suffixes. A longer repeated run is a chain of such runs.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    depth = 1
    while depth < RUN:
        after = np.full(len(rank), -1)
        after[:-depth] = np.where(page[depth:] == page[:-depth], rank[depth:], -1)
        after = np.where(after < 0, -1 - np.arange(len(rank)), after)  # a run does not leave its page
        rank = np.unique((rank * 2 * (len(rank) + 1)) + after + len(rank) + 1, return_inverse=True)[1]
        depth *= 2
    pages = page[-1] + 1
    held = np.bincount(np.unique(rank * pages + page) // pages, minlength=len(rank))  # each rank once for each page
    whole = np.flatnonzero(page[RUN - 1 :] == page[: 1 - RUN])
    ranks, first = np.unique(rank[whole], return_index=True)
    often = held[ranks] >= least
    return runs(words, RUN)[whole[first[often]]], held[ranks[often]]


def without_runs(text: str, words: Words, cut_runs: np.ndarray, in_article: bool) -> str:
    """The text less the site's runs. A page that mostly consists of them stays: it is a copy of others.

    Inside an article a repeated phrase is the author's; only whole blocks are the site's.
    """
    begin = np.flatnonzero(np.isin(runs(words.hashes, RUN), cut_runs))
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + RUN, -1)
    cut = np.cumsum(edges)[:-1] > 0
    if not len(begin) or cut.mean() > 0.5:
        return text
    raw = np.frombuffer(text.encode(), np.uint8)
    if in_article:
        line = np.searchsorted(np.flatnonzero(raw == 10), words.begin)
        cut &= np.bincount(line, ~cut)[line] == 0
    keep = np.ones(len(raw), bool)
    for first, last in zip(words.begin[cut], words.end[cut], strict=True):
        keep[first:last] = False
    return "\n".join(x for line in raw[keep].tobytes().decode().split("\n") if (x := " ".join(line.split())))


def site_runs(parsed: DataFrame, share: float) -> DataFrame:
    """For each ``host`` the ``runs`` of RUN words that stand on at least ``share`` of its pages, and on FEWEST_PAGES.

    No task sees a whole host. A slice of it names the runs on at least half that share of its own pages.
    The others can add no more than that to a run's count, so few runs remain possible, a small multiple of those
    of an average page; all pages of the host are then counted for these.
    """
    enough = F.greatest(F.lit(float(FEWEST_PAGES)), F.lit(share) * F.col("pages"))

    def find(table: pa.Table) -> pa.Table:
        host, pages, slices = (table[c][0].as_py() for c in ("host", "pages", "slices"))
        least = max(FEWEST_PAGES, share * pages) if slices == 1 else share / 2 * table.num_rows
        parts = list(Hasher(BETWEEN_SPACES).words(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)))
        words, page = np.concatenate([p.hashes for p in parts]), np.concatenate([p.text + p.first for p in parts])
        run, held = repeated_runs(words, page, least) if len(words) > RUN else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        same = [pa.array([x] * len(run), t) for x, t in ((host, pa.string()), (pages, pa.int64()), (slices, pa.int64()), (table.num_rows, pa.int64()))]
        return pa.Table.from_arrays([*same, pa.array(run.view(np.int64)), pa.array(held.astype(np.int64))], ["host", "pages", "slices", "compared", "run", "held"])

    @F.arrow_udf("array<long>")
    def held_runs(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = Hasher(BETWEEN_SPACES)
        for texts, wanted in columns:
            found = []
            for text, asked in zip(texts, wanted, strict=True):
                (words,) = hasher.words(pa.array([text.as_py()], pa.string()))
                found.append(np.intersect1d(runs(words.hashes, RUN).view(np.int64), np.asarray(asked.values)))
            yield pa.array(found, pa.list_(pa.int64()))

    compared = parsed.filter(F.col("pages") >= FEWEST_PAGES).select("host", "slice", "pages", "slices", "text")
    named = compared.groupBy("host", "slice").applyInArrow(find, "host string, pages long, slices long, compared long, run long, held long")
    likely = (
        named.groupBy("host", "pages", "slices", "run")
        .agg(F.sum("held").alias("held"), F.sum("compared").alias("compared"))
        .filter(F.col("held") + share / 2 * (F.col("pages") - F.col("compared")) >= enough)
    )
    lists = materialize(likely.groupBy("host", "slices").agg(F.collect_list("run").alias("runs")), "likely-runs")
    counted = (
        parsed.filter("slices > 1")
        .select("host", "pages", "text")
        .join(lists.select("host", "runs"), "host")
        .select("host", "pages", F.explode(held_runs("text", "runs")).alias("run"))
        .groupBy("host", "pages", "run")
        .count()
        .filter(F.col("count") >= enough)
        .groupBy("host")
        .agg(F.collect_list("run").alias("runs"))
    )
    return materialize(lists.filter("slices = 1").select("host", "runs").unionByName(counted), "site-runs")


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html", share: float = 0.5) -> DataFrame:
    """The page id, url and main ``text`` of each page, empty where there is none; NULL markup is empty.

    Blocks follow in page order, one a line, with single spaces inside. Runs of words found on at least
    ``share`` of all pages of a host, and on FEWEST_PAGES, are cut. Pages without a host are compared
    among themselves. Repeated rows stay, and count as pages of their own.
    """

    @F.arrow_udf("text string, article boolean")
    def parse(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.string()), ("article", pa.bool_())])
        for column in columns:
            yield pa.array([dict(zip(("text", "article"), page_text(x.as_py() or ""), strict=True)) for x in column], kind)

    @F.arrow_udf("string")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = Hasher(BETWEEN_SPACES)
        for texts, articles, lists in columns:
            found = []
            for text, article, site in zip(texts.to_pylist(), articles.to_pylist(), lists, strict=True):
                if site.is_valid:
                    (words,) = hasher.words(pa.array([text], pa.string()))
                    text = without_runs(text, words, np.asarray(site.values).view(np.uint64), article)
                found.append(text)
            yield pa.array(found, pa.string())

    host = F.coalesce(F.regexp_extract(F.lower(url), "^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(markup).alias("html"), host.alias("host"))
    slices = F.ceil(F.sum(F.coalesce(F.length("html"), F.lit(0))) / SLICE_CHARS)
    hosts = materialize(rows.groupBy("host").agg(F.greatest(slices, F.lit(1)).alias("slices"), F.count("*").alias("pages")), "hosts")
    part = F.pmod(F.xxhash64("page_id", "url"), "slices").alias("slice")
    # parsed anew for each pass, as storing the texts would take about as much disk as the pages
    parsed = rows.join(hosts, "host").select("page_id", "url", "host", "pages", "slices", part, parse("html").alias("page"))
    parsed = parsed.select("page_id", "url", "host", "pages", "slices", "slice", "page.*")
    return parsed.join(site_runs(parsed, share), "host", "left").select("page_id", "url", cut("text", "article", "runs").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
