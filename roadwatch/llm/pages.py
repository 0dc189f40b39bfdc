"""The main text of web pages, without the parts a site repeats around it.

Every page is parsed into a tree of elements. Each element subtree that surrounds the
article is hashed with its text, and Spark counts on how many different pages of a host each
hash occurs. Subtrees that recur on many of them are the site's template and are deleted.
What is marked as a menu, advert, form or the like is deleted too, since a host may have
too few pages to show what recurs. Text inside the article stays even if other
pages repeat it: articles quote and copy each other.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import BROADCAST_BYTES, durable, prepare_workers, table

# A subtree belongs to the template from this many pages of a host, and this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input map menu nav noscript object script select style svg template textarea title video".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end an open one of the given kinds, as in HTML without end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select article section div body html".split())
# Words in an element's class, id or role that mark it as not part of the text.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|"
    r"subscribe|signup|login|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|side|complementary|contentinfo|footer|masthead|"
    r"site-?header|page-?header|topbar|toolbar|search|share|sharing|social|related|recommended|comments?|replies|disqus|respond|widget|hidden)(?:$|[\s_-])"
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|svg|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.I | re.S,
)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"(?i)\bstyle\s*=\s*(?:\"[^\"]*display\s*:\s*none|'[^']*display\s*:\s*none)|\baria-hidden\s*=\s*[\"']?true")
VALUE = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN_NAME = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|/|$)")
# Inside an article a name may say what the text is about, as in "related-work". There it marks an
# element only if nothing but such words is left of it, and never a heading or paragraph.
PLAIN = re.compile(r"(?i)[\s_-](?:area|bar|block|box|buttons?|container|form|links?|list|section|wrapper)(?=$|[\s_-])")
TEXTUAL = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 li p pre table td th".split())


class Element:
    __slots__ = ("tag", "attributes", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.parts = tag, attributes, []


def parse(page: str) -> Element:
    """The element tree. Text is kept as written; comments and scripts are left out."""
    root = Element("html")
    open_ = [root]
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            open_[-1].parts.append(page[at : m.start()])
        at = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if m["end"]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == tag:
                    del open_[depth:]
                    break
            continue
        ended = ENDS.get(tag) or (tag in BLOCKS and {"p"})
        if ended:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag in ended:
                    del open_[depth:]
                    break
                if open_[depth].tag in SCOPES:
                    break
        if tag == "html":
            continue
        element = Element(tag, m["attributes"])
        open_[-1].parts.append(element)
        if tag not in VOID:
            open_.append(element)
    open_[-1].parts.append(page[at:])
    return root


def _marks(name: str) -> bool:
    """Whether a class, id or role consists of marking words alone."""
    return any(all(MARKED.search(word) for word in re.split("[_-]+", PLAIN.sub("", part)) if word) for part in name.split())


def is_marked(element: Element, in_article: bool, around: bool = False) -> bool:
    """Whether its tag or its names say that an element is not part of the text. ``around`` tells
    that the element may still hold the article."""
    if element.tag in DROPPED or (element.tag == "header" and not in_article):
        return True
    if not element.attributes or element.tag in ("html", "body", "article", "main") and "omment" not in element.attributes:
        return False
    if HIDDEN.search(element.attributes) or HIDDEN_NAME.search(VALUE.sub('""', element.attributes)):
        return True
    if in_article and not around:
        return element.tag not in TEXTUAL and any(_marks(a or b or c) for a, b, c in NAMED.findall(element.attributes))
    return any(MARKED.search(a or b or c) for a, b, c in NAMED.findall(element.attributes))


def article_of(element: Element) -> Element | None:
    """The first article, or else main, element that is not inside a marked one."""
    found = None
    waiting = [element]
    while waiting:
        now = waiting.pop()
        if now.tag == "article" and not is_marked(now, True, around=True):
            return now
        if now.tag == "main" and found is None:
            found = now
        waiting += [p for p in reversed(now.parts) if isinstance(p, Element) and not is_marked(p, True, around=True)]
    return found


def subtree_hash(element: Element) -> int:
    digest, waiting = xxhash.xxh64(), [element]
    while waiting:
        now = waiting.pop()
        if isinstance(now, str):
            digest.update(" ".join(now.split()).encode("utf-8", "replace") + b"\0")
        else:
            digest.update(f"<{now.tag}>".encode("utf-8", "replace"))
            waiting += reversed(now.parts)
    return digest.intdigest() - (1 << 63)


def surroundings(root: Element, article: Element | None) -> Iterator[Element]:
    """The largest elements that do not hold the article; without one, every block."""
    waiting = [root]
    while waiting:
        for part in waiting.pop().parts:
            if isinstance(part, Element) and part is not article and part.tag in BLOCKS:
                holds = article is None or _holds(part, article)
                if article is None or not holds:
                    yield part
                if holds:
                    waiting.append(part)


def _holds(element: Element, wanted: Element) -> bool:
    waiting = [element]
    while waiting:
        now = waiting.pop()
        if now is wanted:
            return True
        waiting += [p for p in now.parts if isinstance(p, Element)]
    return False


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's article, one line per block, without the ``template`` subtrees."""
    if not page:
        return ""
    root = parse(page)
    article = article_of(root)
    dropped = {id(e) for e in surroundings(root, article) if subtree_hash(e) in template} if template else set()
    blocks, line = [], []
    waiting: list = [article or root]
    while waiting:
        now = waiting.pop()
        if now is None:
            blocks.append("".join(line))
            line = []
        elif isinstance(now, str):
            line.append(now)
        elif now.tag == "br":
            line.append(" ")
        elif id(now) not in dropped and (now is article or not is_marked(now, article is not None)):
            around = [None] if now.tag in BLOCKS else []
            waiting += [*around, *reversed(now.parts), *around]
    blocks.append("".join(line))
    lines = (" ".join(entities.unescape(b).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the hashes of the subtrees that recur on many pages of a host.
    Pages with the same article count once. As a page has few surrounding elements and a
    template element is on a fixed share of pages, the list of a host is short."""

    @F.pandas_udf("struct<body:bigint,around:array<bigint>>")
    def hashed(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in pages:
            root = parse(page or "")
            article = article_of(root)
            rows.append((subtree_hash(article or root), list({subtree_hash(e) for e in surroundings(root, article)})))
        return pd.DataFrame(rows, columns=["body", "around"])

    seen = durable(pages.select(host_of("url").alias("host"), hashed("html").alias("h")).where("host is not null").select("host", "h.*"))
    size = seen.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    each = seen.select("host", "body", F.explode("around").alias("subtree")).distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    return (
        each.where(F.col("n") >= TEMPLATE_PAGES).join(size, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
        .groupBy("host").agg(F.collect_list("subtree").alias("template"))
    )


def host_of(url: str):
    return F.lower(F.nullif(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``. A page without html has an empty text. A
    page without a host in its url has no template, and only marked parts are left out."""
    prepare_workers(pages.sparkSession)
    templates = durable(host_templates(pages)).withColumnRenamed("host", "template_host")

    @F.pandas_udf("string")
    def text(pages: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset() if t is None else frozenset(t.tolist())) for p, t in zip(pages, template)], dtype=object)

    bytes_ = templates.agg(F.sum(F.length("template_host") + 8 * F.size("template") + 64)).first()[0] or 0
    if bytes_ <= BROADCAST_BYTES:
        templates = F.broadcast(templates)
    rows = pages.select("page_id", "url", "html")
    return (
        rows.join(templates, host_of("url") == F.col("template_host"), "left")
        .select("page_id", "url", text("html", "template").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def extract_pages_job(spark, data_dir) -> DataFrame:
    """The main text of every page."""
    return extract_pages(table(spark, data_dir, "pages"))
