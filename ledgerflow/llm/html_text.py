"""Main text of web pages, from the template that pages of one host share.

Every element's path is a token, and so is every text outside an article element.
Tokens that occur equally often on the same pages of a host form an equivalence
class; the class that stands once on every page is the host's template, and since
its paths nest, it divides a page into slots.  The slot that carries most text is
where the host puts its articles.  The text of that slot is returned, without
texts that stand on nearly every page of the host, such as a site's name or legal
lines, and without the elements that by their name hold something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b(?:[^'\">]|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements that hold other blocks; the paths consist of these.
CONTAINERS = set(
    "html head body main article section div header footer nav aside form ul ol dl table tbody thead tr td th "
    "figure blockquote details dialog menu fieldset center button select".split()
)
#: Elements that begin and end a block of text but hold no others here.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre br hr address figcaption caption summary option legend".split())
#: Elements that never hold the article's text.
ASIDE = set("head nav footer aside form dialog menu button select".split())
#: Words in class, id or role that say the same of any element.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer contentinfo complementary masthead comment comments "
    "disqus respond replies related share sharing social popup modal overlay newsletter subscribe signup search pagination".split()
)
#: Words that only say how such an element looks: "share-buttons" is one, "share-prices" may be part of an article.
FRAME_WORDS = set(
    "area bar block box button buttons container content form group icon icons inner item items link links list panel post posts "
    "section slot title top unit widget wrap wrapper".split()
)
ARTICLES = ("article", "main")
#: A text belongs to a host's template if it stands on so many of its pages, and on this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9


def _aside(name: str, attributes: str, inside: bool) -> bool:
    if name in ASIDE or name == "header" and not inside:
        return True
    if name in ("html", "body"):
        return False
    words = set()
    for key, *value in _NAMED.findall(attributes):
        if key.lower() == "hidden":
            return True
        for word in "".join(value).lower().split():
            parts = set(re.split(r"[-_]+", word))
            if not word.startswith(("has-", "with-", "no-")) and not (inside and parts - ASIDE_WORDS - FRAME_WORDS):
                words |= parts
    return bool(words & ASIDE_WORDS) or "header" in words and not inside


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """(path, beside the article, text) of every block, in page order, and of every element as it opens (text empty)."""
    path: list[str] = []
    marks: list[bool] = []
    pending: list[str] = []
    end = 0

    def close() -> Iterator[tuple[tuple[str, ...], bool, str]]:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            yield tuple(path), any(marks), text

    for part in _PART.finditer(html):
        if part.start() > end:
            pending.append(html[end : part.start()])
        end = part.end()
        name = (part[3] or "").lower()
        if name in BLOCKS:
            yield from close()
        elif name in CONTAINERS:
            yield from close()
            if not part[2]:
                if name in ARTICLES and marks and not any(p in ARTICLES for p in path):
                    while path and path[-1] in ("ul", "ol", "nav"):  # a menu that was never closed
                        path.pop(), marks.pop()
                marks.append(_aside(name, part[4], any(p in ARTICLES for p in path)))
                path.append(name)
                yield tuple(path), any(marks), ""
            elif name in path:
                while path.pop() != name:
                    marks.pop()
                marks.pop()
    pending.append(html[end:])
    yield from close()


def _text_token(path: tuple[str, ...], text: str) -> str:
    return "/".join(path) + "\t" + xxhash.xxh64_hexdigest(text.encode("utf-8", "replace"))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
            times, chars = Counter(), Counter()
            for path, aside, text in blocks(html or ""):
                if aside:
                    continue
                if text:
                    chars.update({"/".join(path[:k]): len(text) for k in range(1, len(path) + 1)})
                    if "article" not in path:
                        times[_text_token(path, text)] += 1
                else:
                    times["/".join(path)] += 1
            rows += [(host, page, token, n, chars[token]) for token, n in times.items()]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "page", "token", "times", "chars"])


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def article_slots(pages: DataFrame) -> DataFrame:
    """(host, slot, common): where most pages of a host keep their article, and the texts of its template.

    An occurrence vector is summed up as the sum of one hash per page and
    count, so classes are found by plain aggregation however many pages a host
    has.  Of the template's paths, an article or main element comes first;
    else it is the deepest one that still holds three fifths of the text.
    ``common`` has at most a few more texts than one page.
    """
    rows = pages.select(_host().alias("host"), F.xxhash64("page_id", "url").alias("page"), F.col("html").cast("string").alias("html"))
    found = rows.mapInArrow(_tokens, "host string, page bigint, token string, times bigint, chars bigint")
    one = F.xxhash64("page", "times").cast("decimal(38,0)")
    tokens = found.groupBy("host", "token").agg(F.sum(one).alias("vector"), F.count("*").alias("pages"), F.max("times").alias("most"), F.sum("chars").alias("chars"))
    tokens = stored(tokens.withColumn("is_text", F.contains("token", F.lit("\t"))), "tokens")
    paths, texts = tokens.where("not is_text"), tokens.where("is_text").where(F.col("pages") >= TEMPLATE_PAGES)
    seen = paths.groupBy("host").agg(F.max("pages").alias("all_pages"))
    common = texts.join(seen, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    common = common.groupBy("host").agg(F.collect_list("token").alias("common"))
    classes = paths.where("most = 1").groupBy("host", "vector", "pages").agg(F.collect_set(F.struct("token", "chars")).alias("paths"))
    largest = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("pages"), F.desc(F.size("paths"))))
    template = classes.withColumn("rank", largest).where("rank = 1").select("host", F.explode("paths").alias("path")).select("host", "path.*")
    depth = F.size(F.split("token", "/"))
    whole = F.max("chars").over(Window.partitionBy("host"))
    named = F.element_at(F.split("token", "/"), -1).isin(*ARTICLES)
    good = template.withColumn("whole", whole).where((F.col("chars") > 0) & (F.col("chars") >= 0.6 * F.col("whole")))
    slots = good.groupBy("host").agg(F.max_by("token", F.struct(named, depth, "token")).alias("slot"))
    return slots.join(common, "host", "full")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, slot, common in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
            found = [(path, text) for path, aside, text in blocks(html or "") if text and not aside]
            if common:
                shared = set(common)
                found = [(p, t) for p, t in found if "article" in p or _text_token(p, t) not in shared] or found
            slots = [tuple(slot.split("/"))] if slot else []
            own = next((path[: path.index(name) + 1] for name in ARTICLES for path, _ in found if name in path), ())
            inside = []
            for place in [*slots, own]:
                if inside := [text for path, text in found if path[: len(place)] == place]:
                    break
            out.append("\n".join(inside))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the article's blocks, one a line) of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A page without its host's slot gives the text of its own article
    or main element, or else of the whole page, in each case without menus and
    the like.  A null or empty page gives an empty text.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), _host().alias("host"))
    slots = stored(article_slots(pages), "slots")
    placed = rows.join(slots, "host", "left").select("page_id", "url", "html", "slot", "common")
    return placed.mapInArrow(_texts, "page_id bigint, url string, text string")
