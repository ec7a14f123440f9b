"""Main text of web pages.

Markup says part of it: where there is an article, the rest is left out, and menus,
footers, adverts and the like name themselves by element, role or class.  The text that
remains of every page is compared across the distinct texts of its host: token streams are
searched with suffix arrays for long substrings that they share, and those that recur on at
least half of them are template text, such as a notice that stands unmarked in each article.
Copies of a page and passages quoted on a few other pages so keep their text.

All words of a template stand on at least as many pages as the template itself.  So words
are counted first, and only stretches of such common words are searched.  Words are counted
by groups of equal hash, which bounds the counts per host and at most adds text to search.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.frames import materialise
from cinelake.llm.repeats import merged_spans, repeated_spans

#: A shared substring of a host's pages can be template text from this many bytes on.
SHARED_BYTES = 60
#: It is if it stands in so many distinct texts of the host, and in this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
#: Words of a host are counted in this many groups.
WORD_GROUPS = 4096

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output progress q ruby rb rp rt s samp small span strike strong "
    "sub sup time tt u var".split()
)
MAIN = frozenset(("article", "main"))
LEFT_OUT = frozenset(
    "head title nav header footer aside form script style noscript template iframe object svg math canvas audio video button select textarea menu dialog".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
#: Elements that hold the content itself; their classes and ids describe the page or name a chapter.
CONTENT = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Whole names of classes and ids.  A name that merely contains such a word ("no-sidebar", "social-history") says nothing.
CLASSES = re.compile(
    r"(?:^|\s)(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|comments?|disqus|share|sharing|social|related|recommended|popup|modal)"
    r"(?:[_-](?:area|banner|bar|block|box|buttons?|form|icons?|links?|list|menu|notice|popup|posts?|articles?|slot|unit|widget))*|"
    r"(?:(?:article|blog|left|page|post|primary|reader|right|secondary|site|user|visitor)[_-])*(?:comments?|sidebar)"
    r"(?:[_-](?:area|box|container|content|form|inner|left|list|right|section|thread|widget|wrapper))*|"
    r"ads?[_-](?:container|wrapper)|(?:site|page|main|top)[_-](?:footer|menu|nav|navigation))(?=$|\s)|^(?:site-|page-)?header$",
    re.IGNORECASE,
)


class PageParser(HTMLParser):
    """Collects blocks of text as (in an article, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # element, left out, in an article
        self.blocks: list[tuple[bool, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((bool(self.open) and self.open[-1][2], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = dict(attrs)
        out = tag in LEFT_OUT or "hidden" in names or (names.get("role") or "").lower() in ROLES
        out = out or tag not in CONTENT and any(CLASSES.search(names.get(k) or "") for k in ("class", "id"))
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
        elif tag not in INLINE or out:
            self.end_block()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
                self.open.pop()  # its end tag was left out
            _, above, main = self.open[-1] if self.open else ("", False, False)
            self.open.append((tag, above or out, main or tag in MAIN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.end_block()
                del self.open[k:]
                return
            if self.open[k][0] in MAIN:
                return  # a stray end tag doesn't close the article around it

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_blocks(html: str | None) -> tuple[str, str]:
    """The article's blocks joined by blank lines, and where there is no article all blocks that markup leaves open, one a line."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    article = [text for main, text in parser.blocks if main]
    return ("\n\n".join(article), "") if article else ("", "\n".join(text for _, text in parser.blocks))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("article", T.BooleanType())]))
def parse(pages: pd.Series) -> pd.DataFrame:
    """Blocks that markup leaves, one a line, and whether they are those of an article."""
    found = (page_blocks(p) for p in pages)
    return pd.DataFrame([(article.replace("\n\n", "\n") or rest, article != "") for article, rest in found], columns=["text", "article"])


def common_stretches(text: str, common: set[int]) -> list[dict]:
    """Stretches of ``SHARED_BYTES`` and more that hold only words of the groups ``common``: place (in bytes) and text."""
    data, out = text.encode("utf-8", "replace"), []
    for known, words in groupby(re.finditer(rb"[^ \n]+", data), lambda m: crc32(m[0]) % WORD_GROUPS in common):
        if known:
            words = list(words)
            start, end = words[0].start(), words[-1].end()
            if end - start >= SHARED_BYTES:
                out.append({"at": start, "stretch": data[start:end].decode()})
    return out


@F.pandas_udf(T.ArrayType(T.StructType().add("at", T.IntegerType()).add("stretch", T.StringType())))
def stretches(texts: pd.Series, common: pd.Series) -> pd.Series:
    return pd.Series([common_stretches(t, set(c.tolist())) for t, c in zip(texts, common, strict=True)], dtype=object)


def word_runs(text: str, spans: list[dict]) -> list[dict]:
    """Shortest runs of whole words with ``SHARED_BYTES`` from and up to each word, inside the spans: hash, start, end (in bytes)."""
    data = text.encode("utf-8", "replace")
    words = [(m.start(), m.end()) for m in re.finditer(rb"[^ \n]+", data)]
    begins, ends = [a for a, _ in words], [b for _, b in words]
    runs = set()
    for low, high in merged_spans(spans):
        first, last = bisect_left(begins, low), bisect_right(ends, high)
        for k in range(first, last):
            to = bisect_left(ends, begins[k] + SHARED_BYTES)
            if to < last:
                runs.add((begins[k], ends[to]))
            since = bisect_right(begins, ends[k] - SHARED_BYTES) - 1
            if since >= first:
                runs.add((begins[since], ends[k]))
    name = lambda run: int.from_bytes(blake2b(data[slice(*run)], digest_size=8).digest(), "little", signed=True)
    return [{"run": name(r), "start": r[0], "end": r[1]} for r in sorted(runs)]


@F.pandas_udf(T.ArrayType(T.StructType().add("run", T.LongType()).add("start", T.IntegerType()).add("end", T.IntegerType())))
def shared_runs(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([word_runs(t, list(s)) for t, s in zip(texts, spans, strict=True)], dtype=object)


def template_spans(pages: DataFrame) -> DataFrame:
    """Template text of pages (host, text): _host and _digest (hashes of host and text) and ``spans`` (start, end in bytes).

    Equal texts of a host count once.  Pages without a host are compared with none.
    """
    pages = pages.where("host <> '' AND text <> ''").select(F.xxhash64("host").alias("_host"), F.xxhash64("text").alias("_digest"), "text")
    hosts = pages.groupBy("_host").agg(F.count_distinct("_digest").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    hosts = materialise(hosts.select("_host", F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("pages")).alias("least")), "page-hosts")
    groups = F.array_distinct(F.transform(F.split("text", "[ \n]"), lambda w: (F.crc32(w) % WORD_GROUPS).cast("int")))
    # Copies of a page make its words seem more common than they are, which only leaves more text to search.
    words = pages.join(hosts, "_host", "left_semi").select("_host", F.explode(groups).alias("word"))
    words = words.groupBy("_host", "word").agg(F.count("*").alias("found")).join(hosts, "_host").where(F.col("found") >= F.col("least"))
    words = materialise(words.groupBy("_host").agg(F.collect_list("word").alias("common")), "page-words")
    texts = pages.join(words, "_host").select("_host", "_digest", F.explode(stretches("text", "common")).alias("s")).distinct()
    texts = materialise(texts.select(F.xxhash64("_host", "_digest").alias("doc_id"), "_host", "_digest", "s.at", F.col("s.stretch").alias("text")), "page-texts")
    shared = repeated_spans(texts, SHARED_BYTES, keep_first=False, own_repeats=False, scope="_host").toDF("_doc", "_text", "spans")
    runs = texts.join(shared, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_text")))
    runs = runs.select("_host", "_digest", "at", F.explode(shared_runs("text", "spans")).alias("r"))
    place = F.struct((F.col("at") + F.col("r.start")).alias("start"), (F.col("at") + F.col("r.end")).alias("end"))
    runs = materialise(runs.select("_host", "_digest", "r.run", place.alias("place")), "page-runs")
    frequent = runs.groupBy("_host", "run").agg(F.count_distinct("_digest").alias("found")).join(hosts, "_host").where(F.col("found") >= F.col("least"))
    return runs.join(frequent.select("_host", "run"), ["_host", "run"]).groupBy("_host", "_digest").agg(F.array_sort(F.collect_list("place")).alias("spans"))


def unique_text(text: str, spans: list[dict] | None, article: bool = False) -> str:
    """Blocks without the tokens that lie whole in a span of template text (in bytes).

    An article loses only whole blocks, and none where they are over half of it: its host then has several versions of it.
    """
    whole = text.replace("\n", "\n\n")
    if not spans:
        return whole
    covered, blocks, at = merged_spans(spans), [], 0
    for line in text.split("\n"):
        kept = []
        for token in line.split(" "):
            end = at + len(token.encode("utf-8", "replace"))
            while covered and covered[0][1] < end:
                covered.pop(0)
            if not (covered and covered[0][0] <= at):
                kept.append(token)
            at = end + 1
        if kept:
            blocks.append(line if article else " ".join(kept))
    left = "\n\n".join(blocks)
    return whole if article and 2 * len(left) < len(whole) else left


@F.pandas_udf(T.StringType())
def keep_unique(texts: pd.Series, spans: pd.Series, article: pd.Series) -> pd.Series:
    return pd.Series([unique_text(t, None if s is None else list(s), a) for t, s, a in zip(texts, spans, article, strict=True)], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): page_id, url, text.

    Blocks stand in page order with a blank line between them; white space inside a
    block is one space.  Null, empty and text-free pages have an empty text.  Every
    input row gives one row; other columns are ignored.
    """
    parsed = materialise(pages.select("page_id", "url", parse("html").alias("p")).select("page_id", "url", "p.text", "p.article"), "page-blocks")
    parsed = parsed.withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST"))))
    templates = materialise(template_spans(parsed), "page-templates")
    here = (F.xxhash64("host") == F.col("_host")) & (F.xxhash64("text") == F.col("_digest"))
    return parsed.join(templates, here, "left").select("page_id", "url", keep_unique("text", "spans", "article").alias("text"))
