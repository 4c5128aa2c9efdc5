"""Extracts the main text of web pages as a maximum-scoring subsequence.

A page is read as a row of words and tags. Words score positive, tags a little
negative, and words inside menus, adverts and the like negative. One linear scan
finds the contiguous stretch with the highest sum: the content region. Negative
words inside it, such as an advert between two paragraphs, are left out. However long
such a box is, it costs no more than a tag if it lies in the article or, on a page that
marks none, between two parts of the text of one element. So it parts no article.

The weights come from labelled pages, those that mark their own article with
``<article>`` or ``<main>``: for every kind of element, the share of its words that
lie inside the article, on top of a prior for elements that never hold content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_parquet

FIT_PAGES = 2_000

# The inside of a tag after its name. Only a quote after "=" can hide a ">".
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
# Comments, whole elements that hold no text, tags with their attributes, other
# markup, and text. A bare "<" is text. A drawing ends at its own tag if that is
# closed, and one left open ends at the next block of the page. Formulas and the
# text shown in place of an object are text; a formula's source notation is not.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<skip>script|style|template|textarea|iframe)(?=[\s/>]).*?(?:</(?P=skip)\s*>|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}>(?:(?<=/>)|.*?(?:</svg\s*>|(?=</?(?:p|div|h[1-6]|ul|ol|table|body|article|main)[\s/>])|\Z))"
    rf"|<(?P<source>annotation(?:-xml)?)(?=[\s/>]){ATTRIBUTES}>(?:(?<=/>)|.*?(?:</(?P=source)\s*>|(?=</math\s*>)|\Z))"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>{ATTRIBUTES})>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]*)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
# A name with one of these parts tells what a box has or is like, not what it is.
MODIFIERS = frozenset("has with no not without is are show shows hide hides enabled disabled on off open closed".split())

# Elements inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr object "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
# Elements that have no end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a page may leave open.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option html body".split()) | INLINE
# Elements that may hold anything; only their names tell something.
GENERAL = frozenset("div section ul ol dl table figure center fieldset details".split()) | LOOSE
ARTICLE = frozenset(("article", "main"))
CONTAINERS = (GENERAL - LOOSE) | ARTICLE

PARTS_OF_PAGE = frozenset("head header nav footer aside dialog menu".split())

# Elements and class names that hold no main text, whatever the labelled pages show.
NEVER = frozenset(
    "head title nav footer aside form button select dialog menu noscript "
    ".ad .ads .advert .advertisement .banner .breadcrumb .breadcrumbs .comment .comments .consent .contentinfo .cookie "
    ".cookies .disqus .footer .login .menu .modal .nav .navbar .navigation .newsletter .notice .popup .promo .promoted "
    ".related .replies .search .share .sharing .sidebar .social .sponsor .sponsored .subscribe .toolbar .widget".split())

# Names of boxes whose articles are not the page's own.
ANSWERS = frozenset(".comment .comments .replies .disqus .related".split())

NEVER_WORDS = 1_000
OUTSIDE = "~outside"
TAG_SCORE = -0.01


def name_kinds(name: str) -> list[str]:
    """A class name, and the first and last part of one like ``site-footer`` or ``comment_list``."""
    parts = [p for p in re.split(r"[^a-z0-9]+", name) if p]
    if len(parts) > 1 and MODIFIERS.isdisjoint(parts):
        return [name, parts[0], parts[-1]]
    return [name]


def element_kinds(tag: str, more: str, in_article: bool) -> list[str]:
    """What is known about an element: its tag and its names."""
    kinds = [tag]
    if tag == "header" and not in_article:
        kinds.append(".banner")
    if not more or more.isspace():
        return kinds
    for attribute, *values in ATTRIBUTE.findall(more):
        attribute, value = attribute.lower(), "".join(values).lower()
        if attribute in ("class", "id", "role"):
            # the article's own box is told by its whole names only
            kinds += ["." + kind for name in value.split() for kind in ([name] if tag in ARTICLE else name_kinds(name))]
        if attribute == "hidden" or (attribute == "aria-hidden" and value == "true") or (
                attribute == "style" and NOT_SHOWN.search(value)):
            kinds.append("dialog")
    return kinds


def article_boxes(page: str) -> set[int]:
    """Where the elements begin that hold the page's article: those around the longest
    ``<article>`` or ``<main>``, or else around the title ``<h1>``. A comment marked as an
    article doesn't count, nor does a title in a menu, a header or the like. A form with
    menus or footers in it is around the whole page."""
    stack: list[tuple[str, int, bool]] = []
    longest, around = 0, set()
    words, outer = 0, None  # of the outermost article that is open: its words and what is around it
    title: set[int] = set()
    whole_page: set[int] = set()
    for m in TOKEN.finditer(page):
        if m["text"] is not None:
            words += len(m["text"].split()) if outer is not None else 0
            if words > longest:
                longest, around = words, outer
            continue
        tag = (m["tag"] or "").lower()
        answers = bool(stack) and stack[-1][2]
        if tag == "body":
            stack.clear()
        elif not tag or tag in VOID or tag in LOOSE:
            continue
        elif m["close"]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    del stack[at:]
                    break
            if outer is not None and not any(t in ARTICLE for t, *_ in stack):
                words, outer = 0, None
        elif not m["more"].endswith("/"):
            answers = answers or not ANSWERS.isdisjoint(element_kinds(tag, m["more"], False))
            if tag in ARTICLE and outer is None and not answers:
                outer = {start for _, start, _ in stack}
            if tag == "h1" and not title and not any(t in PARTS_OF_PAGE for t, *_ in stack):
                title = {start for _, start, _ in stack}
            if tag in PARTS_OF_PAGE:
                whole_page.update(start for t, start, _ in stack if t == "form")
            stack.append((tag, m.start(), answers))
    return (around if longest else title) | whole_page


def read_page(page: str, unwanted: Set[str] = NEVER) -> Iterator[tuple[str | None, bool, tuple[str, ...], bool, int]]:
    """(text or None for a tag, whether a block ends, kinds of the open elements,
    whether inside an article, holder) for each token in page order. The holder is
    the number of the innermost container around the token and around any element of
    an ``unwanted`` kind that it is in."""
    stack: list[tuple[str, tuple[str, ...], bool, int]] = []
    outermost = ((), False, 0)
    kinds, inside, holder = outermost
    n_holders = 0
    around_article = article_boxes(page)
    for m in TOKEN.finditer(page):
        if m["text"] is not None:
            yield m["text"], False, kinds, inside, holder
            continue
        tag = (m["tag"] or "").lower()
        yield None, tag not in INLINE if tag else bool(m["skip"]), kinds, inside, holder
        if not tag or tag in VOID:
            continue
        if tag == "body" and not m["close"]:
            stack.clear()  # ends a head that was left open
        elif m["close"]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    del stack[at:]
                    break
        elif not m["more"].endswith("/"):
            if stack and stack[-1][0] == "p" and tag not in INLINE:
                stack.pop()  # a block ends an open paragraph
                kinds, inside, holder = stack[-1][1:] if stack else outermost
            # whatever its name says, a box that holds the article isn't unwanted
            found = [tag if tag != "form" else "div"] if m.start() in around_article else element_kinds(tag, m["more"], inside)
            if tag not in LOOSE or len(found) > 1:
                kinds += tuple(k for k in found if k not in GENERAL)
                if tag in CONTAINERS and unwanted.isdisjoint(kinds):
                    n_holders += 1
                    holder = n_holders
                stack.append((tag, kinds, inside or (tag in ARTICLE and ANSWERS.isdisjoint(kinds)), holder))
        kinds, inside, holder = stack[-1][1:] if stack else outermost


def count_words(page: str) -> Counter:
    """(kind, inside the article or not) -> words, for a page that marks its article."""
    words: Counter = Counter()
    for text, _, kinds, inside, _ in read_page(page):
        if text and (n := len(text.split())):
            good = inside and NEVER.isdisjoint(kinds)
            words.update(dict.fromkeys(((k, good) for k in kinds), n))
            if not inside:
                words[OUTSIDE, False] += n
    return words


def learn_weights(pages: DataFrame, most: int = FIT_PAGES) -> dict[str, float]:
    """Score of a word by the kind of element around it, from at most ``most``
    pages that mark their article; the same pages on each run."""
    # only ids are sorted and meet in one task; the chosen pages are read where they lie
    chosen = (pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id", F.lit(3)), "page_id").limit(most))
    marked = pages.select("page_id", "html").where("html IS NOT NULL").join(F.broadcast(chosen), "page_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for b in batches:
            for page in b.column(1).to_pylist():
                total.update(count_words(page))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in total], pa.string()), pa.array([g for _, g in total], pa.bool_()),
             pa.array(list(total.values()), pa.int64())], ["kind", "good", "words"])
    counts = marked.mapInArrow(count, "kind string, good boolean, words long").groupBy("kind").agg(
        F.sum(F.when(F.col("good"), F.col("words")).otherwise(0)).alias("good"), F.sum("words").alias("all"))
    seen = {r["kind"]: (r["good"], r["all"]) for r in counts.collect()}
    weights = {}
    for kind in seen.keys() | NEVER | {OUTSIDE}:
        good, all_ = seen.get(kind, (0, 0))
        bad = all_ - good + (NEVER_WORDS + 10 * all_ if kind in NEVER else 0)
        weights[kind] = max(-1.0, min(1.0, math.log((good + 1) / (bad + 1))))
    return weights


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text: blocks in page order, joined by a blank; empty if there is none."""
    tokens = list(read_page(page, {k for k, w in weights.items() if w < 0}))
    marked = any(inside for *_, inside, _ in tokens)
    known: dict[tuple, float] = {}

    def word_score(kinds: tuple[str, ...], inside: bool) -> float:
        key = (kinds, inside)
        if key not in known:
            scores = [weights[k] for k in kinds if k in weights and (weights[k] < 0)]
            if marked and not inside:
                scores.append(weights[OUTSIDE])
            known[key] = min(scores, default=1.0)
        return known[key]

    scores = [word_score(kinds, inside) if text else TAG_SCORE for text, _, kinds, inside, _ in tokens]
    # where the wanted words of each holder begin and end
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for at, ((text, *_, holder), score) in enumerate(zip(tokens, scores)):
        if text and score > 0 and not text.isspace():
            first.setdefault(holder, at)
            last[holder] = at

    # the best sum of a stretch that ends here, and the best stretch so far
    total = best = 0.0
    begin = start = end = 0
    for at, ((text, _, _, inside, holder), score) in enumerate(zip(tokens, scores)):
        if total <= 0:
            total, begin = 0.0, at
        if text and score <= 0 and (inside if marked else first.get(holder, at) < at < last.get(holder, at)):
            total += TAG_SCORE
        else:
            total += score * (len(text.split()) if text else 1)
        if total > best:
            best, start, end = total, begin, at + 1
    blocks, block = [], []
    for (text, ends, *_), score in zip(tokens[start:end], scores[start:end]):
        if text and score > 0:
            block.append(text)
        elif ends:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    cleaned = (" ".join(html.unescape(b).split()) for b in blocks)
    return " ".join(b for b in cleaned if b)


def extract_pages(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text), one row per row of ``pages``.

    A null or empty page, and one without content, has an empty text. Broken markup
    is read as far as it goes. Repeated rows give repeated results.
    """
    weights = weights or learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [extract(p, weights) for p in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).mapInArrow(
        run, "page_id long, url string, text string")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_pages(read_parquet(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
