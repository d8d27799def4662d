"""Main text of web pages by the maximum-scoring subsequence.

A page is a run of words and tags. Words score positive, tags and the words of menus, notices and the like negative,
and one linear scan finds the contiguous stretch with the highest sum: the article. The scores of elements come from
labelled pages, those that mark their article as such: the more of an element's words stand outside of the article, the less
they count. Whatever a page marks as its article is all kept.

A page is read once from start to end into a list of elements, each knowing the one around it, so that what holds for an element is
passed down, and words are summed up, in one pass each.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumorbank.sources.tables import read_table

SAMPLE_PAGES = 2_000
TAG_SCORE = -0.02
LINK_SCORE = -0.1
SMOOTHING = 20

# Elements whose content is never text, and those that have no content.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea canvas audio video math".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that say nothing about their words.
GENERIC = frozenset("html body div span section table tbody tr td".split())
# Lists and links, judged by the share of their words that are links.
LISTS = frozenset("ul ol dl".split())
LINKED = LISTS | frozenset("li dt dd a".split())
# Elements whose words are prose even in a link.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Elements, and words in class names, ids and roles, that stand for something other than the article.
ASIDE = frozenset("nav header footer aside form dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget alert".split())

# What an opening tag ends if left open: elements it can't stand in, unless one of the second kind was opened since.
ENDS = {
    "p": ("p", "article main section div table td li dd blockquote body"), "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr", "table"), "option": ("option", "select")}
ENDS = {tag: (ended.split(), around.split()) for tag, (ended, around) in ENDS.items()}

# A tag never runs past the next "<" outside of quotes, so every character is looked at a few times at most.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|<[!?/][^<>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Kind:
    """What an element's tag and attributes tell.

    ``keys`` are its tag, and its tag with each class, id and role. ``marks`` tells whether it marks the article, ``aside``
    whether its tag or one of its names stands for something else, and ``hints`` whether part of a name does.
    """

    __slots__ = "tag", "keys", "marks", "aside", "hints"

    def __init__(self, tag: str, attributes: str):
        self.tag, self.keys, self.marks = tag, [tag], tag in ("article", "main")
        names = []
        if "=" in attributes:
            for kind, *values in _NAMES.findall(attributes):
                for name in "".join(values).lower().split():
                    names.append(name)
                    self.marks |= name == "articlebody" or kind.lower() == "role" and name in ("main", "article")
            self.keys += dict.fromkeys(f"{tag}.{name}" for name in names)
        self.aside = tag in ASIDE or not ASIDE_NAMES.isdisjoint(names)
        self.hints = self.aside or any(not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", name)) for name in names)


class Element:
    """An element of a page: its kind, the place of the one it stands in, and its keys that no element around it has."""

    __slots__ = "kind", "around", "new"

    def __init__(self, kind: Kind, around: int, new: list[str]):
        self.kind, self.around, self.new = kind, around, new


@dataclass(slots=True)
class Run:
    """Text between two tags: its element, the number of tags since the last run, and whether a block began."""

    text: str
    element: int
    tags: int
    block: bool
    words: int


def read_page(page: str) -> tuple[list[Element], list[Run]]:
    """The elements of a page in order, after one for the page itself, and its visible text."""
    elements, runs, kinds = [Element(Kind("", ""), 0, [])], [], {}
    opened, places, known = [0], {}, set()  # open elements, where each tag is among them, and all their keys
    hidden = tags = at = 0
    block = True

    def close(depth: int) -> None:
        nonlocal hidden
        for i in opened[depth:]:
            tag = elements[i].kind.tag
            places[tag].pop()
            known.difference_update(elements[i].new)
            hidden -= tag in HIDDEN
        del opened[depth:]

    def last(names: Sequence[str]) -> int:
        return max((places[name][-1] for name in names if places.get(name)), default=0)

    def add(text: str) -> None:
        runs.append(Run(text, opened[-1], tags, block, len(text.split())))

    for found in _TAG.finditer(page):
        if found.start() > at and not hidden:
            add(page[at : found.start()])
            tags, block = 0, False
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        tags += 1
        block |= tag not in INLINE
        if found[2]:
            if places.get(tag):
                close(places[tag][-1])
        elif tag not in VOID and not found[4].endswith("/"):
            ended, around = ENDS.get(tag, ((), ()))
            if tag == "body":
                close(1)
            elif last(ended) > last(around):
                close(last(ended))
            if (tag, found[4]) not in kinds:
                kinds[tag, found[4]] = Kind(tag, found[4])
            kind = kinds[tag, found[4]]
            places.setdefault(tag, []).append(len(opened))
            elements.append(Element(kind, opened[-1], [k for k in kind.keys if k not in known]))
            opened.append(len(elements) - 1)
            known.update(kind.keys)
            hidden += tag in HIDDEN
    if at < len(page) and not hidden:
        add(page[at:])
    return elements, runs


def words_within(elements: list[Element], counts: list[int]) -> list[int]:
    """From the words directly in each element, those in it or in an element inside of it."""
    total = list(counts)
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i].around] += total[i]
    return total


def article_parts(elements: list[Element], runs: list[Run], scores: dict[str, float]) -> tuple[list[bool], bool]:
    """Which elements' own text may belong to the article, and whether the page marks one.

    All that a page marks counts, but for marks inside of comments and the like where there are others. Forms, menus, adverts and
    comments stand apart, by their tag or by a class, id or role of just that name. Outside of the innermost marks, part of a name is
    enough, such as ``reader-comments``, or a name whose words mostly stand outside of articles. The page's body and what holds a marked article never stand
    apart, nor does, by a name at all on pages without marks and by part of one elsewhere, an element with most of the words.
    """
    n = len(elements)
    kinds = [e.kind for e in elements]
    clear, marked = [True] * n, []
    for i, e in enumerate(elements[1:], 1):
        clear[i] = clear[e.around] and (not kinds[i].aside or kinds[i].tag in ("html", "body"))
        if kinds[i].marks:
            marked.append(i)
    marked = [i for i in marked if clear[i]] or marked
    holds, own = [False] * n, [0] * n
    for i in marked:
        while i and not holds[elements[i].around]:
            i = elements[i].around
            holds[i] = True
    innermost = {i for i in marked if not holds[i]}
    chosen = set(marked)
    inside, deep = [not marked] + [False] * (n - 1), [False] * n
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.around] or i in chosen
        deep[i] = deep[e.around] or i in innermost
    for run in runs:
        own[run.element] += run.words * inside[run.element]
    held = words_within(elements, own)
    kept = [True] * n
    for i, e in enumerate(elements[1:], 1):
        most = 2 * held[i] > held[0]
        kind = kinds[i]
        hinted = not deep[i] and not kind.marks and (kind.hints or any(scores.get(k, 0.0) < 0 for k in kind.keys[1:]))
        apart = kind.aside and not (most and not marked) or hinted and not most
        kept[i] = kept[e.around] and (kind.tag in ("html", "body") or holds[i] or i in chosen and clear[i] or not apart)
    return [a and b for a, b in zip(kept, inside)], bool(marked)


def element_scores(elements: list[Element], runs: list[Run], scores: dict[str, float]) -> list[float]:
    """What a word directly in each element counts, on a page that marks no article.

    Words in paragraphs and headings count 1. Those in lists, and in blocks outside of lists, most of whose words are links count
    ``LINK_SCORE``. Others lose by how much the least typical element around them stands outside of articles: they may count a little less than 0,
    so that they can't open or close the article but stay where it surrounds them.
    """
    n = len(elements)
    prose, link, holder, least = [False] * n, [False] * n, [0] * n, [0.0] * n
    for i, e in enumerate(elements[1:], 1):
        tag, outer = e.kind.tag, holder[e.around]
        prose[i] = prose[e.around] or tag in PROSE
        link[i] = link[e.around] or tag == "a"
        holder[i] = outer if elements[outer].kind.tag in LISTS or tag in INLINE else i
        least[i] = min(least[e.around], 0.0 if tag in GENERIC or tag in LINKED else scores.get(tag, 0.0))
    words, links = [0] * n, [0] * n
    for run in runs:
        words[holder[run.element]] += run.words
        links[holder[run.element]] += run.words * link[run.element]
    return [1.0 if prose[i] else LINK_SCORE if 2 * links[holder[i]] > words[holder[i]] else max(1 + least[i], LINK_SCORE) for i in range(n)]


def best_stretch(values: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, the first and shortest of several; empty if none is above 0."""
    best = total = 0.0
    first = start = stop = 0
    for i, value in enumerate(values):
        if total <= 0:
            total, first = 0.0, i
        total += value
        if total > best:
            best, start, stop = total, first, i + 1
    return start, stop


def count_words(page: str) -> Counter:
    """For a page that marks its article: per element key, the words inside (key, True) and outside (key, False)."""
    counts: Counter = Counter()
    elements, runs = read_page(page)
    kept, marked = article_parts(elements, runs, {})
    if marked:
        for inside in (True, False):
            own = [0] * len(elements)
            for run in runs:
                own[run.element] += run.words * (kept[run.element] == inside)
            for e, n in zip(elements, words_within(elements, own)):
                if n and not e.kind.marks:
                    for key in e.new:
                        counts[key, inside] += n
    return counts


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The article of a page as one line of text; empty for a null page or one without words.

    Where a page marks its article, only those words count, and tags cost nothing, so that the best stretch holds them all. Text that
    stands apart, such as forms and comments, counts 0 and is left out wherever it is, so that an advert doesn't cut an article in two.
    """
    elements, runs = read_page(page or "")
    kept, marked = article_parts(elements, runs, scores)
    worth = [1.0] * len(elements) if marked else element_scores(elements, runs, scores)
    values = [x for run in runs for x in (0.0 if marked else TAG_SCORE * run.tags, kept[run.element] * worth[run.element] * run.words)]
    start, stop = best_stretch(values)
    parts = []
    for run in runs[start // 2 : (stop + 1) // 2]:
        parts.append(" " if run.block or not kept[run.element] else "")
        parts.append(html.unescape(run.text) if kept[run.element] else "")
    return " ".join("".join(parts).split())


def fit_elements(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Score per element from at most ``sample`` pages, those whose id hashes lowest: the log of its words inside over outside."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).withColumnRenamed("page_id", "_id").distinct()
    rows = pages.select("page_id", "html").join(F.broadcast(chosen), F.col("page_id") == F.col("_id")).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                counts.update(count_words(page.as_py() or ""))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in keys], pa.string()), pa.array([i for _, i in keys], pa.bool_()), pa.array([counts[k] for k in keys], pa.int64())], ["key", "inside", "words"])

    words = rows.mapInArrow(count, "key string, inside boolean, words long").groupBy("key").agg(
        F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0)).alias("inside"), F.sum(F.when(~F.col("inside"), F.col("words")).otherwise(0)).alias("outside"))
    found = words.where(F.col("inside") + F.col("outside") >= SMOOTHING).collect()
    return {r.key: math.log((r.inside + SMOOTHING) / (r.outside + SMOOTHING)) for r in found}


def extract_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``; other columns are left out."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), scores) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return found.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every saved web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_elements(pages))
