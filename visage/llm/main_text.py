"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. The first pass decides blocks by what they
are: blocks in menus, footers, forms, adverts, comments and the like, and blocks that are mostly
links, are boilerplate; long blocks are content if enough of their words are stop words, or if
the page itself says that they belong to its article. The second pass gives the short and
ambiguous blocks the label of the nearest decided block before or after them in the same part
of the page, so that a one-word paragraph of an article is kept and a stray caption is not.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.llm.common import read

LONG_WORDS = 12  # blocks of fewer words are ambiguous
STOP_SHARE = 0.2  # of a long block's words, at least, outside an article
LINK_SHARE = 0.5  # of a block's characters, at most

# frequent function words of English, German, French and Spanish
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it not of on or that the this to was we were which with you
    aber als am auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war wie zu zur
    au aux avec ce cette dans de du elle en est et il ils je la le les mais nous ou par pas pour qu que qui se sont sur un une vous
    al como con del el ella entre era esta este fue las lo los más no para pero por se sin son su sus también un una y ya
    """.split()
)
# elements that hold no text of a page
UNSEEN = frozenset("button datalist iframe math noscript object select svg template textarea title".split())
RAW = frozenset(("script", "style"))
BOILERPLATE = frozenset("aside dialog footer form header menu nav".split())
ARTICLE = frozenset(("article", "main"))
# words in class, id and role attributes that mark what surrounds an article
MARKS = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
UNMARKED = frozenset("html body main h1 h2 h3 h4 h5 h6".split())  # whose attributes speak of the page
BLOCKS = BOILERPLATE | ARTICLE | frozenset(
    """
    address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html legend
    li ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an open element ends where one of these begins
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "nav": ARTICLE, "header": ARTICLE, "form": ARTICLE, "title": {"body"}}

TAG = re.compile(
    r"<!--(?:-?>|.*?--!?>|.*)|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.DOTALL | re.IGNORECASE
)
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")


class _Element:
    """An open element and what its text counts as."""

    __slots__ = ("tag", "unseen", "boilerplate", "article")

    def __init__(self, tag: str, attributes: str, within: _Element | None, number: int):
        self.tag = tag
        named = () if tag in UNMARKED or not attributes else NAME.findall(" ".join(ATTRIBUTES.findall(attributes)).lower())
        in_article = within.article if within else 0
        # the header of an article is its headline
        marked = tag in BOILERPLATE and not (tag == "header" and in_article) or not MARKS.isdisjoint(named)
        self.unseen = tag in UNSEEN or bool(within and within.unseen)
        self.boilerplate = marked or bool(within and within.boilerplate)
        self.article = number if tag in ARTICLE and not in_article else in_article


def _opened(stack: list[_Element], tag: str, attributes: str, number: int) -> None:
    for i in range(len(stack) - 1, -1, -1):
        if tag in ENDED_BY.get(stack[i].tag, ()):
            del stack[i:]
            break
        if stack[i].tag in BLOCKS and stack[i].tag not in ENDED_BY:
            break
    if tag not in VOID:
        stack.append(_Element(tag, attributes, stack[-1] if stack else None, number))


def _closed(stack: list[_Element], tag: str) -> None:
    for i in range(len(stack) - 1, -1, -1):
        if stack[i].tag == tag:
            del stack[i:]
            return
        if stack[i].tag in BLOCKS and tag not in BLOCKS:
            return


def blocks(page: str) -> list[tuple[str, float, bool, int]]:
    """The blocks of a page in order: text, share of it in links, whether it stands in
    boilerplate, and the number of the article that it belongs to (0: none)."""
    found, stack, parts, linked, at, number = [], [], [], 0, 0, 0

    def cut():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            last = stack[-1] if stack else None
            found.append((text, linked / len(text), bool(last and last.boilerplate), last.article if last else 0))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = TAG.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece and not (stack and stack[-1].unseen):
            piece = html.unescape(piece)
            parts.append(piece)
            if any(e.tag == "a" for e in stack[-4:]):
                linked += len(piece.strip())
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(page, at) if not tag[1] else tag
            at = end.end() if end else len(page)
            continue
        if name in BLOCKS:
            cut()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            _closed(stack, name)
        else:
            number += 1
            _opened(stack, name, tag[3], number)
    cut()
    return found


def _first_pass(text: str, links: float, boilerplate: bool, article: int) -> bool | None:
    """Whether a block is content, or None where its neighbours must tell."""
    if boilerplate or links > LINK_SHARE:
        return False
    words = text.lower().split()
    if len(words) < LONG_WORDS:
        return None
    return bool(article) or sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def _nearest(labels: list[bool | None]) -> list[tuple[float, bool | None]]:
    """For each block the distance and label of the last decided one before it."""
    out, distance, label = [], float("inf"), None
    for own in labels:
        distance, label = (0, own) if own is not None else (distance + 1, label)
        out.append((distance, label))
    return out


def _second_pass(labels: list[bool | None]) -> list[bool]:
    """Each undecided block takes the label of the nearest decided one; content, if both sides are
    equally near and differ, or if no block is decided."""
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    return [a is not False if m < n else b is not False if n < m else bool(a or b or a is b is None) for (m, a), (n, b) in zip(before, after, strict=True)]


def main_text(page: str | None) -> str:
    """The article of one page; white space in a block and between blocks is one space."""
    found = blocks(page or "")
    regions: dict[int, list[int]] = {}
    for i, (_, _, boilerplate, article) in enumerate(found):
        if not boilerplate:
            regions.setdefault(article, []).append(i)
    content = {}
    for article, members in regions.items():
        first = [_first_pass(*found[i]) for i in members]
        if article:  # links set into an article say nothing about the paragraphs beside them
            members = [i for i, label in zip(members, first, strict=True) if label is not False]
            first = [label for label in first if label is not False]
        labels = _second_pass(first)
        content[article] = [i for i, keep in zip(members, labels, strict=True) if keep]
    if any(kept for article, kept in content.items() if article):
        content.pop(0, None)  # a page that marks its article has nothing of it elsewhere
    return " ".join(found[i][0] for i in sorted(i for kept in content.values() for i in kept))


def extract(pages: DataFrame, text: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``: the main text, empty for null, empty
    and text-free pages. One narrow stage; each page is read whole."""
    others = [c for c in pages.columns if c not in (text, "text")]

    def run(batches):
        for batch in batches:
            found = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.record_batch([*batch.columns[1:], found], [*others, "text"])

    rows = pages.select(F.col(text), *others)
    schema = rows.select(*others, F.col(text).cast("string").alias("text")).schema
    return rows.mapInArrow(run, schema)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    found = extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
