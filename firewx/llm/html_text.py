"""Main text of web pages by two passes of block rules.

Markup cuts a page into blocks of text.  What its elements declare to be a menu,
header, footer, sidebar, notice, advert, form or comment is out.  The first
pass then decides blocks by their length, link density and share of stop words; the
second gives every block that was too short to tell the label of its nearest
decided neighbours.  A page that marks its article is judged within that alone,
unless most of its text lies elsewhere and the marks are on teasers.

Stop words are listed for a few languages only.  Text in another script, and
pages that read as another language, are decided by length and links alone.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T

#: Words of a block that can be decided by its text.
LONG = 10
#: Share of a block's characters in links from which it is a list of links.
LINKED = 0.5
#: Least share of stop words in running text.
STOP_SHARE = 0.1
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a and are as at be but by for from has have he her his in is it not of on or that the their this to was were which with you
auf aus das dem den der des die ein eine er es für hat ich im ist mit nicht sich sie sind und von war werden wie zu
au aux ce dans de du elle en est et il je la le les mais ne nous par pas pour que qui se son sur un une vous
al como con del el ella lo los las más no o para pero por se su sus y ya
""".split())

BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot
th thead title tr ul
""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; none of it is text of the page.
RAW = frozenset("iframe noembed noframes noscript script style textarea title".split())
#: Elements that never hold text of an article.
ASIDE = frozenset("aside button canvas dialog footer head menu nav object option select svg template video audio".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Parts of class names and ids that say the same.
ASIDE_NAMES = frozenset("""
ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination
popup promo promoted recommended related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
""".split())
#: Parts that say so only together; page builders wrap every paragraph in a widget.
WIDGET_AREA = frozenset(["widget", "area"])
#: Parts of class names that speak of the page or its text, whatever stands beside them.
TEXT_NAMES = frozenset("article body content entry layout main page post text wrapper".split())
#: Parts that say what an element lacks or what it lies beside, and those before the name of a subject: neither tells what the element is.
TURNED = frozenset("has hide is no not with without".split())
SUBJECT = frozenset("category format label tag term topic".split())

#: Comments, tags (those with an odd quote up to their next ">") and declarations; no part is ever read twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*+>)|<[!?/][^<>]*+>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_NAME_PART = re.compile(r"[a-z0-9]+")
#: Scripts without spaces, where so many characters count as a word, and marks that belong to the letter before them.
_HAN, _THAI = r"\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff", r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_MARKS = r"\u0300-\u036f\u0591-\u05c7\u0610-\u061a\u064b-\u065f\u0900-\u0963\u0966-\u0dff"
_WORD = re.compile(rf"[^\W{_HAN}{_THAI}]+(?:[{_MARKS}]+[^\W{_HAN}{_THAI}]*)*|[{_HAN}]{{1,2}}|[{_THAI}]{{1,5}}")
#: The first character behind the Latin letters, the script of all stop words.
_BEYOND_LATIN = "\u0250"


@dataclass
class Block:
    text: str
    linked: int
    heading: bool
    article: bool
    form: bool
    out: bool

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text.lower())

    @cached_property
    def has_stop_words(self) -> bool | None:
        """Whether this is running text in a listed language; None if most words are in a script that none of these has."""
        if not self.text.isascii() and 2 * sum(w < _BEYOND_LATIN for w in self.words) < len(self.words):
            return None
        return sum(w in STOP_WORDS for w in self.words) >= STOP_SHARE * len(self.words)

    def label(self, listed: bool) -> bool | None:
        """Whether this is text of the article; None if it can't be told from the block alone.

        ``listed`` says whether the page's language has stop words here.
        """
        if self.out or self.linked > LINKED * len(self.text) and not self.heading:
            return False
        if len(self.words) < LONG:
            return None
        if self.article or not listed or self.has_stop_words is not False:
            return True
        return None


def _listed(found: list[Block]) -> bool:
    """Whether a page's language has stop words here: most words of its long blocks with few links then lie among them."""
    balance = 0
    for b in found:
        if not b.out and not b.article and b.linked <= LINKED * len(b.text) and len(b.words) >= LONG and b.has_stop_words is not None:
            balance += len(b.words) if b.has_stop_words else -len(b.words)
    return balance >= 0


def _declared_aside(tag: str, attributes: str) -> bool:
    """Whether an element says that it is no part of an article."""
    if tag in ASIDE:
        return True
    if not attributes.strip() or tag in ("html", "body", "main"):
        return False
    given = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in ASIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", given.get("style", "")):
        return True
    if tag == "article":
        return False
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        parts = _NAME_PART.findall(name)
        if not parts or TURNED.intersection(parts) or len(parts) > 1 and parts[0] in SUBJECT:
            continue
        # "post-comments" are comments, and so is a "comment-body".
        if parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES:
            return True
        if not TEXT_NAMES.intersection(parts) and (ASIDE_NAMES.intersection(parts) or WIDGET_AREA.issubset(parts)):
            return True
    return False


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order, with white space made single."""
    found: list[Block] = []
    # Open elements with what each is: aside, header, article, form, link or nothing of these.
    stack: list[tuple[str, str]] = []
    open_kinds = dict.fromkeys(("aside", "header", "article", "form", "link", ""), 0)
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0
    heading = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out = bool(open_kinds["aside"] or open_kinds["header"] and not (open_kinds["article"] and heading))
            found.append(Block(text, linked, heading, open_kinds["article"] > 0, open_kinds["form"] > 0, out))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, kind = stack.pop()
            open_tags[tag] -= 1
            open_kinds[kind] -= 1

    def innermost(tag: str, within: frozenset[str] = frozenset()) -> int | None:
        """Depth of the last open ``tag``, unless an element of ``within`` lies inside it."""
        for depth in range(len(stack) - 1, -1, -1) if open_tags[tag] else ():
            if stack[depth][0] == tag:
                return depth
            if stack[depth][0] in within:
                return None
        return None

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        if open_kinds["link"]:
            linked += len(text)

    while m := _TOKEN.search(page, at):
        add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            # An inline end tag closes nothing beyond its own block.
            depth = innermost(tag, frozenset() if tag in BLOCKS else BLOCKS)
            if depth is not None:
                close(depth)
        elif tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag in BLOCKS and (depth := innermost("p", frozenset(BLOCKS - {"p"}))) is not None:
                close(depth)
            if tag == "li" and (depth := innermost("li", frozenset(["ul", "ol", "menu"]))) is not None:
                close(depth)
            if tag == "a" and (depth := innermost("a", BLOCKS)) is not None:
                close(depth)
            kind = "aside" if _declared_aside(tag, m[3][:-1]) else {
                "header": "header", "article": "article", "main": "article", "form": "form", "a": "link"}.get(tag, "")
            stack.append((tag, kind))
            open_tags[tag] += 1
            open_kinds[kind] += 1
        if tag in BLOCKS:
            heading = any(t in HEADINGS for t, _ in stack[-3:])
    add(page[at:])
    flush()
    return found


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by an empty line; empty if there is none."""
    found = blocks(page)
    # Some pages lie in one form as a whole; elsewhere a form is no text.
    size = lambda keep: sum(len(b.text) for b in found if not b.out and keep(b))
    if 2 * size(lambda b: b.form) <= size(lambda b: True):
        for b in found:
            b.out |= b.form
    listed = _listed(found)
    labels = [b.label(listed) for b in found]
    accepted = sum(len(b.text) for b, good in zip(found, labels) if good)
    marked = [(b, good) for b, good in zip(found, labels) if b.article and not b.out]
    if marked and 2 * sum(len(b.text) for b, good in marked if good) >= accepted:
        found, labels = map(list, zip(*marked))

    def nearest(labels: list[bool | None]) -> list[tuple[float, bool | None]]:
        """For every block the distance to the last decided one up to it, and its label."""
        out, last = [], (math.inf, None)
        for label in labels:
            last = (0, label) if label is not None else (last[0] + 1, last[1])
            out.append(last)
        return out

    kept = []
    for b, (back, one), (ahead, other) in zip(found, nearest(labels), nearest(labels[::-1])[::-1]):
        if b.heading and other is not None:  # a heading belongs to what follows
            good = other
        elif back == ahead:
            good = one is not False or other is not False
        else:
            good = one if back < ahead else other
        if good:
            kept.append(b.text)
    return "\n\n".join(kept)


def extract(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``source`` as column ``out`` (replaced if it is there).

    A null or empty page, and one without an article, has an empty text.
    """
    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(out, read(T.whole(F.col(source))))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every stored page."""
    found = extract(T.read(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
