"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block of text. What lies in menus, headers,
footers, sidebars, notices, adverts, forms, scripts or reader comments, and link text outside
running text, leaves a line of length 0. Sums of text lengths over a sliding window of lines rise where
the article begins and fall to nothing where it ends; the text between these points is kept.

An article or main element is a hint: its lines count as long ones, so that short ones at its ends are kept too.
Where more text lies between such points outside it, that text is the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table

WINDOW = 3
#: Text lengths that a window must reach for an article to begin.
SURGE = 80

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
    r"<(script|style|template|svg|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small "
                    "span strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside button select dialog menu head".split())
_MAIN = frozenset(("article", "main"))
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Names of what isn't the article. A word of its own in a class or id counts, as do names such as site-footer or
# cookie-notice, but not has-sidebar or no-ads, which tell what else is on the page.
_SAYS_WITH = r"(?<![\w-])(?!(?:has|have|no|with|without|show|hide|is|not|js)[_-])(?:[a-z0-9]+[_-]){0,3}"
_ENDS_NAME = r"(?:[_-][a-z0-9]+){0,3}(?![\w-])"
_COMMENTS = re.compile(_SAYS_WITH + r"(?:comments?|commentlist|disqus|replies|respond)" + _ENDS_NAME, re.I)
_ASIDE_NAME = re.compile(
    _SAYS_WITH + r"(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget)" + _ENDS_NAME, re.I)
# How an element is left out: always, or unless it turns out to hold the article.
_ALWAYS, _UNLESS_ARTICLE = 1, 2


def _left_out(tag: str, attributes: str) -> int:
    if tag in _ASIDE:
        return _ALWAYS
    if tag in ("html", "body", *_MAIN):
        return 0
    names = [a or b or c for a, b, c in _NAMED.findall(attributes)] if "=" in attributes else []
    if any(_COMMENTS.search(name) for name in names):
        return _ALWAYS
    return _UNLESS_ARTICLE if tag == "form" or any(_ASIDE_NAME.search(name) for name in names) else 0


def lines_of(page: str, opened: frozenset[int] = frozenset()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The page's lines, their text lengths, and the lengths of those in an article or main element.

    Lines of links only have length 0 in the first. A header inside such an element belongs to it. A form or an
    element with a telling name is left out, unless the page's first article or main element lies in it, or, on
    pages without one, more text than outside. ``opened`` has the places of such elements found before.
    """
    lines, lengths, marked = [], [], []
    text: list[str] = []
    plain = depth = in_main = links = mains = 0
    skipped, begun, way, nested = "", 0, 0, 0
    hidden: dict[int, int] = {}

    def close() -> None:
        nonlocal plain
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append(line)
            lengths.append(len(line) if plain else 0)
            marked.append(len(line) if in_main else 0)
        plain = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if not skipped and token.start() > at:
            piece = page[at:token.start()]
            text.append(piece)
            if not links and not piece.isspace():
                plain += 1
        elif skipped and way == _UNLESS_ARTICLE:
            hidden[begun] = hidden.get(begun, 0) + len(page[at:token.start()].strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        ends, empty = bool(token[2]), tag in _VOID or (token[4] or "").endswith("/")
        if skipped and way == _UNLESS_ARTICLE and tag in _MAIN and not ends and not mains:
            skipped = ""  # it only wraps the article
        elif skipped:
            if tag == skipped and not empty:
                depth += -1 if ends else 1
                if depth == 0:
                    skipped = ""
            elif tag in _MAIN and (not ends or nested):
                nested += -1 if ends else 1
            elif ends and tag in ("body", "html", *_MAIN):
                skipped = ""  # the skipped element was never closed
            if skipped or tag not in _MAIN:
                continue
        if not ends and not empty and token.start() not in opened and not (in_main and tag == "header"):
            way = _left_out(tag, token[4])
            if way:
                close()
                lines.append("")
                lengths.append(0)
                marked.append(0)
                skipped, begun, depth, nested = tag, token.start(), 1, 0
                continue
        if tag not in _INLINE:
            close()
        if tag == "a":
            links = 0 if ends else 1
        if tag in _MAIN:
            in_main = max(0, in_main + (-1 if ends else 1))
            mains += not ends
    if not skipped and at < len(page):
        text.append(page[at:])
        plain += 1
    close()
    most = max(hidden, key=hidden.get, default=None)
    if not sum(marked) and most is not None and hidden[most] > sum(lengths):
        return lines_of(page, opened | {most})
    return lines, np.array(lengths, dtype=np.int64), np.array(marked, dtype=np.int64)


def _between_surge_and_dive(lengths: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which lines have text between a surge and the next dive; no window reaches over an edge."""
    ahead = np.concatenate([np.convolve(part, np.ones(WINDOW, np.int64))[WINDOW - 1:]
                            for part in np.split(lengths, edges)])  # this line and the next two
    surge = min(SURGE, int(ahead.max()))
    ends = {*edges.tolist()}
    kept, begun = np.zeros(len(lengths), bool), False
    for i, (length, text) in enumerate(zip(lengths.tolist(), ahead.tolist())):
        # The dive: no text in a whole window.
        begun = (begun and text > 0 and i not in ends) or (length > 0 and text >= surge)
        kept[i] = begun and length > 0
    return kept


def main_text(page: str | None) -> str:
    """The article's blocks, white space made single, joined by a space; empty if there are none."""
    lines, lengths, marked = lines_of(page or "")
    if not lines:
        return ""
    inside = marked > 0
    edges = np.flatnonzero(np.diff(inside)) + 1
    kept = _between_surge_and_dive(np.where(inside, np.maximum(marked, SURGE), lengths), edges)
    outside = kept & ~inside
    if marked.sum() >= lengths[outside].sum():
        kept &= inside
    else:
        kept = outside | _between_surge_and_dive(lengths, edges)
    return " ".join(lines[i] for i in np.flatnonzero(kept))


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"),
                 source: str = "html") -> DataFrame:
    """The columns ``keep`` of every row, the main ``text`` and its ``n_chars`` in code points.

    Null and empty pages have an empty text. Repeated rows are read each. A kept column may not be
    called text or n_chars; other columns play no part.
    """
    rows = pages.select(*keep, F.col(source).alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[*keep, "text", "n_chars"])

    schema = rows.drop("_html").select("*", F.lit("").alias("text"),
                                       F.lit(0).cast("bigint").alias("n_chars")).schema
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
