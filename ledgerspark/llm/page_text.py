"""Main text of web pages from flat text blocks.

Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010):
a page is read as a flat row of text blocks, and a decision tree tells main text
from the rest by the word count and link density of a block and of its neighbours.
Whether a block stands in an element that names its purpose (an article, a menu,
a footer, a class called "comments") is given to the tree as well. The tree is
trained on the small table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from io import StringIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements that stand inside a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
HIDDEN = set("head script style noscript template title iframe object svg canvas".split())
#: Elements that can stand in a head; all others end it.
IN_HEAD = set("title meta link style script base basefont bgsound noscript template head html".split())
ASIDE = set("nav header footer aside form menu dialog button select textarea".split())
#: Elements before which a paragraph needs no end tag.
ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Elements for parts of a list or table, which belong to the text that they stand beside.
PARTS = set("li dt dd td th caption figcaption".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class or id that name something beside the main text.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsbygoogle|adverts?|advertis\w+|banner|breadcrumbs?|comments?\w*|consent|cookies?|disqus|footer|header|legal|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share|sharing|"
    r"sidebar|signup|social|sponsor|sponsored|subscribe|tags|toolbar|widget)(?:$|[\s_-])",
    re.I,
)

#: Parts of a class or id that say what stands elsewhere on the page, or that name an article's headline.
LAYOUT = re.compile(r"(?:^|[\s_-])(?:(?:has|no|with|without)[_-][\w-]*|(?:article|entry|post|story)[_-]header)", re.I)
#: Where a new word begins in a name like userComments.
NEW_WORD = re.compile("(?<=[a-z])(?=[A-Z])")
#: Names of lists whose articles are not the page's own, and of such an article.
LISTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsbygoogle|adverts?|advertis\w+|comments?\w*|consent|cookies?|disqus|promo|related|replies|reply|sponsored)(?:$|[\s_-])", re.I
)
OTHERS = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertis\w+|comment|promo|related|reply|sponsored)(?:$|[\s_-])", re.I)

#: Labelled blocks, made up after common page layouts. beside: in an element for menus, notices and
#: the like; inside: in an article; outside: the page has an article, but not around the block.
BLOCKS = """words,links,words_before,links_before,words_after,links_after,beside,inside,outside,main
6,0,0,0,60,0,0,1,0,1
60,0,6,0,1,0,0,1,0,1
1,0,60,0,35,0,0,1,0,1
35,0.1,1,0,3,0,0,1,0,1
3,0,35,0.1,9,0,0,1,0,1
12,1,40,0,30,0,0,1,0,1
120,0.05,12,0,0,0,0,1,0,1
2,0,0,0,0,0,0,1,0,1
1,1,0,0,1,1,1,0,1,0
1,1,1,1,1,1,1,0,1,0
8,0,1,1,6,0,1,0,1,0
45,0,1,1,6,0,1,0,1,0
12,0,60,0,0,0,1,0,1,0
30,0,60,0,25,0,1,1,0,0
7,0.2,60,0,25,0,1,1,0,0
80,0,60,0,25,0,1,1,0,0
10,0,5,0,0,0,0,0,1,0
40,0,5,0,70,0,0,0,1,0
3,1,3,1,60,0,0,0,1,0
70,0,6,0,55,0,0,0,0,1
55,0.1,70,0,40,0,0,0,0,1
40,0,55,0.1,3,1,0,0,0,1
25,0.05,3,0,30,0,0,0,0,1
18,0,4,0,0,0,0,0,0,1
5,0,40,0,50,0,0,0,0,1
2,0,30,0,45,0,0,0,0,1
8,0,0,0,60,0,0,0,0,1
4,0,0,0,25,0,0,0,0,1
1,0,1,1,17,0,0,0,0,1
17,0,17,0,1,1,0,0,0,1
5,0,2,1,50,0,0,0,0,1
3,1,2,1,4,1,0,0,0,0
1,1,0,0,1,1,0,0,0,0
30,0.9,3,1,20,0.8,0,0,0,0
20,0.8,30,0.9,5,1,0,0,0,0
4,0,2,1,3,1,0,0,0,0
6,0,50,0,0,0,0,0,0,0
5,0.3,45,0,3,1,0,0,0,0
3,0,5,0,4,0,0,0,0,0
60,0,40,0,50,0,1,0,0,0
17,0,17,0,17,0,1,1,0,0
17,0,1,0,4,0,1,1,0,0
1,0,1,0,30,0,1,1,0,0
4,0,2,1,40,0,1,0,0,0
100,0.1,80,0,90,0,1,1,0,0
2,1,12,0,2,1,0,1,0,1
2,1,2,1,2,1,0,1,0,1
1,1,30,0,0,0,0,1,0,1
1,1,1,1,17,0,0,0,0,0
2,1,2,1,60,0,0,0,0,0
2,0,0,0,0,0,0,0,1,0
1,0,0,0,0,0,0,1,0,1
15,0,1,1,17,0,0,0,1,0
9,0,40,0,50,0,1,0,0,0
"""


def grow(rows: np.ndarray, labels: np.ndarray, depth: int) -> tuple | float:
    """A decision tree by Gini impurity: (column, limit, tree up to it, tree above it) or a share of ones."""
    best, share = None, labels.mean()
    if depth and 0 < share < 1:
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] <= limit
                cost = sum(side.size * side.mean() * (1 - side.mean()) for side in (labels[low], labels[~low]))
                if best is None or cost < best[0] - 1e-12:
                    best = cost, column, limit, low
    if best is None:
        return float(share)
    _, column, limit, low = best
    return column, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple | float:
    table = pd.read_csv(StringIO(BLOCKS)).to_numpy(float)
    return grow(table[:, :-1], table[:, -1], depth=8)


def is_main(tree: tuple | float, row: tuple) -> bool:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree >= 0.5


class _Blocks(HTMLParser):
    """Collects (text, link characters, beside, inside, part, doubt) of each block in page order.

    `inside` is 0 outside articles, `WHOLE` in a main element and else the number of the outermost article.
    An article in an element called, say, "sidebar" may be a teaser, or the name may be that of the
    page's layout: `doubt` is then a number for the article, and else 0. `part` tells items of lists and
    cells of tables. Without `names`, only those of other people's texts count.
    """

    WHOLE = -1

    def __init__(self, names: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, int, bool, int]] = []
        self._names = names
        self._count: Counter[str] = Counter()  # open elements by name
        self._text: list[str] = []
        self._linked = 0
        self._open: list[tuple[str, bool, bool, int, int, int]] = []  # element, hidden, beside, named, inside, doubt
        self._links = 0
        self._articles = 0
        self._doubts = 0

    def _state(self) -> tuple[bool, bool, int, int, int]:
        return self._open[-1][1:] if self._open else (False, False, 0, 0, 0)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            _, beside, named, inside, doubt = self._state()
            part = bool(self._open) and self._open[-1][0] in PARTS
            self.blocks.append((text, self._linked, beside or named > 0, inside, part, doubt))
        self._text, self._linked = [], 0

    def _close(self, place: int) -> None:
        """Close the open elements from `place` on."""
        while len(self._open) > place:
            self._count[self._open.pop()[0]] -= 1

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.end_block()
            self._links = 0  # a link that was never closed ends with its block
            if tag == "body":
                self._close(0)
            elif tag in ENDS_PARAGRAPH and self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
        if tag == "a":
            self._links = 1
        if tag in VOID:
            return
        hidden, beside, named, inside, doubt = self._state()
        own = self._name(tag, attrs)
        if tag not in INLINE or own:
            if tag in INLINE:
                self.end_block()
            if tag == "main":
                named, inside = 0, self.WHOLE
            elif tag == "article":
                if named == 1:
                    self._doubts += 1
                    named, doubt = 0, self._doubts
                if not inside:
                    self._articles += 1
                    inside = self._articles
            # the header of an article holds its headline
            beside = beside or (tag in ASIDE and not (tag == "header" and inside))
            self._open.append((tag, hidden or tag in HIDDEN, beside, max(named, own), inside, doubt))
            self._count[tag] += 1

    def _name(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """2 for an element called after other people's texts, 1 for another name beside the main text, else 0."""
        if tag in ("body", "main"):
            return 0
        names = [LAYOUT.sub(" ", NEW_WORD.sub(" ", v)) for k, v in attrs if k in ("class", "id", "role") and v]
        if tag == "article":
            return 2 * any(map(OTHERS.search, names))
        return 2 if any(map(LISTS.search, names)) else int(self._names and any(map(NAMES.search, names)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        is_open = self._count[tag] > 0
        if tag not in INLINE or is_open:
            self.end_block()
        if is_open:
            self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._state()[0]:
            self._text.append(data)
            self._linked += self._links * len(data)


def _settled(blocks: list[tuple[str, int, bool, int, bool, int]]) -> list[tuple[str, int, bool, int, bool]]:
    """Blocks without doubts: an article in doubt is the page's own if it has more text than all that is certain."""
    sizes = Counter()
    for text, linked, beside, *_, doubt in blocks:
        if not beside:
            sizes[doubt] += max(0, len(text) - linked)
    teaser = lambda doubt: doubt > 0 and sizes[doubt] <= sizes[0]
    return [(text, linked, beside or teaser(doubt), inside, part) for text, linked, beside, inside, part, doubt in blocks]


def _has_article(blocks: list[tuple[str, int, bool, int, bool]]) -> bool:
    """Whether the main text stands in a main element or an article.

    Teasers and comments are articles too, so one article must hold more text than stands outside.
    """
    sizes = Counter()
    for text, linked, beside, inside, _ in blocks:
        if not beside:
            sizes[inside] += max(0, len(text) - linked)
    outside = sizes.pop(0, 0)
    return _Blocks.WHOLE in sizes or max(sizes.values(), default=-1) >= outside


def main_text(html: str | None) -> str:
    """The main text of a page: its main blocks in page order, joined by one space.

    If that leaves nothing, names like "legal" are those of the main text.
    """
    return _read(html, names=True) or _read(html, names=False)


def _read(html: str | None, names: bool) -> str:
    parser = _Blocks(names)
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, tree = _settled(parser.blocks), block_tree()
    article = _has_article(blocks)
    shape = [(0, 0.0), *((text.count(" ") + 1, min(1.0, linked / len(text))) for text, linked, *_ in blocks), (0, 0.0)]
    main = [
        is_main(tree, (*shape[i], *shape[i - 1], *shape[i + 1], beside, inside != 0, article and not inside))
        for i, (_, _, beside, inside, _) in enumerate(blocks, 1)
    ]
    # lists and tables go with the main text before or behind them
    for step in (1, -1):
        for i in range(len(blocks))[::step]:
            text, linked, beside, inside, part = blocks[i]
            if part and not beside and 2 * linked <= len(text) and not (article and not inside) and 0 <= i - step < len(blocks):
                main[i] = main[i] or main[i - step]
    return " ".join(block[0] for block, keep in zip(blocks, main, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of `pages`.

    The whole html is read; null or empty html and pages without main text give an
    empty text. Other columns are ignored and repeated rows come back repeated.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html) for html in batch["html"]]
            out = batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])
            yield out.astype({"page_id": "Int64"})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
