"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page becomes one line. The text lengths of a
sliding window of lines are summed; where the sum surges, an article begins, and where it
dives, the article ends. The text between the two points is kept. Lines that the markup
itself declares to be something else (menus, forms, adverts, comments) weigh nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrostream.llm.tables import map_texts, text_bytes

#: Elements without any readable text.
SILENT = frozenset("script style noscript template svg math iframe object canvas audio video head title textarea select".split())
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside form button menu dialog".split())
#: Elements that stand within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: ARIA roles of what is not the article.
ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alertdialog alert".split())
#: Elements that can stand in the head of a page; any other one begins the body.
HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that an article begins with.
STARTS = frozenset("article main h1".split())
#: Parts of class names and ids that mark what is not the article. A name such as has-sidebar is one of its surroundings.
MARKS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|"
    r"footer|foot|masthead|site-?header|page-?header|topbar|toolbar|cookies?\w*|consent|gdpr|notice|popup|modal|overlay|newsletter|subscri\w*|"
    r"social|share|sharing|related|recommend\w*|comments?|comment-?\w*|respond|replies|disqus|widget|pagination|pager|login|signup|search)(?=$|[\s_-])", re.I)
HEADER = "header"


@dataclass
class Lines(HTMLParser):
    """Turns a page into lines ``(text, weighs, in article, named element)``, one for each block.

    Elements with a name of :data:`MARKS` are numbered from 1; 0 stands for the page.
    """

    lines: list[tuple[str, bool, bool, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # element, whether it is silent, aside, named
        self.silent = self.aside = self.article = self.named = 0
        self.outer = [0]  # the named element around each named element
        self.starts = [False]  # whether an article could begin in it

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append((text, not self.aside, self.article > 0, self.named))

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def article_lines(self) -> list[tuple[str, bool, bool]]:
        """The lines ``(text, weighs, in article)``, once all names are known.

        A named element weighs nothing, unless an article begins in it and it has more text
        than all that is outside of named elements: then it stands around the article.
        """
        sizes = [0] * len(self.outer)
        for text, weighs, _, named in self.lines:
            sizes[named] += len(text) * weighs
        outside, counts = sizes[0], [True] * len(sizes)
        for i in range(len(sizes) - 1, 0, -1):  # inner elements come first
            counts[i] = self.starts[i] and sizes[i] > outside
            self.starts[self.outer[i]] |= self.starts[i]
            sizes[self.outer[i]] += sizes[i] * counts[i]
        for i in range(1, len(sizes)):
            counts[i] &= counts[self.outer[i]]
        return [(text, weighs and counts[named], article) for text, weighs, article, named in self.lines]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.in_head() and tag not in HEAD:
            self.handle_endtag("head")  # its end tag may be left out
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag not in INLINE and next((name for name, *_ in reversed(self.open) if name not in INLINE), "") == "p":
            self.handle_endtag("p")  # a paragraph ends where the next block begins
        aside, named = tag in ASIDE or tag == HEADER and not self.article, False
        if attrs and not aside and tag not in ("html", "body", "article", "main"):
            given = dict(attrs)
            names = f"{given.get('class') or ''} {given.get('id') or ''}"
            aside = (given.get("role") or "").lower() in ROLES or "hidden" in given
            named = not aside and MARKS.search(names) is not None
        if (aside or named) and tag in INLINE:
            self.flush()
        if named:
            self.outer.append(self.named)
            self.starts.append(False)
            self.named = len(self.outer) - 1
        if tag in STARTS and not self.aside:
            self.starts[self.named] = True
        silent = tag in SILENT
        self.open.append((tag, silent, aside, named))
        self.silent += silent
        self.aside += aside
        self.article += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        # An end tag closes what is still open inside its element; a stray one closes nothing.
        if any(name == tag for name, *_ in reversed(self.open)):
            while True:
                name, silent, aside, named = self.open.pop()
                if (aside or named) and name in INLINE:
                    self.flush()
                if named:
                    self.named = self.outer[self.named]
                self.silent -= silent
                self.aside -= aside
                self.article -= name in ("article", "main")
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.handle_endtag("head")
        if not self.silent:
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, bool, bool]]:
    """The lines of a page. What no parser can read counts as plain text without tags."""
    parser = Lines()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError):
        return [(t, True, False) for b in re.sub(r"<[^>]*>", "\n", html).split("\n") if (t := " ".join(unescape(b).split()))]
    parser.flush()
    return parser.article_lines()


def main_text(html: str, window: int = 3, surge: int = 60) -> str:
    """The article of a page as blocks joined by one space; empty if it has none.

    A window of ``window`` lines with at least ``surge`` characters starts the article, and
    a window without any text ends it. Where a page marks its article by an element, only
    lines inside count, and even the shortest article is taken.
    """
    lines = page_lines(html)
    inside = any(weighs and article for _, weighs, article in lines)
    lengths = [len(text) if weighs and (article or not inside) else 0 for text, weighs, article in lines]
    sums, running = [], sum(lengths[: window])
    for i in range(len(lengths)):
        sums.append(running)
        running += (lengths[i + window] if i + window < len(lengths) else 0) - lengths[i]
    least = 1 if inside else min(surge, max(sums, default=0)) or 1
    kept, reading = [], False
    for i, total in enumerate(sums):
        reading = total >= least or reading and total > 0
        if reading and lengths[i]:
            kept.append(lines[i][0])
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``out_col``, in place of ``html_col``.

    Null and empty pages have an empty text. A column already named ``out_col`` is replaced;
    all others are kept. Repeated rows each keep theirs.
    """
    others = [c for c in pages.columns if c not in (html_col, out_col)]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(c) for c in others]).alias("row"), F.col(html_col).alias("html"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h.decode("utf-8", "replace")) for h in text_bytes(batch.column("html"))]
        return pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row").schema.add("text", "string")
    return map_texts(rows, "html", schema, run).select(*[F.col("row")[c].alias(c) for c in others], F.col("text").alias(out_col))
