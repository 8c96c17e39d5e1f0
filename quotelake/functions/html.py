"""Heading extraction from HTML pages.

HTML is not XML and real pages are malformed, so headings are found with the standard
library's tolerant ``html.parser`` inside a Python UDF: one parse per page, run in parallel
by Spark, returning the page's heading texts in document order. Spark then explodes, filters
and lands them. Pages are large, so they are handed over a hundred at a time, not in Arrow
batches of ten thousand that a worker would hold whole.

Rules:
- elements of the tag, matched case-insensitively, outside scripts, styles and comments;
- an element without its own end tag ends where its enclosing element ends;
- the text is the element's text with markup removed and entities decoded, each text
  piece stripped of Unicode white space and the pieces joined with a separator, by default
  nothing ('Rates <b>fall</b> again' gives 'Ratesfallagain').
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not document text.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style"))


class _HeadingCollector(HTMLParser):
    def __init__(self, tag: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.stack: list[str] = []
        self.open: list[tuple[int, int]] = []  # (stack depth, heading index)
        self.pieces: list[list[str]] = []
        self.after_data = False

    def handle_starttag(self, name, attrs):
        self.after_data = False
        if name in VOID_ELEMENTS:
            return
        self.stack.append(name)
        if name == self.tag:
            self.pieces.append([])
            self.open.append((len(self.stack) - 1, len(self.pieces) - 1))

    def handle_endtag(self, name):
        self.after_data = False
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth] == name:
                del self.stack[depth:]
                self.open = [(d, k) for d, k in self.open if d < depth]
                return

    def handle_data(self, data):
        if not self.open or (self.stack and self.stack[-1] in HIDDEN_TEXT_ELEMENTS):
            return
        for _, k in self.open:
            if self.after_data and self.pieces[k]:
                self.pieces[k][-1] += data
            else:
                self.pieces[k].append(data)
        self.after_data = True

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown keyword, as in <![foo]>: browsers skip to the next bracket
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def handle_comment(self, data):
        self.after_data = False


def heading_pieces(html: str | None, tag: str) -> list[list[str]]:
    """For each heading of one page, in document order, its stripped text pieces that aren't empty."""
    if not html:
        return []
    parser = _HeadingCollector(tag.lower())
    parser.feed(html)
    parser.close()
    return [[p.strip() for p in pieces if p.strip()] for pieces in parser.pieces]


def headings_of(html: str | None, tag: str, separator: str = "") -> list[str]:
    """Heading texts of one page in document order (empty for NULL or empty html)."""
    return [separator.join(pieces) for pieces in heading_pieces(html, tag)]


def extract_heading_pieces(html: Column, tag: str = "h3") -> Column:
    """``array<array<string>>``: the text pieces of each of the page's headings, in document order."""
    return F.udf(lambda page: heading_pieces(page, tag), "array<array<string>>", useArrow=False)(html)


def extract_headings(html: Column, tag: str = "h3", separator: str = "") -> Column:
    """``array<string>`` of the page's heading texts, in document order."""
    return F.udf(lambda page: headings_of(page, tag, separator), "array<string>", useArrow=False)(html)
