"""Server cards of HTML listing pages, parsed inside Spark tasks.

Each task parses its own pages with the standard ``html.parser`` through
``mapInPandas`` (Arrow batches); nothing leaves the executors.  A card is an
element whose class list holds ``<prefix>content``; six fields are read from
its first matching descendants.
"""

from __future__ import annotations

import html.parser
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.sources.pages import clean_provider

CLASS_PREFIX = "b-dedicated-servers-list-item__"
CARD_CLASS = CLASS_PREFIX + "content"
# Output field -> (tag, class suffix, take inner markup instead of text).
CARD_FIELDS = {
    "title": ("span", "title", False),
    "subtitle": ("span", "subtitle", False),
    "ram": ("div", "ram", False),
    "hdd": ("div", "hdd", True),
    "current_price": ("div", "current-price", False),
    "address": ("span", "address", False),
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}

# Cards held as Python objects at a time; those of a single page stay together.
HELD_CARDS = 2000

CARD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("provider", T.StringType()),
    T.StructField("dialect", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_refusal", T.StringType()),
    *[T.StructField(name, T.StringType()) for name in CARD_FIELDS],
])


class _CardParser(html.parser.HTMLParser):
    """Collects the card fields of one page in document order."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0, *accumulate(len(line) + 1 for line in source.split("\n"))]
        self.stack: list[str] = []
        self.cards: list[dict] = []
        self.card_depth: int | None = None
        self.open_fields: list[tuple[str, int, list[str] | None, int]] = []

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _classes(self, attrs) -> list[str]:
        for key, value in attrs:
            if key == "class" and value:
                return value.split()
        return []

    def handle_starttag(self, tag, attrs):
        classes = self._classes(attrs)
        void = tag in VOID_TAGS
        if self.card_depth is None and CARD_CLASS in classes and not void:
            self.cards.append({name: None for name in CARD_FIELDS})
            self.card_depth = len(self.stack)
        elif self.card_depth is not None and not void:
            card = self.cards[-1]
            for name, (want_tag, suffix, inner) in CARD_FIELDS.items():
                if tag == want_tag and CLASS_PREFIX + suffix in classes and card[name] is None \
                        and all(f[0] != name for f in self.open_fields):
                    start = self._offset() + len(self.get_starttag_text() or "")
                    self.open_fields.append((name, len(self.stack), None if inner else [], start))
        if not void:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs) if tag not in VOID_TAGS else None

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        end = self._offset()
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack)
            self._close_fields(depth, end)
            if self.card_depth is not None and depth == self.card_depth:
                self._close_fields(-1, end)
                self.card_depth = None
            if top == tag:
                break

    def _close_fields(self, depth: int, end: int):
        keep = []
        for name, fdepth, texts, start in self.open_fields:
            if fdepth >= depth:
                self._finish(name, texts, start, end)
            else:
                keep.append((name, fdepth, texts, start))
        self.open_fields = keep

    def _finish(self, name, texts, start, end):
        card = self.cards[-1]
        if card[name] is not None:
            return
        card[name] = self.source[start:end] if texts is None else "".join(texts).strip()

    def handle_data(self, data):
        for _, _, texts, _ in self.open_fields:
            if texts is not None:
                texts.append(data)

    def close(self):
        super().close()
        end = len(self.source)
        self._close_fields(-1, end)


def parse_cards(source: str) -> list[dict]:
    """Card fields of one HTML page, in document order."""
    parser = _CardParser(source)
    parser.feed(source)
    parser.close()
    return parser.cards


def _cards_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cards of all pages, handed on every ``HELD_CARDS`` or so instead of once per batch of pages."""
    rows: list[dict] = []
    for batch in batches:
        for page in batch.to_dict("records"):
            body = page.pop("body")
            cards = parse_cards(body) if body else []
            rows += [{**page, "pos": pos, **card} for pos, card in enumerate(cards)] or [page]
            if len(rows) >= HELD_CARDS:
                yield _card_frame(rows)
                rows = []
    if rows:
        yield _card_frame(rows)


def _card_frame(rows: list[dict]) -> pd.DataFrame:
    names = [f.name for f in CARD_SCHEMA.fields]
    return pd.DataFrame(rows, columns=names).astype({"pos": "Int32", "page_no": "Int32"})


def page_cards(pages: DataFrame) -> DataFrame:
    """Every server card of the HTML pages, and one row without position for each page that has none.

    ``page_refusal`` says why a page can't be read, NULL if it can.
    """
    fetched = (F.col("http_status") == 200) & F.col("body").isNotNull()
    html_pages = pages.where(F.col("dialect") == "html").select(
        "page_id", clean_provider(F.col("provider")).alias("provider"), "dialect", "region", "page_no", "fetched_at",
        F.when(~F.coalesce(fetched, F.lit(False)), "fetch_failed").alias("page_refusal"), F.when(fetched, F.col("body")).alias("body"))
    return html_pages.mapInPandas(_cards_of_batches, CARD_SCHEMA)


def extract_html_cards(pages: DataFrame) -> DataFrame:
    """One row per server card of every successfully fetched HTML page."""
    return page_cards(pages).where(F.col("pos").isNotNull()).select(
        "page_id", "pos", "provider", "dialect", "fetched_at", *CARD_FIELDS)
