"""Statistics cards of stored HTML pages.

A statistics page shows its metrics as cards: the first ``div`` (in document
order; comments are not markup) whose class list holds ``content-row-1`` is
the container, and each ``div`` inside it with class ``content-desc`` is a
card, in document order. A card's label and amount are the text of its first
``div.name`` and first ``div.amount``: entities decoded, every text piece
stripped, empty pieces dropped, the rest joined with no separator. Script and
style text is not page text.

Real pages are malformed (unclosed ``<p>``, ``</p>`` inside scripts, stray
end tags), so parsing uses the standard library's tolerant tokenizer and a
tag stack: an end tag closes the most recent open element of its name, and is
ignored when none is open. Parsing stops once the container closes.

:func:`page_cards_frame` runs the parser in Python workers over Arrow batches
(``mapInPandas``); everything after it -- digit parsing, acceptance, pivot --
is built-in Spark expressions.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.numbers import digits_to_long

CONTAINER_CLASS = "content-row-1"
CARD_CLASS = "content-desc"
LABEL_CLASS = "name"
AMOUNT_CLASS = "amount"

# HTML void elements: they never hold content and have no end tag.
VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"])
RAW_TEXT_TAGS = frozenset(["script", "style"])

CARD_SCHEMA = ("page_id long, url string, fetched_at timestamp_ntz, has_html boolean, "
               "has_container boolean, n_cards long, pos long, label string, amount_text string")


class _ContainerClosed(Exception):
    pass


class _Field:
    """Text capture of a card's first div of one class."""

    __slots__ = ("depth", "pieces", "done")

    def __init__(self):
        self.depth = None
        self.pieces = None
        self.done = False


class CardParser(HTMLParser):
    """Collects ``(label, amount_text)`` of every card of the first container."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.container_depth: int | None = None
        self.found_container = False
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []
        self.raw_depth = 0
        self.text: list[str] = []

    @staticmethod
    def _classes(attrs) -> list[str]:
        value = None
        for name, v in attrs:
            if name == "class":
                value = v
        return value.split() if value else []

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        depth = len(self.stack)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if tag != "div":
            return
        classes = self._classes(attrs)
        if not self.found_container:
            if CONTAINER_CLASS in classes:
                self.found_container = True
                self.container_depth = depth
            return
        for cls, field in ((LABEL_CLASS, "label"), (AMOUNT_CLASS, "amount")):
            if cls in classes:
                for _, card in self.open_cards:
                    f = card[field]
                    if f.depth is None and not f.done:
                        f.depth = depth
                        f.pieces = []
        # Opened last: a card is never its own label or amount.
        if CARD_CLASS in classes:
            card = {"label": _Field(), "amount": _Field()}
            self.cards.append(card)
            self.open_cards.append((depth, card))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_comment(self, data):
        self._end_text()

    def handle_endtag(self, tag):
        self._end_text()
        if tag in VOID_TAGS or tag not in self.stack:
            return
        while self.stack:
            depth = len(self.stack)
            popped = self.stack.pop()
            self._closed(popped, depth)
            if popped == tag:
                break

    def _closed(self, tag, depth):
        if tag in RAW_TEXT_TAGS:
            self.raw_depth -= 1
        for _, card in self.open_cards:
            for f in (card["label"], card["amount"]):
                if f.depth == depth:
                    f.depth = None
                    f.done = True
        while self.open_cards and self.open_cards[-1][0] >= depth:
            self.open_cards.pop()
        if self.container_depth is not None and depth == self.container_depth:
            raise _ContainerClosed

    def handle_data(self, data):
        # A bare "<" ends a call but no text, so text is gathered up to the next tag or comment.
        self.text.append(data)

    def _end_text(self):
        piece = "".join(self.text).strip()
        self.text.clear()
        if self.raw_depth or not self.open_cards:
            return
        if not piece:
            return
        for _, card in self.open_cards:
            for f in (card["label"], card["amount"]):
                if f.depth is not None:
                    f.pieces.append(piece)

    def result(self) -> tuple[bool, list[tuple[str | None, str | None]]]:
        out = []
        for card in self.cards:
            label = card["label"]
            amount = card["amount"]
            out.append(("".join(label.pieces) if label.pieces is not None else None,
                        "".join(amount.pieces) if amount.pieces is not None else None))
        return self.found_container, out


def parse_cards(html: str) -> tuple[bool, list[tuple[str | None, str | None]]]:
    """``(has_container, [(label, amount_text), ...])`` of one page."""
    parser = CardParser()
    try:
        parser.feed(html)
        parser.close()
        parser._end_text()
    except _ContainerClosed:
        pass
    return parser.result()


def _cards_of_batches(batches):
    for pdf in batches:
        rows = []
        for page_id, url, fetched_at, html in zip(pdf["page_id"], pdf["url"],
                                                  pdf["fetched_at"], pdf["html"]):
            if html is None or (isinstance(html, float) and pd.isna(html)):
                rows.append((page_id, url, fetched_at, False, None, None, None, None, None))
                continue
            found, cards = parse_cards(html)
            if not found:
                rows.append((page_id, url, fetched_at, True, False, None, None, None, None))
            elif not cards:
                rows.append((page_id, url, fetched_at, True, True, 0, None, None, None))
            else:
                n = len(cards)
                for pos, (label, amount_text) in enumerate(cards, start=1):
                    rows.append((page_id, url, fetched_at, True, True, n, pos, label, amount_text))
        yield pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "has_html",
                                          "has_container", "n_cards", "pos", "label",
                                          "amount_text"])


def _ship_parser_by_value() -> None:
    """Send this module's parser inside the task rather than by import, so
    executors need no installed copy of the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def page_cards_frame(pages: DataFrame) -> DataFrame:
    """Parse every page: one row per card, and one marker row (``pos`` NULL)
    for a page without html, without container, or with no card.

    Repeated page rows are parsed as they come and collapse afterwards on
    ``(page_id, pos)``, so the large html column is never shuffled.
    """
    _ship_parser_by_value()
    pages = pages.select("page_id", "url", "fetched_at", "html")
    parsed = pages.mapInPandas(
        _cards_of_batches, CARD_SCHEMA)
    return (parsed.dropDuplicates(["page_id", "pos"])
            .withColumn("amount", digits_to_long(F.col("amount_text"))))


_PAGE = ["page_id", "url", "fetched_at"]


def _judged(cards: DataFrame, *more) -> DataFrame:
    """One row per page: card count, the ``reason`` it cannot yield the nine
    metrics (NULL when accepted), and further aggregates."""
    per_page = cards.groupBy(*_PAGE).agg(
        F.bool_and("has_html").alias("_html"),
        F.bool_and("has_container").alias("_container"),
        F.max("n_cards").alias("n_cards"),
        F.count_if(F.col("pos").isNotNull() & F.col("amount").isNull()).alias("_bad"), *more)
    reason = (F.when(~F.col("_html"), F.lit("no html"))
              .when(~F.col("_container"), F.lit("no container"))
              .when(F.col("n_cards") != 9, F.lit("card count"))
              .when(F.col("_bad") > 0, F.lit("bad amount")))
    return per_page.withColumn("reason", reason).drop("_html", "_container", "_bad")


def page_status(cards: DataFrame) -> DataFrame:
    """One row per page: ``reason`` it cannot yield the nine metrics (NULL when accepted)."""
    return _judged(cards).select(*_PAGE, "n_cards", "reason")


def metrics_by_position(cards: DataFrame, names: list[str]) -> DataFrame:
    """Accepted pages with the card amounts assigned to ``names`` by position."""
    amounts = [F.max(F.when(F.col("pos") == i, F.col("amount"))).alias(n) for i, n in enumerate(names, start=1)]
    return _judged(cards, *amounts).where(F.col("reason").isNull()).select(*_PAGE, *names)
