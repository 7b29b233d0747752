"""HTML cards and API payloads on hand-written pages and bodies (made up for
the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.operators.cards import page_cards_frame, parse_cards
from shelfmark.plans.pages import METRIC_COLUMNS, page_metrics_frame, rejects_frame
from shelfmark.plans.payloads import PERSON_SCHEMA, parse_body, usable


def card(label, amount):
    return f'<div class="content-desc"><div class="name">{label}</div><div class="amount">{amount}</div></div>'


def page(cards, extra=""):
    return f'<body>{card("decoy", "999")}<div class="x content-row-1 y">{"".join(cards)}</div>{extra}</body>'


def test_parser_handles_malformed_markup():
    html = ('<!-- <div class="content-row-1">' + card("hidden", "1") + '</div> -->'
            '<div class="content-row-10">' + card("ten", "2") + '</div>'
            '<div class="content-row-1"><p>unclosed<script>var s="</p></div>";</script>'
            + card("A<br>b", '<span>Rp</span>\n <b>1.2</b><sup>3</sup>') + card(" x &amp; y ", "&#160;45 orang")
            + '<div class="content-desc"><div class="amount">n/a</div></div>'
            + '</div><div class="content-row-1">' + card("second", "7") + '</div>')
    found, cards = parse_cards(html)
    assert found
    assert cards == [("Ab", "Rp1.23"), ("x & y", "45 orang"), (None, "n/a")]
    assert parse_cards("<div class='content-row-10'></div>") == (False, [])


def test_acceptance_and_positions(spark):
    nine = [card(f"m{k}", f"Rp {k}.000") for k in range(1, 10)]
    rows = [(1, "u", dt.datetime(2024, 1, 1), page(nine)),
            (1, "u", dt.datetime(2024, 1, 1), page(nine)),
            (2, "u", dt.datetime(2024, 1, 2), page(nine[:8])),
            (3, "u", dt.datetime(2024, 1, 3), page(nine[:8] + [card("m9", "n/a")])),
            (4, "u", dt.datetime(2024, 1, 4), "<body>nothing</body>"),
            (5, "u", dt.datetime(2024, 1, 5), None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")
    cards = page_cards_frame(pages)
    metrics = page_metrics_frame(cards).collect()
    assert len(metrics) == 1
    assert [metrics[0][c] for c in METRIC_COLUMNS] == [k * 1000 for k in range(1, 10)]
    reasons = {r["page_id"]: (r["reason"], r["n_cards"]) for r in rejects_frame(cards).collect()}
    assert reasons == {2: ("card count", 8), 3: ("bad amount", 9), 4: ("no container", None),
                       5: ("no html", None)}


def test_usable_bodies_and_names(spark):
    # Made-up API bodies: a good profile, escapes, empty results, truncation, error text.
    rows = [(200, '{"results": [{"name": {"first": "J\\u00e9", "last": " Doe"}}]}'),
            (200, '{"results": []}'),
            (200, '{"results": [{"name": {"first": null, "last": "X"}}]}'),
            (200, '{"results": [{"name": {"first": "A"'),
            (429, "Too Many Requests"),
            (200, '["not", "an", "object"]'),
            (503, None)]
    df = spark.createDataFrame(rows, "status long, body string").withColumn(
        "_j", parse_body(F.col("body"), PERSON_SCHEMA))
    name = F.get(F.col("_j.results"), 0)["name"]
    full = F.when(usable(F.col("status"), F.col("body")),
                  F.concat(name["first"], F.lit(" "), name["last"]))
    got = [r[0] for r in df.select(full).collect()]
    assert got == ["Jé  Doe", None, None, None, None, None, None]


def test_text_with_a_bare_less_than_and_a_card_that_is_called_name():
    html = page([card("A < B", "1 <2"), '<div class="content-desc name">x<div class="name">own</div><div class="amount">3</div></div>'])
    assert parse_cards(html) == (True, [("A < B", "1 <2"), ("own", "3")])


def test_a_listing_survives_fields_of_another_type(spark, tmp_path):
    from shelfmark.plans.payloads import api_call_health, catalogue_works

    body = '{"works": [{"title": "a", "first_publish_year": "1991"}, {"title": 7, "first_publish_year": [1]}, {"title": "c", "first_publish_year": 5}]}'
    day = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "catalogue", day, 200, body), (2, "catalogue", day, 200, body[:-1]), (3, "catalogue", day, 200, '{"works": 3}')],
                          "payload_id long, endpoint string, requested_at timestamp_ntz, status long, body string"
                          ).write.parquet(f"{tmp_path}/api_payloads.parquet")
    got = [tuple(r) for r in catalogue_works(spark, str(tmp_path)).orderBy("pos").collect()]
    assert got == [(1, 1, "a", 1991), (1, 2, "7", None), (1, 3, "c", 5)]
    assert [r["usable"] for r in api_call_health(spark, str(tmp_path)).collect()] == [2]
