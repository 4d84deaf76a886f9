"""Match replies, match sets in force, and the insight listings.

Replies and reports here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfprice.operators.insights import (
    classify_match_replies,
    latest_insights,
    latest_match_set,
    parse_matches,
)

SCHEMA = "id bigint, insight_type string, content string, created_at timestamp_ntz"


def insights(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_classify_replies(spark):
    t = dt.datetime(2026, 4, 20, 19)
    rows = insights(spark, [
        (1, "product_matches_raw", "[]", t), (2, "product_matches_raw", '{"b": 1, "a": "น้ำ"}', t),
        (3, "product_matches_raw", '```json\n[]\n```', t), (4, "product_matches_raw", "[] trailing", t),
        (5, "product_matches", "[NaN]", t), (6, "product_matches", '{"a": 1, "a": 2}', t),
        (7, "product_matches_raw", "  [1, 2]\n", t), (8, "pricing_analysis", "report", t),
    ])
    got = {r.id: (r.insight_type, r.content) for r in classify_match_replies(rows).collect()}
    assert got[1] == ("product_matches", "[]")
    assert got[2] == ("product_matches", '{"a":"น้ำ","b":1}')
    assert got[3][0] == got[4][0] == got[5][0] == got[6][0] == "product_matches_raw"
    assert got[4][1] == "[] trailing"
    assert got[7] == ("product_matches", "[1,2]")
    assert 8 not in got


def test_parse_matches(spark):
    content = ('[{"home_id": 12345, "rival_id": "R1", "product_name": "x"}, {"home_id": "H2"},'
               ' "text", {"home_id": "H3", "rival_id": "R3", "product_name": null},'
               ' {"home_id": "H3", "rival_id": "R3"}]')
    rows = insights(spark, [(1, "product_matches", content, dt.datetime(2026, 4, 20, 19)),
                            (2, "product_matches", '{"home_id": "H", "rival_id": "R"}', None),
                            (3, "product_matches_raw", "[", None)])
    got = [(r.insight_id, r.pos, r.home_sku, r.rival_sku, r.product_name)
           for r in parse_matches(rows).orderBy("pos").collect()]
    assert got == [(1, 0, "12345", "R1", "x"), (1, 3, "H3", "R3", None), (1, 4, "H3", "R3", None)]


def test_raw_reply_keeps_previous_set_and_empty_set_hides_older(spark):
    d1, d2, d3 = dt.date(2026, 4, 18), dt.date(2026, 4, 19), dt.date(2026, 4, 20)
    rows = insights(spark, [
        (1, "product_matches", '[{"home_id": "H1", "rival_id": "R1"}]', dt.datetime(2026, 4, 18, 19)),
        (2, "product_matches_raw", "```json [] ```", dt.datetime(2026, 4, 19, 19)),
        (3, "product_matches", "[]", dt.datetime(2026, 4, 20, 19)),
        (4, "product_matches", '[{"home_id": "H9", "rival_id": "R9"}]', dt.datetime(2026, 4, 21, 0, 0)),
    ])
    days = spark.createDataFrame([(d1,), (d2,), (d3,)], "scraped_date date")
    got = sorted((r.scraped_date, r.insight_id, r.home_sku) for r in latest_match_set(rows, days).collect())
    assert got == [(d1, 1, "H1"), (d2, 1, "H1")]


def test_analysis_older_than_the_ten_newest_is_not_shown(spark):
    base = dt.datetime(2026, 4, 1, 19)
    rows = [(1, "pricing_analysis", "report", base)]
    rows += [(10 + i, "product_matches", "[]", base + dt.timedelta(days=i + 1)) for i in range(10)]
    got = {r.family: r.id for r in latest_insights(insights(spark, rows)).collect()}
    assert got == {"matches": 19}
