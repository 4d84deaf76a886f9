"""Health of the landed feed, over a few payloads made up for the test."""

import datetime as dt
import json

from shelfprice.operators.quality import feed_quality_report

SCHEMA = ("payload_id string, source string, captured_at timestamp_ntz, landed_at timestamp_ntz, http_status int, "
          "body string")
NIGHT = dt.datetime(2026, 4, 27, 19, 0)


def test_counts_of_each_day_and_retailer(spark):
    def product(sku):
        return {"id": 1, "sku": sku, "name": "Soda 330 ml", "regularPricePerUOW": 20, "finalPricePerUOW": 15}

    page = json.dumps({"data": {"products": [product("A"), product("A"), product("B" * 300)]}})
    rows = [("h1", "home", NIGHT, NIGHT, 200, page),
            ("h1", "home", NIGHT, NIGHT + dt.timedelta(days=1), 200, page),
            ("h2", "home", NIGHT, NIGHT, 503, "busy"),
            ("h3", "home", NIGHT, NIGHT, 200, '{"data": {}}'),
            ("r1", "rival", NIGHT, NIGHT, 200, "<html>no data</html>")]
    got = {r["source"]: tuple(r)[2:] for r in feed_quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    # deliveries, payloads, rejected, products, invalid rows, listing keys
    assert got == {"home": (4, 3, 1, 3, 1, 1), "rival": (1, 1, 1, 0, 0, 0)}
    assert feed_quality_report(spark.createDataFrame([], SCHEMA)).collect() == []
