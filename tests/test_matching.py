"""Name attributes and matching laws.

Product names, prices and listings built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from shelfprice.operators.attributes import brand_of_names
from shelfprice.operators.attributes import product_attributes

DAY = dt.date(2026, 4, 20)
ALIASES = [("Sachai", "Sachai", "latin"), ("SACHAI", "Sachai", "latin"), ("ซาชัย", "Sachai", "thai"),
           ("Kira", "Kira", "latin"), ("คิรา", "Kira", "thai"), ("Rikira", "Rikira", "latin")]


def listing_rows(spark, rows):
    return spark.createDataFrame([(DAY, src, sku, name) for src, sku, name in rows],
                                 "scraped_date date, source string, sku string, name string")


def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, brand string, script string")


def test_attributes_from_names(spark):
    rows = listing_rows(spark, [
        ("home", "1", "Sachai น้ำดื่ม 600 มล. แพ็ค 12"), ("rival", "2", "น้ำดื่มตราซาชัย ขนาด 0.60 ลิตร x12"),
        ("home", "3", "SACHAI MINERAL WATER 1500ML PACK 6"), ("home", "4", "คิรา ชามะนาว ๑๘๐ มล. x6"),
        ("home", "5", "Rikira soda 1.5 L"), ("home", "6", None), ("home", "7", "plain water"),
    ])
    got = {r.sku: (r.brand, r.volume_ml, r.pack_count) for r in product_attributes(rows, aliases(spark)).collect()}
    assert got == {"1": ("Sachai", 600, 12), "2": ("Sachai", 600, 12), "3": ("Sachai", 1500, 6),
                   "4": ("Kira", 180, 6), "5": ("Rikira", 1500, 1), "6": (None, None, 1), "7": (None, None, 1)}


def test_brand_lookup_against_every_alias(spark):
    """Aliases of any length, in any case and sharing pieces, against comparing each name with each alias."""
    import random
    rng = random.Random(4)
    aliases = {"".join(rng.choices("abÉก", k=rng.randint(1, 6))): f"brand {i % 40}" for i in range(60)}
    names = {"".join(rng.choices("aBcdéกx ", k=rng.randint(0, 25))) for _ in range(300)} | {"", "a"}
    got = brand_of_names(spark.createDataFrame([(n,) for n in names], "name string"),
                         spark.createDataFrame([*aliases.items(), ("", "none")], "alias string, brand string")).collect()
    want = {}
    for name in names:
        inside = [(-len(a), b, a.lower()) for a, b in aliases.items() if a.lower() in name.lower()]
        if inside:
            want[name] = min(inside)[1:]
    assert {r.name: (r.brand, r._matched_alias) for r in got} == want


def random_attributes(spark, days):
    import random
    rng = random.Random(7)
    return spark.createDataFrame(
        [(DAY + dt.timedelta(days=20 * d), source, f"{source}{i}", "Kira", 330, 1, "".join(rng.choices("abc", k=rng.randint(0, 5))))
         for d in range(days) for source in ("home", "rival") for i in range(40)],
        "scraped_date date, source string, sku string, brand string, volume_ml int, pack_count int, descriptor string")
