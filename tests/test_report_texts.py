"""The texts of digests, prompts and reports, from the compared rows in plain Python."""

from __future__ import annotations

import os

from shelfprice import queries
from shelfprice.operators import prompts, report
from shelfprice.sources import tables


def offer(label, row, side):
    """One side's price, then its discount, offer text and stock status if there are any."""
    final, regular, discount, promo, stock = (row[f"{side}_{c}"] for c in ("final", "regular", "discount", "promo", "stock"))
    notes = ", ".join(n for n in (f"{discount}% off {regular}" if discount > 0 else "", promo, stock) if n)
    return f"{label} {final}" + (f" ({notes})" if notes else "")


def test_texts_name_every_pair_with_its_prices(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    compared = queries.compare_matched(spark, root)
    day = compared.agg({"scraped_date": "max"}).first()[0]
    compared = compared.where(compared.scraped_date == day)
    rows = sorted(compared.collect(), key=lambda r: (-r.price_diff, r.pos))
    lines = []
    for r in rows:
        share = f" / {r.diff_pct:+.1f}%" if r.rival_final else ""
        lines.append(" | ".join([f"{r.price_diff:+.2f} THB{share}", r["product"], offer("home", r, "home"), offer("rival", r, "rival")]))
    chunks = report.comparison_digest(compared, 3)
    digests = [r.digest for r in sorted(chunks.collect(), key=lambda r: r.chunk)]
    assert "\n".join(digests).split("\n") == "\n".join(lines).split("\n") and len(digests) == -(-len(rows) // 3)

    listings = tables.listings(spark, root).where(f"scraped_date = '{day}'")
    samples = prompts.candidate_digest(listings)
    asked = [r.prompt for r in prompts.assemble_prompts(samples, chunks).collect()]
    assert len(asked) == 1 + len(digests) and all(sum(d in p for p in asked) == 1 for d in digests)
    assert any(all(r.digest in p for r in samples.collect()) for p in asked)

    text = report.pricing_report(compared, listings, tables.brand_aliases(spark, root)).collect()
    assert len(text) == 1 and text[0].content.startswith(f"Prices on {day}\npairs {len(rows)}: ")
    for title, position, sign in (("Dearer than the rival", "home_dearer", 1), ("Cheaper than the rival", "home_cheaper", -1)):
        best = sorted((r for r in rows if r.position == position), key=lambda r: (-sign * r.price_diff, -sign * r.diff_pct, r.pos))[:5]
        want = [f"- {r['product']}: {r.home_final} here, {r.rival_final} there, {r.price_diff:+.2f}" for r in best]
        section = text[0].content.partition(f"{title}\n")[2].split("\n\n")[0]
        assert section == "\n".join(want)
