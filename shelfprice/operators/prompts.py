"""Inputs and calls for an external matcher or report writer.

The sample per retailer and day is bounded (30 rows by SKU), the digest renders it as
text lines, and prompts are filled from a caller's template. :func:`complete_prompts`
calls a caller-supplied client in Arrow batches on executors, with one retry.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.pricing import money_text
from shelfprice.operators.ranking import top_k

DEFAULT_MATCH_TEMPLATE = (
    "Below are listings of {home} and {rival} on {date}, one per line: SKU, title, price, discount.\n"
    "Task: find listings that a shopper could swap without noticing a difference in maker, size or number of "
    "pieces. A wrong pair does more harm than a missing one.\n"
    'Reply with JSON and nothing else, one object per pair: [{{"home_id": "...", "rival_id": "...", "product_name": "..."}}]\n\n'
    "{home} products:\n{home_digest}\n\n{rival} products:\n{rival_digest}\n"
)
DEFAULT_REPORT_TEMPLATE = (
    "Today is {date}. The table compares matched {category} of {home} with {rival}, largest gap first.\n"
    "Summarise for a category manager what to reprice and what to promote. Quote both prices for each product.\n\n"
    "{comparison}\n"
)


def candidate_sample(listings: DataFrame, n: int = 30) -> DataFrame:
    """Per day and source, the first ``n`` listings by SKU (binary order)."""
    top = top_k(listings, ["scraped_date", "source"], [F.col("sku")], n)
    return top.select("scraped_date", "source", "rank", "sku", "name", "final_price", "discount_percent")


CANDIDATE_SAMPLE_SQL = """
SELECT scraped_date, source, rank, sku, name, final_price, discount_percent FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scraped_date, source ORDER BY sku) AS INTEGER) AS rank
  FROM price_listings) WHERE rank <= 30
"""


def candidate_digest(listings: DataFrame, n: int = 30) -> DataFrame:
    """Per day and source, the sample as lines '- SKU:{sku} | {name} | ฿{price} | ลด {discount}%'."""
    sample = candidate_sample(listings, n)
    line = F.concat(F.lit("- SKU:"), F.coalesce("sku", F.lit("None")), F.lit(" | "),
                    F.coalesce("name", F.lit("None")), F.lit(" | ฿"), money_text(F.col("final_price")),
                    F.lit(" | ลด "), money_text(F.col("discount_percent")), F.lit("%"))
    agg = sample.groupBy("scraped_date", "source").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), line.alias("l")))).alias("_lines"))
    return agg.select("scraped_date", "source", F.array_join(F.transform("_lines", lambda x: x["l"]), "\n")
                      .alias("digest"))


CANDIDATE_DIGEST_SQL = CANDIDATE_SAMPLE_SQL.join(["""
SELECT scraped_date, source, string_agg('- SKU:' || coalesce(sku, 'None') || ' | ' || coalesce(name, 'None')
       || ' | ฿' || coalesce(CAST(final_price AS VARCHAR), 'None') || ' | ลด '
       || coalesce(CAST(discount_percent AS VARCHAR), 'None') || '%', chr(10) ORDER BY rank) AS digest
FROM (""", ") GROUP BY scraped_date, source"])


def fill_template(template: str, values: dict) -> F.Column:
    """Fill ``{name}`` placeholders with column values; ``{{`` and ``}}`` stand for braces.

    The template is read once, so braces inside a value stay as they are.
    """
    parts = []
    for piece in re.split(r"(\{\{|\}\}|\{\w+\})", template):
        name = piece[1:-1]
        filled = piece.startswith("{") and name in values
        parts.append(F.coalesce(values[name], F.lit("")) if filled else F.lit({"{{": "{", "}}": "}"}.get(piece, piece)))
    return F.concat(*parts)


def match_prompts(digests: DataFrame, template: str = DEFAULT_MATCH_TEMPLATE, home: str = "home",
                  rival: str = "rival") -> DataFrame:
    """One matcher prompt per day with both sources' digests; days missing a side are skipped."""
    per_day = digests.groupBy("scraped_date").agg(
        F.max(F.when(F.col("source") == home, F.col("digest"))).alias("h"),
        F.max(F.when(F.col("source") == rival, F.col("digest"))).alias("r"))
    ready = per_day.where(F.col("h").isNotNull() & F.col("r").isNotNull())
    prompt = fill_template(template, {"date": F.col("scraped_date").cast("string"), "home": F.lit(home),
                                      "rival": F.lit(rival), "home_digest": F.col("h"), "rival_digest": F.col("r")})
    return ready.select("scraped_date", F.lit("match").alias("kind"), F.lit(0).alias("chunk"), prompt.alias("prompt"))


def report_prompts(comparison_digests: DataFrame, template: str = DEFAULT_REPORT_TEMPLATE,
                   category: str = "beverages", home: str = "home", rival: str = "rival") -> DataFrame:
    """One report prompt per day and digest chunk, with the date and category."""
    prompt = fill_template(template, {"date": F.col("scraped_date").cast("string"), "category": F.lit(category),
                                      "home": F.lit(home), "rival": F.lit(rival), "comparison": F.col("digest")})
    return comparison_digests.select("scraped_date", F.lit("report").alias("kind"), "chunk", prompt.alias("prompt"))


def assemble_prompts(digests: DataFrame, comparison_digests: DataFrame | None = None,
                     match_template: str = DEFAULT_MATCH_TEMPLATE, report_template: str = DEFAULT_REPORT_TEMPLATE,
                     category: str = "beverages", home: str = "home", rival: str = "rival") -> DataFrame:
    """One matcher prompt per day from both candidate digests, plus report prompts per digest chunk."""
    prompts = match_prompts(digests, match_template, home, rival)
    if comparison_digests is not None:
        prompts = prompts.unionByName(report_prompts(comparison_digests, report_template, category, home, rival))
    return prompts


def complete_prompts(prompts: DataFrame, client: Callable[[str], str], retries: int = 1,
                     partitions: int = 64) -> DataFrame:
    """Call ``client`` on every prompt in Arrow batches; keep a trimmed reply or the error.

    ``client`` is any picklable function from prompt text to reply text (for a hosted
    model, a function that performs the request). A failed call is retried ``retries``
    times; the last error is kept in ``error`` and the reply is null. Calls are spread over
    ``partitions`` tasks, since they wait more than they compute. Spark may
    recompute this frame, calling the client again, so write the result before reuse.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for text in pdf["prompt"]:
                reply, error = None, None
                for _ in range(retries + 1):
                    try:
                        reply, error = str(client(text)).strip(), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                replies.append(reply)
                errors.append(error)
            yield pdf.assign(reply=replies, error=errors)

    schema = prompts.schema.simpleString()[len("struct<"):-1] + ",reply:string,error:string"
    return prompts.repartition(partitions).mapInPandas(run, schema)
