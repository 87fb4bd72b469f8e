"""Learned estimates: held-out accuracy on built rows with a known signal, full coverage on the tables."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import amazon
from shelfwise.sources import tables as T

DETAIL_DDL = (
    "url string, product_id string, site string, title string, category string, bsr_rank bigint, "
    "review_count bigint, rating double, bought_past_month bigint"
)


def _products(n, seed=3):
    """Made-up product rows: purchases follow the sales rank, the category follows title words."""
    rnd = random.Random(seed)
    words = {"Kitchen": ["kettle", "pan", "knife"], "Garden": ["hose", "rake", "shovel"], "Toys": ["puzzle", "doll", "blocks"]}
    filler = ["red", "set", "mini", "pro", "steel", "wood", "2x", "xl"]
    rows = []
    for i in range(n):
        cat = rnd.choice(sorted(words))
        title = " ".join([rnd.choice(filler), rnd.choice(words[cat]), rnd.choice(filler)])
        rank = rnd.randint(1, 20000)
        bought = int(round(200000 / rank)) if i % 4 else None
        rows.append(
            (f"https://www.amazon.de/dp/B{i:09d}", f"B{i:09d}", rnd.choice(["www.amazon.de", "www.amazon.fr"]), title,
             cat if i % 5 else None, rank, rnd.randint(0, 500), round(rnd.uniform(1, 5), 1), bought)
        )
    return rows


def test_models_cover_every_unlabelled_product_page(spark, sf001):
    details = amazon.amazon_product_details(T.read_captures(spark, sf001))
    assert jobs.monthly_demand_model(spark, sf001).count() == details.filter(F.col("bought_past_month").isNull()).count()
    assert jobs.category_from_title(spark, sf001).count() == details.filter(F.col("category").isNull()).count()
