"""The updated review star against one built anew from the reviews loaded so far."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.plans import review_updates, reviews
from tests.bags import bag_of_spark, diff


def half_year(seconds: int | None) -> dt.date | None:
    day = None if seconds is None else (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).date()
    return day and dt.date(day.year, 1 if day.month < 7 else 7, 1)


def expected_ledger(products: list, revs: list) -> list[tuple]:
    """Run by run in plain Python; ``revs`` are (asin, user, name, seconds)."""
    records, reviewed, names, fact, ledger = Counter(products), set(), {}, len(products), []
    for start in sorted({half_year(r[3]) for r in revs}, key=lambda s: s or dt.date.min):
        batch, before = [r for r in revs if half_year(r[3]) == start], dict(names)
        first = {r[0] for r in batch if r[0] in records} - reviewed
        fact += sum(max(1, records[r[0]]) for r in batch) - sum(records[a] for a in first)
        reviewed |= first
        for _, user, name, seconds in batch:
            latest = (seconds is not None, seconds or 0, name is not None, name or "")
            names[user] = max(names.get(user, latest), latest)
        renamed = sum(before[u][2:] != names[u][2:] for u in before)
        ledger.append((start, len(batch), len(first), len(names) - len(before), renamed, fact))
    return ledger


def built_anew(products, revs) -> dict:
    cleaned, cleaned_revs = reviews.clean_products(products), reviews.clean_reviews(revs)
    return {
        "fact_review": reviews.fact_review(cleaned_revs, cleaned), "dim_user": reviews.dim_user(cleaned_revs), "dim_product": reviews.dim_product(cleaned),
        "dim_brand": reviews.dim_brand(products), "dim_category": reviews.dim_category(products), "dim_fit": reviews.dim_fit(products),
    }


def check_star(spark, out, products, revs) -> None:
    stored = review_updates.read_star(spark, out)
    for name, df in built_anew(products, revs).items():
        got, want = bag_of_spark(stored[name], df.columns), bag_of_spark(df)
        assert got == want, f"{name}: {diff(got, want)}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_give_the_star_of_all_reviews_so_far(spark, folder, tmp_path, monkeypatch):
    root, out = os.path.join(os.environ["TEST_DATA_DIR"], folder), str(tmp_path / "star")
    products, revs = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("product_meta", "product_reviews"))
    early = revs.where(F.col("unixReviewTime").isNull() | (F.col("unixReviewTime") < 1_420_070_400))  # before 2015
    review_updates.update_review_star(spark, products, early, out)
    check_star(spark, out, products, early)

    # A run breaks off before its line in the ledger.
    read_ledger, run = review_updates.read_ledger(spark, out).collect(), review_updates._run
    monkeypatch.setattr(review_updates, "LEDGER_SCHEMA", "nothing int")
    with pytest.raises(Exception):
        run(spark, revs, dt.date(2015, 1, 1), len(read_ledger), out)
    monkeypatch.undo()
    assert os.path.exists(f"{out}/reviewed/run-{len(read_ledger)}/_SUCCESS")
    check_star(spark, out, products, early)

    ledger = review_updates.update_review_star(spark, products, revs, out)
    rows = sorted((tuple(r) for r in ledger.collect()), key=lambda r: r[0] or dt.date.min)
    plain = [tuple(r) for r in revs.select("asin", "reviewerID", "reviewerName", "unixReviewTime").collect()]
    assert rows == expected_ledger([r[0] for r in products.select("asin").collect()], plain)
    check_star(spark, out, products, revs)
    assert review_updates.update_review_star(spark, products, revs, out).count() == len(rows)
    check_star(spark, out, products, revs)
