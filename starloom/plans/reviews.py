"""The product-review star: cleaning, the review fact and five dimensions.

Inputs are product records (scraped HTML, text arrays, currency and rank text) and
review records. Hash keys replace text keys so dimensions can be joined without
shipping long strings through shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import attribute_hash_key, composite_hash_key
from starloom.functions.text import (
    PRODUCT_DATE_PATTERNS,
    REVIEW_DATE_PATTERNS,
    digits_to_int,
    first_amount,
    first_decimal_literal,
    first_integer,
    join_text_array,
    parse_date,
    strip_space,
)
from starloom.functions.time import from_epoch_seconds
from starloom.operators.communities import communities
from starloom.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS

# ---------------------------------------------------------------- cleaning


def clean_products(raw: DataFrame, literal: bool = False) -> DataFrame:
    """Product records with parsed date, merged text, first price and rank, hash keys.

    ``literal=True`` applies the legacy cleaning rules: price and rank
    from the first ``digits.digits`` match, price rounded to a whole number, so
    ``$1,249.50`` gives 250 and rank is never an integer.
    """
    if literal:
        price = first_decimal_literal("price", "decimal(10,0)")
        rank = first_decimal_literal("rank", "int")
    else:
        price = first_amount("price", "decimal(12,2)")
        rank = first_integer("rank", "int")
    return raw.select(
        *PRODUCT_COLUMNS,
        parse_date("date", PRODUCT_DATE_PATTERNS).alias("product_date"),
        join_text_array("description").alias("description_merged"),
        join_text_array("feature").alias("feature_merged"),
        price.alias("first_price"),
        rank.alias("first_rank"),
        attribute_hash_key("brand").alias("brand_id"),
        attribute_hash_key("main_cat").alias("category_id"),
        attribute_hash_key("fit").alias("fit_id"),
    )


def clean_reviews(raw: DataFrame, literal: bool = False) -> DataFrame:
    """Review records with hashed id, parsed date and time, integer votes.

    ``literal=True`` casts the vote text as is, so ``1,234`` becomes null.
    """
    votes = F.col("vote").try_cast("int") if literal else digits_to_int("vote")
    cols = [F.col("reviewerID").alias("user_id") if c == "reviewerID" else F.col(c) for c in REVIEW_COLUMNS]
    return raw.select(
        *cols,
        composite_hash_key("asin", "reviewerID").alias("review_id"),
        parse_date("reviewTime", REVIEW_DATE_PATTERNS).alias("review_date"),
        from_epoch_seconds("unixReviewTime").alias("review_ts"),
        votes.alias("votes"),
    )


CURRENT_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("asin", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("overall", T.DoubleType()), T.StructField("review_text", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("review_ts", T.TimestampType()), T.StructField("votes", T.IntegerType()),
])
#: Which review of a key is the current one: the greatest in this order, nulls lowest.
REVIEW_RECENCY = ["review_ts", "overall", "votes", "summary", "review_text", "asin", "user_id"]


def current_reviews(raw: DataFrame) -> DataFrame:
    """Review records in the columns of the current-review table."""
    return clean_reviews(raw).select(
        "review_id", "asin", "user_id", "overall", F.col("reviewText").alias("review_text"), "summary", "review_ts", "votes"
    )


def latest_reviews(rows: DataFrame) -> DataFrame:
    """The latest row of each ``review_id``, taken whole."""
    latest = rows.groupBy("review_id").agg(F.max(F.struct(*REVIEW_RECENCY)).alias("latest"))
    return latest.select("review_id", "latest.*").select(*rows.columns)


# ---------------------------------------------------------------- joins


def full_join_on_asin(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on ``asin`` written as a left join plus the unmatched right rows.

    A full outer sort-merge join cannot have its skewed partitions split by AQE, and
    a few popular products draw many reviews. The left join can be split; the right
    rows without a partner come from an anti join against the left side's distinct
    keys, which are combined map-side and so carry no hot key.
    """
    matched = left.join(right, "asin", "left")
    left_keys = left.select("asin").where(F.col("asin").isNotNull()).distinct()
    lonely = right.join(left_keys, "asin", "left_anti")
    for f in left.schema.fields:
        if f.name != "asin":
            lonely = lonely.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(lonely.select(*matched.columns))


def join_reviews_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review-product pair on asin, plus reviews and products without a partner."""
    r = reviews.select("asin", "reviewerID", "overall", "unixReviewTime")
    p = products.select("asin", "title", "brand", "main_cat")
    return full_join_on_asin(r, p).select(
        "asin", "reviewerID", "overall", "unixReviewTime", "title", "brand", "main_cat"
    )


def fact_review(clean_rev: DataFrame, clean_prod: DataFrame) -> DataFrame:
    """Reviews full-joined to products on asin, with date parts and attribute keys."""
    r = clean_rev.select(
        "review_id", "asin", "overall", F.col("reviewText").alias("review_text"), "review_date",
        "user_id", "review_ts", "summary", "verified", "votes",
    )
    p = clean_prod.select("asin", "category_id", "brand_id", "fit_id")
    j = full_join_on_asin(r, p)
    return j.select(
        "review_id", "asin", "overall", "review_text", "review_date",
        F.year("review_date").alias("year"), F.month("review_date").alias("month"),
        "user_id", "review_ts", "summary", "verified", "votes", "category_id", "brand_id", "fit_id",
    )


# ---------------------------------------------------------------- dimensions

DIM_PRODUCT_COLUMNS = [
    "asin", "brand_id", "description", "details", "feature", "first_price", "first_rank",
    "category_id", "product_date", "year", "month", "fit_id", "title",
]


def dim_product(clean_prod: DataFrame, literal: bool = False) -> DataFrame:
    """One row per asin; when records differ, one whole record is picked (the smallest).

    ``literal=True`` gives the legacy form that keeps every record.
    """
    rows = clean_prod.select(
        "asin", "brand_id", F.col("description_merged").alias("description"), "details",
        F.col("feature_merged").alias("feature"), "first_price", "first_rank", "category_id",
        "product_date", F.year("product_date").alias("year"), F.month("product_date").alias("month"),
        "fit_id", "title",
    )
    if literal:
        return rows
    payload = [c for c in DIM_PRODUCT_COLUMNS if c != "asin"]
    pick = F.min(F.struct(*payload)).alias("_r")
    return (
        rows.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(pick)
        .select("asin", *[F.col(f"_r.{c}").alias(c) for c in payload])
    )


def dim_user(clean_rev: DataFrame, literal: bool = False) -> DataFrame:
    """One row per reviewer: the name on their latest review (ties: greatest name).

    ``literal=True`` gives the legacy form with one row per review.
    """
    if literal:
        return clean_rev.select("user_id", F.col("reviewerName").alias("user_name"))
    latest = F.max(F.struct("review_ts", "reviewerName")).alias("_l")
    return (
        clean_rev.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", F.col("_l.reviewerName").alias("user_name"))
    )


def _hashed_dim(products: DataFrame, source: str, key: str, label: str, literal: bool = False) -> DataFrame:
    if literal:
        # Legacy form: one row per product record, nulls included.
        return products.select(attribute_hash_key(source).alias(key), F.col(source).alias(label))
    return (
        products.where(F.col(source).isNotNull())
        .select(source)
        .distinct()
        .select(attribute_hash_key(source).alias(key), F.col(source).alias(label))
    )


def dim_brand(products: DataFrame, literal: bool = False) -> DataFrame:
    return _hashed_dim(products, "brand", "brand_id", "brand", literal)


def dim_category(products: DataFrame, literal: bool = False) -> DataFrame:
    return _hashed_dim(products, "main_cat", "category_id", "category", literal)


def dim_fit(products: DataFrame, literal: bool = False) -> DataFrame:
    return _hashed_dim(products, "fit", "fit_id", "fit", literal)


def brand_ratings(clean_rev: DataFrame, products: DataFrame) -> DataFrame:
    """Products reviewed, reviews, average rating and votes of each brand and year.

    A review counts once for each distinct brand of its product's records. Reviews are
    summed per product and year before they meet the brands, so a popular product is no
    hot key.
    """
    per_product = clean_rev.groupBy("asin", F.year("review_date").alias("year")).agg(
        F.count("*").alias("reviews"),
        F.count_if("verified").alias("verified"),
        F.sum("overall").alias("stars"),
        F.count("overall").alias("rated"),
        F.sum("votes").alias("votes"),
    )
    brands = products.where(F.col("brand").isNotNull()).select("asin", "brand").distinct()
    return per_product.join(brands, "asin").groupBy("brand", "year").agg(
        F.count("*").alias("products"),
        F.sum("reviews").alias("reviews"),
        F.sum("verified").alias("verified_reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("average_overall"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"),
    )


# ---------------------------------------------------------------- fit votes

# Text of every table cell, then of every span inside a cell, in document order.
CELL_PATTERN = r"(?s)<td[^>]*>(.*?)</td>"
SPAN_PATTERN = r"(?s)<span[^>]*>(.*?)</span>"
TAG_PATTERN = r"<[^>]*>"


def _fit_pairs(products: DataFrame) -> DataFrame:
    """Distinct fits with their span texts and a flag for a well-formed label/count list."""
    fits = products.where(F.col("fit").isNotNull()).select("fit").distinct()
    spans = F.flatten(
        F.transform(
            F.regexp_extract_all(F.col("fit"), F.lit(CELL_PATTERN), 1),
            lambda cell: F.regexp_extract_all(cell, F.lit(SPAN_PATTERN), 1),
        )
    )
    spans = F.transform(spans, lambda span: F.regexp_replace(span, TAG_PATTERN, ""))
    t = fits.select("fit", attribute_hash_key("fit").alias("fit_id"), spans.alias("_spans"))
    n = F.size("_spans")
    counts = F.filter("_spans", lambda x, i: i % 2 == 1)
    well_formed = (n % 2 == 0) & F.forall(counts, lambda c: strip_space(c).rlike(r"^[0-9]+$")) & F.forall(
        counts, lambda c: strip_space(c).try_cast("int").isNotNull()
    )
    return t.withColumn("_n", n).withColumn("_ok", well_formed)


def _last_pairs(products: DataFrame) -> DataFrame:
    """Parseable fits with ``_last``: their (label, votes) pairs, a repeated label's last one kept."""
    t = _fit_pairs(products).where(F.col("_ok") & (F.col("_n") > 0))
    # Zipping labels with counts is safe for any number of spans, even before the filter.
    labels = F.filter("_spans", lambda x, i: i % 2 == 0)
    counts = F.filter("_spans", lambda x, i: i % 2 == 1)
    pairs = F.transform(
        F.arrays_zip(labels.alias("label"), counts.alias("count")),
        lambda p, i: F.struct(
            strip_space(p["label"]).alias("label"), strip_space(p["count"]).try_cast("int").alias("votes"), i.alias("pos")
        ),
    )
    t = t.withColumn("_pairs", pairs)
    # A repeated label keeps the count of its last pair: drop pairs whose label
    # comes again later. All pairs of a fit are in one row, so no shuffle is needed.
    last = F.filter(
        F.col("_pairs"),
        lambda p: ~F.exists(F.col("_pairs"), lambda q: (q["label"] == p["label"]) & (q["pos"] > p["pos"])),
    )
    return t.select("fit_id", last.alias("_last"))


def fit_votes(products: DataFrame) -> DataFrame:
    """One row per fit and label with its vote count; a repeated label keeps its last count."""
    return _last_pairs(products).select("fit_id", F.explode("_last").alias("p")).select(
        "fit_id", F.col("p.label").alias("label"), F.col("p.votes").alias("votes")
    )


def brand_fit(products: DataFrame) -> DataFrame:
    """Votes of each brand's products for each fit label, and the label's share of them.

    A fit table counts once for a brand, however many of its products share it.
    """
    tables = products.where("brand is not null").select("brand", attribute_hash_key("fit").alias("fit_id")).where("fit_id is not null")
    votes = tables.distinct().join(fit_votes(products), "fit_id").groupBy("brand", "label").agg(F.sum("votes").alias("votes"))
    of_brand = F.sum("votes").over(Window.partitionBy("brand"))
    return votes.select("brand", "label", "votes", (F.col("votes") / F.nullif(of_brand, F.lit(0))).alias("share"))


def fit_vote_map(products: DataFrame) -> DataFrame:
    """Each parseable fit as one map of label to vote count (the per-fit form of ``fit_votes``)."""
    entries = F.transform("_last", lambda p: F.struct(p["label"].alias("key"), p["votes"].alias("value")))
    return _last_pairs(products).select("fit_id", F.map_from_entries(entries).alias("votes"))


def fit_vote_rejects(products: DataFrame) -> DataFrame:
    """Fits with span texts that cannot be paired into label and integer count."""
    t = _fit_pairs(products).where(~F.col("_ok") & (F.col("_n") > 0))
    return t.select("fit_id", "fit")


# ---------------------------------------------------------------- relations

# A product id in a link: ten letters or digits after /dp/.
DP_LINK_PATTERN = r"/dp/([A-Za-z0-9]{10})(?![A-Za-z0-9])"


def related_products(products: DataFrame) -> DataFrame:
    """Distinct (asin, relation, related_asin) from also_buy, also_view and similar-item links."""
    def from_list(col: str) -> DataFrame:
        return products.select("asin", F.lit(col).alias("relation"), F.explode(col).alias("related_asin"))

    links = products.select(
        "asin",
        F.lit("similar_item").alias("relation"),
        F.explode(F.regexp_extract_all(F.col("similar_item"), F.lit(DP_LINK_PATTERN), 1)).alias("related_asin"),
    )
    allrel = from_list("also_buy").unionByName(from_list("also_view")).unionByName(links)
    return allrel.where(F.col("related_asin").isNotNull() & F.col("asin").isNotNull()).distinct()


def product_families(products: DataFrame) -> DataFrame:
    """Groups of products that refer to each other much more than to others.

    Links count once, whatever their relation and direction; those to products without a
    record are left out. ``family_id`` is the smallest asin of the family. A product without
    links is a family of its own.
    """
    asins = products.where("asin is not null").select("asin").distinct()
    known = related_products(products).join(asins.withColumnRenamed("asin", "related_asin"), "related_asin", "left_semi")
    links = known.where("asin <> related_asin").select(F.least("asin", "related_asin").alias("a"), F.greatest("asin", "related_asin").alias("b"))
    found = asins.join(communities(links.distinct()).withColumnRenamed("node", "asin"), "asin", "left")
    found = found.select("asin", F.coalesce("community", "asin").alias("family_id"))
    return found.join(found.groupBy("family_id").agg(F.count("*").alias("family_size")), "family_id").select("asin", "family_id", "family_size")
