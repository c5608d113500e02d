"""Allow and block rules for URLs, matched by hashes of host and path expressions.

A rule names a host and the start of a path. It fits that host and all its subdomains.
Each URL is expanded into host-suffix and path-prefix expressions of the shapes that
rules have. These meet the rules in an equi-join on short hash prefixes; the full digest
then confirms a match, and the longest rule wins.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and
path and fits no rule; repeated rows each get the same verdict; of equally long rules the
one with the longer host wins, then a block; a table without rules gives the default
verdict throughout; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import lower_ascii

SHORT_HEX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.")).cast("int")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The driver reads
    only the distinct shapes of rules: pairs of label count and path length.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.dropna().withColumn("rule_digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
    shapes = rules.select(labels(F.col("rule_host")).alias("n"), F.length("rule_path").alias("size")).distinct().collect()
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.fillna("", ["host", "path"])
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    expressions = F.array(
        *[
            F.when(
                (labels(F.col("host")) >= s["n"]) & (F.length("path") >= s["size"]),
                F.concat(F.substring_index("host", ".", -s["n"]), F.substring("path", 1, s["size"])),
            )
            for s in shapes
        ]
    )
    digests = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(expressions)).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
    )
    short = lambda digest: F.substring(digest, 1, SHORT_HEX_DIGITS)
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict") == "block",
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"),
    )
    best = (
        digests.join(rules, short(F.col("digest")) == short(F.col("rule_digest")))
        .where("digest = rule_digest")
        .groupBy(F.col("host").alias("h"), F.col("path").alias("p"))
        .agg(F.max(rank).alias("best"))
    )
    return judged.join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
