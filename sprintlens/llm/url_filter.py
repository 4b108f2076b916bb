"""Verdicts on web addresses: given host rules, and rules mined from labelled pages.

Frequent pattern growth finds combinations of address tokens that occur mostly on pages labelled
bad. Rules with enough support and confidence match through an inverted index: each is filed under
its rarest token, so a page only meets rules that share one with it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.functions.frames import bounded_broadcast

# Labelled pages that must hold a combination, as a part of all and at least, and the part of those
# that must be bad.
MIN_SUPPORT, MIN_PAGES, MIN_CONFIDENCE = 0.002, 10, 0.6
BAD = "label=bad"


class HostRule(NamedTuple):
    """`verdict` (allow or block) for a host with its subdomains and paths that start with `path`."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both empty without `://`."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(host, capitals, capitals.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null; of equal ones that of the longer host."""
    ordered = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct words of an address, marked by where they stand; numbers are left out."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    parts = [
        F.transform(F.split(part, split), lambda x: F.concat(F.lit(kind), x))
        for kind, part, split in (
            ("host=", host, r"[.:]"), ("path=", F.lower(path), r"[/.]"), ("query=", F.lower(query), r"[&=]")
        )
    ]
    return F.array_distinct(F.filter(F.concat(*parts), lambda x: ~x.rlike(r"=$|=\d+$")))


def labelled_tokens(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """page_id, tokens and bad of every labelled page. labels: doc_id (the page), toxic."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return pages.join(marks, pages["page_id"] == marks["doc_id"]).where(F.size("tokens") > 0).select(
        "page_id", "tokens", (F.col("toxic") == 1).alias("bad"))


def token_items(labelled: DataFrame, least: int) -> DataFrame:
    """token and item: the tokens on `least` labelled pages or more; those on the very same pages are one item.

    Tracking parameters, for example, always come together. As separate items, n of them would be
    frequent in 2^n combinations that all mean the same.
    """
    page = F.xxhash64("page_id")
    places = labelled.select(page.alias("a"), F.xxhash64(F.lit(1), "page_id").alias("b"), F.explode("tokens").alias("token"))
    marks = [F.sum(F.col(x).cast("decimal(38,0)")).alias(x) for x in ("a", "b")]
    tokens = places.groupBy("token").agg(F.count("*").alias("n"), *marks).where(F.col("n") >= least)
    return tokens.withColumn("item", F.min("token").over(Window.partitionBy("n", "a", "b"))).select("token", "item")


def with_items(rows: DataFrame, key: str, items: DataFrame) -> DataFrame:
    """key and items: what `items` has for the tokens of every row, if anything."""
    listed = rows.select(key, F.explode("tokens").alias("token"))
    return listed.join(items, "token").groupBy(key).agg(F.collect_set("item").alias("items"))


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Combinations of items of bad pages: `needed` and the rarest of them, `filed_under`."""
    bad = labelled.where("bad").select("page_id")
    known = with_items(labelled, "page_id", items)
    baskets = known.join(bad.withColumn("mark", F.array(F.lit(BAD))), "page_id", "left").select(
        F.when(F.col("mark").isNotNull(), F.concat("items", "mark")).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.col("antecedent").alias("needed"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    listed = rules.withColumn("rule_id", F.xxhash64("needed")).select("*", F.explode("needed").alias("item"))
    rarest = Window.partitionBy("rule_id").orderBy("freq", "item")
    return (
        listed.join(single, "item")
        .withColumn("place", F.row_number().over(rarest))
        .where("place = 1")
        .select("needed", F.col("item").alias("filed_under"))
    )


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: list[HostRule], min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of `pages`.

    The longest host rule that fits decides; a page without one is blocked if a mined rule matches
    its address. A null url or one without `://` has an empty host and path and is allowed.
    A mined rule is a combination of address tokens on `min_pages` labelled pages and the part
    `min_support` of all, at least, of which the part `min_confidence` is bad. Repeated rows get the
    same verdict; other columns are left out; an empty table gives no rows, and without labels nothing is
    mined.
    """
    host, path = host_and_path(pages["url"])
    judged = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("url")).alias("tokens")
    known = judged.where("host != ''").select("page_id", "url", tokens)
    labelled = labelled_tokens(known, labels)
    total = labelled.count()
    least = max(min_pages, math.ceil(min_support * total))
    # A page has few tokens, so few can be on so many pages.
    items = bounded_broadcast(token_items(labelled, least))
    # FP-growth takes a part of the pages with any item, and rounds up.
    kept = with_items(labelled, "page_id", items).count()
    mined = mine_rules(labelled, items, min(1.0, (least - 0.5) / max(kept, 1)), min_confidence)
    undecided = judged.where("host != '' and found is null").select("url", tokens).distinct()
    met = with_items(undecided, "url", items)
    blocked = (
        met.select("url", "items", F.explode("items").alias("filed_under"))
        .join(mined, "filed_under")
        .where(F.size(F.array_except("needed", "items")) == 0)
        .select("url", F.lit(True).alias("matched"))
        .distinct()
    )
    method = F.when(F.col("matched"), "block").otherwise("allow")
    return judged.join(blocked, "url", "left").select(
        "page_id", "host", "path",
        F.col("found")["rule"].alias("rule"),
        F.coalesce(F.col("found")["verdict"], method).alias("verdict"),
    )


HOST_RULES = [
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
]


def labels_of_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """`labels` (doc_id, toxic) by page: the last part of an address is the number of its document."""
    number = F.regexp_extract(host_and_path(pages["url"])[1], r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")
    numbered = pages.select("page_id", number.alias("doc_id"))
    return numbered.join(labels, "doc_id").select(F.col("page_id").alias("doc_id"), "toxic")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page of the crawl, by HOST_RULES and the labels of the corpus."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages, labels_of_pages(pages, labels), HOST_RULES)
