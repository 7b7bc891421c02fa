"""URL filtering: a maintained rule list first, mined rules for the rest.

A maintained rule is a host with a path prefix; it fits that host and its
subdomains, and the longest fitting rule decides.  URLs that no such rule
fits are judged by association rules: FP-growth finds combinations of URL
tokens that go with rejected labels.  A rule stays if it has enough support and
confidence and if chance does not explain it: so many of its pages are rejected
that the share would be above that of all labelled pages even at its lower
bound.  Rules are indexed by their rarest token, so that a URL is compared only
with rules that share such a token.

A URL that is NULL or has no ``://`` has an empty host and path and no
tokens, and is allowed.  Repeated pages each get a row.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

REJECTED = "label=rejected"
#: Least share of labelled pages that hold a rule's tokens and are rejected, and least share of its pages that are.
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.6
#: Least number of rejected pages that a rule rests on.
MIN_REJECTED = 8
#: Standard errors to the lower bound of a rule's confidence; thousands of combinations are tried, so few may pass by chance.
ERRORS = 4.0


@dataclass(frozen=True)
class PrefixRule:
    """A maintained rule; a list holds up to a few hundred."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[PrefixRule]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or NULL."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast("struct<length int, rule string, verdict string>")


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: host labels, path words and names of query fields; numbers are left out."""
    labels = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host="), x))
    steps = F.transform(F.split(url_path(url), r"[/._-]+"), lambda x: F.concat(F.lit("path="), F.lower(x)))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    fields = F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("query="), F.regexp_replace(x, "(?s)=.*", "")))
    return F.filter(F.array_distinct(F.concat(labels, steps, fields)), lambda t: ~t.rlike("=[0-9]*$"))


def least_confidence(rejected: Column, pages: Column) -> Column:
    """Wilson's lower bound of the true share of rejected pages, given a rule's ``rejected`` ones among its ``pages``."""
    share, spread = rejected / pages, ERRORS ** 2 / pages
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules (``tokens``, ``confidence``, ``support``, ``anchor``) from ``url`` and boolean ``rejected``; the anchor is a rule's rarest token."""
    spark = labelled.sparkSession
    known = labelled.filter("rejected is not null")
    total, bad = known.agg(F.count("*"), F.count_if("rejected")).first()
    if bad < MIN_REJECTED:
        return spark.createDataFrame([], "tokens array<string>, confidence double, support double, anchor string")
    baskets = known.select(F.concat(url_tokens(F.col("url")), F.when(F.col("rejected"), F.array(F.lit(REJECTED))).otherwise(F.array())).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=max(MIN_SUPPORT, MIN_REJECTED / total), minConfidence=MIN_CONFIDENCE).fit(baskets)
    rejected = F.round(F.col("support") * total)
    rules = (model.associationRules.filter(F.get("consequent", F.lit(0)) == REJECTED)
             .filter(least_confidence(rejected, rejected / F.col("confidence")) > bad / total)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    rarest = (rules.select("tokens", F.explode("tokens").alias("token")).join(frequency, "token")
              .groupBy("tokens").agg(F.min(F.struct("freq", "token"))["token"].alias("anchor")))
    return rules.join(rarest, "tokens")


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``url`` that a rule fits, the ``mined`` tokens and ``confidence`` of the surest one."""
    urls = pages.select("url").distinct().withColumn("has", url_tokens(F.col("url")))
    hits = (urls.withColumn("anchor", F.explode("has")).join(rules, "anchor")
            .filter(F.size(F.array_except("tokens", "has")) == 0))
    best = F.max(F.struct("confidence", "support", "tokens"))
    return hits.groupBy("url").agg(best.alias("best")).select(
        "url", F.array_join("best.tokens", " ").alias("mined"), "best.confidence")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[PrefixRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page, and the mined rule that decided where no maintained one fits."""
    mined = match_rules(pages, mine_rules(labelled)).withColumnRenamed("url", "mined_url")
    slim = pages.select("page_id", "url")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    joined = slim.join(mined, slim["url"] == mined["mined_url"], "left").withColumns({"host": host, "path": path})
    joined = joined.withColumn("best", longest_rule(F.col("host"), F.col("path"), rules))
    by_method = F.when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return joined.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", by_method).alias("verdict"), "mined", "confidence")


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages whose document is labelled, ``rejected`` if of low quality or toxic; a page's path names its document's id."""
    number = F.expr("try_cast(regexp_extract(url, '^[^/]*//[^/]*/(?:[^/?#]*/)*([0-9]+)', 1) as bigint)")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))
    return pages.select("url", number.alias("doc_id")).join(marks, "doc_id").select("url", "rejected")
