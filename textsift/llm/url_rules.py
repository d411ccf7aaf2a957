"""URL filter: listed rules first, association rules mined from labelled URLs for the rest.

A listed rule names a host and the start of a path and covers the host's
subdomains; the longest that fits decides. For the other URLs, people's labels of
the texts behind some URLs count: FP-growth finds the combinations of host and
path tokens that go with unwanted texts often and reliably enough. An inverted
index from token to combination matches the URLs, which are blocked if they hold
all tokens of one. What nothing matches is allowed, and so is everything else
when the labels support no combination.

Null URLs and those without ``://`` have an empty host and path, hold no token
and are allowed. Rows with equal URLs get equal verdicts.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import read, stored

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: A combination must occur in this share of the labelled URLs ...
MIN_SUPPORT = 0.005
#: ... and this share of the URLs that hold it must be labelled unwanted.
MIN_CONFIDENCE = 0.7
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and folders of the path, but for those that are mere numbers."""
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda p: F.concat(F.lit("host:"), p)),
        F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path:"), p)),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda p: ~p.rlike(r"^\w+:(\d.*)?$"))))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """verdict and rule (host and path) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(fits, rule).otherwise(found)
    return found


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that go with unwanted texts, from ``labelled`` (tokens, unwanted boolean).

    Returns tokens, confidence and support. A rule is left out if another with fewer
    of its tokens is as reliable.
    """
    verdict = "unwanted"
    items = F.when(F.col("unwanted"), F.concat("tokens", F.array(F.lit(verdict)))).otherwise(F.col("tokens"))
    mining = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    model = mining.fit(labelled.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(verdict)))
    rules = stored(rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    # A shorter rule is found through any of its tokens, so the comparison is a join on tokens.
    longer = rules.select(F.col("tokens").alias("all"), F.col("confidence").alias("reached"), F.explode("tokens").alias("token"))
    shorter = rules.select("tokens", "confidence", F.col("tokens")[0].alias("token"))
    within = (F.size("tokens") < F.size("all")) & (F.size(F.array_except("tokens", "all")) == 0)
    needless = longer.join(shorter, "token").where(within & (F.col("confidence") >= F.col("reached")))
    return rules.join(needless.select(F.col("all").alias("tokens")).distinct(), "tokens", "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``tokens`` rows of ``token_sets`` that hold all tokens of a rule, with the most reliable one."""
    index = rules.select(
        F.explode("tokens").alias("token"), F.col("tokens").alias("matched"), "confidence", F.size("tokens").alias("n")
    )
    hits = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    full = hits.groupBy("tokens", "matched", "confidence", "n").count().where(F.col("count") == F.col("n"))
    return full.groupBy("tokens").agg(F.max_by("matched", F.struct("confidence", "n", "matched")).alias("matched"))


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES
) -> DataFrame:
    """host, path, rule, verdict and ``matched`` (the mined combination) for ``pages`` (page_id, url).

    ``labelled`` has a url and ``unwanted`` (boolean) for each label.
    """
    url = F.col("url").cast("string")
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    listed = listed_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", listed["rule"].alias("rule"), listed["verdict"].alias("listed"))
    urls = urls.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(labelled.select(url_tokens(url_host(url), url_path(url)).alias("tokens"), "unwanted"))
    open_sets = urls.where("rule IS NULL").select("tokens").distinct()
    blocked = match_rules(open_sets, mined)
    judged = urls.join(blocked, "tokens", "left")
    other = F.when(F.col("matched").isNotNull(), "block").otherwise("allow")
    matched = F.when(F.col("rule").isNull(), F.col("matched")).alias("matched")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("listed", other).alias("verdict"), matched)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL.

    The number in a page's path is the ``doc_id`` of its text, which the labels
    name; low quality and toxicity make a text unwanted.
    """
    pages = read(spark, root, "pages")
    doc_id = F.try_to_number(F.regexp_extract("url", r"/(\d{1,18})\b", 1), F.lit("9" * 18)).cast("long")
    unwanted = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    labels = read(spark, root, "labels").select("doc_id", unwanted.alias("unwanted"))
    labelled = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id").select("url", "unwanted")
    return judge_urls(pages, labelled)
