"""URL filter: block and allow lists of host and path prefixes, joined to any number of URLs.

A rule is a host with a path prefix. It fits its host and all subdomains if the
URL's path starts with the rule's path; of the rules that fit, the longest wins.
Each URL is expanded into its host suffixes times its path folders, and each rule
is known by its host and the folder part of its path. The two meet on a 32-bit
prefix of their SHA-256, so the rule side of the join stays narrow; the full
digest and the rest of the rule's path are compared on the pairs that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import fresh, read_table

DEFAULT_RULES_SQL = """
SELECT * FROM VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
AS rules(action, host, path)
"""
PREFIX_HEX = 8  # hex digits of the short hash, 32 bits


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """`a.b.c` gives `a.b.c`, `b.c` and `c`."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def path_folders(path: Column) -> Column:
    """The empty prefix and the path up to each of its slashes: `/a/b` gives ``, `/` and `/a/`."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, "").otherwise(
                           F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with their digests; copies of a rule fall together and block wins over allow."""
    host = F.lower(F.coalesce(F.col("host"), F.lit("")))
    path = F.coalesce(F.col("path"), F.lit(""))
    return (
        rules.select(F.lower("action").alias("rule_action"), host.alias("rule_host"), path.alias("rule_path"))
        .where("rule_host <> '' AND rule_action IN ('allow', 'block')")
        .groupBy("rule_host", "rule_path").agg(F.max("rule_action").alias("rule_action"))
        .withColumn("rule_digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)), 256))
        .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_HEX))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict added, one row for each row given.

    A URL that is null or has no `://` has an empty host and path, fits no rule and
    gets the default verdict, as does any URL without a fitting rule. Equal-length
    rules: the longer host wins, then block. URLs are judged once each, however
    often they occur. Columns of `pages` named like an added one are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*[c for c in added if c != url])
    key = fresh(pages, "judged_url")
    urls = pages.select(F.col(url).alias("u")).where(F.col("u").contains("://")).distinct()
    expressions = (
        urls.select("u", url_host(F.col("u")).alias("h"), url_path(F.col("u")).alias("p"))
        .select("u", "p", F.explode(host_suffixes(F.col("h"))).alias("suffix"))
        .select("u", "p", "suffix", F.explode(path_folders(F.col("p"))).alias("folder"))
        .select("u", "p", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
    )
    size = F.length("rule_host") + F.length("rule_path")
    best = (
        expressions.join(prepare_rules(rules), F.col("prefix") == F.col("rule_prefix"))
        .where((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(p, rule_path)"))
        .groupBy(F.col("u").alias(key))
        .agg(F.max(F.struct(size.alias("size"), F.length("rule_host").alias("host_size"), "rule_action",
                            F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
        .select(key, F.col("best.rule").alias("rule"), F.col("best.rule_action").alias("verdict"))
    )
    return (
        pages.withColumn(key, F.col(url)).join(best, key, "left")
        .select(*[F.col(f"`{c}`") for c in pages.columns], url_host(F.col(key)).alias("host"),
                url_path(F.col(key)).alias("path"), "rule",
                F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages may be used: every page's URL judged by the default rules."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(DEFAULT_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
