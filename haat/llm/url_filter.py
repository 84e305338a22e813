"""URL rules on hosts and path prefixes, matched by equi-joins on short digests.

Every URL is expanded into the rule expressions that could cover it: a suffix of its
host with a prefix of its path. Expressions meet the rules on the first eight hex
digits of their SHA-256 digests, a key that stays short however long rules are; the full digest then
confirms the match and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import read_table

SHORT = 8

# Host, path prefix and verdict of the production rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # A URL's host holds no slash, so the first slash separates the two unambiguously.
    return F.sha2(F.concat_ws("/", host, path), 256)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every distinct host and path that a rule covers.

    ``urls`` has columns host and path, ``rules`` host, path and verdict. A rule
    covers its host and all subdomains where the path starts with the rule's.
    Of several, the longest wins; equally long ones are settled by the longer
    host, and one rule given twice with different verdicts blocks. Rules with a
    null host or path never match.
    """
    rules = rules.select("host", "path", "verdict").dropna(subset=["host", "path"])
    # Only as many labels and characters as some rule has can match, whatever a URL looks like.
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = F.array(*map(F.lit, sizes[0] or [1])), F.array(*map(F.lit, sizes[1] or [0]))
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(labels, lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    prefixes = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "digest", F.substring("digest", 1, SHORT).alias("short")))
    listed = rules.select(
        _digest(F.col("host"), F.col("path")).alias("listed"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"), "verdict").withColumn("short", F.substring("listed", 1, SHORT))
    rank = F.struct(F.length("rule"), "host_length", "verdict")
    return (
        expanded.join(listed, "short").filter(F.col("digest") == F.col("listed"))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("won"))
        .select("host", "path", "won.rule", "won.verdict"))


def filter_urls(df: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Id, host, path, deciding rule and verdict of every row; what no rule covers is allowed.

    A null URL, or one without ``://``, has an empty host and path. Repeated
    rows are kept row for row; other columns are ignored.
    """
    judged = df.select(F.col(id_column), url_host(F.col(url_column)).alias("host"),
                       url_path(F.col(url_column)).alias("path"))
    return judged.join(match_rules(judged, rules), ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The production rules applied to every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
