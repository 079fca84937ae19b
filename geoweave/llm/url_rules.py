"""Judge URLs by a table of blocked and allowed hosts and paths.

Every URL is expanded into the host and path expressions that a rule could have
(each suffix of the host's labels with each directory above the page). Their
SHA-256 digests meet the rules' digests in an equi-join on the first bytes; the
full digest and the rule's own path then confirm a match, and the longest rule
wins. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares first.
PREFIX = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url):
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url):
    """From the end of the host to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path):
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has string columns ``host``, ``path`` and ``action``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's. The
    longest rule wins; of two as long, the one with the longer host, then a block.
    A null URL or one without ``://`` has an empty host and path and gets the
    default. Rules without a host fit nothing. Rows are kept as often as they
    occur; the new columns replace carried ones of the same name.
    """
    known = rules.where(F.col("host") != "").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "action")
    known = known.withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256)) \
        .withColumn("short", F.substring("digest", 1, PREFIX))
    # no expression with more labels or folders than any rule has can match
    most = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, folders = (most[0] or 1), (most[1] or 1)
    judged = urls.select(*[F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")],
                         host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    parts = judged.select("host", "path").distinct().withColumns({"h": F.split("host", r"\."), "p": F.split("path", "/")})
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size("h"), F.lit(labels))),
                        lambda n: F.array_join(F.slice("h", F.size("h") - n + 1, n), "."))
    above = F.transform(F.sequence(F.lit(0), F.least(F.size("p") - 1, F.lit(folders))),
                        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice("p", 1, F.greatest(n, F.lit(1))), "/"), F.lit("/"))))
    expressions = parts.select("host", "path", F.explode(hosts).alias("suffix"), above.alias("above")) \
        .select("host", "path", "suffix", F.explode("above").alias("folder")) \
        .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("full"))
    met = expressions.join(known, F.substring("full", 1, PREFIX) == known["short"]) \
        .where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
    best = met.groupBy("host", "path").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.col("action"), F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *[judged[f"`{c}`"] for c in judged.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path with the rule that decides on it."""
    rules = spark.sql("""SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, action)""")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
