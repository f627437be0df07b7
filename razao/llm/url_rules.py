"""URL filtering with pattern rules that are indexed by their rarest literal token.

Running every rule's regular expression on every URL is hopeless for long rule
lists. A rule can only match a URL that holds all of its literal tokens, so
each rule is filed under the one that the fewest URLs have; the tokens of a URL
then fetch the few rules worth trying. All of it is joins and expressions.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.words import read_parquet

ALLOW, BLOCK = "allow", "block"
TOKEN_GAP = "[^A-Za-z0-9]+"

# What sites are known for: host with its subdomains, then the start of the path.
SITE_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
# Host names that give junk away wherever they are; a star stands for any part of a name.
JUNK_HOSTS = ["casino-*/", "*-casino.*/", "spam-*/", "cheap-*/", "*-pills.*/", "*-xxx.*/", "porn.*/"]


def rule_pattern(rule: str) -> str:
    """The regular expression of a rule over a URL's host and path.

    The rule's host fits itself and its subdomains, its path any path that
    starts with it; ``*`` stands for any characters but a slash.
    """
    return r"^(?:[^/]*\.)?" + "[^/]*".join(re.escape(part) for part in rule.split("*"))


def rule_tokens(rule: str) -> list[str]:
    """The literal tokens of a rule: whole ones only, none that a star or the end may extend."""
    found = re.finditer(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", rule)
    return sorted({m[0] for m in found})


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def index_rules(spark: SparkSession, tokens: DataFrame, rules: list[tuple[str, str, bool]]
                ) -> DataFrame:
    """File each (rule, verdict, is site rule) under its rarest token among all URL ``tokens``."""
    rows = [(rule, rule_pattern(rule), verdict, site, len(rule), token)
            for rule, verdict, site in rules for token in rule_tokens(rule)]
    missing = {rule for rule, _, _ in rules} - {row[0] for row in rows}
    if missing:
        raise ValueError(f"rules without a whole literal token: {sorted(missing)}")
    listed = spark.createDataFrame(
        rows, "rule string, pattern string, verdict string, site boolean, size int, token string")
    # The rules were passed in by the caller, so they fit on every task.
    counts = tokens.join(F.broadcast(listed.select("token").distinct()), "token").groupBy(
        "token").agg(F.count("*").alias("urls"))
    return listed.join(F.broadcast(counts), "token", "left").groupBy(
        "rule", "pattern", "verdict", "site", "size").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).token.alias("token"))


def judge_urls(
    pages: DataFrame,
    site_rules: list[tuple[str, str]] | None = None,
    junk_hosts: list[str] | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``junk_pattern`` to every row.

    Of the site rules that fit, the longest decides and is named in ``rule``.
    Where none fits, a junk host pattern blocks the URL, and all else is
    allowed. A null URL, or one without ``://``, has an empty host and path and
    is allowed. Repeated rows get equal verdicts; input columns named like an
    added one are replaced; an empty table gives an empty result.
    """
    site_rules = SITE_RULES if site_rules is None else site_rules
    junk_hosts = JUNK_HOSTS if junk_hosts is None else junk_hosts
    rules = [(r, v, True) for r, v in site_rules] + [(r, BLOCK, False) for r in junk_hosts]
    pages = pages.drop("host", "path", "rule", "verdict", "junk_pattern")
    host, path = url_parts(F.col("_url"))
    urls = pages.select(F.col(url).alias("_url")).filter("_url is not null").distinct()
    tokens = urls.select("_url", F.concat(host, path).alias("target")).select(
        "_url", "target", F.explode(F.array_distinct(F.split("target", TOKEN_GAP))).alias("token"))
    index = index_rules(pages.sparkSession, tokens, rules)
    fitting = tokens.join(F.broadcast(index), "token").filter(F.regexp_like("target", "pattern"))
    best = fitting.groupBy("_url").agg(
        F.max(F.struct("site", "size", "rule", "verdict")).alias("best"))
    named = F.when(F.col("best.site"), F.col("best.rule"))
    junk = F.when(~F.col("best.site"), F.col("best.rule"))
    return pages.withColumn("_url", F.col(url)).join(best, "_url", "left").withColumns({
        "host": host, "path": path, "rule": named,
        "verdict": F.coalesce("best.verdict", F.lit(ALLOW)), "junk_pattern": junk,
    }).drop("_url", "best")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``."""
    pages = read_parquet(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "junk_pattern")
