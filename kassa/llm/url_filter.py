"""URL filters: block and allow rules looked up by hashed host and path expressions.

A rule names a host and a path prefix, such as ``example.net/en/``. It fits the
host and all its subdomains when the url's path starts with the rule's path; of
several fitting rules the longest decides. Each url is expanded into host
suffixes and path folders, no deeper than the deepest rule. An equi-join on a
short hash prefix finds candidates, the full digest and the path confirm them.

A null url, or one without ``://``, has an empty host and path and fits no rule.
Urls are judged once each, however many rows carry them; repeated rows, null ids
and extra columns come back as they are, result columns replacing input columns
of the same name. A rule without a host fits nothing. Equally long rules can only
be the same rule given twice; ``block`` then wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.frames import read_table

RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

PREFIX_DIGITS = 8  # 32 bits of the digest
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules given as (verdict, host, path) as a DataFrame."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(r, ("verdict", "host", "path")))) for r in rules))
    return spark.range(1).select(F.inline(rows))


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``, both empty without ``://``."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(url, pattern, 2),
    })


def _keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules with the digest of their host and the folder part of their path."""
    return (
        rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .select(
            F.translate("host", _UPPER, _LOWER).alias("rule_host"),
            F.col("path").alias("rule_path"),
            F.col("verdict").alias("rule_verdict"),
        )
        .withColumn("digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)), 256))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, the deciding ``rule`` (null if none) and the ``verdict``."""
    keyed = _keyed_rules(rules)
    # Two numbers about the rules; expressions deeper than any rule cannot match.
    labels, folders = keyed.select(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)),
    ).first()
    own = pages.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path", "rule", "verdict") else pages
    judged = with_host_and_path(own, url_col)
    urls = judged.select("host", "path").where("host <> ''").distinct()
    expressions = urls.selectExpr(
        "host", "path",
        f"""explode_outer(flatten(transform(
            sequence(1, least({labels}, size(split(host, '[.]')))),
            h -> transform(
                sequence(0, least({folders}, size(split(path, '/')) - 1)),
                p -> concat(substring_index(host, '.', -h), CASE WHEN p = 0 THEN '' ELSE substring_index(path, '/', p) || '/' END)
            )))) AS expression""",
    ) if labels else urls.selectExpr("host", "path", "'' AS expression").limit(0)
    best = (
        expressions.withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
        .join(keyed, "short")
        .where("full = digest AND startswith(path, rule_path)")
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"),
            F.col("rule_verdict").alias("verdict"),
            F.concat("rule_host", "rule_path").alias("rule"),
        )).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        *own.columns, "host", "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
