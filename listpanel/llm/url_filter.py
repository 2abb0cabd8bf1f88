"""Allow or block pages by URL: rules first, then a model trained from the URLs that rules judge.

The model is a logistic regression on hashed character n-grams of host and
path.  Rules, features, training and scoring are DataFrame operations and the
built-in machine-learning stages, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Judges the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the longest fitting rule and its verdict; null where none fits.

    The rules become one expression, which suits lists of up to a few hundred.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), str(r))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_grams(text: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """Every run of 3 and of 4 characters; shorter texts have none."""

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))

    return F.concat(*[runs(n) for n in sizes])


def fit_url_model(labelled: DataFrame, features: int = 1 << 14, max_rows: int = 20_000):
    """Train on columns ``host``, ``path`` and ``verdict``; None unless both verdicts occur.

    At most ``max_rows`` distinct labelled URLs are used, those of the lowest
    hashes.  The bound keeps training time independent of the table that is
    scored.  Hashes that are too high for twice as many URLs are left out
    first, so the task that orders the rest gets few rows from each of many.
    """
    order = F.xxhash64("host", "path")
    urls = labelled.select("host", "path", "verdict")
    share = 2 * max_rows / max(urls.agg(F.approx_count_distinct(order, 0.02)).first()[0], 1)
    if share < 1:
        urls = urls.where(order < int(share * 2**64) - 2**63)
    chosen = urls.distinct().orderBy(order, "host", "path", "verdict").limit(max_rows)
    data = chosen.select(
        character_grams(F.concat("host", "path")).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    if data.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True), LogisticRegression(regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(data)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, max_rows: int = 20_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    Where a rule fits, its verdict holds.  Elsewhere the model's does, trained
    on the distinct URLs that rules judge.  If those lack one of the verdicts,
    nothing can be learned and the rest is allowed with a null score.  A null
    URL, or one without ``://``, has an empty host and path.  Columns of these
    names are replaced; others pass through.
    """
    new = ["host", "path", "rule", "verdict", "block_score"]
    split = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    labelled = ruled.where(F.col("by_rule").isNotNull()).select("host", "path", "by_rule.verdict")
    model = fit_url_model(labelled, max_rows=max_rows)
    if model is None:
        scored = ruled.withColumn("block_score", F.lit(None).cast("double"))
    else:
        grams = ruled.withColumn("grams", character_grams(F.concat("host", "path")))
        scored = model.transform(grams).withColumn("block_score", vector_to_array("probability")[1])
    by_model = F.when(F.col("block_score") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in new]
    return scored.select(
        *kept, "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce(F.col("by_rule.verdict"), by_model).alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of every page."""
    return judge_urls(spark.read.parquet(table_path(tables, "pages")).select("page_id", "url")).drop("url")
