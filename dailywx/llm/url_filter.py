"""Which URLs to crawl or keep: explicit rules first, then a classifier of the URL's characters."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.text import lower_ascii

#: (host, path, verdict): a rule fits its host and all subdomains where the URL's path starts with the rule's.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ruling(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.  For short lists: every row meets every rule."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(urls: DataFrame, url: Column, *more: Column) -> DataFrame:
    host, path = host_and_path(url)
    return urls.select(*more, F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "").alias("characters"))


def train(labelled: DataFrame, size: int = 3, features: int = 1 << 14) -> PipelineModel:
    """Logistic regression on hashed runs of ``size`` characters of host and path.

    ``labelled`` is a small table of (url, label), 1 for URLs to block.  Rows without a label are left out.
    """
    rows = _characters(labelled, labelled["url"], labelled["label"].cast("double").alias("label")).dropna()
    return Pipeline(stages=[
        NGram(n=size, inputCol="characters", outputCol="runs"),
        HashingTF(numFeatures=features, binary=True, inputCol="runs", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(rows)


def judge_urls(
    pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row: the longest rule's verdict, else the model's.

    ``score`` is the model's probability that the URL should be blocked; it says ``block`` above one half.
    """
    url = pages[url_col]
    scored = model.transform(_characters(pages, url, pages[id_col].alias("page_id"), url.alias("url")))
    host, path = host_and_path(F.col("url"))
    parts = scored.select("page_id", host.alias("host"), path.alias("path"), vector_to_array("probability")[1].alias("score"))
    ruled = parts.withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return ruled.select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", own).alias("verdict"), "score",
    )
