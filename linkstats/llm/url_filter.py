"""URL verdicts: fixed rules first, a model of hashed character n-grams for the rest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import only, sample_by_id, written
from linkstats.sources.tables import read_table

#: (verdict, host and path) of every rule.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with
    ASCII letters in lower case. Empty without ``://`` and for null."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule whose host is the url's or a parent domain of it and whose path
    starts the url's path, as (rule, verdict); null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_letters(urls: DataFrame) -> DataFrame:
    """Host and path as character arrays with marked ends, the input of the n-grams."""
    for part in ("host", "path"):
        urls = urls.withColumn(f"{part}_letters", F.split(F.concat(F.lit("^"), part, F.lit("$")), ""))
    return urls


def train_url_model(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 1e-3) -> PipelineModel:
    """Logistic regression on hashed character n-grams of ``host`` and ``path``.

    ``labelled`` is a small table with a 0/1 ``label`` (1: block). With one class only, or
    no rows, the model's intercept answers; callers need no special case."""
    stages, parts = [], []
    for part in ("host", "path"):
        for n in GRAM_SIZES:
            grams, hashed = f"{part}_{n}", f"{part}_{n}_hashed"
            stages.append(NGram(n=n, inputCol=f"{part}_letters", outputCol=grams))
            stages.append(HashingTF(numFeatures=buckets, binary=True, inputCol=grams, outputCol=hashed))
            parts.append(hashed)
    stages.append(VectorAssembler(inputCols=parts, outputCol="features"))
    stages.append(LogisticRegression(regParam=penalty, maxIter=50, probabilityCol="chance"))
    return Pipeline(stages=stages).fit(with_letters(labelled))


def judge_urls(
    pages: DataFrame, labelled: DataFrame | None = None, rules=RULES, labelled_rows: int = 4000, threshold: float = 0.5
) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score of every row of ``pages``.

    A fitting rule decides; otherwise the model does, from ``threshold`` on. The model
    learns from ``labelled`` (url, label), or if none is given from about
    ``labelled_rows`` of the distinct urls the rules themselves judge. Without any labelled
    url every other url is allowed. Null urls and urls without ``://`` have an empty host
    and path and get the model's verdict for those. Further columns are ignored.
    """
    urls = only(pages, page_id="long", url="string").select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        judged = urls.where("found is not null").select("host", "path", (F.col("found.verdict") == "block").cast("double").alias("label")).distinct()
        table = written(sample_by_id(judged, labelled_rows, "host", "path"), "url-labels")
    else:
        table = only(labelled, url="string", label="double").select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "label")
    if table.isEmpty():
        scored = urls.withColumn("block_score", F.lit(0.0))
    else:
        scored = train_url_model(table).transform(with_letters(urls)).withColumn("block_score", vector_to_array("chance")[1])
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the url of every row of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
