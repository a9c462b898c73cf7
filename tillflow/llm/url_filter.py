"""Judge URLs by rules and, where no rule fits, by gradient-boosted trees.

A rule names a host and the start of a path. It fits URLs of that host and of
its subdomains, and the longest rule that fits decides. URLs that rules have
judged are also the labelled examples from which the trees learn what blocked
URLs look like: their length, depth, digits, entropy, parameters and how often
URLs of the same host suffix are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root
from tillflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)
#: Different labelled URLs that the trees learn from, at most.
EXAMPLES = 20_000
TREES, DEPTH, RATE = 20, 4, 0.3
#: How many URLs of average fate a suffix starts with, so that rare ones prove little.
PRIOR = 20

#: One label and two labels from the end of a host, as ``org`` and ``example.org``.
SUFFIXES = {"suffix_1": 1, "suffix_2": 2}
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "blocked_1", "blocked_2"]


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only), with its port if there is one; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the parameters or the fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as ``name`` and ``verdict``, or null.

    Rules become one expression, which suits lists of up to some hundreds.
    """
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the characters of a URL tell; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    size = F.length(url)
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "length": size.cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")).cast("double"),
        "digits": F.when(size > 0, F.regexp_count(url, F.lit("[0-9]")) / size).otherwise(0.0),
        "entropy": F.when(size > 0, entropy).otherwise(0.0),
        "parameters": F.size(F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+"), F.lit(0))).cast("double"),
        **{name: F.substring_index(host, ".", -labels) for name, labels in SUFFIXES.items()},
    }


class UrlModel:
    """Trees and the suffix statistics that they read."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: dict[str, DataFrame], blocked: float):
        self.trees, self.suffixes, self.blocked = trees, suffixes, blocked

    def with_features(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url``, ``host``, ``path``) with a column ``features``."""
        urls = urls.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
        for (name, labels), known in zip(SUFFIXES.items(), self.suffixes.values()):
            # At most one row for each example, so it always fits in memory.
            urls = urls.join(F.broadcast(known), name, "left").fillna(self.blocked, [f"blocked_{labels}"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls).drop(*FEATURES, *SUFFIXES)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``score``, the probability of being blocked."""
        if self.trees is None:
            return urls.withColumn("score", F.lit(self.blocked))
        judged = self.trees.transform(self.with_features(urls))
        return judged.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def train(labelled: DataFrame, examples: int = EXAMPLES) -> UrlModel:
    """Learn from ``labelled`` (``url`` and a boolean ``blocked``).

    Repeated URLs count once, and of more than ``examples`` different ones those with
    the smallest hashes are taken. Rows without a URL or label are passed over. If all
    have one label, or there are none, every URL gets that label's score (0 for none).
    """
    checkpoint_root(labelled.sparkSession)
    known = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull()).groupBy("url").agg(F.max("blocked").alias("blocked"))
    sample = (known.orderBy(F.xxhash64("url"), "url").limit(examples)
              .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
              .checkpoint())
    n, blocked = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if not n or blocked in (0.0, 1.0):
        return UrlModel(None, {}, blocked)
    suffixes = {}
    for name, labels in SUFFIXES.items():
        rate = (F.sum("label") + PRIOR * blocked) / (F.count("*") + PRIOR)
        suffixes[name] = (sample.groupBy(F.substring_index("host", ".", -labels).alias(name)).agg(rate.alias(f"blocked_{labels}")).checkpoint())
    model = UrlModel(None, suffixes, blocked)
    boosting = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=RATE, seed=1)
    model.trees = boosting.fit(model.with_features(sample).select("features", "label"))
    return model


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to ``pages``;
    columns of these names are replaced.

    ``rule`` is the longest rule that fits ``url``, as host and path, or null. Its
    verdict stands. All other URLs are blocked from a score of one half on. ``score``
    is the trees' probability of blocking for every row. A null URL, or one
    without ``://``, has an empty host and path, so no rule fits. Repeated rows get equal answers.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    split = pages.select(F.struct(*own).alias("row"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    split = split.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    model = train(split.where("rule IS NOT NULL").select("url", (F.col("rule.verdict") == BLOCK).alias("blocked")))
    verdict = F.coalesce("rule.verdict", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW))
    return model.score(split).select("row.*", "host", "path", F.col("rule.name").alias("rule"), verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which URLs of the ``pages`` table to keep and which to block."""
    return judge(read_table(spark, base_dir, "pages").select("page_id", "url")).drop("url")
