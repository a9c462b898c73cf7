"""Prepare the ``documents`` table for training a language model.

Each stage reads all documents that the one before it kept and is written as
Parquet before the next begins, so a lost executor never reaches further back
than one stage. The last stage says where each document goes in the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import decontaminate, jaccard_join, language, line_dedup, packing, tokens
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

#: A language must be at least this probable for a document to stay; a text of fewer
#: characters than SHORT tells less. Two in a thousand documents in a learned language score lower.
LEAST_SCORE, SHORT, LEAST_SHORT_SCORE = 0.5, 60, 0.4


def _key() -> Column:
    """Tells rows apart in joins, whatever ids they bear. Repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def _nested(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` in a struct, where no operator's own columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def _flat(nested: DataFrame, docs: DataFrame) -> DataFrame:
    return nested.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts included, and those whose language stays unclear."""
    judged = language.predict(_nested(docs), language.train(docs))
    least = F.when(F.length("text") < SHORT, LEAST_SHORT_SCORE).otherwise(LEAST_SCORE)
    return _flat(judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least)), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, and documents that held nothing
    else. ``n_chars``, if there is one, counts what is left. Null and empty texts stay."""
    left = line_dedup.drop_boilerplate(_nested(docs), site="rest.source").where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    left = _flat(left, docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of near-duplicates, keep the document with the smallest
    id, and of its repeated rows one. Documents without an id get one from
    2**62 on, by a hash of their text, so that packing tells them apart. Null and empty texts stay."""
    own = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", own))
    groups = jaccard_join.near_duplicates(docs.select(_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = (docs.select(_key().alias("row"), "doc_id").join(groups, "row").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row"))
    return docs.join(first, _key() == first["row"], "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a noticeable part is benchmark text."""
    found = decontaminate.find_passages(docs.select(_key().alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    gone = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return docs.join(gone, _key() == gone["row"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder, docs = work_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
