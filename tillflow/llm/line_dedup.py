"""Remove boilerplate: lines that many sites share.

A HyperLogLog sketch of the sites of each line, merged by aggregation, tells
roughly how far the line has spread. Only lines near the threshold have their
sites counted. A line on enough sites stays where it comes first, in the smallest
``doc_id``, and goes everywhere else, so no content is lost as a whole.

A short line such as "And." reaches many sites by chance. It goes only where
the line before or after it is the same on enough sites, as in a menu.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.session import work_folder
from tillflow.sources.tables import read_table

#: Sites from which on a line is boilerplate: at least so many, and at least this share of all sites.
SITES, SHARE = 5, 0.001
#: A line is short if it has fewer words and fewer characters; some scripts don't part words.
WORDS, CHARACTERS = 3, 16
#: What may stand around a line: ASCII white space, no-break and ideographic spaces.
BLANK = " \t\x0b\f\r\u00a0\u3000"
#: Sketches have 2**8 registers and err by 6.5 %; within this share of the threshold they don't decide.
REGISTERS, MARGIN = 8, 0.3


def keyed_lines(text: Column) -> Column:
    """The lines of a text that aren't blank, each with its place, its hash and
    its ``keys``: null alone for a long line, and for a short one a hash of it
    with the line before and one with the line after, as far as there are any."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), F.trim(line, F.lit(BLANK)).alias("line"))),
                     lambda x: x["line"] != "")
    around = F.arrays_zip(lines.alias("here"), F.concat(F.array(F.lit(None)), lines["line"]).alias("before"),
                          F.slice(lines["line"], F.lit(2), F.greatest(F.size(lines), F.lit(0))).alias("after"))

    def keyed(x: Column) -> Column:
        line = x["here"]["line"]
        long = (F.length(line) >= CHARACTERS) | line.rlike(rf"^(?:\S+\s+){{{WORDS - 1}}}\S")
        beside = [F.when(x[side].isNotNull(), F.xxhash64(F.lit(side), line, x[side])) for side in ("before", "after")]
        return F.struct(x["here"]["at"].alias("at"), F.xxhash64(line).alias("line"),
                        F.when(long, F.array(F.lit(None).cast("long"))).otherwise(F.array_compact(F.array(*beside))).alias("keys"))

    return F.transform(F.filter(around, lambda x: x["here"].isNotNull()), keyed)


def drop_boilerplate(docs: DataFrame, site: str = "source", sites: int = SITES, share: float = SHARE) -> DataFrame:
    """``docs`` with new ``text`` and the columns ``n_lines`` and ``n_removed``,
    which replace columns of these names.

    Lines are parted by line feeds and compared without outer white space;
    blank lines are never removed. A null text stays null and counts no lines.
    A missing site is a site of its own. Repeated rows are treated alike.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "lines")
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # The caller's columns stay in a struct of their own, so none can clash.
    rows = docs.select(F.struct(*own).alias("row"), F.xxhash64("doc_id", "text").alias("id"))
    (docs.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", F.xxhash64(site).alias("site"), F.inline(keyed_lines(F.col("text"))))
     .select("id", "doc_id", "site", "at", "line", F.explode("keys").alias("key")).write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines").withColumn("key", F.coalesce("key", "line"))
    sites = max(sites, ceil(share * docs.select(F.xxhash64(site)).distinct().count()))

    spread = (lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("about"),
                                       F.min(F.struct("doc_id", "id", "at")).alias("first"), F.min("line").alias("line"))
              .where(F.col("about") >= sites * (1 - MARGIN)).checkpoint())
    near = spread.where(F.col("about") < sites * (1 + MARGIN)).select("key")
    exact = lines.join(near, "key", "left_semi").select("key", "site").distinct().groupBy("key").agg(F.count("*").alias("sites"))
    shared = (spread.join(exact, "key", "left").where(F.coalesce("sites", "about") >= sites)
              .select("key", F.min("first").over(Window.partitionBy("line")).alias("first")))

    gone = (lines.join(shared, "key").where((F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at")))
            .groupBy("id").agg(F.collect_set("at").alias("gone")))
    text = F.col("row.text")
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("gone", at))
    new = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, "id", "left").select(
        *[new.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in own],
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table without lines that many sources share."""
    return drop_boilerplate(read_table(spark, base_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")
