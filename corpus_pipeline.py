"""From raw documents to packed training sequences.

Toxic documents go, then lines that many sites repeat, then near duplicates;
what is left is mixed to target weights and packed.  Each stage works on all
that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm.boilerplate import remove_boilerplate
from feedlab.llm.mixture import count_words, mix_sources
from feedlab.llm.near_duplicates import near_duplicates
from feedlab.llm.packing import pack_documents
from feedlab.llm.queries import BUDGET_SHARE, MAX_EPOCHS, MIXTURE, documents, learned_toxicity, source_domain
from feedlab.llm.toxicity import toxicity_score
from feedlab.sources.tables import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return docs.where(toxicity_score(learned_toxicity(spark, sf_dir), F.col("text")) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one that had no others goes, as its first copy has them all."""
    cut = remove_boilerplate(docs, count_col="n_removed_lines")
    left = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at the target weights, once for each epoch that reaches them."""
    levels = [source_domain(), "lang", "source"]
    return mix_sources(docs, levels, MIXTURE, BUDGET_SHARE, MAX_EPOCHS).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences; repetitions of one never share a sequence."""
    return pack_documents(docs, count_words(F.col("text")), F.xxhash64("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared working folder."""
    folder = work_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
