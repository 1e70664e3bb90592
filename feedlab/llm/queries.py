"""The operators of this package applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``.  The folder holds ``documents``,
``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm.boilerplate import remove_boilerplate
from feedlab.llm.embeddings import near_duplicate_vectors
from feedlab.llm.language import identify_language, train_language_model
from feedlab.llm.licenses import scan_licenses
from feedlab.llm.mixture import ANY, count_words, mix_sources
from feedlab.llm.near_duplicates import near_duplicates
from feedlab.llm.packing import pack_documents
from feedlab.llm.quality import judge_quality
from feedlab.llm.repeated_passages import remove_repeated_passages
from feedlab.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity_model
from feedlab.plans.inputs import materialize
from feedlab.sources.readers import table_path

MIXTURE = {
    ("domain0",): 0.4,
    ("domain1",): 0.3,
    ("domain2",): 0.2,
    ("domain3",): 0.1,
    (ANY, ANY): 1.0,
    (ANY, ANY, ANY): 1.0,
}
"""Target weights: of the domains by name, equal ones for the languages of a domain and for the sources of a language."""
BUDGET_SHARE = 1.0
"""Tokens to choose, as a part of the corpus.  Small sources are read again for it, and large ones in part."""
MAX_EPOCHS = 3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_remainder(divisor: int) -> Column:
    """Remainder of a checksum of the document id, by which rows are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def source_domain(source: str = "source") -> Column:
    """Domain of a source.  The documents name none, so sources are dealt to four by their number."""
    return F.concat(F.lit("domain"), F.coalesce(F.regexp_extract(source, r"(\d{1,9})$", 1).try_cast("int"), F.lit(0)) % 4)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of license phrases in every document, and all licenses it names."""
    found = scan_licenses(documents(spark, data_dir))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    return remove_boilerplate(documents(spark, data_dir)).select("doc_id", "source", "n_removed_lines", "text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for as many tokens as the corpus has, at the weights of MIXTURE, with up to three epochs."""
    docs = documents(spark, data_dir).withColumn("domain", source_domain())
    chosen = mix_sources(docs, ["domain", "lang", "source"], MIXTURE, BUDGET_SHARE, MAX_EPOCHS)
    return chosen.select("doc_id", "domain", "lang", "source", "epoch", count_words(F.col("text")).alias("n_tokens"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's text and the verdict of the quality rules."""
    return judge_quality(documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 4096 tokens, near duplicates kept apart."""
    # Rows can share an id, so a row is known by its id and text.
    docs = documents(spark, data_dir).withColumn("row_key", F.xxhash64("doc_id", "text"))
    clusters = near_duplicates(docs, id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    sizes = docs.select("doc_id", "source", "row_key", count_words(F.col("text")).alias("n_tokens"))
    return pack_documents(materialize(sizes.join(clusters, "row_key", "left")), F.col("n_tokens"), F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, percent=85)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(4) == 2
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def learned_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The toxicity model of a data folder; a fifth of the labels is held out to measure it."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity_model(documents(spark, data_dir), labels.where(id_remainder(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    model = learned_toxicity(spark, data_dir)
    scored = documents(spark, data_dir).select("doc_id", toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word windows that stand earlier in the corpus, as a digest of what is left."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
