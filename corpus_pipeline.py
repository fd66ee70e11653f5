"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and works on all that the one
before it kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from velotags.llm.tables import stage


def _set_aside(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs`` beside one column with all others, whose names may then be anything."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("_others"))


def _restore(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select(*(c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.7 or more, with all their columns.

    Null and empty texts are scored like any other; without labelled documents all are kept.
    """
    trees = quality_model.train_quality_model(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restore(quality_model.score_quality(_set_aside(docs), trees).where("score >= 0.7"), docs.columns)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules, with all their columns. Null and empty texts fail."""
    return _restore(quality_rules.apply_rules(_set_aside(docs)).where("kept"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with all its columns.

    Rows are told apart by a number of their own, as ids can be missing or shared by different texts.
    Texts without words are no duplicates of each other.
    """
    numbered = stage(_set_aside(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(numbered.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("least")
    chosen = members.groupBy("component_id").agg(least).select("least._row")
    return _restore(numbered.join(chosen, "_row", "left_semi"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, with all their columns.

    A null source is one of its own; documents without words are never taken.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents that fill training sequences of 2,048 tokens. Null and empty texts are an end mark each."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_rule_abiding),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
