"""The operators applied to the tables of a data folder.

Each job takes (spark, data folder), reads whole tables and returns one row
per document, page, vector match or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.llm import (
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    page_text,
    quality_model,
    quality_rules,
    repeated_runs,
    secret_scan,
    tokenizer_alignment,
    url_filter,
    vector_index,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes the quality rules."""
    judged = quality_rules.apply_rules(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept", "failed_rules")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    plan = mixing.plan_mix(_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: by checksum of its id; never if it has none."""
    digest = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(digest % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The classifier's score of every document, fitted without the held-out quarter."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    trees = quality_model.train_quality_model(docs, _table(spark, sf_dir, "labels").where(~_held_out(4, 2)))
    scored = quality_model.score_quality(docs, trees).drop("text")
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", predicted)


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of alike texts that every document belongs to, and the one kept of each."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document goes in sequences of 2,048, with checksums of the ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is under a language model learnt without the held-out fifth."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    scored = language_model.score_texts(docs, ~_held_out(5, 1), tuning)
    return scored.select("doc_id", _held_out(5, 1).alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return vector_index.nearest_neighbours(_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every page's url is allowed or blocked, and by which rule."""
    judged = url_filter.filter_urls(_table(spark, sf_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "excess")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = license_scan.scan_licenses(_table(spark, sf_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])

    def joined(matches: Column | str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))

    places = F.transform(phrases, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(phrases).alias("base_labels"), joined("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_runs_of(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in every text, and digests of all runs and of the text without them."""
    found = repeated_runs.find_runs(docs)
    # The longest; then the one that starts first; then the shortest period.
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("*", F.array_max(order).alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return longest.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256", F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def secrets_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many of each known shape."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [number(kind) for kind, *_ in secret_scan.SHAPES]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, with a digest of their groups."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = tokenizer_alignment.align_tokenizers(docs, keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")
