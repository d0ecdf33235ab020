"""The operators applied to the tables of a data folder, one function for each question.

Every function takes a session and a folder and reads whole tables.  Held-out rows are chosen
by a checksum of the document id, so that a classifier can be judged on rows that it never
learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    quality_rules,
    secret_scan,
    spans,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
)
from shopstar.tables import read_table

URL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the documents, from the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document's text is, learned from labelled documents of four folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return _scored(docs, quality.score(quality.fit(docs, labels.filter(fold() != 0)), "text"), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document's text is, learned from marked and unlabelled documents of four folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs.filter(fold() != 0), labels.filter(fold() != 0))
    return _scored(docs, toxicity.score(model, "text"), 0.5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of them."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    return decontamination.contamination(decontamination.find_phrases(index, read_table(spark, data_dir, "benchmark")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data, and which words beside it give it away."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    base = F.col("base")
    return found.select(
        "doc_id",
        *(spans.count(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(spans.listed(base), 256).alias("base_sha256"),
        spans.listed(F.concat("base", spans.by_kind("extra"))).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials or strings that look like keys."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.col("base")
    return found.select(
        "doc_id",
        *(spans.count(base, kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(spans.listed(base), 256).alias("base_sha256"),
        spans.listed(secret_scan.in_order(F.concat("base", "extra"))).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their address: host rules first, then the vocabulary."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a class-based language model of four folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("training", fold() != 1)
    scored = language_model.score_corpus(docs, "training")
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates.group_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), with_ids=False).drop("ids")


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four codebook entries, with what the compression loses."""
    coded, books = vector_codes.encode(read_table(spark, data_dir, "embeddings"))
    found = vector_codes.with_label_error(coded)
    digest = F.lit(vector_codes.digest(books))
    return found.select(F.col("id").alias("vec_id"), "code", "error", "label_error", digest.alias("codebooks_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are prose worth keeping, and the counts that the rules look at."""
    short_or_repetitive = lambda c: (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    judged = quality_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"), fails=short_or_repetitive)
    return judged.select("doc_id", "counts.*", F.col("failed").alias("base_failed"), "kept")
