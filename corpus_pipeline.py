"""Prepare a document table for training: five stages, each working on what the last one kept.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark passages go, personal data is masked, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from shopstar.llm.queries import fold
from shopstar.llm.storage import shared_path
from shopstar.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the toxicity model scores below one half."""
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs.filter(fold() != 0), labels.filter(fold() != 0))
    return docs.filter(toxicity.score(model, "text") < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return near_duplicates.keep_one(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it masked."""
    return personal_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, in sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def written(docs: DataFrame, name: str) -> DataFrame:
    """The table as written to the shared folder and read again."""
    path = shared_path(docs.sparkSession, name.replace(" ", "-"))
    docs.write.parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing and rereading the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
