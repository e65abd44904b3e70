"""From raw documents to encoded training text, in stages stored one after the other.

Each stage takes what the one before has kept. Every decision takes effect at once:
rejected documents, copies and documents with benchmark passages are gone from then on.

Null texts count as empty. The first two stages judge them like any other text; they are
copies of nothing and hold no benchmark passage. Fully repeated rows are judged alike, and
the third stage leaves one of them if they have words. All stages accept an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationlab.llm import decontamination, near_texts, pieces, quality, toxicity
from stationlab.sources.catalog import checkpoint_root


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely than not of a readable grade."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality(docs, quality.graded(labels))
    return docs.where(quality.rate_quality(model)("text")["tail"] >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely than not free of abuse."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").dropna()
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(model)("text") < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_texts.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id and vocabulary pieces."""
    return pieces.encoded_documents(docs)


STAGES = [
    ("quality", keep_readable),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a table in a new folder
    under the shared checkpoint folder, and the last one is returned."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
