"""Turns raw documents into tokenised training data, stage by stage.

Each stage takes (spark, documents, folder) and returns the documents that it
keeps; its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichloop.llm import mixing, pieces, quality, simhash, surrogates
from enrichloop.llm.queries import EXAMPLE_SECRET, LEAST_QUALITY, cyclic_weights
from enrichloop.llm.storage import stored


def _with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, learnt from the table of labels, takes for noise."""
    model = quality.fit_quality(documents, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return documents.where(quality.quality_score(model, "text") >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(documents)


def replace_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return _with_length(surrogates.replace_personal_data(documents, EXAMPLE_SECRET).select(*documents.columns))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target shares; documents of wanted sources repeat."""
    return _with_length(mixing.mix_documents(documents, cyclic_weights(documents)))


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return pieces.encode_documents(documents)


STAGES = [
    ("keep good texts", keep_good_texts),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents below ``sf_dir``."""
    documents = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), "corpus")
    return documents
