"""The operators of this package applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichloop.llm import byte_pairs, licenses, mixing, pieces, quality, simhash, sketches, surrogates, token_counts, vectors

#: Texts that score below this are taken for noise.
LEAST_QUALITY = 0.3
CONTEXT_TOKENS = 1024
#: Stands for the secret that a deployment would keep to itself.
EXAMPLE_SECRET = "example secret"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of equal label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "exact")


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and so on again for the sources in code-point order, null last."""
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix with weighted sources."""
    documents = _table(spark, folder, "documents")
    return mixing.mix_plan(documents, cyclic_weights(documents))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return sketches.compare_with_edited(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and misspelt notices in every document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is never learnt from and serves to measure."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def token_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and how much of each fits a context of 1,024 tokens."""
    return token_counts.token_budgets(_table(spark, folder, "documents"), CONTEXT_TOKENS)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), EXAMPLE_SECRET).select("doc_id", "text", "n_replaced")


def byte_pair_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair tokens of every document, and what decoding them gives, as digests to compare corpora by."""
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(_table(spark, folder, "documents").select("doc_id", "text")))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
