"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it
as Parquet in the shared checkpoint folder and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import near_duplicates, packing, quality, secrets, toxicity
from headway.llm.inputs import read, ready, tokenizer_file
from headway.session import scratch_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    ready(spark)
    return quality.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled ones that are left."""
    model = toxicity.fit(toxicity.training_rows(docs, read(spark, folder, "labels")))
    return toxicity.drop_toxic(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ready(spark)
    return near_duplicates.keep_one_each(docs)


def secrets_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; n_chars follows the text."""
    ready(spark)
    columns = docs.columns
    cleaned = docs.withColumn("text", secrets.without_secrets(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their place in the training sequences."""
    ready(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("secret scans", secrets_removed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    out = scratch_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
