"""Turn raw documents into piece ids for training a language model.

Toxic documents go, one document of each group of near copies stays,
contaminated documents go, personal data gets surrogates, and the rest is
encoded. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.decontamination import find_passages, is_contaminated
from geoweave.llm.near_duplicates import drop_near_duplicates
from geoweave.llm.piece_codec import encode_pieces, model_path
from geoweave.llm.scratch import settle
from geoweave.llm.surrogates import with_surrogates, without_conflicts
from geoweave.llm.toxicity import THRESHOLD, fit, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, model).where(F.col("toxicity") < THRESHOLD).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "demonstration key") -> DataFrame:
    """The documents with surrogates for personal data, and their new lengths."""
    replaced = without_conflicts(with_surrogates(docs, key))
    return replaced.withColumn("n_chars", F.when(F.size("entities") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    return encode_pieces(docs, model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
