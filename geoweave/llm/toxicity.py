"""Score documents for toxicity with a network trained on labelled ones."""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.arrow_text import append
from geoweave.llm.gated_network import scores, train

#: Labelled documents that a model is fitted to, at most, of each label.
SAMPLE = 4000
#: From this score on a document counts as toxic.
THRESHOLD = 0.7


def held_out(record: str = "doc_id"):
    """A fixed third of the record ids, kept out of training."""
    return F.pmod(F.crc32(F.coalesce(F.col(record).cast("string"), F.lit(""))), F.lit(3)) == 1


def _train_on(batches):
    """One pickled model from all rows of a task, in the order of their ids."""
    parts = list(batches)
    if parts:
        rows = pa.Table.from_batches(parts).sort_by("id")
        model = train(rows["text"].to_pylist(), rows["label"].to_pylist())
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, record: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> dict:
    """Train on up to ``sample`` documents of each label, chosen by a hash of their id, none of them held out.

    Rows without id, label or text are passed over. Without labelled texts the
    model stays untrained. One task trains, so that the texts never pass through
    the driver and a lost executor only repeats the training.
    """
    known = labels.where(F.col(record).isNotNull() & F.col(label).isin(0, 1) & ~held_out(record)).select(record, label).dropDuplicates([record])
    chosen = [known.where(F.col(label) == y).orderBy(F.xxhash64(record), record).limit(sample) for y in (0, 1)]
    rows = docs.where(F.col(text).isNotNull()).select(record, text).join(F.broadcast(chosen[0].union(chosen[1])), record) \
        .dropDuplicates([record]).select(F.col(record).alias("id"), F.col(text).alias("text"), F.col(label).alias("label"))
    trained = rows.repartition(1).mapInArrow(_train_on, "model binary").collect()
    return pickle.loads(trained[0].model) if trained else train([], [])


def with_toxicity(docs: DataFrame, model: dict, text: str = "text", name: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a score from 0 to 1 that looks at every word of the text; 0 for a null text or one without words.

    A column of the same name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return append(docs, lambda: lambda col: [pa.array(scores(sent.value, col), pa.float64())], [T.StructField(name, T.DoubleType())], text, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_toxicity(docs, model, name="score", keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
