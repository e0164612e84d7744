"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps. All but the last
return the columns of `documents`. `run` writes each stage's result as Parquet below the
shared work folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontamination import with_leaks
from stratum.llm.packing import pack_documents
from stratum.llm.pii import redact_documents
from stratum.llm.queries import tokenizer_path
from stratum.llm.simhash import keep_one_of_each
from stratum.llm.toxicity import score_toxicity, train
from stratum.session import work_path
from stratum.sources.tables import read_table


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """The documents with columns `names` renamed, for a step that sets columns so named, and how to select them as they were."""
    renamed = {name: f"{name} of the documents" for name in names if name in docs.columns}
    return docs.withColumnsRenamed(renamed), [F.col(f"`{renamed.get(name, name)}`").alias(name) for name in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that a model of the labelled ones finds toxic."""
    model = train(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    own, given = _set_aside(docs, "toxicity", "offending")
    return score_toxicity(own, model).where("toxicity < 0.5").select(given)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link at two or fewer differing bits."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark item, edited or not."""
    own, given = _set_aside(docs, "leaks")
    return with_leaks(own, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select(given)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again."""
    redacted = redact_documents(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row per piece."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=50_256)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` below `data_dir`."""
    path = work_path(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
