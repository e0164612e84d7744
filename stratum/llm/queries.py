"""The corpus operators applied to whole tables, with the columns that reports and checks need.

Each function takes (spark, data_dir). Tokenizer files come from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import language, quality, toxicity
from stratum.llm.decontamination import with_leaks
from stratum.llm.packing import pack_documents
from stratum.llm.periodic_runs import with_runs
from stratum.llm.pii import span_text, with_spans
from stratum.llm.repeated_passages import drop_repeated_passages
from stratum.llm.simhash import near_duplicates
from stratum.llm.token_counts import count_tokens
from stratum.llm.token_files import read_token_files, write_token_files
from stratum.llm.warc import read_archives, write_archives
from stratum.session import ensure_checkpoint_dir, work_path
from stratum.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """The remainder that splits documents into learned and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that stands in a document, with its place and the edits it takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id among its near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    path = work_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and give each piece's place and checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, a digest of the plain kinds' spans, and all spans."""
    found = with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
    plain = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts, F.sha2(span_text("spans", plain), 256).alias("base_sha256"), span_text().alias("spans"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and give each page's record."""
    path = work_path(spark, "page_archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    network = language.train(docs.where(~held_out).select("lang", "text"))
    found = language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), network, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and the learned rules keep it."""
    ensure_checkpoint_dir(spark)
    measured = quality.with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False).checkpoint()
    rules = quality.train(measured, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs.withColumn("held_out", held_out), model, keep_text=False)
    return found.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that stand anywhere else too."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest one, and digests of all runs and of the text without them."""
    found = with_runs(docs.select("doc_id", "text"), keep_text=False)
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run.length).alias("order"), run.start, run.period)))
    line = lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))
    found = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), F.array_join(F.transform("runs", line), "").alias("listed"))
    length, period = -F.col("longest.order"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
