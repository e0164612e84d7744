"""Workbook drops as a stream: the securities history extended drop by drop.

Each micro-batch holds the rows of one or more new drops. The batch is staged
(retirement against every delisting seen so far) and folded into the stored
history with ``extend_history``. The history table is the only state: beside the
versions it holds a note per delisted ticker, as a ticker may be listed again
only after its delisting. The table is versioned by batch id, so a replayed
batch changes nothing. The stream checkpoint records which drops were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import securities as sec
from stratum.session import work_path
from stratum.sources.tables import table_path
from stratum.streaming.state import VersionedState, keyed_batch_writer, run_available, stream_source


def history_step(batch: DataFrame, previous) -> dict[str, DataFrame]:
    rows = batch.withColumn("drop_time", sec.drop_time("file_name")).filter(F.col("drop_time").isNotNull())
    delisted, held = sec.first_delisting(rows), previous("history")
    if held is not None:
        known = held.filter("delisted_at is not null").select(F.col("ticker_symbol").alias("_dt_ticker"), F.col("delisted_at").alias("_delisted_at"))
        delisted = known.unionByName(delisted).groupBy("_dt_ticker").agg(F.min("_delisted_at").alias("_delisted_at"))
        held = held.filter("delisted_at is null").drop("delisted_at")
    versions = sec.extend_history(held, sec.staged_rows(rows, delisted))
    notes = delisted.select(F.col("_dt_ticker").alias("ticker_symbol"), F.col("_delisted_at").alias("delisted_at"))
    return {"history": versions.unionByName(notes, allowMissingColumns=True)}


def stream_history(spark: SparkSession, drops_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Securities history after all drops available at ``drops_path`` have streamed in."""
    src = stream_source(spark, drops_path, max_files)
    state = VersionedState(spark, f"{state_dir}/state")
    run_available(src, keyed_batch_writer(state, history_step), f"{state_dir}/checkpoint")
    hist = state.read("history")
    cols = [*sec.KEYS, *sec.COLS, "start_dt", "end_dt"]
    if hist is None:
        return spark.createDataFrame([], "ticker_symbol string, security_type string, security_id string, "
                                         "party_id string, security_status string, name string, "
                                         "subscription_ticker string, start_dt timestamp_ntz, end_dt timestamp_ntz")
    return hist.filter("delisted_at is null").select(*cols)


def security_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The securities history built by streaming the workbook drops."""
    return stream_history(spark, table_path(data_dir, "security_drops"), work_path(spark, "security_stream_history"))
