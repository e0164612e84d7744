"""Securities master list from workbook drops.

Each drop is a full listing of five sheets (Stock, Fund, Bond, Scheme and
Delisted) named ``securities_yyyyMMddHHmmss.xlsx``; the time in the name is the
batch time. Listed rows are *staged* (ticker trimmed), and a staged row whose
ticker was on the Delisted sheet of this or an earlier drop is retired
(status ``InActive``) before it is merged. The key is (trimmed ticker,
security type); a NULL type is a value.

The merge and the history are computed for all drops at once with windows
partitioned by key, which gives the same result as applying drops one by one
(``run_master_job`` does that, for the operational form with one write per
drop).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.dates import ntz
from stratum.operators import history, quality, relational
from stratum.session import work_path
from stratum.sources.files import drop_time
from stratum.sources.tables import read_table, stored, write_table
from stratum.streaming.state import CommitLog

KEYS = ["ticker_symbol", "security_type"]
COLS = ["security_id", "party_id", "security_status", "name", "subscription_ticker"]
DELISTED = "Delisted"
RETIRED_STATUS = "InActive"
TYPE_CODES = {"Stock": "STK", "Fund": "FND", "Bond": "BND", "Scheme": "SCH", "Delisted": "DLS"}


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drop rows with the batch time parsed from the file name (unparsable names skipped)."""
    df = read_table(spark, data_dir, "security_drops")
    return df.withColumn("drop_time", drop_time("file_name")).filter(F.col("drop_time").isNotNull())


def first_delisting(rows: DataFrame) -> DataFrame:
    """Per trimmed ticker, the first batch time at which it is on the Delisted sheet."""
    return (rows.filter(F.col("sheet") == DELISTED)
            .groupBy(F.trim("ticker_symbol").alias("_dt_ticker"))
            .agg(F.min("drop_time").alias("_delisted_at")))


def staged_rows(rows: DataFrame, delisted: DataFrame | None = None) -> DataFrame:
    """Listed rows with trimmed ticker and the retirement rule applied."""
    delisted = delisted if delisted is not None else first_delisting(rows)
    listed = rows.filter(F.col("sheet") != DELISTED).withColumn("ticker_symbol", F.trim("ticker_symbol"))
    j = listed.join(delisted, F.col("ticker_symbol") == F.col("_dt_ticker"), "left")
    retired = F.col("_delisted_at").isNotNull() & (F.col("drop_time") >= F.col("_delisted_at"))
    return j.withColumn("security_status", F.when(retired, F.lit(RETIRED_STATUS)).otherwise(F.col("security_status"))) \
        .drop("_dt_ticker", "_delisted_at")


def one_per_key_and_drop(staged: DataFrame) -> DataFrame:
    """Within a drop a repeated key keeps the row with the greatest update time, then name."""
    best = F.max(F.struct("update_time", "name", *[c for c in COLS if c != "name"], "sheet"))
    g = staged.groupBy(*KEYS, "drop_time").agg(best.alias("_b"))
    return g.select(*KEYS, "drop_time", F.col("_b.update_time").alias("row_update_time"),
                    *[F.col(f"_b.{c}").alias(c) for c in COLS], "_b.sheet")


def merge_drops(staged: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Apply drops in batch-time order to a master list, writing only new or changed rows.

    Per key, each appearance is compared with the previous one (or the stored
    row): the final values are the last appearance's, ``create_time`` is the
    batch time of the first appearance and ``update_time`` the batch time of the
    last appearance that changed something. Unchanged and absent keys stay.
    """
    per = one_per_key_and_drop(staged).select(*KEYS, *COLS, "sheet", "drop_time",
                                              F.col("drop_time").alias("create_time"),
                                              F.lit(1).alias("_new"))
    if master is not None:
        old = master.select(*KEYS, *COLS, "sheet", F.col("update_time").alias("drop_time"), "create_time",
                            F.lit(0).alias("_new"))
        per = old.unionByName(per)
    w = Window.partitionBy(*KEYS).orderBy("_new", "drop_time")
    first = F.lag("drop_time").over(w).isNull()
    changed = first | relational_lag_differs(COLS, w)
    per = per.withColumn("_chg", changed)
    last = F.max(F.struct("_new", "drop_time", *COLS, "sheet"))
    g = per.groupBy(*KEYS).agg(last.alias("_l"), F.min("create_time").alias("create_time"),
                               F.max(F.when(F.col("_chg"), F.col("drop_time"))).alias("update_time"))
    return g.select(*KEYS, *[F.col(f"_l.{c}").alias(c) for c in COLS], "_l.sheet", "create_time", "update_time")


def master_lists(staged: DataFrame) -> DataFrame:
    """The master list after each drop, as ``merge_drops`` gives it, with the drop's time as ``version``.

    A key's row changes only where a drop lists it, so each appearance stands in the lists of its
    own drop and of those before the key's next one.
    """
    per = one_per_key_and_drop(staged)
    w = Window.partitionBy(*KEYS).orderBy("drop_time")
    changed = F.lag("drop_time").over(w).isNull() | relational_lag_differs(COLS, w)
    per = per.withColumn("_changed", F.when(changed, F.col("drop_time")))
    per = per.select(*KEYS, *COLS, "sheet", F.min("drop_time").over(w).alias("create_time"), F.max("_changed").over(w).alias("update_time"),
                     "drop_time", F.lead("drop_time").over(w).alias("_next"))
    times = staged.select(F.collect_set("drop_time")).scalar()  # one small value per drop
    lists = per.withColumn("_times", times).withColumn(
        "version", F.explode(F.expr("filter(_times, t -> t >= drop_time and (_next is null or t < _next))")))
    return lists.drop("drop_time", "_next", "_times")


def relational_lag_differs(cols: list[str], w: Window) -> Column:
    diff = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        diff = d if diff is None else diff | d
    return diff


def security_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master list after every drop has been applied in batch-time order.

    The staged rows, the list as it stood after each drop and the changes each drop made are
    stored, one folder per drop.
    """
    path = work_path(spark, "security_master_merge")
    folder = F.date_format("drop_time", "yyyyMMddHHmmss").alias("drop")
    staged = stored(staged_rows(drops(spark, data_dir)).select("*", folder), f"{path}/staged", partition_by=["drop"])
    lists = master_lists(staged).withColumn("drop", F.date_format("version", "yyyyMMddHHmmss"))
    lists = stored(lists, f"{path}/master", partition_by=["drop"])
    changes = history.change_log(history_from_staged(staged), KEYS)
    write_table(changes.select("*", folder), f"{path}/changes", partition_by=["drop"])
    last = staged.agg(F.max("drop")).first()[0]
    return lists.filter(F.col("drop") == last).select(*KEYS, *COLS, "create_time", "update_time")


def history_from_staged(staged: DataFrame) -> DataFrame:
    hist = history.scd2_event_time(staged, KEYS, COLS, "update_time", "drop_time", tiebreak=["name"])
    return hist.select(*KEYS, *COLS, "start_dt", "end_dt", "drop_time")


def extend_history(hist: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Extend stored history with newly staged rows, batch by batch.

    Closed versions are final. Each key's open version is re-entered as the
    first row ahead of the new rows, so a new row equal to it is a no-op, a row
    with the same start from a later drop replaces it, and a changed row closes
    it. Rows are expected in batch order with update times not older than the
    key's open version (true of drops processed in file-time order).
    """
    rows = staged.select(*KEYS, *COLS, "update_time", "drop_time")
    if hist is None:
        return history_from_staged(rows)
    is_open = F.col("end_dt") == ntz(history.OPEN_TS)
    closed = hist.filter(~is_open).select(*KEYS, *COLS, "start_dt", "end_dt", "drop_time")
    seeds = hist.filter(is_open).select(*KEYS, *COLS, F.col("start_dt").alias("update_time"), "drop_time")
    return closed.unionByName(history_from_staged(seeds.unionByName(rows)))


def security_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history versioned by each listed row's own update time."""
    return history_from_staged(staged_rows(drops(spark, data_dir))).drop("drop_time")


def security_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the history marked 'A' (first of a key) or 'U' (later)."""
    log = history.change_log(security_history(spark, data_dir), KEYS)
    return log.select(*KEYS, "start_dt", "end_dt", "mark", "security_status", "name")


def status_class(id_col: str = "security_id", status_col: str = "security_status") -> Column:
    """3 when the id is NULL or empty; else 2 when the trimmed, lower-cased status is 'inactive'; else 1."""
    sid, st = F.col(id_col), F.lower(F.trim(F.col(status_col)))
    return F.when(sid.isNull() | (sid == ""), F.lit(3)).when(st == "inactive", F.lit(2)).otherwise(F.lit(1))


def security_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed drop row with its status class."""
    rows = read_table(spark, data_dir, "security_drops").filter(F.col("sheet") != DELISTED)
    return rows.select("file_name", "ticker_symbol", "security_type", "security_id", "security_status",
                       status_class().alias("status_class"))


def security_drop_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows found in only one of the first and last drops."""
    rows = drops(spark, data_dir).withColumn("ticker_symbol", F.trim("ticker_symbol"))
    bounds = rows.agg(F.min("drop_time").alias("lo"), F.max("drop_time").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    cols = ["sheet", "ticker_symbol", "security_type", "security_id", "party_id", "security_status", "name",
            "subscription_ticker", "delisted_date"]
    left = rows.filter(F.col("drop_time") == lo)
    right = rows.filter(F.col("drop_time") == hi)
    return quality.table_diff(left, right, cols)


def recent_security_drops(spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2024, 12, 11, 10, 0),
                          lookback_seconds: int = 5600) -> DataFrame:
    """Drops whose batch time lies in ``(now - lookback, now]``, with their row counts."""
    rows = drops(spark, data_dir)
    lo = ntz(now - dt.timedelta(seconds=lookback_seconds))
    hi = ntz(now)
    kept = rows.filter((F.col("drop_time") > lo) & (F.col("drop_time") <= hi))
    return kept.groupBy("file_name", "drop_time").agg(F.count(F.lit(1)).alias("row_count"))


def conform(master: DataFrame, delisted: DataFrame) -> DataFrame:
    """One conformed list of all sheets with type codes; a security without a type has its sheet's code.

    Listed securities come from the master list, delisted ones from the latest
    Delisted sheet. A row with a subscription ticker appears a second time under
    that ticker with a subscription type code. Scheme rows are de-duplicated.
    """
    codes = F.create_map(*[x for k, v in TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    code = F.coalesce(F.try_element_at(codes, F.col("security_type")), F.try_element_at(codes, F.col("sheet")), F.lit("OTH"))
    listed = master.select(
        F.col("ticker_symbol").alias("entity_code"), F.col("name").alias("entity_name"),
        code.alias("type_code"),
        F.col("security_id"), F.col("party_id"), F.col("security_status"),
        status_class().alias("status_class"), F.lit(None).cast("string").alias("parent_code"),
        F.col("update_time"))
    subs = master.filter(F.col("subscription_ticker").isNotNull() & (F.trim("subscription_ticker") != "")).select(
        F.trim("subscription_ticker").alias("entity_code"), F.col("name").alias("entity_name"),
        F.concat(code, F.lit("_SUB")).alias("type_code"), "security_id", "party_id", "security_status", status_class().alias("status_class"),
        F.col("ticker_symbol").alias("parent_code"), "update_time")
    gone = delisted.select(
        F.trim("ticker_symbol").alias("entity_code"), F.col("name").alias("entity_name"),
        F.lit(TYPE_CODES[DELISTED]).alias("type_code"), F.col("security_id"), F.col("party_id"),
        F.lit(RETIRED_STATUS).alias("security_status"), F.lit(2).alias("status_class"),
        F.lit(None).cast("string").alias("parent_code"), F.col("update_time"))
    out = listed.unionByName(subs).unionByName(gone)
    scheme = out.filter(F.col("type_code") == TYPE_CODES["Scheme"]).distinct()
    return out.filter(F.col("type_code") != TYPE_CODES["Scheme"]).unionByName(scheme)


def security_conformed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed list after all drops."""
    rows = drops(spark, data_dir)
    master = stored(merge_drops(staged_rows(rows)), work_path(spark, "security_conformed_list"))
    last = rows.select(F.max("drop_time")).scalar()
    delisted = rows.filter((F.col("sheet") == DELISTED) & (F.col("drop_time") == last))
    return conform(master, delisted)


# --------------------------------------------------------------------------- the per-drop job

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def apply_drops(spark: SparkSession, batch: DataFrame, state: str, version: str) -> None:
    """Stage, merge, retire, version and conform the drops in ``batch`` against the stored state.

    ``state`` holds the master list, the history, the retired tickers and the
    conformed list, one folder per applied version; the newest commit names
    the current one. Writing a new version and then its commit makes a rerun
    of the same version harmless.
    """
    cur = _current_version(spark, state)
    master = _read_or_none(spark, f"{state}/master/{cur}") if cur else None
    hist = _read_or_none(spark, f"{state}/history/{cur}") if cur else None
    retired = _read_or_none(spark, f"{state}/retired/{cur}") if cur else None
    delisted = first_delisting(batch)
    if retired is not None:
        delisted = retired.unionByName(delisted).groupBy("_dt_ticker").agg(F.min("_delisted_at").alias("_delisted_at"))
    delisted = stored(delisted, f"{state}/retired/{version}")
    staged = staged_rows(batch, delisted)
    new_master = merge_drops(staged, master)
    new_hist = extend_history(hist, staged)
    gone = batch.filter((F.col("sheet") == DELISTED)
                        & (F.col("drop_time") == batch.select(F.max("drop_time")).scalar()))
    new_master.write.mode("overwrite").parquet(f"{state}/master/{version}")
    new_hist.write.mode("overwrite").parquet(f"{state}/history/{version}")
    conform(spark.read.parquet(f"{state}/master/{version}"), gone).write.mode("overwrite") \
        .parquet(f"{state}/conformed/{version}")
    applied = _applied(spark, state)
    CommitLog(spark, state).add({"version": version, "applied": [*applied, version]})


def _applied(spark: SparkSession, state: str) -> list[str]:
    """The drop times in the current state, oldest first."""
    last = CommitLog(spark, state).latest()
    return last[1]["applied"] if last else []


def _current_version(spark: SparkSession, state: str) -> str | None:
    last = CommitLog(spark, state).latest()
    return last[1]["version"] if last else None


def run_master_job(spark: SparkSession, rows: DataFrame, state: str) -> DataFrame:
    """Apply every drop of ``rows`` that isn't applied yet, in the order of their times, and log the changes.

    Each drop is staged, merged, retired, versioned and conformed against the
    state the previous drop left, and writes its own version (the master list
    once per drop). A drop that arrives late takes its place: the state returns
    to the version before it, and it and all later drops are applied, which
    ``rows`` must hold. A rerun applies nothing twice. Returns the change log of
    the versions the applied drops opened, with the drop that opened each.
    """
    applied = _applied(spark, state)
    times = sorted(r[0] for r in rows.select("drop_time").distinct().collect() if r[0])  # one row per drop file
    stamp = lambda t: t.strftime("%Y%m%d%H%M%S")
    new = [t for t in times if stamp(t) not in applied]
    if not new:
        return spark.createDataFrame([], "ticker_symbol string, security_type string, start_dt timestamp_ntz, "
                                         "end_dt timestamp_ntz, mark string, security_status string, name string, "
                                         "drop_time timestamp_ntz")
    before = [version for version in applied if version < stamp(new[0])]
    again = [t for t in times if t >= new[0]]
    if missing := set(applied[len(before):]) - {stamp(t) for t in again}:
        raise ValueError(f"drops after a late one are needed to apply it: {sorted(missing)}")
    if len(before) < len(applied):
        CommitLog(spark, state).add({"version": before[-1] if before else None, "applied": before})
    # one pass over all rows puts each drop into a folder of its own, so a drop reads only its rows
    some = rows.filter(F.col("drop_time") >= ntz(again[0])).withColumn("drop", F.date_format("drop_time", "yyyyMMddHHmmss"))
    delivered = stored(some, f"{state}/delivered/{uuid.uuid4().hex}", partition_by=["drop"])
    for t in again:
        apply_drops(spark, delivered.filter(F.col("drop") == stamp(t)).drop("drop"), state, stamp(t))
    log = history.change_log(spark.read.parquet(f"{state}/history/{stamp(again[-1])}"), KEYS)
    if before:
        log = log.filter(F.col("drop_time") > ntz(dt.datetime.strptime(before[-1], "%Y%m%d%H%M%S")))
    return log.select(*KEYS, "start_dt", "end_dt", "mark", "security_status", "name", "drop_time")


def security_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end processing of every new drop; returns the change log written along the way."""
    return run_master_job(spark, drops(spark, data_dir), work_path(spark, "security_master_job"))
