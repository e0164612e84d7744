"""HR API feeds: page archive, record archive, flattening, validation and replay.

``feed_pages`` holds one row per API page as fetched: the feed name, the load
(batch) time, the page number, the URL, the record count the API declared and
the raw JSON ``{"d": {"results": [...], "__count": "n", "__next": url}}``.

Everything downstream reads this archive, so rebuilding a cleaned table never
calls the API again. A page fetched again with identical content in a later
load counts once, at its earliest load, wherever records are cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions import dates, nested, text
from stratum.operators import quality, relational
from stratum.session import work_path
from stratum.sources.tables import read_table, stored

PAGE_SCHEMA = "struct<d:struct<results:array<string>,__count:string,__next:string>>"
STAFF_FIELDS = {  # record key -> column
    "userId": "user_id", "personIdExternal": "person_id", "firstName": "first_name", "lastName": "last_name",
    "hireDate": "hire_raw", "originalStartDate": "original_start_raw", "issuedDates": "issued_raw",
    "nationality": "nationality", "passportId": "passport_id", "costCenterCode": "cost_center_code",
    "coachDescriptor": "coach_descriptor", "emplStatus": "empl_status", "isContingentWorker": "contingent_raw",
}
STAFF_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in STAFF_FIELDS])
STAFF_COLUMNS = ["user_id", "person_id", "first_name", "last_name", "hire_date", "original_start_date",
                 "nationality", "passport_id", "cost_center_code", "coach_descriptor", "status", "contingent",
                 "load_time"]
LENGTH_DEFAULT = 256
LENGTH_LIMITS = {"passport_id": 512, "coach_descriptor": 1024}
LENGTH_EXEMPT = ("first_name", "last_name")
KEY_PATH = {"staff": "$.userId", "education": "$.userId", "certification": "$.person.id"}

CERT_SCHEMA = ("struct<person:struct<id:string>,certificates:array<struct<issued:string,expires:string,"
               "score:string,kind:struct<code:string,name:string>>>>")
EDU_SCHEMA = ("struct<userId:string,educations:struct<results:array<struct<firstYearAttended:string,"
              "lastYearAttended:string,degree:string,isHighest:string,school:struct<id:string,name:string>,"
              "country:string,degreeDate:string,fieldOfStudy:string>>>>")
EDU_FIELDS = ["first_year", "last_year", "degree", "is_highest", "school_id", "school_name", "country",
              "degree_date", "field_of_study"]


# --------------------------------------------------------------------------- pages and records

def feed_pages(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "feed_pages")
    return pages.filter(F.col("feed") == feed) if feed else pages


def with_results(pages: DataFrame) -> DataFrame:
    """Add ``results``: the page's records as JSON texts (empty when absent)."""
    parsed = F.from_json("response_data", PAGE_SCHEMA)
    return pages.withColumn("results", F.coalesce(parsed["d"]["results"], F.array().cast("array<string>")))


def pages_once(pages: DataFrame) -> DataFrame:
    """Drop pages fetched again with identical URL and content; the earliest load keeps it."""
    w = Window.partitionBy("feed", "query_url", F.sha2("response_data", 256)).orderBy("batch_time", "page_id")
    return pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def records(pages: DataFrame) -> DataFrame:
    """One row per record: page columns plus 1-based ``position`` and ``record_json``."""
    return with_results(pages).select("page_id", "feed", "batch_time", "page_num", "query_url",
                                      F.posexplode("results").alias("position", "record_json")) \
        .withColumn("position", (F.col("position") + 1).cast("int"))


def record_key(feed_col: str = "feed", json_col: str = "record_json") -> Column:
    expr = None
    for feed, path in KEY_PATH.items():
        k = F.when(F.col(feed_col) == feed, F.get_json_object(F.col(json_col), path))
        expr = k if expr is None else F.coalesce(expr, k)
    return expr


def archive_pages(pages: DataFrame) -> DataFrame:
    """The page archive: one row per fetched page with its load time, record count, URL and unchanged response text."""
    return with_results(pages).select(
        "page_id", "feed", F.col("page_num").alias("page_index"), F.col("batch_time").alias("create_time"),
        F.size("results").cast("int").alias("response_object_count"), "query_url", F.col("response_data").alias("payload"))


def pages_from_archive(archive: DataFrame) -> DataFrame:
    """Pages in the shape of the fetched feed, rebuilt from the page archive (for replay without the API)."""
    return archive.select("page_id", "feed", F.col("create_time").alias("batch_time"),
                          F.col("page_index").alias("page_num"), "query_url",
                          F.col("response_object_count").alias("object_count"), F.col("payload").alias("response_data"))


def archive_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched page archived by load date before any transform (refetched pages stay: another load)."""
    path = work_path(spark, "archive_feed_pages")
    archive = archive_pages(feed_pages(spark, data_dir))
    write_by_load_date(archive, "create_time", path)
    return spark.read.parquet(path).select(*archive.columns)


def write_by_load_date(archive: DataFrame, time: str, path: str) -> None:
    """Write an archive as compressed Parquet, one folder per load date and few files in each.

    Only the dates in ``archive`` are replaced, so a later load leaves earlier ones untouched.
    """
    dated = archive.withColumn("load_date", F.to_date(time)).hint("rebalance", "load_date")  # large dates are still split
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("load_date").parquet(path))


def records_before(pages: DataFrame) -> DataFrame:
    """``page_id`` and how many records of its feed precede each page in order of load time and page.

    Totals run over load days, and over the pages within a day, so no task sees a whole feed.
    """
    sizes = with_results(pages).select("feed", "page_id", "batch_time", F.to_date("batch_time").alias("_day"), F.size("results").alias("_n"))
    days = sizes.groupBy("feed", "_day").agg(F.sum("_n").alias("_n"))
    earlier_days = F.sum("_n").over(Window.partitionBy("feed").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("feed", "_day", F.coalesce(earlier_days, F.lit(0)).alias("_earlier"))
    within = F.sum("_n").over(Window.partitionBy("feed", "_day").orderBy("batch_time", "page_id").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.withColumn("_within", F.coalesce(within, F.lit(0))).join(days, ["feed", "_day"]).select(
        "page_id", (F.col("_earlier") + F.col("_within")).alias("records_before"))


def archive_records(pages: DataFrame) -> DataFrame:
    """The record archive: one row per record, numbered per feed in load order.

    A record's number follows from its place in the page and the counts of earlier pages, so the
    record texts are neither sorted nor stored for it.
    """
    comment = F.when(F.coalesce(record_key(), F.lit("")) == "", F.lit("key is null"))
    numbered = records(pages).withColumn("comment", comment).join(records_before(pages), "page_id")
    return numbered.select("feed", (F.col("records_before") + F.col("position")).alias("record_id"), "page_id", "batch_time",
                           "page_num", "position", "record_json", "comment")


def archive_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_records(feed_pages(spark, data_dir))


# --------------------------------------------------------------------------- feed specs

@dataclass(frozen=True)
class FeedSpec:
    """How the records of one API feed land in a cleaned table.

    ``fields`` maps top-level record keys to raw text columns. Output columns
    are built from those: ``text`` columns are copied with missing or JSON
    null as ``''``, ``dates`` (output -> raw) take the display form of mixed
    date texts, ``recodes`` (output -> (raw, mapping)) replace flag values,
    unknown ones becoming ``''``. ``columns`` gives the output order, with
    ``load_time`` (the page's batch time) wherever it is listed.

    Checks: ``required`` (output name -> raw column) lists fields that must not
    be missing, JSON null or empty; a record failing it is reported and still
    loaded. Every output text column except ``length_exempt`` must be at most
    ``length_limits.get(c, length_default)`` characters; a record failing that
    is reported and removed. ``key_column`` is the exception records' unique
    code.
    """

    feed: str
    fields: Mapping[str, str]
    columns: Sequence[str]
    text: Sequence[str] = ()
    dates: Mapping[str, str] = field(default_factory=dict)
    recodes: Mapping[str, tuple[str, Mapping[str, str]]] = field(default_factory=dict)
    required: Mapping[str, str] = field(default_factory=dict)
    length_default: int = 256
    length_limits: Mapping[str, int] = field(default_factory=dict)
    length_exempt: Sequence[str] = ()
    key_column: str = "user_id"
    shift_hours: int = 8

    @property
    def text_columns(self) -> list[str]:
        return [c for c in self.columns if c != "load_time"]


def flatten_feed(pages: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records of the spec's feed (refetched pages once) as raw text columns; missing keys stay NULL."""
    recs = records(pages_once(pages.filter(F.col("feed") == spec.feed)))
    schema = T.StructType([T.StructField(k, T.StringType()) for k in spec.fields])
    parsed = recs.withColumn("_r", F.from_json("record_json", schema))
    return parsed.select("page_id", "position", "batch_time",
                         *[F.col("_r").getField(k).alias(v) for k, v in spec.fields.items()])


def clean_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Output columns of the spec, plus ``blank_fields`` from the required test on the raw values."""
    built: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit("")) for c in spec.text}
    built.update({c: dates.parse_mixed_date(src, spec.shift_hours) for c, src in spec.dates.items()})
    built.update({c: text.recode(src, m, "") for c, (src, m) in spec.recodes.items()})
    built["load_time"] = F.col("batch_time")
    blanks = [F.when(F.coalesce(F.col(src), F.lit("")) == "", F.lit(name)) for name, src in spec.required.items()]
    blank_fields = F.concat_ws(",", F.array_compact(F.array(*blanks))) if blanks else F.lit("")
    return raw.select("page_id", "position", "batch_time", *[built[c].alias(c) for c in spec.columns],
                      blank_fields.alias("blank_fields"))


def ingest_feed(pages: DataFrame, spec: FeedSpec) -> DataFrame:
    """Flattened, cleaned records of one feed with their ``blank_fields`` and ``long_fields`` lists."""
    clean = clean_feed(flatten_feed(pages, spec), spec)
    return quality.check_length(clean, spec.text_columns, spec.length_default, spec.length_limits,
                                spec.length_exempt)


def loadable(checked: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows that load: those with no over-long text, in the spec's column order."""
    return checked.filter(F.col("long_fields") == "").select(*spec.columns)


def feed_exceptions(checked: DataFrame, spec: FeedSpec) -> DataFrame:
    """Exception records: one per record and failing rule, with the cleaned row as JSON."""
    return quality.quarantine(
        checked, {"Field_Null_Value": "blank_fields", "Field_Length_Excess": "long_fields"}, spec.columns,
        F.col(spec.key_column), F.to_date("batch_time"), spec.feed, keep=["page_id", "position"])


# --------------------------------------------------------------------------- staff

STAFF_SPEC = FeedSpec(
    feed="staff", fields=STAFF_FIELDS, columns=STAFF_COLUMNS,
    text=["user_id", "person_id", "first_name", "last_name", "nationality", "passport_id", "cost_center_code",
          "coach_descriptor"],
    dates={"hire_date": "hire_raw", "original_start_date": "original_start_raw"},
    recodes={"status": ("empl_status", text.ACTIVE_INACTIVE), "contingent": ("contingent_raw", text.YES_NO)},
    required={"user_id": "user_id", "person_id": "person_id", "hire_date": "hire_raw",
              "cost_center_code": "cost_center_code", "nationality": "nationality"},
    length_default=LENGTH_DEFAULT, length_limits=LENGTH_LIMITS, length_exempt=LENGTH_EXEMPT)


def staff_raw(pages: DataFrame) -> DataFrame:
    """Staff records of de-duplicated pages, flattened to named text columns (missing stays NULL)."""
    return flatten_feed(pages, STAFF_SPEC)


def staff_checked(pages: DataFrame) -> DataFrame:
    """Cleaned staff records with their blank and over-long field lists."""
    return ingest_feed(pages, STAFF_SPEC)


def staff_loadable(checked: DataFrame) -> DataFrame:
    return loadable(checked, STAFF_SPEC)


def staff_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned staff table: records with over-long text are removed, blank ones stay.

    The load archives pages and records first and stores the exceptions beside the table.
    """
    path = work_path(spark, "staff_feed_ingest")
    load_staff(spark, data_dir, f"{path}/staff", f"{path}/exceptions", f"{path}/pages", f"{path}/records")
    return spark.read.parquet(f"{path}/staff")


def staff_required_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff records with blank required fields (they are still loaded)."""
    c = staff_checked(feed_pages(spark, data_dir, "staff"))
    return c.filter(F.col("blank_fields") != "").select("page_id", "position", "user_id", "blank_fields")


def staff_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff records with over-long text (they are removed from the load)."""
    c = staff_checked(feed_pages(spark, data_dir, "staff"))
    return c.filter(F.col("long_fields") != "").select("page_id", "position", "user_id", "long_fields")


def staff_exceptions(checked: DataFrame) -> DataFrame:
    return feed_exceptions(checked, STAFF_SPEC)


def staff_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception records of the staff feed, one per record and rule type, stored with the rows that load."""
    path = work_path(spark, "staff_quarantine")
    load_staff(spark, data_dir, f"{path}/staff", f"{path}/exceptions")
    return spark.read.parquet(f"{path}/exceptions").select("page_id", "position", "exception_type", "unique_code", "create_date", "api_name",
                     "exception_field", "exception_data")


def load_staff(spark: SparkSession, data_dir: str, clean_path: str, exception_path: str,
               page_archive_path: str | None = None, record_archive_path: str | None = None) -> None:
    """The staff load: archive pages and records first, then cleaned rows and exceptions from one cached read.

    The cleaned table is replaced in full; exceptions are appended.
    """
    pages = feed_pages(spark, data_dir, "staff")
    if page_archive_path:
        write_by_load_date(archive_pages(pages), "create_time", page_archive_path)
    if record_archive_path:
        write_by_load_date(archive_records(pages), "batch_time", record_archive_path)
    checked = staff_checked(pages).persist()
    try:
        staff_loadable(checked).write.mode("overwrite").parquet(clean_path)
        staff_exceptions(checked).write.mode("append").parquet(exception_path)
    finally:
        checked.unpersist()


def replay_staff_load(spark: SparkSession, data_dir: str, load_day=None) -> DataFrame:
    """The cleaned staff table of one past load, rebuilt from that day's archived pages only and stored in full."""
    pages = feed_pages(spark, data_dir, "staff")
    day = F.lit(load_day) if load_day is not None else pages.select(F.max(F.to_date("batch_time"))).scalar()
    rows = staff_loadable(staff_checked(pages.filter(F.to_date("batch_time") == day)))
    return stored(rows, work_path(spark, "replay_staff_load"))


def parse_staff_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and display-form hire dates and issued-date lists of every staff record."""
    raw = staff_raw(feed_pages(spark, data_dir, "staff"))
    return raw.select("page_id", "position", "hire_raw", dates.parse_mixed_date("hire_raw").alias("hire_date"),
                      "issued_raw", dates.parse_date_list("issued_raw").alias("issued_dates"))


# --------------------------------------------------------------------------- certification

def certificate_rows(pages: DataFrame) -> DataFrame:
    recs = records(pages_once(pages.filter(F.col("feed") == "certification")))
    return recs.withColumn("_r", F.from_json("record_json", CERT_SCHEMA))


def parse_certificate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and display-form issue and expiry dates of every certificate element."""
    rows = certificate_rows(feed_pages(spark, data_dir))
    certs = rows.select("page_id", "position", F.posexplode("_r.certificates").alias("i", "c"))
    return certs.select("page_id", "position", (F.col("i") + 1).cast("int").alias("cert_index"),
                        F.col("c.issued").alias("issued_raw"), dates.parse_epoch_date("c.issued").alias("issued"),
                        F.col("c.expires").alias("expires_raw"),
                        dates.parse_epoch_date("c.expires").alias("expires"))


def certification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The certification table, replaced in full."""
    return stored(certifications(spark, data_dir), work_path(spark, "certification_ingest"))


def certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and certificate; a person without certificates keeps one empty row."""
    rows = certificate_rows(feed_pages(spark, data_dir)).withColumnRenamed("batch_time", "load_time")
    certs = nested.explode_children(rows, "_r.person.id", "_r.certificates", "c", keep=["load_time"],
                                    key_col="person_id")
    return certs.select("person_id", F.col("c.kind.code").alias("kind_code"),
                        F.col("c.kind.name").alias("kind_name"), F.col("c.score").alias("score"),
                        dates.parse_epoch_date("c.issued").alias("issued"),
                        dates.parse_epoch_date("c.expires").alias("expires"), "load_time")


# --------------------------------------------------------------------------- education

def education_entries(pages: DataFrame) -> DataFrame:
    recs = records(pages_once(pages.filter(F.col("feed") == "education")))
    r = recs.withColumn("_r", F.from_json("record_json", EDU_SCHEMA))
    uid = F.col("_r.userId")
    r = r.filter(uid.isNotNull() & (uid != "")).select(uid.alias("worker_id"),
                                                       F.col("_r.educations.results").alias("eds"))
    def e(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    highest = text.recode(F.col("x.isHighest"), text.TRUE_FALSE, "")
    return r.select("worker_id", F.explode_outer("eds").alias("x")).select(
        "worker_id", F.col("x").isNotNull().alias("_has"),
        e(F.col("x.firstYearAttended")).alias("first_year"), e(F.col("x.lastYearAttended")).alias("last_year"),
        e(F.col("x.degree")).alias("degree"), highest.alias("is_highest"),
        e(F.col("x.school.id")).alias("school_id"), e(F.col("x.school.name")).alias("school_name"),
        e(F.col("x.country")).alias("country"), e(F.col("x.degreeDate")).alias("degree_date"),
        e(F.col("x.fieldOfStudy")).alias("field_of_study"))


def education_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per worker, each education field comma-joined in one shared order."""
    ent = education_entries(feed_pages(spark, data_dir))
    workers = ent.select("worker_id").distinct()
    real = ent.filter("_has").drop("_has").distinct()
    year = F.col("last_year").try_cast("int")
    out = relational.ordered_concat(real, "worker_id", [year.isNull(), year], EDU_FIELDS)
    return workers.join(out, "worker_id", "left").select(
        "worker_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EDU_FIELDS])


# --------------------------------------------------------------------------- discovery and audit

def record_fields(pages: DataFrame) -> DataFrame:
    """(feed, field, JSON type) for every top-level key of every record."""
    recs = records(pages).select("feed", F.from_json("record_json", "map<string,variant>").alias("m"))
    kv = recs.select("feed", F.explode("m").alias("field", "value"))
    t = F.schema_of_variant("value")
    kind = F.when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(2)) \
        .when(F.is_variant_null("value"), F.lit(0)).otherwise(F.lit(1))
    return kv.select("feed", "field", kind.alias("_kind"))


def discover_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key seen in each feed's records: nested, scalar or always null, and how often present."""
    f = record_fields(feed_pages(spark, data_dir))
    g = f.groupBy("feed", "field").agg(F.max("_kind").alias("_k"), F.count(F.lit(1)).alias("records_with_key"))
    kind = F.when(F.col("_k") == 2, F.lit("nested")).when(F.col("_k") == 0, F.lit("null")).otherwise(F.lit("scalar"))
    return g.select("feed", "field", kind.alias("kind"), "records_with_key")


def landing_schema(fields: DataFrame) -> DataFrame:
    """All-text landing schema: one string column per discovered key, nested keys kept as JSON text."""
    return fields.select("feed", "field", text.snake_case("field").alias("column_name"),
                         F.lit("string").alias("data_type"))


def feed_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed landed in a table of its own with one text column per record key; returns the tables' contents.

    A missing key and a JSON null land as ''; nested values as JSON text. ``values`` lists a record's
    texts in the order of the key names. The keys of a feed are its schema, the only thing that
    reaches the driver.
    """
    path = work_path(spark, "feed_landing_tables")
    pages = feed_pages(spark, data_dir)
    keys: dict[str | None, list[str]] = {}
    for feed, field_name in record_fields(pages).select("feed", "field").distinct().collect():
        keys.setdefault(feed, []).append(field_name)
    contents = records(pages).select("feed", "page_id", "position", F.lit(None).cast("array<string>").alias("values")).limit(0)
    for number, (feed, names) in enumerate(keys.items()):
        values = F.from_json("record_json", "map<string,string>")
        rows = records(pages.filter(F.col("feed").eqNullSafe(feed))).withColumn("_m", values)
        columns = [F.coalesce(F.try_element_at("_m", F.lit(name)), F.lit("")).alias(name) for name in sorted(names)]
        table = stored(rows.select(F.struct("page_id", "position").alias("_record"), *columns), f"{path}/{number}-{feed}")
        contents = contents.unionByName(table.select(
            F.lit(feed).alias("feed"), "_record.page_id", "_record.position",
            F.array(*[F.col("`" + name.replace("`", "``") + "`") for name in sorted(names)]).alias("values")))
    return contents


def normalize_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snake-case column name of every record key per feed, flagging names that collide."""
    keys = record_fields(feed_pages(spark, data_dir)).select("feed", F.col("field").alias("source_key")).distinct()
    named = keys.withColumn("column_name", text.snake_case("source_key"))
    w = Window.partitionBy("feed", "column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1) \
        .select("feed", "source_key", "column_name", "collides")


def feed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared, fetched and refetched counts per feed and load day."""
    pages = with_results(feed_pages(spark, data_dir)).select(
        "feed", "query_url", "batch_time", "object_count", F.size("results").alias("_records"),
        F.sha2("response_data", 256).alias("_content"))
    first = F.min("batch_time").over(Window.partitionBy("feed", "query_url", "_content"))
    pages = pages.withColumn("_refetch", first < F.col("batch_time"))
    return quality.load_audit(pages, ["feed", F.to_date("batch_time").alias("load_date")],
                              F.col("object_count"), F.col("_records"), F.col("_refetch"))
