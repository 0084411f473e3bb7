"""Loading an offset/limit REST resource into the lake, and auditing the load.

``api_pages`` is the endpoint's recorded responses, one row per request. The
answer to a page request is its latest successful response. Live endpoints
are read with :func:`lakeforge.sources.paged_api.read_paged_api`, which gives
responses of the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.lineage import row_id
from lakeforge.operators import loads
from lakeforge.operators import pages as P
from lakeforge.operators.validation import file_stats
from lakeforge.session import ensure_utc, new_work_dir
from lakeforge.sources.tables import read_table

RESPONSES = "api_pages"
SNAPSHOT = "name_snapshot"
RECORD_COLUMNS = ["resource", "name", "url", "page_offset", "position", "_load_id"]
RECORD_SCHEMA = "resource string, name string, url string, page_offset bigint, position int, _load_id string, _row_id string"
DEFAULT_LOAD_ID = "L1"
DATASET = "api"
SHOWN_FILES = 1000  # printed one by one; their sums cover all


def _responses(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, RESPONSES)


@dataclass
class ApiLoadReport:
    """Where a load wrote, and the loaded records."""

    path: str
    records: DataFrame


def api_to_lake_job(responses: DataFrame, lake_root: str, dataset: str, load_id: str,
                    page_size: int = 100) -> ApiLoadReport:
    """Replace each resource's records in the table ``<lake_root>/<dataset>/records`` and record the load.

    Only the resources in ``responses`` are replaced, also by an empty listing;
    :func:`loaded_records` reads the table as it then is. The report's path holds the rows of this load.
    """
    spark = responses.sparkSession
    records = P.read_resource(responses, page_size)
    rows = records.select(*RECORD_COLUMNS[:-1], F.lit(load_id).alias("_load_id"),
                          row_id(load_id, "resource", "page_offset", "position").alias("_row_id"))
    path = loads.replace_groups(rows, responses.select("resource").distinct(), "resource", lake_root, dataset, "records", load_id)
    written = spark.read.schema(rows.schema).parquet(path)
    return ApiLoadReport(path, written.select(*RECORD_COLUMNS))


def loaded_records(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """Each resource's records as its latest load left them."""
    return loads.read_groups(spark, RECORD_SCHEMA, "resource", lake_root, dataset, "records").select(*RECORD_COLUMNS)


def load_responses(spark: SparkSession, root: str, lake: str) -> ApiLoadReport:
    """Load all recorded responses into the lake at ``lake``."""
    return api_to_lake_job(_responses(spark, root), lake, DATASET, DEFAULT_LOAD_ID)


def _load(spark: SparkSession, root: str) -> ApiLoadReport:
    return load_responses(spark, root, new_work_dir(spark, "api_load"))


def api_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Records of every page read from offset 0 up to the first page's total, as loaded."""
    return _load(spark, root).records


def normalize_nested_pages(spark: SparkSession, root: str) -> DataFrame:
    """Parent table of page fields of the latest successful response per page."""
    return P.page_envelopes(_responses(spark, root))


def paged_read_without_total(spark: SparkSession, root: str) -> DataFrame:
    """Pages and records a reader gets when it stops at the first short page."""
    return P.read_until_short_page(_responses(spark, root))


def page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and final answer per requested page."""
    return P.page_coverage(_responses(spark, root))


def reconcile_api_names(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot names missing from the load, and loaded names absent from the snapshot."""
    loaded = P.read_resource(_responses(spark, root))
    return P.reconcile_names(loaded, read_table(spark, root, SNAPSHOT))


def api_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per resource and HTTP status: how often the endpoint failed or throttled."""
    return P.request_outcomes(_responses(spark, root))


def _text(column: str):
    return F.col(column).cast("string")


def audit_load(loaded: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per resource: row count, unique names, missing and extra names, sentinel, overall.

    The sentinel is each resource's smallest snapshot name by code point.
    All figures come from aggregations and joins over whole tables.
    """
    snap = snapshot.select("resource", "name").distinct()
    names = loaded.select("resource", "name")
    loaded_stats = names.groupBy("resource").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("name").alias("distinct_names"))
    snap_stats = snap.groupBy("resource").agg(F.count(F.lit(1)).alias("snapshot_names"),
                                               F.min("name").alias("sentinel"))
    diffs = P.reconcile_names(names, snap).groupBy("resource").agg(
        F.count_if(F.col("side") == "missing").alias("missing"),
        F.count_if(F.col("side") == "extra").alias("extra"))
    sentinel_found = (snap_stats.join(names.distinct(),
                                      (snap_stats["resource"] == names["resource"])
                                      & (snap_stats["sentinel"] == names["name"]), "left_semi")
                      .select("resource", F.lit(True).alias("sentinel_found")))
    per = (loaded_stats.join(snap_stats, "resource", "full_outer")
           .join(diffs, "resource", "left").join(sentinel_found, "resource", "left")
           .select("resource",
                   *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                     ("records", "distinct_names", "snapshot_names", "missing", "extra")],
                   F.coalesce("sentinel_found", F.lit(False)).alias("sentinel_found")))
    def check(name, observed, expected):
        return F.struct(F.lit(name).alias("check_name"), observed.alias("observed"),
                        expected.alias("expected"))
    checks = F.array(
        check("row_count", _text("records"), _text("snapshot_names")),
        check("unique_names", _text("distinct_names"), _text("records")),
        check("missing_names", _text("missing"), F.lit("0")),
        check("extra_names", _text("extra"), F.lit("0")),
        check("sentinel", F.when(F.col("sentinel_found"), "present").otherwise("absent"),
              F.lit("present")))
    rows = per.select("resource", F.inline(checks)).withColumn(
        "passed", F.col("observed") == F.col("expected"))
    overall = rows.groupBy("resource").agg(F.bool_and("passed").alias("passed")).select(
        "resource", F.lit("overall").alias("check_name"),
        F.when(F.col("passed"), "pass").otherwise("fail").alias("observed"),
        F.lit("pass").alias("expected"), "passed")
    return rows.unionByName(overall)


def load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the API resources, then validate the written dataset against the snapshot.

    Reports rows and bytes per written data file, the dataset's columns and
    the overall verdict.
    """
    report = _load(spark, root)
    written = spark.read.parquet(report.path)
    stats = file_stats(written)
    print("data files:")
    stats.orderBy("file_path").show(SHOWN_FILES, truncate=False)
    total = stats.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("file_bytes").alias("bytes")).first()
    print(f"{total['files']} data files with {total['rows'] or 0} rows and {total['bytes'] or 0} bytes")
    print(f"columns: {', '.join(written.columns)}")
    audit = audit_load(report.records, read_table(spark, root, SNAPSHOT))
    # Six rows per resource: computed once, then printed and returned.
    rows = audit.collect()
    verdict = all(r["passed"] for r in rows if r["check_name"] == "overall")
    print(f"load audit: {'pass' if verdict else 'fail'}")
    return spark.createDataFrame(rows, audit.schema)


# Expected-result SQL (DuckDB).
LATEST_PAGES_SQL = """
WITH latest AS (
  SELECT resource, page_offset, arg_max(body, requested_at) AS body
  FROM api_pages WHERE http_status = 200 GROUP BY resource, page_offset
), pages AS (
  SELECT resource, page_offset,
         CAST(json_extract(body, '$.count') AS BIGINT) AS count,
         json_extract_string(body, '$.next') AS next,
         json_extract_string(body, '$.previous') AS previous,
         CAST(json_extract(body, '$.results') AS STRUCT(name VARCHAR, url VARCHAR)[]) AS results
  FROM latest
)
"""

NORMALIZE_NESTED_PAGES_SQL = LATEST_PAGES_SQL + """
SELECT resource, page_offset, count, next, previous, CAST(len(results) AS INTEGER) AS results_count
FROM pages
"""

API_RECORDS_SQL = LATEST_PAGES_SQL + """
, wanted AS (
  SELECT p.resource, o.page_offset
  FROM pages p, LATERAL (SELECT unnest(range(0, greatest(coalesce(p.count, 0), 1), 100)) AS page_offset) o
  WHERE p.page_offset = 0
), recs AS (
  SELECT p.resource, p.page_offset, unnest(p.results) AS r,
         unnest(range(0, len(p.results))) AS position
  FROM pages p JOIN wanted w USING (resource, page_offset)
)
"""

API_TO_LAKE_SQL = API_RECORDS_SQL + """
SELECT resource, r.name AS name, r.url AS url, page_offset, CAST(position AS INTEGER) AS position,
       'L1' AS _load_id
FROM recs
"""

RECONCILE_API_NAMES_SQL = API_RECORDS_SQL + """
, loaded AS (SELECT DISTINCT resource, r.name AS name FROM recs),
snap AS (SELECT DISTINCT resource, name FROM name_snapshot)
SELECT resource, name, 'missing' AS side FROM (SELECT * FROM snap EXCEPT SELECT * FROM loaded)
UNION ALL
SELECT resource, name, 'extra' FROM (SELECT * FROM loaded EXCEPT SELECT * FROM snap)
"""

PAGE_COVERAGE_SQL = """
SELECT resource, page_offset, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE http_status <> 200) AS BIGINT) AS failed_attempts,
       bool_or(http_status = 200) AS successful,
       CAST(len(CAST(json_extract(arg_max(body, requested_at) FILTER (WHERE http_status = 200), '$.results') AS JSON[])) AS INTEGER) AS records,
       CAST(json_extract(arg_max(body, requested_at) FILTER (WHERE http_status = 200), '$.count') AS BIGINT) AS reported_count
FROM api_pages GROUP BY resource, page_offset
"""

PAGED_READ_WITHOUT_TOTAL_SQL = LATEST_PAGES_SQL + """
, sized AS (
  SELECT resource, page_offset // 100 AS idx, coalesce(len(results), 0) AS n
  FROM pages WHERE page_offset % 100 = 0
), steps AS (
  SELECT r.resource, i.idx, coalesce(s.n, 0) AS n
  FROM (SELECT DISTINCT resource FROM api_pages) r,
       LATERAL (SELECT unnest(range(0, (SELECT count(*) FROM api_pages) + 1)) AS idx) i
  LEFT JOIN sized s ON s.resource = r.resource AND s.idx = i.idx
), stop AS (SELECT resource, min(idx) AS stop FROM steps WHERE n < 100 GROUP BY resource)
SELECT s.resource, CAST(s.stop + 1 AS BIGINT) AS pages_read,
       CAST(s.stop * 100 + coalesce(z.n, 0) AS BIGINT) AS records,
       CAST(s.stop * 100 AS BIGINT) AS last_offset
FROM stop s LEFT JOIN sized z ON z.resource = s.resource AND z.idx = s.stop
"""


API_REQUEST_OUTCOMES_SQL = """
SELECT resource, http_status, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT page_offset) AS BIGINT) AS pages,
       ROUND(COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY resource), 4) AS share
FROM api_pages GROUP BY resource, http_status
"""
