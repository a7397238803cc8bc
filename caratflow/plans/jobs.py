"""End-to-end jobs that write their outputs.

Each job takes the input folder and an output folder (shared storage), runs
its plan and writes everything it promises; most return a DataFrame over
what they wrote.  They are the entry points a scheduler runs; the functions
in :mod:`caratflow.plans.queries` are their lazy, side-effect-free cores.
"""
from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.operators import catalog, dimensions, geo, marts, profile, quality, sales, schema
from caratflow.plans.crawl import Crawl, run_product_crawl
from caratflow.plans.star import Star, as_of_column
from caratflow.session import apply_job_conf, new_run_dir
from caratflow.sources import crawl_files, event_lines, files
from caratflow.sources.tables import ShopTables

STAR_DIMENSIONS = ["dim_date", "dim_customer", "dim_store", "dim_location", "dim_color", "dim_metal",
                   "dim_product", "dim_stone"]
FACT_KEYS = {"date_id": "dim_date", "customer_id": "dim_customer", "store_id": "dim_store", "location_id": "dim_location",
             "product_id": "dim_product", "color_id": "dim_color", "metal_id": "dim_metal", "stone_id": "dim_stone"}


# ------------------------------------------------------------------ star schema

def publish_star_schema(spark: SparkSession, data_dir: str, out_dir: str, database: str = "shop_star",
                        as_of: _dt.datetime | None = None, fail_on_check: bool = False,
                        events: DataFrame | None = None, merge: bool = False) -> DataFrame:
    """Build and publish the eight dimensions, the sales fact (partitioned
    by month), both marts, the check report and the checkout lines set aside
    (``checkout_rejects``), all from one set of inputs.

    Dimensions are published first and the fact and marts are built from the
    published tables, so every fact key refers to a published row.  Each
    table is replaced atomically; rerunning republishes identical tables.
    ``events`` stand in for the folder's own.  With ``merge``, sales join those
    that the published fact already holds, as in :func:`merge_fact_sales`.
    Returns the published fact (without its partition column).
    """
    dims, fact = publish_dimensions_and_fact(Star(spark, data_dir, events, as_of), out_dir, database, merge)
    for name, mart in {
            "revenue_analysis": marts.revenue_analysis(fact, dims["dim_date"], dims["dim_store"], dims["dim_location"]),
            "product_performance": marts.product_performance(fact, dims["dim_product"], dims["dim_color"], dims["dim_metal"],
                                                             dims["dim_stone"])}.items():
        files.publish_table(mart, f"{database}.{name}", out_dir)
    check_published_star(spark, out_dir, database, fail_on_check)
    return fact


def publish_dimensions_and_fact(s: Star, out_dir: str, database: str, merge: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the star without its marts; return the published dimensions by name, and the fact.

    Page options, listings and earliest checkouts are stored once, and all tables that need them read them there.
    """
    def pub(df: DataFrame, table: str, partition_by=None) -> DataFrame:
        files.publish_table(df, f"{database}.{table}", out_dir, partition_by)
        return s.spark.table(f"{database}.{table}")

    color, metal, stone = s.kept_options
    plans = {"dim_date": s.dim_date, "dim_customer": s.dim_customer, "dim_store": s.dim_store, "dim_color": color,
             "dim_metal": metal, "dim_product": dimensions.dim_product(s.kept_picked), "dim_stone": stone}
    dims = {name: pub(df, name) for name, df in plans.items()}
    pub(sales.checkout_rejects(s.checkout_lines), "checkout_rejects")
    bridge = pub(s.bridge, "ip_location_bridge")
    dims["dim_location"] = pub(dimensions.dim_location(bridge), "dim_location")
    staged = sales.staged_sales(s.kept_earliest, s.kept_picked, dims["dim_color"], dims["dim_metal"],
                                dims["dim_stone"], s.rates)
    fact = sales.fact_sales(staged, bridge, s.as_of)
    if merge and s.spark.catalog.tableExists(f"{database}.fact_sales"):
        fact = sales.merge_fact_sales(s.spark.table(f"{database}.fact_sales"), fact, s.as_of)
    return dims, pub(files.with_month(fact), "fact_sales", ["year_month"]).select(*sales.FACT_COLUMNS)


def check_published_star(spark: SparkSession, out_dir: str, database: str = "shop_star",
                         fail_on_check: bool = False) -> DataFrame:
    """Check the published tables of a star as they are stored, and publish the ``check_report``.

    The declared suite comes first, then the fact's keys against their dimensions.
    """
    tables = {name: spark.table(f"{database}.{name}") for name in STAR_DIMENSIONS}
    fact = tables["fact_sales"] = spark.table(f"{database}.fact_sales").select(*sales.FACT_COLUMNS)
    report = quality.run_checks(tables, quality.star_suite({k: v.columns for k, v in tables.items()})).unionByName(
        quality.check_relationships("fact_sales", fact, {key: tables[dim] for key, dim in FACT_KEYS.items()}))
    files.publish_table(report, f"{database}.check_report", out_dir)
    report = spark.table(f"{database}.check_report")
    if fail_on_check and (failed := report.filter("failures > 0").count()):
        raise RuntimeError(f"{failed} data checks failed; see {database}.check_report")
    return report


def reconcile_sales_load(spark: SparkSession, data_dir: str, out_dir: str, database: str = "shop_star") -> DataFrame:
    """Account for every checkout line in the published fact as it is stored.

    Publishes ``sales_reconciliation``, one row per line, and writes the number of lines
    per outcome as a CSV report.
    """
    lines = sales.reconcile_sales_load(Star(spark, data_dir).checkout_lines, spark.table(f"{database}.fact_sales"))
    found = replace_published_table(spark, lines, f"{database}.sales_reconciliation", out_dir)
    files.write_csv_report(found.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines")), f"{out_dir}/sales_outcomes")
    return found


def sale_option_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Option elements of sold lines that match no option of the product's listing.

    Writes them, and a CSV report of the number of all elements and the unmatched share.
    """
    s = Star(spark, data_dir)
    found = sales.checkout_options(s.earliest, s.picked)
    found.write.mode("overwrite").partitionBy("matched").parquet(f"{out_dir}/checkout_options")
    found = spark.read.schema(found.schema).parquet(f"{out_dir}/checkout_options")
    unmatched = F.count_if(~F.col("matched"))
    files.write_csv_report(found.agg(F.count(F.lit(1)).alias("elements"), unmatched.alias("unmatched"),
                                     F.try_divide(unmatched, F.count(F.lit(1))).alias("unmatched_share")),
                           f"{out_dir}/option_match")
    return found.filter("not matched").drop("matched")


def load_landed_sales(spark: SparkSession, data_dir: str, out_dir: str, database: str = "shop_star",
                      as_of: _dt.datetime | None = None) -> DataFrame:
    """Load newly landed event lines and merge their sales into the published star.

    Landed events are kept under ``out_dir/landed_events``, each line once however
    often the job runs; lines that are no event are published as ``rejected_lines``.
    The star is then published from the stored and the landed events together.
    """
    tables = ShopTables(spark, data_dir)
    apply_job_conf(spark)
    folder = f"{out_dir}/landed_events"
    landed = event_lines.landed_events(tables.event_lines)
    stored = files.read_stored(spark, folder)
    if stored is not None:
        landed = landed.join(stored.select("event_id"), "event_id", "left_anti")
    landed.write.mode("append").parquet(folder)
    rejected = event_lines.split_malformed_lines(tables.event_lines).filter("not good").drop("good")
    files.publish_table(rejected, f"{database}.rejected_lines", out_dir)
    events = tables.shop_events.unionByName(spark.read.parquet(folder))
    return publish_star_schema(spark, data_dir, out_dir, database, as_of, events=events, merge=True)


def publish_crawled_products(spark: SparkSession, data_dir: str, out_dir: str, database: str = "shop_star") -> DataFrame:
    """Run the product crawl and publish ``dim_product`` and ``dim_stone`` with its listings.

    A listing that the crawl files hold already is not replaced.
    """
    crawled = run_product_crawl(spark, data_dir, f"{out_dir}/crawl")
    stored = crawl_files.load_product_files(ShopTables(spark, data_dir).crawl_files)
    new = crawled.join(stored.select("product_id", "suffix"), ["product_id", "suffix"], "left_anti")
    star = Star(spark, data_dir, listings=stored.unionByName(new, allowMissingColumns=True))
    files.publish_table(star.dim_product, f"{database}.dim_product", out_dir)
    files.publish_table(star.dim_stone, f"{database}.dim_stone", out_dir)
    return spark.table(f"{database}.dim_product")


def merge_fact_sales(spark: SparkSession, table: str, incoming: DataFrame, as_of: _dt.datetime,
                     out_dir: str) -> DataFrame:
    """Upsert ``incoming`` fact rows into the published fact ``table``.

    The merged result is written completely before the table is repointed,
    so a failed run leaves the stored fact intact.  One writer at a time.
    """
    existing = spark.table(table).select(*sales.FACT_COLUMNS)
    merged = sales.merge_fact_sales(existing, incoming, as_of_column(as_of))
    files.publish_table(files.with_month(merged), table, out_dir, ["year_month"])
    return spark.table(table).select(*sales.FACT_COLUMNS)


def replace_published_table(spark: SparkSession, df: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Publish ``df`` as ``table`` (replacing any earlier version) and read it back."""
    files.publish_table(df, table, out_dir)
    return spark.table(table)


# ------------------------------------------------------------------ geolocation

def enrich_ip_locations(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Geolocate the visitor addresses not yet stored under ``out_dir``.

    Writes ``locations`` (appending new addresses only) and ``errors``
    (ip_address, error_message).  Returns the stored locations.
    """
    apply_job_conf(spark)
    t = ShopTables(spark, data_dir)
    ips = geo.distinct_ips(t.shop_events)
    loc_dir = f"{out_dir}/locations"
    stored = files.read_stored(spark, loc_dir)
    resume_ip_enrichment(ips, stored, t.ip_ranges).write.mode("append").parquet(loc_dir)
    geo.invalid_ips(ips).write.mode("overwrite").parquet(f"{out_dir}/errors")
    return spark.read.parquet(loc_dir)


def resume_ip_enrichment(work_ips: DataFrame, stored_ips: DataFrame | None, ranges: DataFrame) -> DataFrame:
    """Locations of the valid work addresses that are not stored yet."""
    todo = work_ips if stored_ips is None else work_ips.join(stored_ips.select("ip"), "ip", "left_anti")
    return geo.geolocate_ips(todo, ranges)


def profile_ip_locations(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the three location profiles as headed CSV reports."""
    loc = Star(spark, data_dir).locations
    freq = profile.group_frequencies(loc, ["country", "region"])
    files.write_csv_report(profile.distinct_counts(loc, ["country", "country_short", "region", "ip"]),
                           f"{out_dir}/distinct_counts")
    files.write_csv_report(profile.missing_counts(loc, [["country"], ["region"], ["country", "region"]]),
                           f"{out_dir}/missing_counts")
    files.write_csv_report(freq.coalesce(1).sortWithinPartitions(F.col("number_of_doc").desc()),
                           f"{out_dir}/frequencies")
    return freq


# ------------------------------------------------------------------ catalogue

def build_product_worklist(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    c.worklist.write.mode("overwrite").parquet(f"{out_dir}/worklist")
    return spark.read.parquet(f"{out_dir}/worklist")


def load_product_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the listings partitioned by suffix and the skipped files."""
    apply_job_conf(spark)
    crawl = ShopTables(spark, data_dir).crawl_files
    crawl_files.skipped_files(crawl).write.mode("overwrite").parquet(f"{out_dir}/skipped_files")
    listings = crawl_files.load_product_files(crawl)
    files.write_by_suffix(listings, f"{out_dir}/listings", "overwrite")
    return files.read_by_suffix(spark, f"{out_dir}/listings", listings.schema)


def crawl_coverage(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the missing product ids as a headed CSV and return the counts
    of wanted, obtained and missing products."""
    c = Crawl(spark, data_dir)
    wanted = c.worklist.select("product_id").distinct()
    obtained = c.stored_listings.select("product_id").distinct()
    missing = catalog.crawl_coverage(c.worklist, c.stored_listings)
    files.write_csv_report(missing, f"{out_dir}/missing")
    counts = (wanted.withColumn("w", F.lit(1))
              .join(obtained.withColumn("o", F.lit(1)), "product_id", "full")
              .agg(F.count("w").alias("wanted"), F.count("o").alias("obtained"),
                   F.count_if(F.col("w").isNotNull() & F.col("o").isNull()).alias("missing"))
              .first())
    return counts.asDict()


def crawl_fetch_summary(spark: SparkSession, data_dir: str, out_dir: str, run_at: _dt.datetime | None = None) -> DataFrame:
    """Summarise the recorded crawl per locale suffix and return this run's rows.

    Every run is kept under ``out_dir/summaries`` with its time (now by default), so that
    runs can be compared.
    """
    c = Crawl(spark, data_dir)
    outcomes = new_run_dir(spark, "fetch-outcomes")  # several counts need them, and pages are costly to judge
    catalog.classify_fetches(c.tables.fetch_log).write.parquet(outcomes)
    summary = catalog.crawl_fetch_summary(c.entries, catalog.worklist_outcomes(c.entries, spark.read.parquet(outcomes)))
    run = f"{(run_at or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    summary.write.mode("overwrite").parquet(f"{out_dir}/summaries/run={run}")
    return spark.read.schema(summary.schema).parquet(f"{out_dir}/summaries/run={run}")


def profile_product_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    apply_job_conf(spark)
    docs = crawl_files.crawl_documents(ShopTables(spark, data_dir).crawl_files)
    prof = profile.profile_product_documents(docs)
    for name in ("domain_name", "product_field"):
        files.write_csv_report(prof.filter(F.col("profile") == name).select(F.col("value").alias(name)),
                               f"{out_dir}/{name}")
    return prof


# ------------------------------------------------------------------ landed lines

def discover_event_schema(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the census (path, type, n) as a CSV report and the resolved
    schema as JSON lines for the load job; return the resolved schema."""
    apply_job_conf(spark)
    good = event_lines.good_lines(ShopTables(spark, data_dir).event_lines).select("line")
    census = schema.field_type_census(good)
    census_dir = f"{out_dir}/census"
    files.write_csv_report(census, census_dir)
    resolved = schema.resolve_schema(
        spark.read.schema(schema.CENSUS_SCHEMA).option("header", True).csv(census_dir))
    resolved.write.mode("overwrite").json(f"{out_dir}/schema")
    return spark.read.json(f"{out_dir}/schema").select("path", "type", "mode")


def event_schema_history(lines: DataFrame, out_dir: str) -> DataFrame:
    """When each field of the landed lines appeared or changed its type or mode, file by file.

    Only files that no earlier run has read are parsed.  What they add is kept under
    ``out_dir``: the first file of each type at each path, then the names of the files,
    so a run that fails in between is repeated without harm.  A file lands whole.
    """
    spark = lines.sparkSession
    apply_job_conf(spark)
    landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    known = files.read_stored(spark, f"{out_dir}/files", landed.schema)
    if known is not None:
        landed = landed.join(known.select("file_name"), "file_name", "left_anti")
    batch = new_run_dir(spark, "landed-files")
    landed.write.parquet(batch)
    landed = spark.read.schema(landed.schema).parquet(batch)
    good = event_lines.good_lines(lines).select("file_name", "line").join(landed, "file_name")
    schema.first_seen_types(good).write.mode("append").parquet(f"{out_dir}/first_seen")
    landed.write.mode("append").parquet(f"{out_dir}/files")
    return schema.schema_history(spark.read.schema(schema.FIRST_SEEN_SCHEMA).parquet(f"{out_dir}/first_seen"))


def export_events_jsonl(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export every behaviour event (repeats included) as JSON lines without
    the storage id; return the written lines."""
    files.export_jsonl(ShopTables(spark, data_dir).shop_events, out_dir, drop=("event_id",))
    return files.read_lines(spark, out_dir)
