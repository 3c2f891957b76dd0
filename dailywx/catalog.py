"""Named jobs over a tables folder.

Each function takes a SparkSession and a folder holding the landing tables
(``landing_batches``, ``landing_files``, ``landing_lines``), the stored
tables (``stored_records``, ``stored_statistics``) and the request log
(``api_requests``), one ``<name>.parquet`` each, and returns a DataFrame.
Jobs that write create their tables in a new folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from dailywx.functions.days import dates_in
from dailywx.operators import admission, climate, lines, lookups, quality, requests, rollups, screening, seasons
from dailywx.operators.quality import batch_order
from dailywx.plans import corrections
from dailywx.plans import ingest as ingest_plan
from dailywx.plans import refresh as refresh_plan
from dailywx.plans.screening import screen
from dailywx.plans.store import CorrectedRecordsTable, HistoryTable, RecordsTable, StatisticsTable
from dailywx.plans.withdrawal import differences, withdraw_batch
from dailywx.schemas import DUPLICATE_KEY, FILE_KEY, MEASURES, PARSE_ERROR, RECORD_KEY, STATISTICS_KEY
from dailywx.session import checkpoint, fresh_dir
from dailywx.sources import exchange
from dailywx.sources.tables import Landing, read_table, records_table, statistics_table
from dailywx.streaming.ingest import StreamIngest, listing_stream
from dailywx.streaming.traffic import TrafficMonitor


@contextmanager
def _staged_stop(message: str) -> Iterator[None]:
    """Let a recovery drill end with the error that it staged; any other error is raised.

    A run without rows to write ends without that error.
    """
    try:
        yield
    except CapturedException as error:
        if message not in str(error):
            raise


def _landing(spark, tables_dir) -> Landing:
    return Landing.from_tables(spark, tables_dir)


def _classified(spark, tables_dir) -> DataFrame:
    return ingest_plan.classified_lines(_landing(spark, tables_dir))


def _staged(spark, tables_dir) -> DataFrame:
    return ingest_plan.stage_lines(_landing(spark, tables_dir))


def _stored_keys(spark, tables_dir) -> DataFrame:
    return records_table(spark, tables_dir).select("station_id", "date")


# ---------------------------------------------------------------- landing files


def discovered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files the loader picks up, with station id, line count and size."""
    land = _landing(spark, tables_dir)
    return lines.discovered_files(land.files, land.lines)


def scan_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every discovered station file, exactly as stored."""
    land = _landing(spark, tables_dir)
    return lines.station_lines(land.files, land.lines)


def well_formed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-field lines split into f1..f4."""
    return lines.well_formed_lines(_classified(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped lines up to each file's first bad line, stripped."""
    return lines.malformed_lines(_classified(spark, tables_dir))


def malformed_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: skipped lines, blank ones among them, and the first."""
    return lines.malformed_line_counts(_classified(spark, tables_dir))


def parse_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every four-field line as a typed record, or flagged not ok."""
    return lines.parsed_lines(_classified(spark, tables_dir))


def unparsable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files rejected for a bad value, with their first bad line."""
    return lines.first_bad_lines(_classified(spark, tables_dir)).select("batch_id", "path", "station_id", "first_bad_line")


def duplicate_date_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse-clean files giving some date twice, with how many dates repeat."""
    staged = _staged(spark, tables_dir)
    return admission.duplicate_date_files(staged, checkpoint(admission.file_days(staged)))


def already_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse-clean files holding a station-day the records table already has."""
    days = checkpoint(admission.file_days(_classified(spark, tables_dir)))
    return admission.already_loaded_files(days, _stored_keys(spark, tables_dir))


def file_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every discovered file, each batch judged alone against the stored records."""
    land = _landing(spark, tables_dir)
    return admission.outcomes(ingest_plan.judge_batches_alone(land, _stored_keys(spark, tables_dir)))


def admitted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every file admitted whole, each batch judged alone."""
    land = _landing(spark, tables_dir)
    staged = ingest_plan.stage_lines(land)
    verdicts = ingest_plan.judge_batches_alone(land, _stored_keys(spark, tables_dir), staged)
    return admission.admitted_records(staged, checkpoint(verdicts))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch files found, files processed and records ingested, each batch alone."""
    land = _landing(spark, tables_dir)
    verdicts = ingest_plan.judge_batches_alone(land, _stored_keys(spark, tables_dir))
    return admission.run_totals(land.batches, verdicts)


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after the next batch had opened."""
    land = _landing(spark, tables_dir)
    return quality.late_landed_files(land.batches, land.files)


def redelivered_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations delivered in several batches and how many deliveries are identical."""
    land = _landing(spark, tables_dir)
    return quality.redelivered_stations(land.batches, land.files, land.lines)


# ---------------------------------------------------------------- ingest jobs


def _new_records_table(spark, tables_dir) -> tuple[RecordsTable, str]:
    root = fresh_dir(spark, "ingest")
    table = RecordsTable(spark, f"{root}/records", seed=records_table(spark, tables_dir))
    return table.ensure(), f"{root}/reports"


def _first_batch(landing: Landing) -> DataFrame:
    return batch_order(landing.batches).where(F.col("run_order") == 1).select("batch_id")


def ingest_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landing batch in order; one outcome per discovered file."""
    table, reports = _new_records_table(spark, tables_dir)
    return ingest_plan.ingest(spark, _landing(spark, tables_dir), table, reports).outcomes()


def sequential_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run totals per batch of the in-order ingest of all batches."""
    table, reports = _new_records_table(spark, tables_dir)
    run = ingest_plan.ingest(spark, _landing(spark, tables_dir), table, reports)
    return run.totals().select("batch_id", "run_order", "files_found", "files_processed", "records_ingested")


def ingest_one_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the earliest landing batch and return the records table afterwards."""
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    ingest_plan.ingest(spark, land, table, reports, batch_ids=_first_batch(land))
    return table.records()


def ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of a second complete ingest over the same batches; it adds nothing."""
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    ingest_plan.ingest(spark, land, table, reports)
    return ingest_plan.ingest(spark, land, table, reports, skip_committed=False).outcomes()


def ingest_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records after an ingest stopped mid-way and restarted.

    The first run commits the earliest batch; the second is stopped while
    writing the records of the remaining batches; the third finishes them.
    """
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    ingest_plan.ingest(spark, land, table, reports, batch_ids=_first_batch(land))
    with _staged_stop("load stopped"):
        ingest_plan.ingest(spark, land, table, reports, abort_when=F.col("date").isNotNull())
    ingest_plan.ingest(spark, land, table, reports)
    return table.records()


def quarantine_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of each file the in-order ingest rejected, tagged with the reason.

    The quarantine is written as a table next to the run's reports.
    """
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    outcomes = ingest_plan.ingest(spark, land, table, reports).outcomes()
    rejected = outcomes.where(F.col("status").isin(DUPLICATE_KEY, PARSE_ERROR)).select(
        *FILE_KEY, F.col("status").alias("reason")
    )
    quarantine = land.lines.join(rejected, FILE_KEY).select("batch_id", "path", "line_no", "line", "reason")
    target = f"{reports}/quarantine"
    quarantine.write.mode("errorifexists").parquet(target)
    return spark.read.schema(quarantine.schema).parquet(target).select("batch_id", "path", "line_no", "line", "reason")


def rejected_new_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days only duplicate-key files carried, which the records never received."""
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    run = ingest_plan.ingest(spark, land, table, reports)
    rejected = run.outcomes().where(F.col("status") == DUPLICATE_KEY).select(*FILE_KEY)
    days = run.days.where(F.col("block").isNotNull()).join(rejected, FILE_KEY, "left_semi")
    lost = F.col("days").bitwiseAND(F.bitwise_not(F.coalesce("stored", F.lit(0).cast("bigint"))))
    return (
        days.join(admission.stored_days(table.keys()), ["station_id", "block"], "left")
        .select("station_id", F.explode(dates_in(F.col("block"), lost)).alias("date"))
        .groupBy("station_id", "date")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def stream_ingest_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit station files in landing order with Structured Streaming; final outcome per file."""
    root = fresh_dir(spark, "stream")
    table = RecordsTable(spark, f"{root}/records", seed=records_table(spark, tables_dir)).ensure()
    job = StreamIngest(spark, "station_files", read_table(spark, tables_dir, "landing_lines"), table, f"{root}/reports")
    source = listing_stream(spark, f"{tables_dir}/landing_files.parque[t]")
    job.start(source, f"{root}/checkpoint").awaitTermination()
    return job.outcomes()


def stream_ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming ingest stopped inside a micro-batch and restarted from its checkpoint."""
    root = fresh_dir(spark, "stream")
    table = RecordsTable(spark, f"{root}/records", seed=records_table(spark, tables_dir)).ensure()
    landing_lines = read_table(spark, tables_dir, "landing_lines")
    source = listing_stream(spark, f"{tables_dir}/landing_files.parque[t]")
    stopped = StreamIngest(spark, "station_files", landing_lines, table, f"{root}/reports",
                           abort_when=F.col("date").isNotNull())
    with _staged_stop("load stopped"):
        stopped.start(source, f"{root}/checkpoint").awaitTermination()
    job = StreamIngest(spark, "station_files", landing_lines, table, f"{root}/reports")
    job.start(source, f"{root}/checkpoint").awaitTermination()
    return job.outcomes()


def merge_corrected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily records after re-delivered files have corrected and completed them, with the batch that last wrote each."""
    seed = records_table(spark, tables_dir)
    table = CorrectedRecordsTable(spark, f"{fresh_dir(spark, 'corrected')}/records", seed=seed)
    corrections.merge_corrected_files(_landing(spark, tables_dir), table)
    return table.current().drop("source_opened_at")


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a station-day ever had, and the deliveries between which it held."""
    table = HistoryTable(spark, f"{fresh_dir(spark, 'history')}/records", seed=records_table(spark, tables_dir))
    corrections.extend_history(_landing(spark, tables_dir), table)
    return table.current().select(*RECORD_KEY, "version", *MEASURES, "from_batch_id", "to_batch_id")


def withdraw_first_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing batches, then take the earliest one back; the station-days that differ afterwards."""
    land = _landing(spark, tables_dir)
    table, reports = _new_records_table(spark, tables_dir)
    outcomes = ingest_plan.ingest(spark, land, table, reports).outcomes()
    first = _first_batch(land).first()
    if first is None:
        return differences(table.loaded(), table.loaded())
    _, changes = withdraw_batch(land, table, outcomes, first["batch_id"], fresh_dir(spark, "withdrawal"))
    return changes


# ---------------------------------------------------------------- quality and climate


def station_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: runs of days without a record, per station."""
    return climate.station_day_gaps(records_table(spark, tables_dir))


def spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that jump implausibly from both neighbouring days."""
    return screening.spike_days(records_table(spark, tables_dir))


def screen_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored records without implausible values, which go to a quarantine table."""
    cleaned, _ = screen(records_table(spark, tables_dir), fresh_dir(spark, "screened"))
    return cleaned


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperatures per station against its normal for that calendar month."""
    return climate.monthly_anomalies(records_table(spark, tables_dir))


def temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each station warms, in degrees Celsius per decade."""
    return climate.temperature_trends(monthly_anomalies(spark, tables_dir))


def homogeneous_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's periods without a shift of its temperatures against the other stations."""
    return seasons.homogeneous_periods(monthly_anomalies(spark, tables_dir))


def growing_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frost-free season of each station-year and its growing degree days."""
    return seasons.growing_seasons(records_table(spark, tables_dir))


def heat_and_cold_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days that are extreme for the place and the time of year."""
    return seasons.heat_and_cold_spells(records_table(spark, tables_dir))


def drought_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dry the three months up to each month were, and which months belong to a drought."""
    return seasons.drought_months(records_table(spark, tables_dir))


# ---------------------------------------------------------------- statistics


def complete_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records whose three measures are all present."""
    return rollups.complete_days(records_table(spark, tables_dir))


def yearly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly statistics per station over complete days."""
    return rollups.yearly_statistics(records_table(spark, tables_dir))


def refreshed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many station-years a refresh writes."""
    return rollups.yearly_statistics(records_table(spark, tables_dir)).agg(
        F.count(F.lit(1)).alias("n_refreshed")
    )


def missing_measure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station-year: days recorded, complete, and missing each measure."""
    return rollups.missing_measure_counts(records_table(spark, tables_dir))


def dropped_station_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-years with records but no complete day."""
    return rollups.dropped_station_years(records_table(spark, tables_dir))


def stale_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics rows no fresh row backs, and why."""
    return rollups.stale_statistics(statistics_table(spark, tables_dir), records_table(spark, tables_dir))


def statistics_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert / update / same / stale for every station-year on either side."""
    fresh = rollups.yearly_statistics(records_table(spark, tables_dir))
    return rollups.statistics_reconciliation(statistics_table(spark, tables_dir), fresh)


def legacy_sentinel_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records still holding the -9999 marker."""
    return rollups.legacy_sentinel_records(records_table(spark, tables_dir))


def inverted_temperature_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-years with days whose minimum temperature exceeds the maximum."""
    return rollups.inverted_temperature_days(records_table(spark, tables_dir))


def records_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated (station_id, date) keys in the records table."""
    return quality.key_violations(records_table(spark, tables_dir), RECORD_KEY)


def statistics_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated (station_id, year) keys in the statistics table."""
    return quality.key_violations(statistics_table(spark, tables_dir), STATISTICS_KEY)


def _new_statistics_table(spark, tables_dir, root=None) -> StatisticsTable:
    root = root or fresh_dir(spark, "statistics")
    return StatisticsTable(spark, f"{root}/statistics", seed=statistics_table(spark, tables_dir)).ensure()


def refresh_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute statistics from the stored records and upsert them; the table afterwards."""
    table = _new_statistics_table(spark, tables_dir)
    refresh_plan.refresh(records_table(spark, tables_dir), table)
    return table.current()


def refresh_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh stopped while writing, then run again; the table afterwards."""
    table = _new_statistics_table(spark, tables_dir)
    records = records_table(spark, tables_dir)
    with _staged_stop("update stopped"):
        refresh_plan.refresh(records, table, abort_when=F.col("year").isNotNull())
    refresh_plan.refresh(records, table)
    return table.current()


def load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all landing batches, then refresh statistics over the result."""
    records, reports = _new_records_table(spark, tables_dir)
    ingest_plan.ingest(spark, _landing(spark, tables_dir), records, reports)
    table = _new_statistics_table(spark, tables_dir)
    refresh_plan.refresh(records.records(), table)
    return table.current()


def incremental_statistics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all batches, then refresh only the station-years that received records."""
    records, reports = _new_records_table(spark, tables_dir)
    ingest_plan.ingest(spark, _landing(spark, tables_dir), records, reports)
    touched = refresh_plan.touched_station_years(records.loaded())
    table = _new_statistics_table(spark, tables_dir)
    refresh_plan.refresh_touched(records.records(), touched, table)
    return table.current()


# ---------------------------------------------------------------- lookups


# The sample lookups: the busiest station's second page of 100 records, and
# the first page of 100 statistics rows of 2010.
SAMPLE_RECORDS_LOOKUP = {"station_id": "QMW00000007", "page": 2, "page_size": 100}
SAMPLE_STATISTICS_LOOKUP = {"year": 2010, "page": 1, "page_size": 100}


def sample_records_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A filtered, paged records lookup (busiest station, page 2 of 100)."""
    return lookups.query_records(records_table(spark, tables_dir), **SAMPLE_RECORDS_LOOKUP)


def sample_statistics_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A filtered, paged statistics lookup (year 2010, page 1 of 100)."""
    return lookups.query_statistics(statistics_table(spark, tables_dir), **SAMPLE_STATISTICS_LOOKUP)


def validate_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response status of every logged request."""
    return requests.validate_requests(read_table(spark, tables_dir, "api_requests"))


def answer_record_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page of records every valid records lookup returns."""
    return requests.answer_record_requests(read_table(spark, tables_dir, "api_requests"), records_table(spark, tables_dir))


def answer_statistics_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page of stored statistics every valid statistics lookup returns."""
    return requests.answer_statistics_requests(
        read_table(spark, tables_dir, "api_requests"), statistics_table(spark, tables_dir)
    )


def request_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching and returned row counts of every accepted lookup."""
    return requests.request_row_counts(
        read_table(spark, tables_dir, "api_requests"), records_table(spark, tables_dir), statistics_table(spark, tables_dir)
    )


def render_request_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and JSON body of every logged request."""
    return requests.render_request_responses(
        read_table(spark, tables_dir, "api_requests"), records_table(spark, tables_dir), statistics_table(spark, tables_dir)
    )


def stream_request_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day, endpoint and response status, counted by a stream over the request log."""
    log = read_table(spark, tables_dir, "api_requests")
    monitor = TrafficMonitor(spark, fresh_dir(spark, "traffic"))
    monitor.start(spark.readStream.schema(log.schema).parquet(f"{tables_dir}/api_requests.parque[t]")).awaitTermination()
    return monitor.traffic()


# ---------------------------------------------------------------- exchange


def export_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records table as JSON lines and read it back."""
    target = f"{fresh_dir(spark, 'export')}/records_json"
    exchange.export_records_json(records_table(spark, tables_dir), target)
    return exchange.read_records_json(spark, target)


def export_statistics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics table as JSON lines and read it back."""
    target = f"{fresh_dir(spark, 'export')}/statistics_json"
    exchange.export_statistics_json(statistics_table(spark, tables_dir), target)
    return exchange.read_statistics_json(spark, target)


def _embedded_database_url(spark: SparkSession) -> str:
    # An embedded database lives inside this JVM; its files go to a new folder.
    return f"jdbc:derby:{fresh_dir(spark, 'db')}/weather;create=true"


def export_statistics_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the statistics table into a relational table and read it back."""
    url = _embedded_database_url(spark)
    exchange.write_jdbc(statistics_table(spark, tables_dir), url, "WEATHER_STATISTICS", exchange.STATISTICS_DB_TYPES)
    return exchange.statistics_from_db(exchange.read_jdbc(spark, url, "WEATHER_STATISTICS"))


def import_records_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the records table from a relational table in parallel date slices."""
    url = _embedded_database_url(spark)
    records = records_table(spark, tables_dir)
    exchange.write_jdbc(records, url, "WEATHER_RECORDS", exchange.RECORDS_DB_TYPES)
    bounds = records.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    slices = max(1, spark.sparkContext.defaultParallelism)
    if bounds["lo"] is None:
        return exchange.records_from_db(exchange.read_jdbc(spark, url, "WEATHER_RECORDS"))
    return exchange.records_from_db(
        exchange.read_jdbc(spark, url, "WEATHER_RECORDS", "date", bounds["lo"], bounds["hi"], slices)
    )
