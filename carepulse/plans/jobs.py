"""Jobs over a folder of raw tables.

Every job takes a ``SparkSession`` and the folder holding the raw tables
(``<dataset>.parquet`` each) and returns a lazy DataFrame; nothing is
collected.  Jobs that write tables do so under a fresh folder inside the
session's shared checkpoint folder, or in the ``output_dir`` they are given,
where a second run replaces the tables of the first.  They return a DataFrame
describing or re-reading what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.plans import (
    analytics,
    anomalies,
    audits,
    composite,
    intake,
    linkage,
    listings,
    models,
    profiles,
    program_years,
    publishing,
    refresh,
    score_history,
    summaries,
    timely,
)
from carepulse.plans.cleaning import (
    clean_complications as _clean_complications,
    clean_hospitals as _clean_hospitals,
    clean_readmissions as _clean_readmissions,
    clean_spending as _clean_spending,
    clean_timely_care as _clean_timely_care,
    parsed_readmissions,
)
from carepulse.plans.master import build_hospital_master, build_state_summary, first_spending
from carepulse.plans import validation
from carepulse.plans.audits import FACT_DATASETS, NATURAL_KEYS, NUMERIC_TEXT_COLUMNS
from carepulse.session import new_work_dir, reliable_checkpoint
from carepulse.plans.transform_stage import REQUIRED_INPUTS, build_processed_tables as _build_processed_tables
from carepulse.sources import json_pages, landing
from carepulse.sources.tables import read_table, table_exists, table_path
from carepulse.sources.versions import current_version


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of the folder."""
    return read_table(spark, data_dir, name)


def hospitals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_hospitals(raw(spark, data_dir, "hospital_general_info"))


def readmissions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_readmissions(raw(spark, data_dir, "readmissions"))


def spending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_spending(raw(spark, data_dir, "medicare_spending"))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_hospital_master(
        hospitals_table(spark, data_dir),
        readmissions_detail(spark, data_dir),
        spending_table(spark, data_dir),
    )


# --- cleaning and the processed tables -------------------------------------


def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hospital listing."""
    return hospitals_table(spark, data_dir)


def clean_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions detail table."""
    return readmissions_detail(spark, data_dir)


def clean_timely_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned timely-and-effective-care rows."""
    return _clean_timely_care(raw(spark, data_dir, "timely_effective_care"))


def clean_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned spending rows."""
    return spending_table(spark, data_dir)


def clean_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned complications-and-deaths rows."""
    return _clean_complications(raw(spark, data_dir, "complications_deaths"))


def hospital_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hospital master table."""
    return master_table(spark, data_dir)


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state summary of the hospital master."""
    return build_state_summary(master_table(spark, data_dir))


# --- dashboard queries -------------------------------------------------------


def top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_hospitals(master_table(spark, data_dir))


def rating_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_by_ownership(master_table(spark, data_dir))


def tier_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.tier_by_region(master_table(spark, data_dir))


def penalty_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.penalty_by_state(master_table(spark, data_dir))


def readmissions_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.readmissions_by_condition(parsed_readmissions(raw(spark, data_dir, "readmissions")))


def chronic_high_readmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.chronic_high_readmitters(
        readmissions_detail(spark, data_dir), master_table(spark, data_dir)
    )


def spending_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spending_by_state(master_table(spark, data_dir))


def cost_quality_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cost_quality_quartiles(master_table(spark, data_dir))


def spending_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.spending_quartile_summary(master_table(spark, data_dir))


def ownership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ownership_summary(master_table(spark, data_dir))


# --- data quality --------------------------------------------------------------


def _processed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Master, readmissions detail and state summary, each built once however often it is read."""
    detail = reliable_checkpoint(readmissions_detail(spark, data_dir))
    master = build_hospital_master(hospitals_table(spark, data_dir), detail, spending_table(spark, data_dir))
    master = reliable_checkpoint(master)
    return master, detail, build_state_summary(master)


def validate_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed tables, run the quality suites, write the JSON
    report into a fresh folder of the shared work area and return the check
    results (with the overall status on every row)."""
    return validation.validate_and_report(spark, *_processed_tables(spark, data_dir), new_work_dir(spark, "quality-report"))


def dq_null_rates_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of every column of the processed tables."""
    return validation.null_rates_of_tables(*_processed_tables(spark, data_dir))


def dq_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range checks of the processed tables."""
    return validation.range_checks_of_tables(*_processed_tables(spark, data_dir))


def dq_referential_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity of the readmissions detail against the master."""
    return validation.detail_referential_check(
        readmissions_detail(spark, data_dir), master_table(spark, data_dir)
    )


# --- raw-extract audits --------------------------------------------------------


def orphan_facility_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact-table facility ids that no hospital listing carries."""
    facts = {name: raw(spark, data_dir, name) for name in FACT_DATASETS}
    return audits.orphan_facility_keys(raw(spark, data_dir, "hospital_general_info"), facts)


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated natural keys of every raw table."""
    return audits.raw_duplicate_report({name: raw(spark, data_dir, name) for name in NATURAL_KEYS})


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of numeric raw columns that do not parse as numbers."""
    return audits.numeric_parse_audit({name: raw(spark, data_dir, name) for name in NUMERIC_TEXT_COLUMNS})


def spending_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals listed more than once in the spending extract."""
    return audits.spending_duplicate_conflicts(raw(spark, data_dir, "medicare_spending"))


def facility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which datasets carry each facility id."""
    return audits.facility_coverage({name: raw(spark, data_dir, name) for name in audits.COVERAGE_FLAGS})


# --- further summaries -----------------------------------------------------------


def readmission_condition_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.readmission_condition_pivot(readmissions_detail(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.region_summary(master_table(spark, data_dir))


def hospital_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hospital_type_summary(master_table(spark, data_dir))


def ownership_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.ownership_mix_by_state(master_table(spark, data_dir))


def cost_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cost_quality_correlation(master_table(spark, data_dir))


def spending_vs_true_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.spending_vs_true_median(master_table(spark, data_dir))


def err_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.err_outliers(parsed_readmissions(raw(spark, data_dir, "readmissions")))


def complications_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.complications_by_state(raw(spark, data_dir, "complications_deaths"))


def mortality_and_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.mortality_and_penalty(
        raw(spark, data_dir, "complications_deaths"), master_table(spark, data_dir)
    )


# --- program years ------------------------------------------------------------------


def _program_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_years.program_rows(raw(spark, data_dir, "readmissions"), raw(spark, data_dir, "readmissions_history"))


def penalty_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_years.penalty_persistence(_program_rows(spark, data_dir))


def readmission_trend_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_years.readmission_trend_by_condition(_program_rows(spark, data_dir))


def penalty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_years.penalty_transitions(_program_rows(spark, data_dir))


# --- timely care ----------------------------------------------------------------------


def _timely(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "timely_effective_care")


def timely_latest_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current-version table, replacing an earlier one, and read it back."""
    path = output_dir or new_work_dir(spark, "timely-latest-scores")
    timely.timely_latest_scores(_timely(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ed_wait_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.ed_wait_by_state(_timely(spark, data_dir))


def ed_wait_top_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.ed_wait_top_by_state(_timely(spark, data_dir))


def measure_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.measure_benchmarks(_timely(spark, data_dir))


def hospital_measure_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.hospital_measure_percentile(_timely(spark, data_dir))


def measure_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.measure_trend_by_state(_timely(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.late_landing_report(_timely(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.reporting_completeness(_timely(spark, data_dir))


def edv_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.edv_mix_by_region(_timely(spark, data_dir))


def key_measure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.key_measure_scorecard(_timely(spark, data_dir), raw(spark, data_dir, "hospital_general_info"))


def approx_facilities_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.approx_facilities_per_measure(_timely(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.approx_score_quantiles(_timely(spark, data_dir))


def hot_facility_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.hot_facility_detection(_timely(spark, data_dir))


def sampled_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return timely.sampled_score_means(_timely(spark, data_dir), seed=20240101)


# --- listings over time ----------------------------------------------------------------


def _listing_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return raw(spark, data_dir, "hospital_general_info"), raw(spark, data_dir, "hospital_info_updates")


def hospital_info_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current listing, replacing an earlier one, and read it back."""
    path = output_dir or new_work_dir(spark, "hospital-listing-current")
    listings.hospital_info_upsert(*_listing_inputs(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hospital_info_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the listing history, replacing an earlier one, and read it back."""
    path = output_dir or new_work_dir(spark, "hospital-listing-history")
    listings.hospital_info_history(*_listing_inputs(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rating_changes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.rating_changes_by_state(*_listing_inputs(spark, data_dir))


def new_hospitals_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.new_hospitals_listed(*_listing_inputs(spark, data_dir))


# --- landing and the transform stage ----------------------------------------------------

# Columns of the flattened spending records of the paged interface.
API_RECORD_COLUMNS = [
    "facility_id",
    "facility_name",
    "state",
    "measure_id",
    "score",
    "footnote",
    "start_date",
    "end_date",
    "updated_on",
]


def land_raw_extracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the five registered datasets from the folder in the raw zone,
    replacing earlier copies, and return one audit record per dataset."""
    from carepulse.sources.registry import DATASETS

    raw_zone = output_dir or new_work_dir(spark, "raw-zone")
    sources = {ds.name: (lambda name=ds.name: raw(spark, data_dir, name)) for ds in DATASETS}
    audit = landing.land_all(spark, sources, raw_zone)
    return audit.select("dataset", "status", "rows", "columns", "error")


def parse_api_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flatten the landed pages of the paged spending interface, write the
    records, replacing earlier ones, and read them back."""
    records = json_pages.parse_pages(raw(spark, data_dir, "api_pages"), API_RECORD_COLUMNS)
    path = output_dir or new_work_dir(spark, "api-records")
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_processed_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the transform stage on the folder's raw tables, replacing earlier
    outputs; returns the written tables and their row counts."""
    inputs = {name: table_path(data_dir, name) for name in REQUIRED_INPUTS}
    return _build_processed_tables(spark, inputs, output_dir or new_work_dir(spark, "processed"))


def publish_validated_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and validate the hospital tables and publish them when no check fails; returns
    one row per table.  Schedulers call ``publishing.publish_or_fail``."""
    inputs = {name: table_path(data_dir, name) for name in publishing.PUBLISHED_INPUTS}
    return publishing.try_to_publish(spark, inputs, output_dir or new_work_dir(spark, "published"))[0]


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring re-released listings into the dashboard tables, which are built from the base
    listing if there are none yet; returns the refreshed state summary."""
    root = output_dir or new_work_dir(spark, "dashboard")
    facts = raw(spark, data_dir, "readmissions"), raw(spark, data_dir, "medicare_spending")
    if current_version(spark, root) is None:
        refresh.create_dashboard_tables(spark, root, raw(spark, data_dir, "hospital_general_info"), *facts)
    return refresh.refresh_dashboard_tables(spark, root, raw(spark, data_dir, "hospital_info_updates"), *facts)


def gate_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw extracts may go on to the transform stage.  Schedulers call
    ``intake.require_admitted`` with the result."""
    found = [name for name in intake.MIN_EXTRACT_ROWS if table_exists(spark, table_path(data_dir, name))]
    return intake.gate_raw_extracts(spark, {name: raw(spark, data_dir, name) for name in found})


def spending_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending scores of the paged interface against those of the extract."""
    records = json_pages.flatten_records(json_pages.page_records(raw(spark, data_dir, "api_pages")), ["facility_id", "score"])
    return intake.spending_source_reconciliation(records, raw(spark, data_dir, "medicare_spending"))


# --- hospitals across all measures ----------------------------------------------------------


def hospital_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per currently listed hospital."""
    return profiles.hospital_profiles(
        listings.hospital_info_upsert(*_listing_inputs(spark, data_dir)),
        _program_rows(spark, data_dir),
        timely.current_measurements(_timely(spark, data_dir), [], versions=False),
        raw(spark, data_dir, "complications_deaths"),
        raw(spark, data_dir, "medicare_spending"),
    )


_COMPOSITE_INPUTS = ("hospital_general_info", "readmissions", "timely_effective_care", "complications_deaths")


def hospital_quality_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite quality score of every listed hospital."""
    return composite.hospital_quality_composite(*(raw(spark, data_dir, name) for name in _COMPOSITE_INPUTS))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each two quality and spending measures move together."""
    tables = [raw(spark, data_dir, name) for name in _COMPOSITE_INPUTS]
    spending = first_spending(spending_table(spark, data_dir)).join(audits.padded_ids(tables[0]), "facility_id", "left_semi")
    return composite.measure_correlations(composite.measure_values(*tables), spending)


def _features(spark: SparkSession, data_dir: str, hospitals: DataFrame | None = None) -> DataFrame:
    """Standard scores on the quality measures and spending of ``hospitals``, else of all listed ones."""
    tables = [raw(spark, data_dir, name) for name in _COMPOSITE_INPUTS]
    spending = first_spending(spending_table(spark, data_dir)).where("mspb_score is not null")
    spending = spending.select("facility_id", F.lit("spending").alias("kind"), F.lit("MSPB").alias("measure"), F.col("mspb_score").alias("value"))
    ids = audits.padded_ids(tables[0])
    values = composite.measure_values(*tables).unionByName(spending.join(ids, "facility_id", "left_semi"))
    return models.hospital_features(values, ids if hospitals is None else hospitals)


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals in groups of similar profiles."""
    return models.hospital_peer_groups(_features(spark, data_dir))


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star ratings of the rated hospitals held out from training."""
    ratings = models.released_ratings(raw(spark, data_dir, "star_ratings"))
    return models.star_rating_model(_features(spark, data_dir, ratings), ratings)


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings of all hospitals of the yearly release, missing ones estimated."""
    ratings = models.released_ratings(raw(spark, data_dir, "star_ratings"))
    return models.rating_imputation(_features(spark, data_dir, ratings), ratings)


def penalty_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of each hospital to be penalized in the latest program year."""
    return models.penalty_risk_model(_program_rows(spark, data_dir))


def score_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far corrections moved the timely-care scores first published."""
    return score_history.score_restatements(_timely(spark, data_dir))


def hospital_score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast hospitals improve on each timely-care measure."""
    return score_history.hospital_score_trends(_timely(spark, data_dir))


def avoidable_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions of penalized hospitals beyond those expected."""
    return summaries.avoidable_readmissions(parsed_readmissions(raw(spark, data_dir, "readmissions")))


# --- data-quality analytics --------------------------------------------------------------


def score_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current timely scores anomalous against the hospital's own history or its peers."""
    return anomalies.score_anomalies(_timely(spark, data_dir))


def facility_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact records linked to listed hospitals by padded id, else by unique name and state."""
    facts = {
        name: raw(spark, data_dir, name)
        for name in linkage.NAME_COLUMNS
        if name != "hospital_general_info"
    }
    return linkage.link_facilities(raw(spark, data_dir, "hospital_general_info"), facts)
