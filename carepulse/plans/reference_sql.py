"""Reference SQL of the hospital queries, for DuckDB over the raw tables.

Each query's statement lives in a ``<query>.sql`` file beside this module.
Several statements continue a shared prefix of common table expressions,
which is prepended: ``processed_tables.sql`` (cleaned listing, readmissions
detail, hospital master), ``program_years.sql`` (readmission rows of every
program year), ``timely_current.sql`` (current timely measurements), which
``measure_values.sql`` continues (each hospital's value on each measure), and
``listings.sql`` (base and current hospital listing).  The statements serve as independent test oracles: they
restate what each query returns in plain SQL, with no Spark involved.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Prefix file -> queries whose reference SQL continues it.
_PREFIXES = {
    "processed_tables": {
        "clean_hospitals",
        "clean_readmissions",
        "dq_null_rates_processed",
        "dq_range_checks",
        "dq_referential_readmissions",
        "readmission_condition_pivot",
        "region_summary",
        "hospital_type_summary",
        "ownership_mix_by_state",
        "cost_quality_correlation",
        "spending_vs_true_median",
        "err_outliers",
        "mortality_and_penalty",
        "avoidable_readmissions",
        "hospital_master",
        "state_summary",
    },
    "program_years": {"penalty_persistence", "readmission_trend_by_condition", "penalty_transitions"},
    "timely_current": {
        "timely_latest_scores",
        "ed_wait_by_state",
        "ed_wait_top_by_state",
        "measure_benchmarks",
        "hospital_measure_percentile",
        "measure_trend_by_state",
        "edv_mix_by_region",
        "key_measure_scorecard",
        "stream_latest_timely_scores",
        "score_restatements",
        "hospital_score_trends",
        "measure_values",
    },
    "measure_values": {"hospital_quality_composite", "measure_correlations"},
    "listings": {
        "hospital_info_upsert",
        "hospital_info_history",
        "rating_changes_by_state",
        "new_hospitals_listed",
        "stream_hospital_updates_merge",
    },
}


@cache
def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _refreshed_summary() -> str:
    """The state summary of a master built from the current listing instead of the base one."""
    listings = _read("listings").rstrip()
    tables = _read("processed_tables").split("WITH\n", 1)[1].rstrip()
    tables = tables.replace("FROM hospital_general_info", "FROM refreshed")
    contact = ", ".join(f"NULL AS {c}" for c in ("address", "city", "zip_code", "county_name", "phone_number"))
    refreshed = f"refreshed AS (SELECT *, {contact} FROM current_listing)"
    return f"{listings},\n{refreshed},\n{tables},\nsummary AS (\n{_read('state_summary')})"


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name)
    if name == "refresh_dashboard_tables":
        return _refreshed_summary() + "\n" + body
    if name == "spending_source_reconciliation":
        return f"WITH records AS (\n{_read('parse_api_pages')})\n{body}"
    for prefix, names in _PREFIXES.items():
        if name in names:
            return reference_sql(prefix) + "\n" + body
    return body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PREFIXES)
