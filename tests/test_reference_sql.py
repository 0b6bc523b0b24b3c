"""Every job with a fixed result, compared with its plain SQL statement run in DuckDB."""

import math

import duckdb
import pytest

from surveylake import jobs
from surveylake.plans.reference_sql import STATEMENTS, reference_statements
from surveylake.streaming import jobs as stream_jobs

TABLES = ("extract_manifest", "extract_202009", "extract_202010", "extract_202011")
STREAMS = {"curate_stream": stream_jobs.curate_stream, "monthly_mart_stream": stream_jobs.monthly_mart_stream}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def compare(spark, folder, name):
    expected = duck(folder).sql(reference_statements()[name]).fetchall()
    job = STREAMS.get(name) or getattr(jobs, name)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(expected), name
    ordered = "ORDER BY" in STATEMENTS[name]
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (name, g, e)


READS_ONLY = [n for n in STATEMENTS if not n.startswith("mart_") or n == "mart_row_counts"]
WRITES = ["curate_layer", "build_marts", "run_all_layers", "refresh_period", "export_mart_csv", "curated_period_rows",
          "curated_preview", "curate_stream", "monthly_mart_stream", "mart_monthly", "mart_regional"]


@pytest.mark.parametrize("name", [n for n in READS_ONLY if n not in WRITES])
def test_report_matches_sql(spark, sf0001, name):
    compare(spark, sf0001, name)


@pytest.mark.parametrize("name", WRITES)
def test_stored_job_matches_sql(spark, sf0001, name):
    compare(spark, sf0001, name)


@pytest.mark.parametrize("name", ["symptom_month_over_month", "symptoms_by_sex", "unmapped_code_audit",
                                  "duplicate_line_audit", "state_aid_growth", "rank_states_admissions",
                                  "respondent_panel", "panel_overlap", "weighted_monthly_estimates",
                                  "weighted_regional_estimates"])
def test_odd_rows_match_sql(spark, odd, name):
    compare(spark, odd, name)
