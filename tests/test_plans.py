"""Physical plans: pruned scans, no Python evaluation, no shuffle in the person-level layers."""

import re

from surveylake import jobs
from surveylake.health_survey import MONTHLY, VARIABLES
from surveylake.plans.marts import aggregate_grains, build_mart
from surveylake.health_survey import MARTS


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def hash_exchanges(text):
    """Number of shuffles on grouping keys in a formatted plan."""
    return len(re.findall(r"Arguments: hashpartitioning\(", text))


def test_curation_is_map_only(spark, sf0001, capsys):
    text = plan(jobs.curated_rows(spark, sf0001), capsys)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_monthly_mart_reads_only_its_columns(spark, sf0001, capsys):
    text = plan(build_mart(jobs.curated_rows(spark, sf0001), MONTHLY), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert len(schemas) == 3
    for schema in schemas:
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols == {v.raw for v in VARIABLES}  # all codes that curation checks, and nothing else
    assert hash_exchanges(text) == 1
    assert "EvalPython" not in text


def test_all_marts_share_one_scan(spark, sf0001, capsys):
    text = plan(aggregate_grains(jobs.curated_rows(spark, sf0001), MARTS), capsys)
    assert len(re.findall(r"ReadSchema:", text)) == 3
    assert "Expand" in text
    assert hash_exchanges(text) == 1


def read_columns(text):
    return [{c.split(":")[0] for c in s.split(",")} for s in re.findall(r"ReadSchema: struct<([^>]*)>", text)]


def test_panel_folds_copies_before_its_two_shuffles(spark, sf0001, capsys):
    text = plan(jobs.respondent_panel(spark, sf0001), capsys)
    for cols in read_columns(text):
        assert cols == {"upa", "v1008", "a001", "a001b1", "a001b2", "a001b3", "a003", "a002",
                        "b0011", "b0012", "b0013", "b0014", "b00111", "c001"}
    assert "IsNotNull(a002)" in text
    assert "partial_max" in text and "partial_min" in text
    # Two shuffles of person rows (folded months, then by person for the window) and two of the
    # aggregated transitions (their count, then the share of each prior state).
    assert hash_exchanges(text) == 4
    assert "EvalPython" not in text


def test_estimates_read_the_weight_and_aggregate_map_side(spark, sf0001, capsys):
    text = plan(jobs.weighted_monthly_estimates(spark, sf0001), capsys)
    for cols in read_columns(text):
        assert "v1032" in cols and "a002" in cols
        assert "capital" not in cols and "upa" not in cols and "v1031" not in cols
    assert "partial_sum" in text
    assert hash_exchanges(text) == 1
    assert "Generate" in text and "EvalPython" not in text
