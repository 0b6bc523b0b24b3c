"""Job entry points: one function per report or pipeline step, each taking ``(spark, source)``.

``source`` is a folder of Parquet tables holding the delivery manifest
(``extract_manifest``) and the monthly extracts it names.  Report jobs compute
their input mart straight from the extracts as one lazy plan: the scan reads
only the answer columns the report needs, curation is a projection and a
filter, and the mart is a single aggregation, so nothing person-level is
stored or shuffled.  When the marts are already stored and registered, call
the functions of :mod:`surveylake.plans.analysis` and
:mod:`surveylake.plans.insights` on the registered tables instead (as
:func:`analysis_report` does).

Pipeline jobs (curation, marts, registration, exports, refresh, streams) write
to a :class:`~surveylake.plans.pipeline.Lake`; pass one, and the jobs past
curation read the layers and marts it already holds, or a fresh one is filled and
made under the session's shared folder (see :func:`~surveylake.plans.pipeline.new_lake`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.health_survey import (
    BEHAVIOUR,
    CARE_SEEKING,
    ECONOMIC_IMPACT,
    HEALTH_SURVEY,
    MONTHLY,
    REGIONAL,
    SYMPTOMS_BY_PROFILE,
)
from surveylake.model import MartSpec
from surveylake.operators.aggregations import distinct_periods as _distinct_periods
from surveylake.operators.aggregations import layer_summary, period_counts, rejection_audit as _rejection_audit
from surveylake.operators.ordering import union_all
from surveylake.plans import (
    alerts,
    analysis,
    audits,
    care_model,
    comparisons,
    deliveries,
    drift,
    estimates,
    households,
    insights,
    panel,
    precision,
    profiles,
    reports,
    routing,
)
from surveylake.plans.layers import age_is_valid, build_raw, curated_from_extracts, curated_schema, typed_codes
from surveylake.plans.marts import build_mart
from surveylake.plans.marts import build_marts as build_mart_set
from surveylake.plans.pipeline import (
    RAW_TABLE,
    Lake,
    export_marts,
    new_lake,
    read_curated,
    register_layers,
    stored_counts,
)
from surveylake.plans import pipeline
from surveylake.sources.extracts import read_source_extracts
from surveylake.sources.storage import export_csv_per_group, shared_folder

log = logging.getLogger("surveylake")

# Person-line identity within one extract: rows equal on these are exact copies.
LINE_IDENTITY = ("upa", "v1008", "a001")


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake or new_lake(spark)


def raw_layer(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows of every delivered period (lazy; nothing stored)."""
    _, extracts = read_source_extracts(spark, source)
    return build_raw(extracts)


def curated_rows(spark: SparkSession, source: str) -> DataFrame:
    """Curated rows of every delivered period (lazy; nothing stored)."""
    _, extracts = read_source_extracts(spark, source)
    return curated_from_extracts(extracts)


def _mart(spark: SparkSession, source: str, spec: MartSpec) -> DataFrame:
    return build_mart(curated_rows(spark, source), spec)


# --- layers and their audits --------------------------------------------------------------------


def ingest_raw_layer(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Stores the raw layer partitioned by period and returns it read back."""
    lake = _lake(spark, lake)
    _, extracts = read_source_extracts(spark, source)
    pipeline.ingest(spark, lake, extracts)
    register_layers(spark, lake, tables=(RAW_TABLE,))
    return pipeline.read_raw(spark, lake)


def curate_layer(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Stores the curated layer (typed, filtered, labelled) and returns it read back.

    The rows before, after and removed by the age filter are logged by the
    ``surveylake`` logger; :func:`rejection_audit` returns them as a table.
    """
    return build_curated_stored(spark, source, _lake(spark, lake))


def build_curated_stored(spark: SparkSession, source: str, lake: Lake) -> DataFrame:
    """Ingests the extracts and stores the curated layer in ``lake``; returns it read back."""
    _, extracts = read_source_extracts(spark, source)
    pipeline.ingest(spark, lake, extracts)
    audit = pipeline.curate(spark, lake, [period for period, _ in extracts])
    log.info("curation: %(rows_before)d rows before, %(rows_after)d after, %(rows_removed)d removed", audit)
    return read_curated(spark, lake)


def raw_layer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows, columns (period included) and periods of the raw layer."""
    return layer_summary(raw_layer(spark, source))


def raw_period_counts(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows per planned period; 0 for a period whose extract never arrived."""
    manifest, extracts = read_source_extracts(spark, source)
    return period_counts(build_raw(extracts), planned=manifest)


def curated_layer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows, columns (period included) and periods of the curated layer."""
    return layer_summary(curated_rows(spark, source))


def curated_period_counts(spark: SparkSession, source: str) -> DataFrame:
    """Curated rows per period."""
    return period_counts(curated_rows(spark, source))


def distinct_periods(spark: SparkSession, source: str) -> DataFrame:
    """Sorted periods present in the curated layer."""
    return _distinct_periods(curated_rows(spark, source))


def rejection_audit(spark: SparkSession, source: str) -> DataFrame:
    """Rows before and after the curation filter, and how many it removed."""
    return _rejection_audit(typed_codes(raw_layer(spark, source)), age_is_valid())


def extract_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Columns each delivered extract lacks compared with the others."""
    _, extracts = read_source_extracts(spark, source)
    return audits.extract_schema_drift(spark, extracts)


def unmapped_code_audit(spark: SparkSession, source: str) -> DataFrame:
    """Codes outside each variable's code list, and how often they occur."""
    return audits.unmapped_code_audit(curated_rows(spark, source))


def late_interview_audit(spark: SparkSession, source: str) -> DataFrame:
    """Rows interviewed in another month than their extract's period."""
    return audits.late_interview_audit(curated_rows(spark, source))


def duplicate_line_audit(spark: SparkSession, source: str) -> DataFrame:
    """Raw lines that repeat an earlier identical line, per period."""
    return audits.duplicate_line_audit(raw_layer(spark, source), LINE_IDENTITY)


def code_format_check(spark: SparkSession, source: str) -> DataFrame:
    """Non-integer values of the decoded raw variables, per period."""
    return audits.code_format_check(raw_layer(spark, source))


def quarantine_rejected_rows(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Curates a delivery that holds malformed codes: bad rows are set aside with their reasons, the rest is curated."""
    _, extracts = read_source_extracts(spark, source)
    return pipeline.curate_and_set_aside(spark, _lake(spark, lake), extracts)


def answer_drift(spark: SparkSession, source: str) -> DataFrame:
    """Per month and raw column: values new and gone since the month before, and how far the answers moved."""
    _, extracts = read_source_extracts(spark, source)
    return drift.answer_drift(build_raw(extracts), [period for period, _ in extracts])


def question_routing(spark: SparkSession, source: str, least_rows: int = 30, least_correlation: float = 0.8) -> DataFrame:
    """Questions that are asked only after a certain answer to another, recovered from the answers of all columns."""
    _, extracts = read_source_extracts(spark, source)
    return routing.question_routing(extracts, least_rows, least_correlation)


def curated_period_rows(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD, lake: Lake | None = None) -> DataFrame:
    """One period of the stored curated layer, read back with its declared types."""
    if lake is None:
        lake = new_lake(spark)
        build_curated_stored(spark, source, lake)
    return analysis.curated_period_rows(read_curated(spark, lake), period)


def curated_preview(spark: SparkSession, source: str, n: int = 100, lake: Lake | None = None) -> DataFrame:
    """First ``n`` curated rows of each period ordered by every column; one CSV per period."""
    _, extracts = read_source_extracts(spark, source)
    shared_folder(spark)
    order = [F.col(c).asc_nulls_first() for c in curated_schema().fieldNames()]
    months = [curated_from_extracts([extract]).orderBy(*order).limit(n) for extract in extracts]
    # Each month keeps a bounded heap of its first rows; they are computed once, for the files and for the result.
    preview = union_all(months).checkpoint()
    export_csv_per_group(preview, _lake(spark, lake).preview, "ano_mes", preview.columns)
    return preview.orderBy("ano_mes", *order)


# --- marts --------------------------------------------------------------------------------------


def _stored_mart(spark: SparkSession, source: str, spec: MartSpec, lake: Lake | None) -> DataFrame:
    lake = _lake(spark, lake)
    stored = pipeline.store_marts(spark, lake, build_mart_set(curated_rows(spark, source), (spec,)))
    return stored[spec.table].orderBy(*[F.col(c).asc_nulls_first() for c in spec.order])


def mart_symptoms_by_profile(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Symptom counts and rates per month, age band, sex and region (stored and exported)."""
    return _stored_mart(spark, source, SYMPTOMS_BY_PROFILE, lake)


def mart_care_seeking(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Care seeking, admission, health plan and symptom counts and rates (stored and exported)."""
    return _stored_mart(spark, source, CARE_SEEKING, lake)


def mart_economic_impact(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Work, remote work, cash transfer, aid and symptom counts and rates (stored and exported)."""
    return _stored_mart(spark, source, ECONOMIC_IMPACT, lake)


def mart_behaviour(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Contact behaviour, work and symptomatic-worker counts and rates (stored and exported)."""
    return _stored_mart(spark, source, BEHAVIOUR, lake)


def mart_regional(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Per state: ten indicators and mean age (stored and exported)."""
    return _stored_mart(spark, source, REGIONAL, lake)


def mart_monthly(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """One row per month with every indicator (stored and exported)."""
    return _stored_mart(spark, source, MONTHLY, lake)


def build_marts(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Builds, stores, exports and registers the six marts from one pass over the curated layer."""
    if lake is None:
        lake = new_lake(spark)
        build_curated_stored(spark, source, lake)
    pipeline.store_marts(spark, lake, pipeline.marts_from_counts(spark, lake))
    return stored_counts(spark, lake, [m.table for m in HEALTH_SURVEY.marts])


def run_all_layers(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Ingest, curation and marts in order; row count of every stored table."""
    return pipeline.run_all_layers(spark, source, _lake(spark, lake))


def refresh_period(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD, lake: Lake | None = None) -> DataFrame:
    """Reloads one period through all layers of a stored lake; returns the monthly mart.

    Without a lake, a fresh one is first filled by a full run, then the period
    is refreshed in it.
    """
    if lake is None:
        lake = new_lake(spark)
        pipeline.run_all_layers(spark, source, lake)
    return pipeline.refresh_period(spark, source, lake, period)


def update_marts_weekly(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Keeps all six marts current from weekly deliveries, without reading earlier person-level rows again.

    Each extract's rows of one interview week (``v1012``) are a delivery.  Those that the lake has not taken yet are taken
    in order; :func:`~surveylake.plans.deliveries.take_delivery` takes a corrected one again.  Returns the size of every
    mart after every delivery.
    """
    _, extracts = read_source_extracts(spark, source)
    return deliveries.take_new_deliveries(spark, _lake(spark, lake), extracts)


def publish_reports(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Stores every analysis report as a table for dashboards, from stored layers alone; returns their row counts.

    Without a lake, a fresh one is first filled from the extracts.
    """
    if lake is None:
        lake = new_lake(spark)
        pipeline.run_all_layers(spark, source, lake)
    return reports.publish_reports(spark, lake)


def register_tables(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Declares the stored layers and marts as catalog tables; partition counts as visible."""
    if lake is None:
        lake = new_lake(spark)
        pipeline.run_all_layers(spark, source, lake)
    return register_layers(spark, lake)


def export_mart_csv(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Exports every mart as one sorted header CSV with a BOM; rows written per mart."""
    if lake is None:
        lake = new_lake(spark)
        pipeline.store_marts(spark, lake, build_mart_set(curated_rows(spark, source)), export=False, register=False)
    return export_marts(spark, lake)


def list_marts(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Mart tables declared in the lake's database after a build."""
    if lake is None:
        lake = new_lake(spark)
        pipeline.store_marts(spark, lake, build_mart_set(curated_rows(spark, source)))
    return analysis.list_marts(spark, lake.database)


def mart_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row count of each mart, stacked in mart order."""
    marts = build_mart_set(curated_rows(spark, source))
    return analysis.mart_row_counts(marts)


# --- analysis statements ------------------------------------------------------------------------


def loaded_months(spark: SparkSession, source: str) -> DataFrame:
    """Months loaded and people per month."""
    return analysis.loaded_months(_mart(spark, source, MONTHLY))


def symptom_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly symptom and admission rates."""
    return analysis.symptom_trend(_mart(spark, source, MONTHLY))


def symptom_month_over_month(spark: SparkSession, source: str) -> DataFrame:
    """Month-over-month change of the symptomatic rate."""
    return analysis.symptom_month_over_month(_mart(spark, source, MONTHLY))


def symptoms_by_age(spark: SparkSession, source: str) -> DataFrame:
    """Symptomatic share by age band over all months."""
    return analysis.symptoms_by_age(_mart(spark, source, SYMPTOMS_BY_PROFILE))


def symptoms_by_sex(spark: SparkSession, source: str) -> DataFrame:
    """Symptomatic share by sex over all months."""
    return analysis.symptoms_by_sex(_mart(spark, source, SYMPTOMS_BY_PROFILE))


def symptoms_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Symptomatic share per month and region."""
    return analysis.symptoms_by_region(_mart(spark, source, REGIONAL))


def region_period_delta(spark: SparkSession, source: str, first: str = "202010", second: str = "202011") -> DataFrame:
    """Per region, the symptomatic rate in two months and the change."""
    return analysis.region_period_delta(_mart(spark, source, REGIONAL), first, second)


def care_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly care seeking and admission rates."""
    return analysis.care_trend(_mart(spark, source, CARE_SEEKING))


def health_plan_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly health-plan share."""
    return analysis.health_plan_trend(_mart(spark, source, CARE_SEEKING))


def work_by_schooling(spark: SparkSession, source: str) -> DataFrame:
    """Work, remote work and aid by schooling."""
    return analysis.work_by_schooling(_mart(spark, source, ECONOMIC_IMPACT))


def economy_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly work, aid and cash-transfer rates."""
    return analysis.economy_trend(_mart(spark, source, MONTHLY))


def behaviour_by_rate_profile(spark: SparkSession, source: str) -> DataFrame:
    """Symptomatic-and-working rate by month and stored contact rates."""
    return analysis.behaviour_by_rate_profile(_mart(spark, source, BEHAVIOUR))


def top_working_symptomatic(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The groups with the highest symptomatic-and-working share."""
    return analysis.top_working_symptomatic(_mart(spark, source, BEHAVIOUR), k)


def monthly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Monthly key indicators."""
    return analysis.monthly_kpis(_mart(spark, source, MONTHLY))


def rank_states_symptoms(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD) -> DataFrame:
    """States by symptomatic share in one month."""
    return analysis.rank_states_symptoms(_mart(spark, source, REGIONAL), period)


def rank_states_admissions(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD) -> DataFrame:
    """States by admission share in one month, three decimals."""
    return analysis.rank_states_admissions(_mart(spark, source, REGIONAL), period)


def symptom_trend_brief(spark: SparkSession, source: str) -> DataFrame:
    """Short monthly symptom view by month label."""
    return analysis.symptom_trend_brief(_mart(spark, source, MONTHLY))


def region_rates_unrounded(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded symptomatic and admission shares per month and region."""
    return analysis.region_rates_unrounded(_mart(spark, source, REGIONAL))


def fever_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Rows and fever cases per month from the curated layer."""
    return analysis.fever_by_month(curated_rows(spark, source))


# --- insights -----------------------------------------------------------------------------------


def indicator_trend_labels(spark: SparkSession, source: str, threshold: float = 0.10) -> DataFrame:
    """Per symptom rate: monthly values and a rising/falling/stable label."""
    return insights.indicator_trend_labels(_mart(spark, source, MONTHLY), threshold=threshold)


def region_alerts(spark: SparkSession, source: str, first: str = "202010", second: str = "202011", red: float = 0.25) -> DataFrame:
    """Region colours by the rise of the symptomatic rate between two months."""
    return insights.region_alerts(analysis.region_period_delta(_mart(spark, source, REGIONAL), first, second), red)


def top_states(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD, k: int = 10) -> DataFrame:
    """The most symptomatic states in one month."""
    return insights.top_states(_mart(spark, source, REGIONAL), period, k)


def indicator_change(spark: SparkSession, source: str) -> DataFrame:
    """First-to-last-month change of work, remote work, aid and cash transfer."""
    return insights.indicator_change(_mart(spark, source, MONTHLY))


def state_aid_growth(spark: SparkSession, source: str) -> DataFrame:
    """Per state, first-to-last-month change of the aid rate."""
    return insights.state_aid_growth(_mart(spark, source, REGIONAL))


def vulnerable_states(spark: SparkSession, source: str, period: str = analysis.LAST_PERIOD, k: int = 8) -> DataFrame:
    """States with the lowest health-plan coverage in one month."""
    return insights.vulnerable_states(_mart(spark, source, REGIONAL), period, k)


def behaviour_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly contact behaviour and symptomatic-worker trend."""
    return insights.behaviour_trend(_mart(spark, source, BEHAVIOUR))


def state_symptom_pivot(spark: SparkSession, source: str) -> DataFrame:
    """States by months of the symptomatic rate."""
    return insights.state_symptom_pivot(_mart(spark, source, REGIONAL))


def reconcile_mart_totals(spark: SparkSession, source: str) -> DataFrame:
    """Every mart's people total per month against the curated row count."""
    curated = curated_rows(spark, source)
    return audits.reconcile_mart_totals(curated, build_mart_set(curated))


def regional_rollup_check(spark: SparkSession, source: str) -> DataFrame:
    """The regional mart summed over states against the monthly mart."""
    marts = build_mart_set(curated_rows(spark, source), (REGIONAL, MONTHLY))
    return audits.regional_rollup_check(marts[REGIONAL.table], marts[MONTHLY.table])


# --- respondent panel ---------------------------------------------------------------------------


def _person_months(spark: SparkSession, source: str) -> DataFrame:
    _, extracts = read_source_extracts(spark, source)
    return panel.person_months(build_raw(extracts, columns=panel.panel_raw_columns()))


def respondent_panel(spark: SparkSession, source: str) -> DataFrame:
    """People seen again in a later month: how their symptom and work states changed between interviews."""
    return panel.respondent_transitions(_person_months(spark, source))


def panel_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Per month: people interviewed, and how many of them were already interviewed in an earlier month."""
    return panel.panel_overlap(_person_months(spark, source))


# --- population estimates -----------------------------------------------------------------------


def _weighted_rows(spark: SparkSession, source: str) -> DataFrame:
    _, extracts = read_source_extracts(spark, source)
    columns = [*(v.raw for v in HEALTH_SURVEY.variables), estimates.WEIGHT]
    return estimates.weighted_rows(build_raw(extracts, columns=columns))


def weighted_monthly_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Per month and indicator: the sample count and rate beside the population estimate weighted by v1032."""
    return estimates.monthly_estimates(_weighted_rows(spark, source))


def weighted_regional_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Per month, state and indicator: the sample count and rate beside the population estimate weighted by v1032."""
    return estimates.regional_estimates(_weighted_rows(spark, source))


def indicator_precision(spark: SparkSession, source: str) -> DataFrame:
    """Standard error and 95% interval of every monthly indicator, from the weights, strata and sampling units."""
    _, extracts = read_source_extracts(spark, source)
    return precision.indicator_precision(build_raw(extracts, columns=precision.precision_columns()))


# --- comparisons --------------------------------------------------------------------------------


def household_spread(spark: SparkSession, source: str) -> DataFrame:
    """Whether living with a symptomatic person raised the chance of having symptoms in the next month."""
    _, extracts = read_source_extracts(spark, source)
    raw = build_raw(extracts, columns=households.household_columns())
    return households.household_spread(raw, [period for period, _ in extracts])


def adjusted_symptom_odds(spark: SparkSession, source: str) -> DataFrame:
    """How work, isolation, health plans and aid go with symptoms, with month, region, age and sex held equal."""
    return comparisons.adjusted_symptom_odds(curated_rows(spark, source))


def standardised_state_rates(spark: SparkSession, source: str) -> DataFrame:
    """The states' health indicators as if all had the same mix of ages and sexes."""
    return comparisons.standardised_state_rates(curated_rows(spark, source))


def weekly_symptom_alerts(spark: SparkSession, source: str, threshold: float = 2.0) -> DataFrame:
    """States whose symptomatic share in an interview week is clearly above that of the weeks before."""
    _, extracts = read_source_extracts(spark, source)
    return alerts.weekly_symptom_alerts(build_raw(extracts, columns=alerts.alert_columns()), threshold)


def affected_profiles(spark: SparkSession, source: str, least_people: int = 100) -> DataFrame:
    """Combinations of region, age, sex, race, schooling and area that symptoms hit harder than any broader one."""
    return profiles.affected_profiles(curated_rows(spark, source), least_people)


def care_seeking_model(spark: SparkSession, source: str) -> DataFrame:
    """Which symptoms, means and traits make people with symptoms seek care, all weighed together."""
    return care_model.care_seeking_model(curated_rows(spark, source))


# --- the whole statement set over registered marts -----------------------------------------------


def analysis_report(spark: SparkSession, source: str, lake: Lake | None = None) -> DataFrame:
    """Runs every analysis statement over the registered mart tables as one job.

    Builds and registers the layers first when no lake is given.  Returns one
    row per result row: the statement's name, its place in the set and the row as JSON.
    """
    if lake is None:
        lake = new_lake(spark)
        pipeline.run_all_layers(spark, source, lake)
    return analysis.analysis_report(spark, lake.database)
