"""Marts: the shared grouping-sets plan against one aggregation per mart, and the laws between marts."""

import pytest
from pyspark.sql import functions as F

from surveylake import jobs
from surveylake.health_survey import MARTS, MONTHLY, REGIONAL
from surveylake.plans.marts import build_mart, build_marts


@pytest.fixture(scope="module")
def curated(spark, odd):
    return jobs.curated_rows(spark, odd).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_shared_plan_equals_single_marts(curated):
    shared = build_marts(curated)
    for spec in MARTS:
        assert shared[spec.table].columns == list(spec.columns)
        assert rows(shared[spec.table]) == rows(build_mart(curated, spec))


def test_totals_sum_to_curated_rows(curated):
    total = curated.count()
    for spec, mart in zip(MARTS, build_marts(curated).values()):
        assert mart.agg(F.sum("total_pessoas")).first()[0] == total, spec.table


def test_any_symptom_bounds(curated):
    profile = build_mart(curated, MARTS[0])
    counts = ["qtd_febre", "qtd_tosse", "qtd_dor_garganta", "qtd_dificuldade_respirar", "qtd_perda_cheiro_sabor"]
    for r in profile.collect():
        values = [r[c] for c in counts]
        assert max(values) <= r.qtd_pelo_menos_1_sintoma <= sum(values)


def test_regional_rolls_up_to_monthly(curated):
    marts = build_marts(curated, (REGIONAL, MONTHLY))
    summed = marts[REGIONAL.table].groupBy("ano_mes").agg(F.sum("qtd_internados").alias("s"), F.sum("total_pessoas").alias("n"))
    monthly = {r.ano_mes: (r.qtd_internados, r.total_pessoas) for r in marts[MONTHLY.table].collect()}
    assert {r.ano_mes: (r.s, r.n) for r in summed.collect()} == monthly


def test_unknown_state_keeps_its_code(curated):
    regional = build_mart(curated, REGIONAL)
    unknown = regional.where(F.col("uf").isNull()).collect()
    assert unknown and all(r.nome_uf == "Não informado" and r.regiao == "Não informado" for r in unknown)


def test_zero_denominators_and_rates_above_hundred(spark):
    from tests.test_layers import curate, person

    # One worker who works remotely and one remote worker who did not work: 200% remote among workers.
    rows = [person(c001="1", c011a="1"), person(c001="2", c011a="1")]
    curated = curate(spark, rows)
    econ = build_mart(curated, MARTS[2]).first()
    assert econ.pct_trabalho_remoto == 200.0
    monthly = build_mart(curated, MONTHLY).first()
    assert monthly.qtd_sintomaticos == 0 and monthly.taxa_internacao_sintomaticos == 0.0


def test_results_survive_repartitioning(curated):
    spec = MARTS[3]
    assert rows(build_mart(curated.repartition(17), spec)) == rows(build_mart(curated.coalesce(1), spec))
