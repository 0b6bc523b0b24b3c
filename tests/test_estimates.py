"""Population estimates against exact Decimal arithmetic on hand-built rows, and against the monthly mart."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from surveylake import jobs
from surveylake.health_survey import MONTHLY, REGIONAL, VARIABLES
from surveylake.plans.estimates import WEIGHT, monthly_estimates, weighted_rows
from surveylake.plans.layers import build_raw
from surveylake.plans.marts import build_mart

COLUMNS = [*(v.raw for v in VARIABLES), WEIGHT]
INDICATORS = [name for _, name in MONTHLY.counts]


def row(weight, age="030", fever="2", cough="2", worked="2", contact="1"):
    r = {c: None for c in COLUMNS}
    r.update({"a002": age, "b0011": fever, "b0012": cough, "c001": worked, "b005": contact, WEIGHT: weight})
    return r


# Made-up respondents: weights with fewer decimals and padding, a row without a valid age (its weight is left out),
# repeated lines (each counts), and equal weights that put the fever share at 1/80 = 1.25 % and exactly on a
# half hundredth, 1/800 = 0.125 %, which must round up to 0.13 (a binary float rounds it down).
MONTHS = {
    "202009": [
        row("100.5", fever="1"),
        row(" 300.25000000 ", worked="1"),
        row("200", age=None, fever="1"),
        row("103.5", cough="1", worked="1", contact="3"),
        row("103.5", cough="1", worked="1", contact="3"),
        row("0.00000001", contact="2"),
    ],
    "202010": [row("1", fever="1"), *[row("1") for _ in range(79)]],
    "202011": [row("1", fever="1", contact="2"), *[row("1.00000000", contact=" 2") for _ in range(799)]],
}


def extract(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


def half_up(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def brute_force():
    def holds(r, name):
        code = {k: (int(v.strip()) if v is not None else None) for k, v in r.items() if k != WEIGHT}
        symptoms = [code[c] == 1 for c in ("b0011", "b0012", "b0013", "b0014", "b00111")]
        return {
            "sintomaticos": any(symptoms), "febre": code["b0011"] == 1, "tosse": code["b0012"] == 1,
            "dor_garganta": code["b0013"] == 1, "dificuldade_respirar": code["b0014"] == 1,
            "perda_cheiro_sabor": code["b00111"] == 1, "procurou_saude": code["b002"] == 1,
            "internados": code["b006"] == 1, "plano_saude": code["b011"] == 1, "trabalhou": code["c001"] == 1,
            "remoto": code["c011a"] == 1, "bolsa_familia": code["d0021"] == 1, "auxilio": code["e001"] == 1,
            "ficou_em_casa": code["b005"] == 1, "reduziu_contato": code["b005"] == 2, "vida_normal": code["b005"] == 3,
        }[name]

    out = []
    for period, rows in sorted(MONTHS.items()):
        kept = [r for r in rows if r["a002"] is not None and int(r["a002"].strip()) >= 0]
        pop = sum(Decimal(r[WEIGHT].strip()) for r in kept)
        for name in INDICATORS:
            hits = [r for r in kept if holds(r, name)]
            est = sum((Decimal(r[WEIGHT].strip()) for r in hits), Decimal(0))
            out.append((
                period, name, len(kept), len(hits),
                float(half_up(Decimal(100 * len(hits)) / len(kept), 2)),
                int(half_up(pop, 0)), int(half_up(est, 0)),
                float(half_up(100 * est / pop, 2)),
            ))
    return out


@pytest.fixture(scope="module")
def estimates(spark):
    raw = build_raw([(p, extract(spark, rows)) for p, rows in MONTHS.items()], columns=COLUMNS)
    return monthly_estimates(weighted_rows(raw)).collect()


def test_estimates_match_exact_decimal_sums(estimates):
    got = [(r.ano_mes, r.indicador, r.pessoas_amostra, r.qtd_amostra, r.pct_amostra, r.populacao_estimada,
            r.estimativa, r.pct_estimado) for r in estimates]
    assert got == brute_force()


def test_half_hundredths_round_up(estimates):
    fever = {r.ano_mes: r.pct_estimado for r in estimates if r.indicador == "febre" and r.ano_mes != "202009"}
    assert fever == {"202010": 1.25, "202011": 0.13}


def test_sample_columns_equal_the_monthly_mart(spark, sf0001):
    mart = {r.ano_mes: r for r in build_mart(jobs.curated_rows(spark, sf0001), MONTHLY).collect()}
    rows = jobs.weighted_monthly_estimates(spark, sf0001).collect()
    assert len(rows) == len(mart) * len(INDICATORS)
    for r in rows:
        m = mart[r.ano_mes]
        assert (r.pessoas_amostra, r.qtd_amostra, r.pct_amostra, r.mes_desc) == (
            m.total_pessoas, m[f"qtd_{r.indicador}"], m[f"pct_{r.indicador}"], m.mes_desc)


def test_state_sample_columns_equal_the_regional_mart(spark, sf0001):
    mart = {(r.ano_mes, r.uf): r for r in build_mart(jobs.curated_rows(spark, sf0001), REGIONAL).collect()}
    rows = jobs.weighted_regional_estimates(spark, sf0001).collect()
    assert len(rows) == len(mart) * len(REGIONAL.counts)
    for r in rows:
        m = mart[(r.ano_mes, r.uf)]
        column = dict((indicator, c) for c, indicator in REGIONAL.counts)[r.indicador]
        assert (r.nome_uf, r.regiao, r.pessoas_amostra, r.qtd_amostra, r.pct_amostra) == (
            m.nome_uf, m.regiao, m.total_pessoas, m[column], m["pct_" + column[len("qtd_"):]])
