"""Trend labels, alerts and rankings built on the marts.

These turn the marts into the findings a reader looks for: which indicators
rose or fell, which regions need attention, which states lead or lag.
Thresholds are parameters and every comparison is made in exact hundredths of
a point, so a change of exactly the threshold is classified the same way in
any engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveylake.functions.rates import hundredths, point_delta, relative_change
from surveylake.operators.aggregations import pivot_periods, roll_up_rates
from surveylake.operators.ordering import previous_period, sort_rows, top_k
from surveylake.plans.analysis import LAST_PERIOD, MONTH, rank_states_symptoms

PERIODS = ("202009", "202010", "202011")
SYMPTOM_RATES = (
    "pct_sintomaticos",
    "pct_febre",
    "pct_tosse",
    "pct_dor_garganta",
    "pct_dificuldade_respirar",
    "pct_perda_cheiro_sabor",
)
ECONOMIC_RATES = ("pct_trabalhou", "pct_remoto", "pct_auxilio", "pct_bolsa_familia")


def _long(monthly: DataFrame, rates: Sequence[str]) -> DataFrame:
    """Monthly mart rates as (ano_mes, indicador, valor, _i) rows; ``_i`` keeps the declared order."""
    pairs = [F.struct(F.lit(i).alias("_i"), F.lit(r).alias("indicador"), F.col(r).alias("valor")) for i, r in enumerate(rates)]
    return monthly.select("ano_mes", F.inline(F.array(*pairs)))


def _classify(delta: str, threshold: float, labels: tuple[str, str, str]) -> Column:
    up, down, flat = labels
    h, t = hundredths(delta), F.lit(int(round(threshold * 100)))
    return F.when(F.col(delta).isNull(), F.lit(None).cast("string")).when(h >= t, up).when(h <= -t, down).otherwise(flat)


def indicator_trend_labels(
    monthly: DataFrame, rates: Sequence[str] = SYMPTOM_RATES, periods: Sequence[str] = PERIODS, threshold: float = 0.10
) -> DataFrame:
    """Per symptom rate: its value in each period, the last change, and rising/falling/stable."""
    long = _long(monthly, rates)
    w = Window.partitionBy("indicador").orderBy("ano_mes")
    with_prev = long.withColumn("_prev", F.lag("valor").over(w))
    last = with_prev.groupBy("_i", "indicador").agg(
        F.max_by(F.struct(F.col("valor").alias("v"), F.col("_prev").alias("p")), F.col("ano_mes")).alias("_last")
    )
    wide = pivot_periods(long, ["_i", "indicador"], "valor", periods)
    out = wide.join(last, ["_i", "indicador"]).withColumn("delta_pp", point_delta("_last.v", "_last.p"))
    out = out.withColumn("tendencia", _classify("delta_pp", threshold, ("rising", "falling", "stable")))
    return out.orderBy("_i").select("indicador", *[f"pct_{p}" for p in periods], "delta_pp", "tendencia")


def region_alerts(delta: DataFrame, red: float = 0.25) -> DataFrame:
    """Colours each region's change: green when it fell or held, yellow below ``red``, red at or above."""
    h = hundredths("delta_pp")
    alert = (
        F.when(F.col("delta_pp").isNull(), F.lit(None).cast("string"))
        .when(h <= F.lit(0), "green")
        .when(h < F.lit(int(round(red * 100))), "yellow")
        .otherwise("red")
    )
    return sort_rows(delta.withColumn("alerta", alert), ["-delta_pp", "regiao"])


def top_states(regional: DataFrame, period: str = LAST_PERIOD, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest symptomatic share in one month."""
    return top_k(rank_states_symptoms(regional, period), ["-pct_sintomaticos", "nome_uf", "regiao"], k)


def indicator_change(monthly: DataFrame, rates: Sequence[str] = ECONOMIC_RATES) -> DataFrame:
    """First-to-last-month change of each rate."""
    long = _long(monthly, rates)
    out = long.groupBy("_i", "indicador").agg(
        F.min("ano_mes").alias("ano_mes_inicio"),
        F.min_by("valor", "ano_mes").alias("pct_inicio"),
        F.max("ano_mes").alias("ano_mes_fim"),
        F.max_by("valor", "ano_mes").alias("pct_fim"),
    )
    out = out.withColumn("delta_pp", point_delta("pct_fim", "pct_inicio"))
    return out.orderBy("_i").select("indicador", "ano_mes_inicio", "pct_inicio", "ano_mes_fim", "pct_fim", "delta_pp")


def state_aid_growth(regional: DataFrame) -> DataFrame:
    """Per state, the emergency-aid rate in its first and last month and the change, biggest rise first."""
    out = regional.groupBy("uf", "nome_uf", "regiao").agg(
        F.min("ano_mes").alias("ano_mes_inicio"),
        F.min_by("pct_auxilio", "ano_mes").alias("pct_inicio"),
        F.max("ano_mes").alias("ano_mes_fim"),
        F.max_by("pct_auxilio", "ano_mes").alias("pct_fim"),
    )
    out = out.withColumn("delta_pp", point_delta("pct_fim", "pct_inicio"))
    cols = ["uf", "nome_uf", "regiao", "ano_mes_inicio", "pct_inicio", "ano_mes_fim", "pct_fim", "delta_pp"]
    return sort_rows(out.select(*cols), ["-delta_pp", "nome_uf", "uf"])


def vulnerable_states(regional: DataFrame, period: str = LAST_PERIOD, k: int = 8) -> DataFrame:
    """The ``k`` states with the lowest health-plan coverage in one month, with symptom and aid rates."""
    rows = regional.where(F.col("ano_mes") == F.lit(period)).select(
        "nome_uf", "regiao", "pct_plano_saude", "pct_sintomaticos", "pct_auxilio"
    )
    return top_k(rows, ["pct_plano_saude", "nome_uf", "regiao"], k)


def behaviour_trend(behaviour: DataFrame) -> DataFrame:
    """One row per month: contact rates, symptomatic-and-working rate and its relative change."""
    rolled = roll_up_rates(
        behaviour,
        list(MONTH),
        ["total_pessoas"],
        {
            "pct_ficou_em_casa": ("qtd_ficou_em_casa", "total_pessoas"),
            "pct_reduziu_contato": ("qtd_reduziu_contato", "total_pessoas"),
            "pct_vida_normal": ("qtd_vida_normal", "total_pessoas"),
            "pct_sintomatico_trabalhando": ("qtd_sintomatico_trabalhando", "total_pessoas"),
        },
    )
    out = previous_period(rolled, "pct_sintomatico_trabalhando", "_prev")
    out = out.withColumn("variacao_pct", relative_change("pct_sintomatico_trabalhando", "_prev")).drop("_prev")
    return out.orderBy("ano_mes")


def state_symptom_pivot(regional: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """States as rows, periods as columns of the symptomatic rate."""
    out = pivot_periods(regional, ["uf", "nome_uf", "regiao"], "pct_sintomaticos", periods)
    return sort_rows(out, ["regiao", "nome_uf", "uf"])
