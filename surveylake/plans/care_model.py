"""What makes people with symptoms seek care: one logistic model that weighs symptoms, means and traits together.

The model's terms are yes/no facts and labels of bounded code lists, so people fall into a bounded number of patterns: at
most 2**9 sets of answers for each of some 150 combinations of sex, age band and region.  Spark counts the patterns; the fit
needs only those counts and gives the very result that all rows would.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.health_survey import HEALTH_SURVEY, SYMPTOMS
from surveylake.model import Survey

SOUGHT_CARE = "procurou_estabelecimento_saude"

#: Answers that are a term each: 1 where the answer is yes.
ANSWERS = (
    *SYMPTOMS,
    "possui_plano_saude",
    "trabalhou_semana_passada",
    "recebeu_bolsa_familia",
    "solicitou_auxilio_emergencial",
)

#: Labels that give a term for each of their values but one, which the others are compared with.
COMPARED_WITH = {"sexo_desc": "Masculino", "faixa_etaria": "30-39", "regiao": "Sudeste"}


def care_seeking_model(curated: DataFrame, survey: Survey = HEALTH_SURVEY) -> DataFrame:
    """Per term: the people it holds for, and by how much it multiplies the odds of seeking care, all else equal.

    Counted are people with symptoms who said whether they sought care; an answer other than yes, or none, is 0.  Half the
    sum of the squared coefficients is taken off the log-likelihood, so that rare terms stay finite.  The odds ratios are
    NULL if all people gave the same answer.  Without people there are no terms.
    """
    patterns = (
        curated.where(survey.indicators["sintomaticos"].condition() & F.col(SOUGHT_CARE).isin(1, 2))
        .groupBy(*[F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in ANSWERS], *COMPARED_WITH)
        .agg(F.count_if(F.col(SOUGHT_CARE) == 1).alias("sought"), F.count_if(F.col(SOUGHT_CARE) == 2).alias("not_sought"))
        .toPandas()
    )
    terms = {c: patterns[c] for c in ANSWERS if len(patterns)}
    for label, base in COMPARED_WITH.items():
        terms |= {f"{label}={value}": patterns[label] == value for value in sorted(set(patterns[label]) - {base})}
    sought, not_sought = (patterns[c].to_numpy(float) for c in ("sought", "not_sought"))
    rows = []
    if terms:
        holds = np.column_stack([t.to_numpy(float) for t in terms.values()])
        people = (sought + not_sought) @ holds
        ratios = [None] * len(terms)
        if sought.any() and not_sought.any():
            ratios = np.exp(fit_logistic(holds, sought, not_sought)).tolist()
        rows = [(term, int(n), ratio) for term, n, ratio in zip(terms, people, ratios)]
    return curated.sparkSession.createDataFrame(rows, "termo string, pessoas long, razao_chances double")


def fit_logistic(holds: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Coefficients of the terms, by Newton's method; ``yes`` and ``no`` count each pattern's people by outcome.

    The first, constant term isn't penalised and isn't returned.
    """
    x = np.column_stack([np.ones(len(holds)), holds])
    penalty = np.ones(x.shape[1])
    penalty[0] = 0

    def worth(b: np.ndarray) -> float:
        z = x @ b
        return -(yes @ np.logaddexp(0, -z)) - no @ np.logaddexp(0, z) - penalty @ b**2 / 2

    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (yes - (yes + no) * p) - penalty * b
        bend = (x * ((yes + no) * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-10:
            return (b + step)[1:]
        while worth(b + step) < worth(b) - 1e-9 * abs(worth(b)):
            step /= 2
        b = b + step
    raise ArithmeticError("the model of care seeking did not converge")
