"""Weekly alerts, affected profiles and the model of care seeking, against plain Python versions."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from surveylake import jobs
from surveylake.health_survey import STATES, VARIABLES
from surveylake.plans.alerts import alert_columns, weekly_symptom_alerts
from surveylake.plans.care_model import ANSWERS, COMPARED_WITH, care_seeking_model
from surveylake.plans.layers import build_raw, curated_schema
from surveylake.plans.profiles import TRAITS, affected_profiles

SYMPTOMS = ("b0011", "b0012", "b0013", "b0014", "b00111")
RAW_OF = {v.curated: v.raw for v in VARIABLES}


def code(text):
    return None if text is None else int(text)


def ill(row):
    return any(code(row[c]) == 1 for c in SYMPTOMS)


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def kept(odd):
    """The odd extracts' rows with a valid age, read without Spark."""
    rows = []
    for period in ("202009", "202010", "202011"):
        table = duckdb.sql(f"SELECT * FROM '{os.path.join(odd, f'extract_{period}.parquet')}'")
        rows += [dict(zip([c.lower() for c in table.columns], row)) for row in table.fetchall()]
    return [r for r in rows if r["a002"] is not None and int(r["a002"]) >= 0]


@pytest.fixture(scope="module")
def curated(spark, odd):
    return jobs.curated_rows(spark, odd).checkpoint()


def plain_alerts(rows):
    weeks = defaultdict(Counter)
    for r in rows:
        week = code(r["ano"]), code(r["v1013"]), code(r["v1012"])
        weeks[code(r["uf"])][week, "n"] += 1
        weeks[code(r["uf"])][week, "ill"] += ill(r)
    for state, counts in weeks.items():
        order = sorted({week for week, _ in counts})
        for i, week in enumerate(order):
            n, s = counts[week, "n"], counts[week, "ill"]
            m, b = (sum(counts[w, c] for w in order[max(0, i - 4) : i]) for c in ("n", "ill"))
            t = (s + b) / (n + m)
            apart = (s / n - b / m) / math.sqrt(t * (1 - t) * (1 / n + 1 / m)) if m and 0 < t < 1 else None
            name = STATES.get(state, ("Não informado",))[0]
            yield (*week, state), (name, n, s, m, b, apart, apart is not None and apart >= 2)


def test_weekly_alerts(spark, odd, kept):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.weekly_symptom_alerts(spark, odd).collect()}
    expected = dict(plain_alerts(kept))
    assert found.keys() == expected.keys()
    assert all(close(x, y) for key in expected for x, y in zip(found[key], expected[key]))


# Made-up weeks of one state: nobody ill, then some, then everybody; the last week looks back over four weeks only.
def test_alert_rises_with_the_wave(spark):
    columns = alert_columns()

    def week(number, sick, well):
        person = {"ano": "2020", "v1013": "09", "v1012": f"0{number} ", "uf": "35", "a002": "040"}
        return [person | {"b0011": "1"}] * sick + [person | {"b0011": "2"}] * well

    rows = [*week(1, 0, 50), *week(2, 0, 10), *week(3, 0, 10), *week(4, 0, 10), *week(5, 1, 9), *week(6, 10, 0)]
    table = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    found = weekly_symptom_alerts(build_raw([("202009", table)], columns=columns)).collect()
    assert [(r.semana, r.pessoas_base, r.alerta) for r in found] == [
        (1, 0, False), (2, 50, False), (3, 60, False), (4, 70, False), (5, 80, True), (6, 40, True),
    ]
    assert [r.desvio for r in found[:4]] == [None] * 4


def plain_profiles(people, least):
    """``people`` are pairs of the traits' values and whether the person is ill."""
    size, sick = Counter(), Counter()
    for traits, is_ill in people:
        for count in range(len(traits) + 1):
            for fixed in combinations(range(len(traits)), count):
                key = tuple(v if i in fixed else None for i, v in enumerate(traits))
                size[key] += 1
                sick[key] += is_ill
    nothing = (None,) * len(TRAITS)
    for key, n in size.items():
        broader = [key[:i] + (None,) + key[i + 1 :] for i, v in enumerate(key) if v is not None]
        if n >= least and broader and all(sick[key] * size[b] > sick[b] * n for b in broader):
            rest, t = size[nothing] - n, sick[nothing] / size[nothing]
            apart = sick[key] / n - (sick[nothing] - sick[key]) / rest
            yield key, (n, sick[key], 100 * sick[key] / n, apart / math.sqrt(t * (1 - t) * (1 / n + 1 / rest)))


@pytest.mark.parametrize("least", [1, 30])
def test_affected_profiles(curated, least):
    rows = curated.select(*TRAITS, *[c for c in RAW_OF if c.startswith("sintoma_")]).collect()
    people = [(tuple(r)[:6], 1 in tuple(r)[6:]) for r in rows]
    found = {tuple(r)[:6]: tuple(r)[6:] for r in affected_profiles(curated, least).collect()}
    expected = dict(plain_profiles(people, least))
    assert expected and found.keys() == expected.keys()
    assert all(close(x, y) for key in expected for x, y in zip(found[key], expected[key]))


def test_care_model_is_at_its_maximum(curated):
    found = {r.termo: r for r in care_seeking_model(curated).collect()}
    rows = [
        r for r in curated.collect()
        if any(r[c] == 1 for c in RAW_OF if c.startswith("sintoma_")) and r.procurou_estabelecimento_saude in (1, 2)
    ]
    labels = {f"{c}={r[c]}" for r in rows for c, base in COMPARED_WITH.items() if r[c] != base}
    assert found.keys() == {*ANSWERS} | labels
    terms = list(found)
    x = np.array([[r[t] == 1 if t in ANSWERS else r[t.split("=")[0]] == t.split("=")[1] for t in terms] for r in rows], float)
    y = np.array([r.procurou_estabelecimento_saude == 1 for r in rows], float)
    assert [found[t].pessoas for t in terms] == x.sum(axis=0).tolist()
    b = np.log([found[t].razao_chances for t in terms])
    low, high = -50.0, 50.0  # the constant term, found anew: predictions must add up to the people who sought care
    for _ in range(200):
        a = (low + high) / 2
        low, high = (a, high) if (1 / (1 + np.exp(-a - x @ b))).sum() < y.sum() else (low, a)
    slope = x.T @ (y - 1 / (1 + np.exp(-a - x @ b))) - b
    assert np.abs(slope).max() < 1e-6


def test_care_model_of_equal_answers_and_of_nobody(spark, curated):
    same = care_seeking_model(curated.where("procurou_estabelecimento_saude = 1")).collect()
    assert same and all(r.razao_chances is None for r in same)
    nobody = spark.createDataFrame([], curated_schema())
    assert care_seeking_model(nobody).collect() == []
    assert affected_profiles(nobody).collect() == []
