"""Precision, household spread, odds, standardised rates, drift and rejected rows, against plain Python versions."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from surveylake import jobs
from surveylake.health_survey import MONTHLY, RAW_COLUMNS, STATES, VARIABLES
from surveylake.operators.values import count_values
from surveylake.plans.comparisons import EXPOSURES
from surveylake.plans.drift import answer_drift
from surveylake.plans.households import household_columns, household_spread
from surveylake.plans.layers import build_raw
from surveylake.plans.pipeline import curate_and_set_aside, read_curated
from surveylake.plans.precision import indicator_precision, precision_columns

PERIODS = ["202009", "202010", "202011"]
SYMPTOMS = ("b0011", "b0012", "b0013", "b0014", "b00111")
ANSWERS = {
    "procurou_saude": ("b002", "1"), "internados": ("b006", "1"), "plano_saude": ("b011", "1"), "trabalhou": ("c001", "1"),
    "remoto": ("c011a", "1"), "bolsa_familia": ("d0021", "1"), "auxilio": ("e001", "1"), "ficou_em_casa": ("b005", "1"),
    "reduziu_contato": ("b005", "2"), "vida_normal": ("b005", "3"), "febre": ("b0011", "1"), "tosse": ("b0012", "1"),
    "dor_garganta": ("b0013", "1"), "dificuldade_respirar": ("b0014", "1"), "perda_cheiro_sabor": ("b00111", "1"),
}


def code(text):
    return None if text is None else int(text)


def ill(row):
    return any(code(row[c]) == 1 for c in SYMPTOMS)


def holds(row, indicator):
    if indicator == "sintomaticos":
        return ill(row)
    column, yes = ANSWERS[indicator]
    return code(row[column]) == int(yes)


def band(age):
    return next((b for b in (17, 29, 39, 49, 59, 69) if age <= b), 70)


@pytest.fixture(scope="module")
def raw(odd):
    """The odd extracts' rows by period, read without Spark."""
    out = {}
    for period in PERIODS:
        table = duckdb.sql(f"SELECT * FROM '{os.path.join(odd, f'extract_{period}.parquet')}'")
        out[period] = [dict(zip([c.lower() for c in table.columns], row)) for row in table.fetchall()]
    return out


@pytest.fixture(scope="module")
def kept(raw):
    return {p: [r for r in rows if r["a002"] is not None and int(r["a002"]) >= 0] for p, rows in raw.items()}


def close(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same(found, expected):
    found, expected = [tuple(r) for r in found], [tuple(r) for r in expected]
    assert len(found) == len(expected)
    for f, e in zip(found, expected):
        assert all(close(x, y) if isinstance(y, float) else x == y for x, y in zip(f, e)), (f, e)


def plain_precision(kept):
    for period, rows in kept.items():
        total = sum(float(r["v1032"]) for r in rows)
        for column, indicator in MONTHLY.counts:
            p = sum(float(r["v1032"]) for r in rows if holds(r, indicator)) / total
            units = defaultdict(lambda: defaultdict(float))
            for r in rows:
                units[r["estrato"]][r["upa"]] += float(r["v1032"]) * (holds(r, indicator) - p) / total
            variance = 0
            for z in map(lambda u: list(u.values()), units.values()):
                m, mean = len(z), sum(z) / len(z)
                variance += z[0] ** 2 if m == 1 else m / (m - 1) * sum((x - mean) ** 2 for x in z)
            error = 100 * math.sqrt(variance)
            yield (
                period, "pct_" + column[4:], len(rows), len(units), sum(map(len, units.values())), 100 * p, error,
                100 * p - 1.96 * error, 100 * p + 1.96 * error,
            )


def test_precision(spark, odd, kept):
    same(jobs.indicator_precision(spark, odd).collect(), plain_precision(kept))


def extract(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


# Made-up people: one stratum of three units, one of a single unit, and a month whose weights are all 0.
def test_precision_of_single_units_and_no_weight(spark):
    def person(stratum, unit, weight, fever):
        return {"a002": "30", "estrato": stratum, "upa": unit, "v1032": weight, "b0011": fever}

    first = [person("1", "a", " 10.5", "1"), person("1", "b", "20", "2"), person("1", "c", "5", None), person("2", "a", "7", "1")]
    months = {"202009": [*first, first[0]], "202010": [person("1", "a", "0", "1")]}
    columns = precision_columns()
    found = indicator_precision(build_raw([(p, extract(spark, columns, r)) for p, r in months.items()], columns=columns)).collect()
    full = [{c: r.get(c) for c in columns} for r in months["202009"]]
    same([r for r in found if r.ano_mes == "202009"], plain_precision({"202009": full}))
    assert {(r.linhas, r.estratos, r.unidades, r.estimativa, r.erro_padrao) for r in found if r.ano_mes == "202010"} == {(1, 1, 1, None, None)}


def plain_spread(kept):
    periods = sorted(kept)
    people = {p: defaultdict(bool) for p in periods}
    for period, rows in kept.items():
        for r in rows:
            people[period][r["upa"], r["v1008"], r["a001"]] |= ill(r)
    for before, now in zip(periods, periods[1:]):
        homes = {person[:2] for person, sick in people[before].items() if sick}
        counts = Counter()
        for person, sick in people[now].items():
            if people[before].get(person) is False:
                counts[person[:2] in homes, "all"] += 1
                counts[person[:2] in homes, "new"] += sick
        row = [now]
        for near in (True, False):
            n, new = counts[near, "all"], counts[near, "new"]
            row += [n, new, (20_000 * new + n) // (2 * n) / 100 if n else None]
        e, x, _, o, y, _ = row[1:]
        yield (*row, x / e / (y / o) if e and o and y else None)


def test_household_spread(spark, odd, kept):
    same(jobs.household_spread(spark, odd).collect(), plain_spread(kept))


# Made-up households: in the first, the ill person leaves after the first month.
def test_people_who_left_still_expose_their_household(spark):
    def person(home, number, fever):
        return {"upa": "u", "v1008": home, "a001": number, "a002": "40", "b0011": fever}

    months = {
        "202009": [person("1", "1", "1"), person("1", "2", "2"), person("2", "1", "2"), person("2", "2", None)],
        "202010": [person("1", "2", "1"), person("2", "1", "1"), person("2", "1", "1"), person("2", "2", "2"), person("3", "1", "1")],
        "202011": [],
    }
    columns = household_columns()
    table = build_raw([(p, extract(spark, columns, r)) for p, r in months.items()], columns=columns)
    assert [tuple(r) for r in household_spread(table, list(months)).collect()] == [
        ("202010", 1, 1, 100.0, 2, 1, 50.0, 2.0),
        ("202011", 0, 0, None, 0, 0, None, None),
    ]


def region(row):
    return STATES.get(code(row["uf"]), (None, "Não informado"))[1]


def test_adjusted_symptom_odds(spark, odd, kept):
    raw_of = {v.curated: v.raw for v in VARIABLES}
    expected = []
    for exposure, (yes, no) in EXPOSURES.items():
        cells, groups = Counter(), defaultdict(Counter)
        for period, rows in kept.items():
            for r in rows:
                answer = code(r[raw_of[exposure]])
                if answer in (yes, no):
                    cell = ("ab" if answer == yes else "cd")[not ill(r)]
                    cells[cell] += 1
                    groups[period, region(r), band(int(r["a002"])), r["a003"] and int(r["a003"])][cell] += 1
        above = sum(g["a"] * g["d"] / g.total() for g in groups.values())
        below = sum(g["b"] * g["c"] / g.total() for g in groups.values())
        crude = cells["b"] * cells["c"]
        expected.append((exposure, cells.total(), cells["a"] * cells["d"] / crude if crude else None, above / below if below else None))
    same(jobs.adjusted_symptom_odds(spark, odd).collect(), expected)


def test_odds_without_rows(spark):
    empty = jobs.comparisons.adjusted_symptom_odds(spark.createDataFrame([], jobs.curated_schema())).collect()
    assert [tuple(r) for r in empty] == [(exposure, 0, None, None) for exposure in EXPOSURES]


def test_standardised_rates(spark, odd, kept):
    weight, groups = Counter(), defaultdict(lambda: defaultdict(list))
    for period, rows in kept.items():
        for r in rows:
            profile = band(int(r["a002"])), r["a003"] and int(r["a003"])
            weight[profile] += 1
            groups[period, code(r["uf"])][profile].append(r)
    found = jobs.standardised_state_rates(spark, odd).collect()
    assert len(found) == len(groups)
    for row in found:
        profiles = groups[row.ano_mes, row.uf]
        assert row.total_pessoas == sum(map(len, profiles.values()))
        for name, value in zip(("sintomaticos", "procurou_saude", "internados"), row[5:]):
            rates = {p: 100 * sum(holds(r, name) for r in rows) / len(rows) for p, rows in profiles.items()}
            assert close(value, sum(weight[p] * rate for p, rate in rates.items()) / sum(weight[p] for p in rates))
            assert min(rates.values()) <= value <= max(rates.values())


def plain_drift(raw):
    periods = sorted(raw)
    for before, now in zip(periods, periods[1:]):
        for column in sorted(RAW_COLUMNS):
            a, b = (Counter(r.get(column) for r in raw[p]) for p in (now, before))
            apart = sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2
            yield now, column, len({*a} - {*b} - {None}), len({*b} - {*a} - {None}), apart


def test_answer_drift(spark, odd, raw):
    same(jobs.answer_drift(spark, odd).collect(), plain_drift(raw))


# Made-up answers: equal shares in months of different size, then nothing in common, then a month without rows.
def test_drift_of_equal_disjoint_and_empty_months(spark):
    months = {"202009": ["1", "2", None], "202010": [None, "2", "1"] * 2, "202011": ["01", "2 "], "202012": []}
    table = build_raw([(p, extract(spark, ["a003"], [{"a003": v} for v in values])) for p, values in months.items()])
    found = [tuple(r)[2:] for r in answer_drift(table, list(months)).where("variavel = 'a003'").collect()]
    assert found == [(0, 0, 0.0), (2, 2, 1.0), (0, 2, None)]


def test_values_are_counted_before_they_are_grouped(spark):
    rows = [("a", "1", None), ("a", "1", "x"), ("b", "1", "x"), (None, "1", "x")] * 500
    table = spark.createDataFrame(rows, "p string, c string, d string").coalesce(1)
    found = sorted(map(tuple, count_values(table, "p", ["c", "d"]).collect()), key=str)
    a, b = [("a", "c", "1", 1000), ("a", "d", "x", 500), ("a", "d", None, 500)], [("b", "c", "1", 500), ("b", "d", "x", 500)]
    assert found == sorted(a + b, key=str)


# Made-up rows with malformed codes, one of them twice.
def test_rejected_and_curated_rows_add_up(spark, lake):
    columns = [*(v.raw for v in VARIABLES), "upa", "v1008", "a001"]
    good = {"a002": "030", "upa": "u", "v1008": " 1", "a001": "01"}
    bad = [good | {"a002": "x", "uf": "1.0"}, good | {"a002": None, "a001": None}, good | {"a002": "-1 "}]
    months = {"202009": [good, good, *bad, bad[0]], "202010": [good | {"a003": "+1"}]}
    extracts = [(p, extract(spark, columns, rows)) for p, rows in months.items()]
    rejected = curate_and_set_aside(spark, lake, extracts)
    x = [("202009", "u", " 1", "01", "a002", "x", "invalid"), ("202009", "u", " 1", "01", "uf", "1.0", "invalid")]
    missing = ("202009", "u", " 1", None, "a002", None, "missing")
    negative = ("202009", "u", " 1", "01", "a002", "-1 ", "negative")
    assert rejected.columns == ["ano_mes", "upa", "v1008", "a001", "variavel", "valor", "motivo"]
    assert sorted(map(tuple, rejected.collect()), key=str) == sorted([*x, *x, missing, negative], key=str)
    assert {r["ano_mes"]: r["count"] for r in read_curated(spark, lake).groupBy("ano_mes").count().collect()} == {"202009": 2, "202010": 1}
    # The corrected delivery leaves nothing set aside.
    assert curate_and_set_aside(spark, lake, [("202009", extract(spark, columns, [good]))]).count() == 0
    assert read_curated(spark, lake).count() == 2


def test_without_malformed_codes_the_curated_rows_are_the_usual_ones(spark, odd, raw, kept, lake):
    rejected = jobs.quarantine_rejected_rows(spark, odd, lake)
    assert rejected.count() == sum(map(len, raw.values())) - sum(map(len, kept.values()))
    assert {r.motivo for r in rejected.collect()} <= {"missing", "negative"}
    assert Counter(read_curated(spark, lake).collect()) == Counter(jobs.curated_rows(spark, odd).collect())
