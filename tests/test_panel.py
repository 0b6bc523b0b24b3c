"""The respondent panel against a plain-Python count over small hand-built extracts, odd rows included."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from surveylake.plans.layers import build_raw
from surveylake.plans.panel import PERSON_KEY, panel_overlap, panel_raw_columns, person_months, respondent_transitions

COLUMNS = panel_raw_columns()
SYMPTOM_CODES = ("b0011", "b0012", "b0013", "b0014", "b00111")
WORK_LABELS = {1: "Sim", 2: "Não", 3: "Não sabe", 9: "Ignorado"}


def line(upa="110000001", v1008="01", a001="01", birth=("10", "05", "1980"), sex="1", age="036", work="1", **symptoms):
    row = dict(zip(PERSON_KEY, (upa, v1008, a001, *birth, sex)))
    row.update({"a002": age, "c001": work})
    row.update({c: symptoms.get(c, "2") for c in SYMPTOM_CODES})
    return row


# Made-up interviews: one person followed over three months, one seen in the first and last month only,
# copies of a line, padded key and code texts, zero padding that changes between months, a person number
# reused by someone with another birth date,
# rows without a valid age, and answers missing or outside the yes/no codes.
MONTHS = {
    "202009": [
        line(),
        line(),
        line(),
        line(a001="02", b0011="1", work="2"),
        line(a001="03", age=None),
        line(a001="04", work=None, age="012"),
        line(upa="120000002", work="3", b0012=None),
        line(upa="120000002", a001="02", age="-1"),
    ],
    "202010": [
        line(b0012="1"),
        line(a001="02 ", b0011="2", work=" 1"),
        line(a001="02 ", b0011="2", work=" 1"),
        line(a001="03", age="040"),
        line(a001="04", work=None, age="13 "),
        line(upa="120000002", a001="02", age="055"),
        line(v1008="02", b00111="1"),
        line(a001="5", birth=("7", "5", "1980")),
    ],
    "202011": [
        line(work="2"),
        line(a001="02", birth=("11", "05", "1980")),
        line(a001="04", work="1", age="014"),
        line(upa="120000002", b0013="1", work="9"),
        line(upa="120000002", a001="02", age="56"),
        line(v1008="02", b00111="1  "),
        line(a001="05", birth=("07", "05", "1980"), work="2"),
    ],
}


def extract(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


@pytest.fixture(scope="module")
def people(spark):
    raw = build_raw([(p, extract(spark, rows)) for p, rows in MONTHS.items()], columns=COLUMNS)
    return person_months(raw).cache()


def code(text):
    return None if text is None else int(text.strip())


def brute_force_person_months():
    answers = defaultdict(lambda: defaultdict(list))
    for period, rows in MONTHS.items():
        for r in rows:
            age = code(r["a002"])
            if age is None or age < 0:
                continue
            key = tuple(None if r[k] is None else r[k].strip() if k == "upa" else int(r[k]) for k in PERSON_KEY)
            answers[key][period].append((any(code(r[c]) == 1 for c in SYMPTOM_CODES), code(r["c001"])))
    return {
        key: {
            p: (any(s for s, _ in lines), min((w for _, w in lines if w is not None), default=None))
            for p, lines in months.items()
        }
        for key, months in answers.items()
    }


def half_up(q, n):
    return float((Decimal(100 * q) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_force_transitions():
    moves = Counter()
    for months in brute_force_person_months().values():
        ordered = sorted(months)
        for prev, cur in zip(ordered, ordered[1:]):
            (s0, w0), (s1, w1) = months[prev], months[cur]
            moves[(prev, cur, "sintomatico", "Sim" if s0 else "Não", "Sim" if s1 else "Não")] += 1
            moves[(prev, cur, "trabalhou", WORK_LABELS.get(w0, "Não aplicável"), WORK_LABELS.get(w1, "Não aplicável"))] += 1
    prior = Counter()
    for k, n in moves.items():
        prior[k[:4]] += n
    return [(*k, n, half_up(n, prior[k[:4]])) for k, n in sorted(moves.items())]


def test_person_months_fold_copies_and_padding(people):
    got = defaultdict(dict)
    for r in people.collect():
        got[tuple(r[k] for k in PERSON_KEY)][r.ano_mes] = (r.sintomatico, r.trabalhou)
    assert dict(got) == brute_force_person_months()
    assert people.count() == sum(len(m) for m in brute_force_person_months().values())


def test_transitions_match_brute_force(people):
    got = [tuple(r) for r in respondent_transitions(people).collect()]
    assert got == brute_force_transitions()
    assert ("202009", "202011") in {(r[0], r[1]) for r in got}


def test_overlap_counts_returning_people(people):
    seen = brute_force_person_months()
    expected = []
    for period in sorted(MONTHS):
        present = [m for m in seen.values() if period in m]
        returning = sum(1 for m in present if min(m) < period)
        expected.append((period, len(present), returning, len(present) - returning, half_up(returning, len(present))))
    assert [tuple(r) for r in panel_overlap(people).collect()] == expected


def test_a_large_group_of_copies_counts_once(spark):
    rows = [line(b0011="1")] * 500 + [line(a001="09")]
    raw = build_raw([("202009", extract(spark, rows)), ("202010", extract(spark, [line(), line(a001="09")]))], columns=COLUMNS)
    got = [tuple(r) for r in respondent_transitions(person_months(raw)).where("indicador = 'sintomatico'").collect()]
    assert got == [("202009", "202010", "sintomatico", "Não", "Não", 1, 100.0),
                   ("202009", "202010", "sintomatico", "Sim", "Não", 1, 100.0)]
