"""Raw and curated layers on small hand-built extracts, odd rows included."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from surveylake.health_survey import RAW_COLUMNS
from surveylake.plans.layers import build_curated, build_raw, curated_schema
from surveylake.sources.extracts import read_extract, read_source_extracts

VARS = ["uf", "v1013", "v1022", "a002", "a003", "a004", "a005", "b0011", "b0012", "b0013", "b0014", "b00111",
        "b002", "b006", "b011", "b005", "c001", "c011a", "d0021", "e001"]


def extract(spark, rows, upper=False, extra=()):
    cols = [*VARS, *extra]
    names = [c.upper() if upper else c for c in cols]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} string" for n in names))


def person(**answers):
    base = {c: None for c in VARS}
    base.update({"uf": "11", "v1013": "09", "v1022": "1", "a002": "036", "a003": "1", "a004": "4", "a005": "5",
                 "b011": "2", "c001": "1", "e001": "3"})
    base.update(answers)
    return base


def curate(spark, rows, period="202009"):
    return build_curated(build_raw([(period, extract(spark, rows))]))


def test_golden_rows(spark):
    rows = [person(), person(a002="030", a003="2", a005="7"), person(a002="013", a005="2", b011="4", c001=None)]
    out = curate(spark, rows).collect()
    assert [(r.idade, r.faixa_etaria, r.sexo_desc, r.escolaridade_desc, r.possui_plano_saude_desc,
             r.trabalhou_semana_passada_desc) for r in out] == [
        (36, "30-39", "Masculino", "Médio completo", "Não", "Sim"),
        (30, "30-39", "Feminino", "Superior completo", "Não", "Sim"),
        (13, "0-17", "Masculino", "Fundamental incompleto", "Não aplicável", "Não aplicável"),
    ]
    first = out[0]
    assert (first.nome_uf, first.regiao, first.tipo_area_desc, first.cor_raca_desc) == ("Rondônia", "Norte", "Urbana", "Parda")
    assert (first.solicitou_auxilio_emergencial_desc, first.procurou_estabelecimento_saude_desc) == ("Não sabe", "Não aplicável")
    assert first.mes_desc == "Setembro/2020"


def test_schema_and_order(spark):
    df = curate(spark, [person()])
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in curated_schema()]
    assert len(df.columns) == 42


AGE_BANDS = [(0, "0-17"), (17, "0-17"), (18, "18-29"), (29, "18-29"), (30, "30-39"), (39, "30-39"), (40, "40-49"),
             (49, "40-49"), (50, "50-59"), (59, "50-59"), (60, "60-69"), (69, "60-69"), (70, "70+"), (120, "70+")]


def test_age_bands_inclusive(spark):
    out = curate(spark, [person(a002=str(age)) for age, _ in AGE_BANDS]).select("idade", "faixa_etaria").collect()
    assert sorted((r.idade, r.faixa_etaria) for r in out) == AGE_BANDS


def test_filter_drops_null_and_negative_age_keeps_repeats(spark):
    rows = [person(a002=None), person(a002="-1"), person(), person(), person(a002="0")]
    assert curate(spark, rows).count() == 3


def test_padded_codes_and_defaults(spark):
    # Codes padded with blanks, an unknown state, unlisted race, missing sex, code 4 on a yes/no answer.
    rows = [person(a002="036" + " " * 61, a003="2   ", uf="99", a004="9", b0011="4"), person(uf=None, a003=None)]
    out = curate(spark, rows, period="202012").collect()
    assert out[0].idade == 36 and out[0].sexo == 2
    assert (out[0].nome_uf, out[0].regiao, out[0].cor_raca_desc) == ("Não informado", "Não informado", "Ignorado")
    assert out[0].sintoma_febre_desc == "Não aplicável"
    assert out[0].mes_desc == "Desconhecido"
    assert (out[1].uf, out[1].nome_uf, out[1].sexo_desc) == (None, "Não informado", "Não informado")


def test_answer_labels(spark):
    rows = [person(b0012=code) for code in ("1", "2", "3", "9", "4", None)]
    assert [r.sintoma_tosse_desc for r in curate(spark, rows).collect()] == [
        "Sim", "Não", "Não sabe", "Ignorado", "Não aplicável", "Não aplicável"]


def test_non_integer_code_fails_the_job(spark):
    with pytest.raises(PySparkException):
        curate(spark, [person(a002="abc")]).collect()


@pytest.mark.parametrize("answers", [{"a003": "x"}, {"a003": "x", "a002": None}, {"e001": "1.0", "a002": "-1"}])
def test_malformed_code_fails_jobs_that_do_not_use_it(spark, answers):
    curated = curate(spark, [person(), person(**answers)])
    with pytest.raises(PySparkException, match="not an integer"):
        curated.count()
    with pytest.raises(PySparkException, match="not an integer"):
        curated.select("uf").collect()


def test_signs_and_control_characters_are_typed(spark):
    row = curate(spark, [person(a002="\t+36 ", a003="2\n")]).first()
    assert (row.idade, row.sexo) == (36, 2)


def test_missing_variable_fails_early_naming_it(spark):
    raw = build_raw([("202009", extract(spark, [person()]))]).drop("b006")
    with pytest.raises(ValueError, match="b006"):
        build_curated(raw)


def test_drifted_layouts_align_by_name(spark):
    old = extract(spark, [person()], upper=True)
    new = extract(spark, [dict(person(), a006a="7")], extra=("a006a",))
    raw = build_raw([("202009", old), ("202011", new)])
    assert raw.columns == ["ano_mes", *RAW_COLUMNS]
    rows = {r.ano_mes: r for r in raw.collect()}
    assert rows["202009"].a006a is None and rows["202011"].a006a == "7"
    assert rows["202009"].uf == "11"


def test_empty_delivery_is_an_error():
    with pytest.raises(ValueError):
        build_raw([])


def test_period_label_comes_from_period_not_interview_month(spark):
    row = curate(spark, [person(v1013="08")], period="202009").first()
    assert (row.mes_pesquisa, row.mes_desc, row.ano_mes) == (8, "Setembro/2020", "202009")
    assert Row is not None


def write_csv(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_csv_extracts_give_the_same_raw_layer(spark, odd, tmp_path):
    _, extracts = read_source_extracts(spark, odd)
    spark.read.parquet(f"{odd}/extract_manifest.parquet").write.parquet(str(tmp_path / "extract_manifest.parquet"))
    for period, df in extracts:
        upper = df.toDF(*[c.upper() for c in df.columns])
        upper.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"extract_{period}.csv"))
    _, from_csv = read_source_extracts(spark, str(tmp_path))
    assert Counter(build_raw(from_csv).collect()) == Counter(build_raw(extracts).collect())


# Made-up lines: a quoted comma, doubled quotes, blanks that belong to the answer, and one field too few or too many.
@pytest.mark.parametrize("line", ["1,2", "1,2,3,4"])
def test_malformed_csv_line_fails_the_job(spark, tmp_path, line):
    good = ['﻿UF,A002,"A003"', '11,036 ,"1,""x"""', ",,"]
    write_csv(tmp_path / "good.csv", good)
    df = read_extract(spark, str(tmp_path / "good.parquet"))
    assert df.columns == ["uf", "a002", "a003"]
    assert [tuple(r) for r in df.collect()] == [("11", "036 ", '1,"x"'), (None, None, None)]
    write_csv(tmp_path / "bad.csv", [*good, line])
    with pytest.raises(Exception, match="Malformed CSV record"):
        read_extract(spark, str(tmp_path / "bad.parquet")).select("uf").collect()
