"""Source audit, pregnancy register, lasting ids and linked records; all rows made here are made up."""

import re
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest

from gestar.operators import register, register_sql
from gestar.operators.audit import source_audit
from gestar.operators.identity import link_patient_records
from gestar.plans import jobs
from gestar.sources import schemas
from gestar.sources.readers import Sources, _FIELDS, load_sources
from tests import compare
from tests.rows import d, empty, encounter, frame, patient, ts


@pytest.mark.parametrize("name", ["source_audit", "pregnancy_register", "lasting_pregnancy_ids"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_queries_equal_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert compare.diff(getattr(jobs, name)(spark, path), getattr(register_sql, f"{name.upper()}_SQL"), path) == ""


def test_each_check_finds_its_rows(spark):
    tables = {field: empty(spark, name) for field, name in _FIELDS.items()}
    tables["patients"] = frame(spark, "paciente", [patient("p1", cpf="1", teams=[("A", ts("2024-01-01"), "CF", "77"), ("B", ts("2024-01-01"), "CF", "88"), ("C", None, None, "")]),
                                                   patient("p2", cpf="2"), patient(None, cpf="3")])
    tables["facilities"] = frame(spark, "estabelecimento", [("77", "1.0")])
    tables["encounters"] = frame(spark, "episodio_assistencial", [
        encounter("p1", None, [("Z34", "ATIVO", "2024-02-30"), ("Z34", "ATIVO", ""), ("Z34", "ATIVO", "2024-02-01 10:00")], cpf="1", hci="a"),
        encounter("p9", d("2024-01-01"), cpf="9", hci="b"), encounter("p1", d("2024-01-01"), cpf="2", hci="c"),
        encounter("p1", d("2024-01-01"), cpf="3", hci="d"), encounter("", d("2024-01-01"), cpf="", hci="e")])
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.verificacao: (r.linhas, r.falhas) for r in source_audit(Sources(**tables), where).collect()}
    assert got == {"encontro_sem_data": (5, 1), "encontro_paciente_desconhecido": (4, 1), "encontro_cpf_de_outro": (4, 2), "diagnostico_data_invalida": (2, 1),
                   "clinica_desconhecida": (2, 1), "cadastro_sem_paciente": (0, 0), "formulario_sem_vinculo": (0, 0)}
    set_aside = spark.read.parquet(f"{where}/episodio_assistencial")
    assert {(r.verificacao, r.id_hci) for r in set_aside.collect()} == {
        ("encontro_sem_data", "a"), ("diagnostico_data_invalida", "a"), ("encontro_paciente_desconhecido", "b"), ("encontro_cpf_de_outro", "c"), ("encontro_cpf_de_outro", "d")}
    assert set_aside.columns == ["verificacao", *schemas.columns(schemas.SOURCE_SCHEMAS["episodio_assistencial"])]


def test_a_pregnancy_keeps_its_id_when_its_start_and_number_change(spark):
    from gestar.operators.pregnancies import pregnancy_snapshot

    days = [d("2023-03-01") + timedelta(days=30 * i) for i in range(9)]
    enc = frame(spark, "episodio_assistencial", [encounter("p1", x, [("Z34", "ATIVO", x.isoformat())]) for x in [d("2022-09-01"), *days]])
    pats = frame(spark, "paciente", [patient("p1")])
    cohort = pregnancy_snapshot(enc, pats, [d("2023-07-31"), d("2023-10-31"), d("2024-03-31")])
    got = register.lasting_pregnancy_ids(cohort, register.event_runs(enc, pats)).collect()
    mine = sorted((r.data_snapshot, r.id_gestacao, r.ordem, r.n_datas) for r in got if r.id_duradouro == "p1-2023-03-01")
    assert [m[2:] for m in mine] == [(1, 3), (2, 3), (3, 3)] and mine[0][1] == "p1-2" and mine[2][1] == "p1-1"


def plain_people(patients, requests, most_ids):
    """Union-find over the same identifiers."""
    def digits(x):
        return re.sub("[^0-9]", "", x or "")

    def own(r):
        return [("0", r.dados.id_paciente)] if r.dados and r.dados.id_paciente is not None else []

    rows = [own(r) + [("1", digits(r.cpf))] * bool(digits(r.cpf))
            + [("2", digits(c)) for c in r.cns or [] if digits(c)] for r in patients]
    ids = defaultdict(set)
    for row in rows:
        for n in row[1:] if row and row[0][0] == "0" else []:
            ids[n].add(row[0])
    common = {n for n, x in ids.items() if len(x) > most_ids and n[0] != "0"}
    rows += [[(k, digits(x)) for k, x in (("1", r.paciente_cpf), ("2", r.paciente_cns)) if digits(x)] for r in requests]
    up = {n: n for row in rows for n in row}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for row in rows:
        linked = [n for n in row if n not in common]
        for n in linked[1:]:
            a, b = sorted((root(linked[0]), root(n)))
            up[b] = a
    size = defaultdict(int)
    for n in up:
        size[root(n)] += n[0] == "0"
    kinds = {"0": "id", "1": "cpf", "2": "cns"}
    return {(kinds[n[0]], n[1], *((None, None, 1) if n in common else (root(n)[1], size[root(n)], 0))) for n in up}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_people_equal_union_find(spark, request, folder):
    src = load_sources(spark, request.getfixturevalue(folder))
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = [tuple(r) for r in link_patient_records(src.patients, src.requests, f"{where}/links").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_people(src.patients.collect(), src.requests.collect(), 5)


def test_chains_connect_and_common_numbers_do_not(spark):
    people = [patient(f"p{i:02d}", cpf=f"{i}", cards=[f"7{i}", f"7{i + 1}"]) for i in range(40)]  # one long chain of shared cards
    people += [patient(f"q{i}", cpf="999.999", cards=None) for i in range(6)]  # a number typed for want of another
    requests = spark.createDataFrame([], schemas.struct(schemas.SOURCE_SCHEMAS["solicitacoes"]))
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {(r.tipo, r.valor): (r.pessoa, r.n_ids, r.comum) for r in link_patient_records(frame(spark, "paciente", people), requests, f"{where}/links").collect()}
    assert {got["id", f"p{i:02d}"] for i in range(40)} == {("p00", 40, 0)} and got["cns", "740"] == ("p00", 40, 0)
    assert got["cpf", "999999"] == (None, None, 1) and got["id", "q3"] == ("q3", 1, 0)
    links = spark.read.parquet(f"{where}/links")
    assert {r.tabela for r in links.collect()} == {"paciente"} and links.where("valor_a = '999999' OR valor_b = '999999'").count() == 0
