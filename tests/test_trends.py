"""Waiting times, summaries, the care calendar, clinic shifts and the research extract; all rows made here are made up."""

import random
import tempfile
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from gestar.operators import research, summaries
from gestar.operators.care_calendar import DUE_WEEKS, care_calendar
from gestar.operators.research_sql import RESEARCH_EXTRACT_SQL
from gestar.operators.shifts import clinic_shifts, stretches
from gestar.operators.waiting_times import time_to_first_care, waiting_curve
from gestar.operators.waiting_times_sql import TIME_TO_FIRST_CARE_SQL
from gestar.plans import jobs
from tests import compare
from tests.rows import d, encounter, frame, patient, ts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_waiting_times_equal_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert compare.diff(jobs.time_to_first_care(spark, path), TIME_TO_FIRST_CARE_SQL, path) == ""


def test_open_pregnancies_count_until_they_are_last_seen(spark):
    waits = spark.createDataFrame([("a", 1, True), ("a", 2, False), ("a", 2, True), ("a", 5, True), (None, 3, False)], "g string, semana bigint, ocorreu boolean")
    assert [tuple(r) for r in waiting_curve(waits, ["g"]).orderBy("semana").collect()] == [("a", 1, 4, 1, 0.75), ("a", 2, 3, 1, 0.5), ("a", 5, 1, 1, 0.0)]


def test_first_aspirin_comes_from_the_prescriptions(spark):
    active = [("Z34", "ATIVO", "2025-01-01")]
    enc = frame(spark, "episodio_assistencial", [encounter("p", d("2025-01-09"), active, drugs=["Paracetamol"]),
                                                 encounter("p", d("2025-02-01"), active, drugs=["Ácido Acetilsalicílico 100 mg"])])
    patients = frame(spark, "paciente", [patient("p", teams=[("A", ts("2024-01-01"), "CF", "77")])])
    got = {r.evento: tuple(r) for r in time_to_first_care(enc, patients, frame(spark, "estabelecimento", [("77", "3.1"), ("77", "1.0")])).collect()}
    assert got == {"consulta": ("1.0", "consulta", 1, 1, 1, 0.0), "aas": ("1.0", "aas", 4, 1, 1, 0.0)}


def test_summaries_answer_within_their_bounds(spark, small_dir):
    got = jobs.history_summaries(spark, small_dir).collect()
    patients, visits = defaultdict(set), defaultdict(list)
    for r in jobs._timeline(spark, small_dir).select("data_snapshot", "area_programatica", "id_paciente", "total_consultas_prenatal").collect():
        for key in ((r[0].year, "area", r[1]), (r[0].year, "rede", None)):
            patients[key].add(r[2])
            visits[key].append(r[3])
    assert {(r.ano, r.nivel, r.area_programatica) for r in got} == set(visits) and len(got) == len(visits)
    for r in got:
        key = r.ano, r.nivel, r.area_programatica
        assert r.linhas == len(visits[key]) and abs(r.pacientes - len(patients[key])) <= 0.05 * len(patients[key])
        for q, value in ((0.5, r.mediana_consultas), (0.9, r.p90_consultas)):
            share = [np.mean([v < value for v in visits[key]]), np.mean([v <= value for v in visits[key]])]
            assert value in visits[key] and share[0] <= q <= share[1]


def test_a_new_date_leaves_other_summaries_alone_and_patients_count_once(spark):
    def rows(day, ids):
        return spark.createDataFrame([(day, None if i % 3 else "1", f"p{i}", i % 7) for i in ids],
                                     "data_snapshot date, area_programatica string, id_paciente string, total_consultas_prenatal bigint")

    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/resumos"
    summaries.write_summaries(rows(date(2024, 1, 31), range(20_000)), where)
    summaries.write_summaries(rows(date(2024, 2, 29), range(5)), where)
    summaries.write_summaries(rows(date(2024, 2, 29), range(10_000, 30_000)), where)
    total = summaries.yearly_summary(summaries.read_summaries(spark, where)).where("nivel = 'rede'").first()
    assert total.linhas == 40_000 and abs(total.pacientes - 30_000) < 1_500


def plain_calendar(due, weeks, reach=2):
    """Every way to keep due weeks, one after the other."""
    @cache
    def best(i, free):
        if i == len(due):
            return 0, 0
        ways = [best(i + 1, free)]
        for j, week in enumerate(free):
            if abs(week - due[i]) <= reach:
                kept, off = best(i + 1, free[:j] + free[j + 1:])
                ways.append((kept + 1, off - abs(week - due[i])))
        return max(ways)

    kept, off = best(0, tuple(sorted(weeks)))
    return kept, -off


def test_calendar_equals_trying_every_way(spark):
    rng = random.Random(5)
    cases = {f"g{i}": (rng.randint(0, 41), [rng.randint(0, 41) for _ in range(rng.randint(0, 8))]) for i in range(150)}
    cases |= {"same-week": (20, [12, 12, 12]), "none": (41, []), "early": (3, [1, 2]), "trade": (36, [31, 33, 34, 36, 36])}
    day = d("2024-01-31")
    cohort = spark.createDataFrame([(day, g, "p", "Gestação", now) for g, (now, _) in cases.items()] + [(day, "over", "p", "Puerpério", 40)],
                                   "data_snapshot date, id_gestacao string, id_paciente string, fase_atual string, ig_atual_semanas bigint")
    visits = spark.createDataFrame([(day, g, w) for g, (_, weeks) in cases.items() for w in weeks] + [(day, "over", 12)],
                                   "data_snapshot date, id_gestacao string, ig_consulta bigint")
    want = {}
    for g, (now, weeks) in cases.items():
        due = [w for w in DUE_WEEKS if w <= now]
        kept, off = plain_calendar(due, weeks)
        want[g] = len(due), kept, len(due) - kept, len(weeks) - kept, off
    assert {r.id_gestacao: tuple(r)[3:] for r in care_calendar(cohort, visits).collect()} == want


def test_calendar_has_every_ongoing_pregnancy(spark, small_dir):
    cohort, visits = jobs._cohort_and_visits(spark, small_dir)[3:]
    got = jobs.care_calendar(spark, small_dir)
    assert got.count() == got.select("data_snapshot", "id_gestacao").distinct().count() == cohort.where("fase_atual = 'Gestação'").count()
    sums = got.selectExpr("sum(cumpridas + extras)", "min(least(devidas, cumpridas, perdidas, extras, desvio_semanas))").first()
    assert tuple(sums) == (visits.where("fase_atual = 'Gestação'").count(), 0)


def plain_stretches(x, w, penalty, shortest):
    def cost(firsts):
        parts = zip(np.split(x, firsts), np.split(w, firsts))
        return sum(float(np.sum(u * (v - np.average(v, weights=u)) ** 2)) for v, u in parts) + penalty * len(firsts)

    ways = [c for k in range(len(x) // shortest) for c in combinations(range(1, len(x)), k)
            if all(b - a >= shortest for a, b in zip((0, *c), (*c, len(x))))]
    least = min(map(cost, ways))
    return [0, *min((c for c in ways if cost(c) < least + 1e-9), key=lambda c: (len(c), c))]


def test_stretches_equal_trying_every_division():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = int(rng.integers(3, 13))
        x, w = rng.integers(0, 4, n) / 3, rng.integers(1, 30, n).astype(float)
        assert stretches(x, w, 2.0, 3) == plain_stretches(x, w, 2.0, 3)
    assert stretches(np.array([0.0, 1.0]), np.ones(2), 0.0, 3) == [0]


def test_planted_shift_is_found_and_steady_clinics_give_none(spark):
    days = [d("2024-01-31") + timedelta(days=30 * i) for i in range(12)]
    rows = [(day, level, "1", clinic, 100, value, 10.0, 0.0) for i, day in enumerate(days) for level, clinic, value in (
        ("clinica", None, 80.0 if i < 7 else 30.0), ("clinica", "B", 50.0 + i % 2), ("area", None, 80.0 if i < 7 else 30.0))]
    card = spark.createDataFrame(rows, "data_snapshot date, nivel string, area_programatica string, clinica_nome string, gestantes bigint,"
                                       "perc_6_ou_mais double, perc_atrasadas double, perc_sem_consulta double")
    assert [tuple(r) for r in clinic_shifts(card).collect()] == [("1", None, "perc_6_ou_mais", days[7], 80.0, 30.0)]


def test_research_extract_equals_reference_sql(spark, small_dir):
    assert compare.diff(jobs.research_extract(spark, small_dir), RESEARCH_EXTRACT_SQL, small_dir) == ""


def test_small_groups_are_merged_or_withheld(spark):
    day = d("2024-01-31")
    people = [("21-25", "Parda", "1", f"a{i}") for i in range(5)] + [("21-25", "Preta", "1", "b")] * 9 + [("21-25", None, "1", f"c{i}") for i in range(4)]
    people += [("31-35", "Parda", None, f"e{i}") for i in range(4)] + [("31-35", "Parda", None, None)] * 3
    rows = spark.createDataFrame([(day, *p) for p in people], "data_snapshot date, faixa_etaria string, raca string, area_programatica string, id_paciente string")
    rows = rows.selectExpr("*", "'1' AS trimestre", *[f"1L AS {c}" for c in research.MEASURES])
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    research.write_research_extract(rows, where)
    got = research.read_research_extract(spark, where).groupBy("nivel", "raca", "area_programatica").count().collect()
    assert {tuple(r) for r in got} == {(0, "Parda", "1", 5), (1, None, "1", 13)}
    assert [tuple(r) for r in spark.read.parquet(f"{where}/retidas").collect()] == [(day, 18, 7)]
