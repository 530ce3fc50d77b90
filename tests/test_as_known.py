"""What was known on a date: worked cases and a plain rebuild from the encounters of that time.

All rows made here are made up.
"""

import pytest
from pyspark.sql import functions as F

from gestar.operators import as_known
from gestar.operators import pregnancies as P
from gestar.operators.features import pregnancies
from gestar.operators.features.conditions import FLAG_NAMES, condition_flags, condition_history
from gestar.operators.visits import assign_visits, primary_care_encounters
from gestar.plans import jobs
from gestar.sources.readers import read_source
from tests.rows import d, encounter, frame, patient

JAN, FEB, MAR, APR = d("2024-01-31"), d("2024-02-29"), d("2024-03-31"), d("2024-04-30")


def test_versions_follow_the_encounters_that_report_them(spark):
    def seen(day, status, at="2024-01-05"):
        return encounter("p", day and d(day), [("O244", status, at)])

    rows = [seen("2024-01-10", "ATIVO"), seen("2024-01-20", "ATIVO"), seen("2024-02-10", "RESOLVIDO"), seen("2024-03-10", "RESOLVIDO"),
            seen("2024-03-10", "ATIVO"), seen(None, "RESOLVIDO"), seen("2024-02-01", "NAO SE APLICA"), seen("2024-02-01", "RESOLVIDO", "2024-01-06")]
    got = as_known.diagnosis_versions(condition_history(frame(spark, "episodio_assistencial", rows), ["entrada_data"]))
    assert sorted((str(r.data_diagnostico), r.situacao, str(r.conhecido_de), str(r.conhecido_ate)) for r in got.collect()) == [
        ("2024-01-05", "ATIVO", "2024-01-10", "2024-02-10"), ("2024-01-05", "ATIVO", "2024-03-10", "None"),
        ("2024-01-05", "RESOLVIDO", "2024-02-10", "2024-03-10"), ("2024-01-06", "RESOLVIDO", "2024-02-01", "None")]


def test_no_date_sees_what_came_later(spark):
    rows = [
        encounter("p", d("2024-01-10"), [("Z34", "ATIVO", "2024-01-10")]),
        encounter("p", d("2024-03-05"), [("I10", "ATIVO", "2024-01-20")]),        # hypertension, reported in March
        encounter("p", d("2024-04-05"), [("I10", "RESOLVIDO", "2024-01-20")]),
        encounter("q", d("2024-01-10"), [("Z34", "ATIVO", "2024-01-10")]),
        encounter("q", d("2024-03-20"), [("O80", "ATIVO", "2024-02-10")]),         # a delivery that is known in March only
        encounter("r", d("2024-04-02"), [("Z34", "ATIVO", "2024-01-15")]),         # a pregnancy that is known in April only
    ]
    encounters, people = frame(spark, "episodio_assistencial", rows), frame(spark, "paciente", [patient(p) for p in "pqr"])
    got = as_known.timeline_as_known(encounters, people, [JAN, FEB, MAR, APR]).collect()
    assert {(r.data_snapshot, r.id_paciente) for r in got} == {(day, "p") for day in (JAN, FEB, MAR, APR)} | {(JAN, "q"), (FEB, "q"), (APR, "r")}
    assert [(r.hipertensao_previa, r.hipertensao_total, r.condicoes_ativas, r.conhecidas_depois, r.total_consultas)
            for r in sorted(got, key=lambda r: r.data_snapshot) if r.id_paciente == "p"] == [
        (0, 0, None, "hipertensao_previa", 1), (0, 0, None, "hipertensao_previa", 1), (1, 1, "hipertensao_previa", None, 2), (1, 1, None, None, 2)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_a_build_on_the_day(spark, request, folder):
    path = request.getfixturevalue(folder)
    encounters, people = read_source(spark, "episodio_assistencial", path), read_source(spark, "paciente", path)
    whole = jobs.timeline_as_known(spark, path).cache()
    assert whole.count() == whole.select("data_snapshot", "id_gestacao").distinct().count() > 0
    assert whole.where("conhecidas_depois IS NOT NULL").count() > 0
    columns = ["id_gestacao", "data_inicio", "dpp", "ig_atual_semanas", *FLAG_NAMES, "total_consultas"]
    for day in (d("2023-03-31"), d("2024-08-31"), d("2025-12-31")):
        then = encounters.where(F.col("entrada_data") <= F.lit(day))
        episodes = P.classified_episodes(then, people, [day])
        visits = assign_visits(episodes, primary_care_encounters(then)).groupBy("id_gestacao").agg(F.count("*").alias("total_consultas"))
        preg = pregnancies(episodes)
        plain = preg.join(condition_flags(preg, condition_history(then)).drop("data_snapshot"), "id_gestacao").join(visits, "id_gestacao", "left").na.fill(0)
        assert sorted(map(tuple, plain.select(columns).collect())) == sorted(map(tuple, whole.where(F.col("data_snapshot") == F.lit(day)).select(columns).collect()))
    whole.unpersist()
