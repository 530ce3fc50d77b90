"""The alert stream against a plain version over the whole table, with late files and restarts."""

import tempfile
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from gestar.operators.visits import primary_care_visits
from gestar.sources.readers import read_source
from gestar.streaming.pressure import read_pressure_alerts, start_pressure_alerts
from tests.rows import d, encounter, frame


def plain_alerts(encounters):
    pregnant = {r.id_hci for r in encounters.collect()
                if any(c and c.situacao == "ATIVO" and c.id and (c.id == "Z321" or c.id[:3] in ("Z34", "Z35")) for c in r.condicoes or [])}
    latest = encounters.agg(F.max("entrada_data")).first()[0]
    days, raised = defaultdict(set), defaultdict(list)
    for v in primary_care_visits(encounters).where("id_paciente IS NOT NULL AND entrada_data IS NOT NULL").collect():
        days[v.id_paciente].add(v.entrada_data)
        s, t = v.pressao_sistolica, v.pressao_diastolica
        if s is not None and t is not None and (s >= 140 or t >= 90) and v.id_hci in pregnant:
            raised[v.id_paciente].append(v)
    out = set()
    for p, readings in raised.items():
        for v in readings:
            day = v.entrada_data
            if any(1 <= (day - o.entrada_data).days <= 294 for o in readings):
                out.add((v.id_hci, "pa_alterada_repetida", p, day, v.pressao_sistolica, v.pressao_diastolica))
            if day + timedelta(days=30) <= latest and not any(1 <= (x - day).days <= 30 for x in days[p]):
                out.add((v.id_hci, "sem_retorno", p, day + timedelta(days=30), v.pressao_sistolica, v.pressao_diastolica))
    return out


def run(spark, folder, where):
    start_pressure_alerts(spark, folder, f"{where}/tables", f"{where}/checkpoint", max_files_per_trigger=1).awaitTermination()
    rows = [tuple(r) for r in read_pressure_alerts(spark, f"{where}/tables").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stream_ends_in_the_alerts_of_the_whole_table(spark, small_dir):
    enc = read_source(spark, "episodio_assistencial", small_dir)
    folder, where = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    part = F.pmod(F.hash("id_hci"), F.lit(3))  # so that every batch has rows older than those before it
    for i in range(3):
        enc.where(part == i).coalesce(1).write.mode("append").parquet(folder)
        got = run(spark, folder, where)
        assert got == plain_alerts(enc.where(part <= i)) and got
    assert run(spark, folder, where) == got


def test_time_passes_without_a_record_of_the_patient_and_late_visits_withdraw(spark):
    folder, where = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    code = [("Z34", "ATIVO", "")]
    steps = [
        ([encounter("p1", d("2024-01-10"), code, sys_bp=150.0, dia_bp=80.0, hci="a"), encounter("p2", d("2024-02-08"), hci="x")], set()),
        ([encounter("p2", d("2024-02-09"), hci="y")], {("a", "sem_retorno")}),  # another patient's record moves the calendar on
        ([encounter("p1", d("2024-02-01"), code, hci="b")], set()),  # a late record of a visit within the 30 days
        ([encounter("p1", d("2023-12-01"), code, sys_bp=120.0, dia_bp=95.0, hci="c")], {("a", "pa_alterada_repetida"), ("c", "sem_retorno")}),
    ]
    for rows, expected in steps:
        frame(spark, "episodio_assistencial", rows).coalesce(1).write.mode("append").parquet(folder)
        assert {x[:2] for x in run(spark, folder, where)} == expected
