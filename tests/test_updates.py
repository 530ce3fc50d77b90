"""Incremental updates end in the tables of a full build and touch no one else."""

import tempfile
from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from gestar.plans import updates
from gestar.plans.history import STAGES, build_history
from gestar.sources.readers import load_sources, read_snapshot

DATES = [date(2024, 6, 30), date(2025, 3, 31)]


def rows(spark, where, table, dates=DATES):
    return Counter(tuple(r) for r in read_snapshot(spark, where, table, dates).collect())


def test_updates_equal_full_builds(spark, small_dir, monkeypatch):
    src = load_sources(spark, small_dir)
    live, full = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    build_history(src, DATES, full)
    few = sorted({r.id_paciente for r in read_snapshot(spark, full, "atendimentos", DATES).collect()})[::9]
    # Encounters of a few patients arrive late; some of them are dated long ago.
    late = F.col("paciente.id_paciente").isin(few) & F.col("id_hci").rlike("[02468]$")
    known = replace(src, encounters=src.encounters.where(~F.coalesce(late, F.lit(False))))
    first = updates.update_history(known, DATES[:1], live).collect()
    assert {(r.data_snapshot, r.linhas == r.linhas_novas > 0, r.linhas_retiradas) for r in first} == {(DATES[0], True, 0)}
    updates.update_history(known, DATES, live)  # a further date
    before = {t: rows(spark, live, t) for t in STAGES}

    built = []
    monkeypatch.setattr(updates, "build_history", lambda s, *a, **k: (built.append(s.encounters.select("paciente.id_paciente").distinct().count()), build_history(s, *a, **k)))
    report = updates.update_history(src, DATES, live).collect()
    assert built == [len(few)]
    for table in STAGES:
        now = rows(spark, live, table)
        assert now == rows(spark, full, table)
        for r in (r for r in report if r.tabela == table):
            old, new = (Counter({k: n for k, n in x.items() if r.data_snapshot in k}) for x in (before[table], now))
            assert (r.linhas, r.linhas_novas, r.linhas_retiradas) == (new.total(), (new - old).total(), (old - new).total())
    assert sum(r.linhas_novas for r in report) > 0

    again = updates.update_history(replace(src, encounters=src.encounters.orderBy(F.desc("id_hci"))), DATES, live).collect()
    assert {(r.linhas_novas, r.linhas_retiradas, r.pacientes_alterados) for r in again} == {(0, 0, 0)} and len(built) == 1
    assert {(r.data_snapshot, r.tabela, r.linhas) for r in again} == {(r.data_snapshot, r.tabela, r.linhas) for r in report}


def test_a_change_in_other_tables_concerns_everyone(spark, small_dir):
    src = load_sources(spark, small_dir)
    a = {tuple(r) for r in updates.patient_digests(src).collect()}
    b = {tuple(r) for r in updates.patient_digests(replace(src, registrations=src.registrations.limit(3))).collect()}
    assert {r[0] for r in a ^ b} == {None}
