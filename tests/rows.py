"""Builders of small nested source rows for hand-made test cases.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from gestar.sources import schemas

_ids = iter(range(1, 10_000_000))


def encounter(patient, day, conditions=(), subtype="Atendimento SOAP", vendor="vitacare",
              specialty="Enfermeiro", weight=None, height=None, sys_bp=None, dia_bp=None, drugs=None,
              facility="CF Teste", hci=None, cpf=None, reason=None, result=None):
    """One encounter row; ``conditions`` are (code, status, date text) triples."""
    return (
        hci or f"h{next(_ids):08d}", cpf, (patient,), day, subtype, reason, result, (vendor,), (facility, "UBS"),
        ("Profissional", specialty), (height, weight, None, sys_bp, dia_bp),
        [(c, s, d) for c, s, d in conditions],
        None if drugs is None else [(n,) for n in drugs],
    )


def patient(pid, birth=None, cpf=None, cpf_part=None, name="Nome", teams=(), cards=None, race=None,
            death=None):
    """One patient record; ``teams`` are (team name, update timestamp, clinic name, cnes)."""
    return (
        cpf, cpf_part, cards, (pid, name, birth, race, death is not None, death),
        [(n, ts, (cnes, clinic)) for n, ts, clinic, cnes in teams],
    )


def frame(spark, table, rows):
    ddl = schemas.SOURCE_SCHEMAS.get(table) or schemas.HISTORY_SCHEMAS.get(table)
    return spark.createDataFrame(rows, schemas.struct(ddl))


def empty(spark, table):
    return frame(spark, table, [])


def d(text: str) -> date:
    return date.fromisoformat(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
