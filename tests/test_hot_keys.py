"""Features over a patient that holds most rows of a source, checked against a brute force.

All patients, ids, codes and dates are made up for the test. One patient has
hundreds of referrals and requests spread over many days, with several rows on
the same day and rows outside every pregnancy window; a second patient has a few.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gestar.operators.features import pregnancies, referrals
from tests.rows import frame
from tests.test_worked_cases import cohort_row

SNAPSHOTS = ["2024-06-30", "2024-09-30"]
STARTS = {"hot": "2024-01-10", "cold": "2024-03-01"}
CODES = ["I10", "O13", "O16", "I15", "O100", "Z00"]
PROCEDURES = ["0703844", "0703886", "0999999"]


def _cohort(spark):
    rows = [cohort_row(s, f"{p}-1", p, start) for s in SNAPSHOTS for p, start in STARTS.items()]
    preg = pregnancies(frame(spark, "gestacoes", rows))
    cpf = {"hot": "111", "cold": "222"}
    profile = preg.select("data_snapshot", "id_gestacao",
                          F.when(F.col("id_paciente") == "hot", cpf["hot"]).otherwise(cpf["cold"]).alias("cpf"))
    return preg, profile


def _times(rng, n):
    base = datetime(2023, 12, 1)
    # Few distinct days, so many rows share a day and some share a time.
    return [base + timedelta(days=rng.randrange(330), hours=rng.choice([8, 8, 9, 14])) for _ in range(n)]


def _window(snapshot, start):
    return datetime.fromisoformat(start).date(), datetime.fromisoformat(snapshot).date()


def test_first_request_referral_of_a_hot_patient(spark):
    rng = random.Random(7)
    rows = []
    for pid, n in (("hot", 600), ("cold", 8)):
        for t in _times(rng, n):
            rows.append((f"{pid}-1", pid, rng.choice(["Sim", "Não", None]), None, t, None, None, None,
                         rng.choice(PROCEDURES), rng.choice(CODES), None, None, None, None, None, None, None, None,
                         None, None, None, None))
    refs = frame(spark, "encaminhamentos", rows)
    preg, profile = _cohort(spark)
    got = {(r["data_snapshot"].isoformat(), r["id_gestacao"]): (r["data_encaminhamento"], r["cid_encaminhamento"],
                                                                r["houve_encaminhamento"])
           for r in referrals.htn_referral_sisreg(preg, profile, refs).collect()}

    def htn(c):
        return c.startswith("O10") or c in ("I10", "I15", "O13", "O16")

    want = {}
    for s in SNAPSHOTS:
        for pid, start in STARTS.items():
            lo, hi = _window(s, start)
            hits = [(r[4], r[9], r[2]) for r in rows
                    if r[1] == pid and r[8] == "0703844" and htn(r[9]) and lo <= r[4].date() <= hi]
            if hits:
                want[(s, f"{pid}-1")] = min(hits, key=lambda h: (h[0], h[1], h[2] is not None, h[2] or ""))
    assert len(want) == 4
    assert got == want


def test_requests_of_a_hot_patient_are_numbered_in_order(spark):
    rng = random.Random(11)
    rows = []
    for cpf, n in (("111", 500), ("222", 6)):
        for t in _times(rng, n):
            rows.append((cpf, None, "Nome", None, t, rng.choice(["OK", "PENDENTE"]), None, "Consulta",
                         rng.choice(PROCEDURES), rng.choice(["UBS A", "UBS B"]), None, None))
    requests = frame(spark, "solicitacoes", rows)
    preg, profile = _cohort(spark)
    out = referrals.high_risk_requests(preg, profile, requests).collect()
    got = {}
    for r in out:
        got.setdefault((r["data_snapshot"].isoformat(), r["id_gestacao"]), []).append(
            (r["ordem"], r["data_solicitacao"], r["procedimento_id"], r["procedimento"], r["solicitacao_status"],
             r["unidade_solicitante"]))
    owner = {"111": "hot", "222": "cold"}
    for s in SNAPSHOTS:
        for cpf, pid in owner.items():
            lo, hi = _window(s, STARTS[pid])
            hits = sorted((r[4], r[8], r[7], r[5], r[9]) for r in rows
                          if r[0] == cpf and r[8] in ("0703844", "0703886") and lo <= r[4].date() <= hi)
            assert hits
            numbered = sorted(got.get((s, f"{pid}-1"), []))
            assert [n[0] for n in numbered] == list(range(1, len(hits) + 1))
            assert [n[1:] for n in numbered] == hits
