"""Hand-worked cases on small rows built here (all names and ids are made up)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gestar.functions import diagnosis_date, round_half_up, sunday_weeks
from gestar.operators import pregnancies as P
from gestar.operators import visits as V
from gestar.operators.features import conditions, deliveries, pregnancies, referrals
from gestar.operators.features import visit_features as vf
from gestar.operators.reports import percent
from gestar.sources.readers import Sources
from tests.rows import d, empty, encounter, frame, patient, ts


def cohort_row(ref, gid, pid, start, fim_ef=None, fim=None, phase="Gestação", cpf=None, age=None):
    start, ref = d(start), d(ref)
    fim = d(fim) if fim else None
    fim_ef = d(fim_ef) if fim_ef else None
    from datetime import timedelta
    weeks = ((ref - timedelta(days=(ref.weekday() + 1) % 7)) - (start - timedelta(days=(start.weekday() + 1) % 7))).days // 7
    return (ref, "h1", gid, pid, cpf, "Nome", age, 1, start, fim, fim_ef, None, None, start + timedelta(days=280),
            phase, "1º trimestre", weeks, None, None, None)


def visit_row(ref, gid, pid, day, n, sys_bp=None, dia_bp=None, rx=None, imc=None, unit="UBS A"):
    return (d(ref), gid, pid, d(day), n, 0, 1, "Gestação", None, None, imc, None, None, None, None,
            float(sys_bp) if sys_bp else None, float(dia_bp) if dia_bp else None, None, None, None, rx, unit,
            None, None)


def test_diagnosis_dates_are_strict(spark):
    texts = ["2024-02-29", "2024-02-30", "", None, "sem data", "2024-03-01 10:00:00", " 2024-03-01", "09/01/2020",
             "0000-00-00", "2024-3-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(diagnosis_date("t")).collect()]
    assert got == [date(2024, 2, 29), None, None, None, None, date(2024, 3, 1), None, None, None, None]


def test_sunday_weeks_and_rounding(spark):
    df = spark.createDataFrame([(d("2023-11-01"), d("2024-01-01"), 0.125, 25.25)], "a date, b date, x double, y double")
    r = df.select(sunday_weeks("a", "b").alias("w"), round_half_up("x", 2).alias("x"),
                  percent(F.lit(1165), F.lit(29650)).alias("p1"), percent(F.lit(439), F.lit(1165)).alias("p2"),
                  percent(F.lit(1), F.lit(0)).alias("p0")).first()
    assert r["w"] == 9 and r["x"] == 0.13 and r["p1"] == 3.93 and r["p2"] == 37.68 and r["p0"] is None


@pytest.fixture
def one_patient(spark):
    pats = frame(spark, "paciente", [patient("p1", birth=d("1995-03-20"), cpf="111")])
    enc = frame(spark, "episodio_assistencial", [
        encounter("p1", d("2023-03-01"), [("Z321", "ATIVO", "2023-03-01")]),
        encounter("p1", d("2023-03-15"), [("Z34", "ATIVO", "2023-03-15")]),
        encounter("p1", d("2023-04-10"), [("Z35", "ATIVO", "2023-04-10"), ("Z35", "RESOLVIDO", "2023-04-11")]),
        encounter("p1", d("2023-10-15"), [("O80", "ATIVO", "2023-10-15")]),
        encounter("p1", d("2023-10-20"), [("O86", "RESOLVIDO", "2023-10-20")]),
        encounter("p2", d("2023-04-10"), [("Z34", "ATIVO", "2023-04-10")]),  # patient without a record
        encounter("p1", d("2023-05-01"), [(" Z34", "ATIVO", "2023-05-01"), ("z34", "ATIVO", "2023-05-01"),
                                         ("Z34", "ativo", "2023-05-01"), ("Z34", "ATIVO", "2023-02-30")]),
    ])
    return enc, pats


def test_pregnancy_from_start_to_puerperium(one_patient):
    enc, pats = one_patient
    rows = P.pregnancy_snapshot(enc, pats, [d("2023-11-01"), d("2024-01-01")]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["data_snapshot"] == d("2023-11-01") and r["data_inicio"] == d("2023-04-10")
    assert r["data_fim"] == d("2023-10-15") and r["tipo_desfecho"] == "parto" and r["cid_desfecho"] == "O80"
    assert r["dpp"] == d("2024-01-15") and r["ig_final_semanas"] == 27 and r["fase_atual"] == "Puerpério"
    assert r["idade_gestante"] == 28 and r["id_gestacao"] == "p1-1"


def test_sessions_split_at_sixty_days(spark):
    pats = frame(spark, "paciente", [patient("p1")])
    days = ["2023-03-01", "2023-04-15", "2023-07-14", "2023-08-13", "2023-08-13"]
    enc = frame(spark, "episodio_assistencial",
                [encounter("p1", d(x), [("Z34", "ATIVO", x)]) for x in days])
    ev = P.pregnancy_events(enc, pats, [d("2023-09-30")])
    groups = sorted((r["data_evento"].isoformat(), r["grupo"]) for r in P.sessionize_starts(ev).collect())
    assert [g for _, g in groups] == [1, 1, 2, 2, 2]
    starts = sorted(r["data_inicio"].isoformat() for r in P.dedupe_starts(ev).collect())
    assert starts == ["2023-04-15", "2023-08-13"]


def test_gap_of_59_days_stays_together(spark):
    pats = frame(spark, "paciente", [patient("p1")])
    enc = frame(spark, "episodio_assistencial", [
        encounter("p1", d("2023-01-01"), [("Z34", "ATIVO", "2023-01-01")]),
        encounter("p1", d("2023-03-01"), [("Z34", "ATIVO", "2023-03-01")]),  # 59 days later
        encounter("p1", d("2023-04-30"), [("Z34", "ATIVO", "2023-04-30")]),  # 60 days later
    ])
    ev = P.pregnancy_events(enc, pats, [d("2023-06-30")])
    assert sorted(r["grupo"] for r in P.sessionize_starts(ev).collect()) == [1, 1, 2]


def test_effective_end_and_phase(spark):
    df = spark.createDataFrame([(d("2024-01-01"), d("2023-01-01"), None), (d("2024-01-01"), d("2023-11-01"), None),
                                (d("2023-10-22"), d("2023-01-01"), None)],
                               "data_snapshot date, data_inicio date, data_fim date")
    out = P.classify_phase(P.effective_end(df)).orderBy("data_snapshot", "data_inicio").collect()
    assert out[0]["data_fim_efetiva"] == d("2023-10-22") and out[0]["fase_atual"] == "Gestação"
    assert out[1]["fase_atual"] == "Encerrada"
    assert out[2]["fase_atual"] == "Gestação" and out[2]["trimestre_atual_gestacao"] == "1º trimestre"
    assert out[2]["ig_atual_semanas"] == 9


def test_baseline_weight_height_and_bmi(spark):
    start = d("2024-01-15")
    from datetime import timedelta
    enc = frame(spark, "episodio_assistencial", [
        encounter("p1", start + timedelta(days=k), weight=w, subtype="Consulta")
        for k, w in [(-158, 65.0), (-26, 67.0), (-5, 68.0), (31, 70.0), (107, 72.0), (-181, 50.0)]
    ] + [encounter("p1", d("2023-12-01"), height=165.0)])
    coh = frame(spark, "gestacoes", [cohort_row("2024-06-30", "p1-1", "p1", "2024-01-15")])
    w = V.baseline_weight(coh, enc).first()
    assert w["peso_inicio"] == 68.0
    b = V.visit_baselines(coh, enc).first()
    assert b["imc_inicio"] == 25.0 and b["classificacao_imc_inicio"] == "Sobrepeso" and b["altura_inicio"] == 1.65


def test_modal_height_prefers_window(spark):
    old = [encounter("p1", d(x), height=158.0) for x in ("2020-05-01", "2021-01-01", "2021-06-01")]
    coh = frame(spark, "gestacoes", [cohort_row("2024-07-31", "p1-1", "p1", "2024-06-01")])
    inside = frame(spark, "episodio_assistencial", old + [encounter("p1", d("2023-11-15"), height=157.0)])
    assert V.modal_height(coh, inside).first()["altura_cm"] == 157.0
    outside = frame(spark, "episodio_assistencial", old + [encounter("p1", d("2022-11-15"), height=157.0)])
    assert V.modal_height(coh, outside).first()["altura_cm"] == 158.0
    ties = frame(spark, "episodio_assistencial",
                 [encounter("p1", d("2024-06-10"), height=h) for h in (162.0,) * 4 + (163.0, 0.0)])
    assert V.modal_height(coh, ties).first()["altura_cm"] == 162.0


def test_zero_height_gives_null_bmi(spark):
    coh = frame(spark, "gestacoes", [cohort_row("2024-07-31", "p1-1", "p1", "2024-06-01")])
    enc = frame(spark, "episodio_assistencial", [encounter("p1", d("2024-06-01"), weight=60.0, height=0.0)])
    b = V.visit_baselines(coh, enc).first()
    assert b["peso_inicio"] == 60.0 and b["imc_inicio"] is None and b["classificacao_imc_inicio"] is None


def test_visit_weeks_numbers_gain_and_bmi(spark):
    coh = frame(spark, "gestacoes", [cohort_row("2024-07-01", "p1-1", "p1", "2024-03-01")])
    enc = frame(spark, "episodio_assistencial", [
        encounter("p1", d("2024-03-01"), weight=63.0, height=158.0, subtype="Consulta"),
        encounter("p1", d("2024-03-15"), [("Z34", "ATIVO", "2024-03-15")], weight=64.0, drugs=["A", None, "B"]),
        encounter("p1", d("2024-04-22"), [("Z34", "ATIVO", "2024-04-22"), ("O24", "ATIVO", "")], weight=65.0),
        encounter("p1", d("2024-06-10"), [("Z35", "ATIVO", "2024-06-10")], weight=67.0, drugs=[]),
        encounter("p1", d("2024-06-11"), [("Z35", "RESOLVIDO", "2024-06-10")], weight=99.0),
        encounter("p1", d("2024-06-12"), [("Z35", "ATIVO", "2024-06-10")], vendor="VITACARE "),
        encounter("p1", d("2023-12-01"), [("Z35", "ATIVO", "2023-12-01")]),
    ])
    rows = V.visit_snapshot(coh, enc).orderBy("numero_consulta").collect()
    assert [r["numero_consulta"] for r in rows] == [1, 2, 3]
    assert [r["ig_consulta"] for r in rows] == [2, 8, 15]
    assert [r["ganho_peso_acumulado"] for r in rows] == [1.0, 2.0, 4.0]
    assert [r["imc_consulta"] for r in rows] == [25.6, 26.0, 26.8]
    assert rows[0]["imc_inicio"] == 25.2
    assert [r["prescricoes"] for r in rows] == ["A, B", None, None]
    assert rows[1]["cid_string"] == "O24, Z34"


def test_interval_assignment_and_trimesters(spark):
    coh = frame(spark, "gestacoes", [cohort_row("2024-10-31", "p1-1", "p1", "2024-01-15", fim_ef="2024-09-20",
                                                fim="2024-09-20")])
    days = ["2023-12-01", "2024-02-10", "2024-04-20", "2024-07-15", "2024-09-05", "2024-10-15"]
    visits = V.primary_care_visits(frame(spark, "episodio_assistencial",
                                         [encounter("p1", d(x), [("Z34", "ATIVO", x)]) for x in days]))
    got = sorted((r["data_consulta"].isoformat(), r["ig_consulta"], r["trimestre_consulta"])
                 for r in V.assign_visits(coh, visits).collect())
    assert got == [("2024-02-10", 3, 1), ("2024-04-20", 13, 1), ("2024-07-15", 26, 2), ("2024-09-05", 33, 3)]


def test_blood_pressure_and_drugs(spark):
    ref = "2024-06-30"
    vis = frame(spark, "atendimentos", [
        visit_row(ref, "g", "p", "2024-02-01", 1, 120, 80, rx="Metildopa 250mg, ENALAPRIL"),
        visit_row(ref, "g", "p", "2024-03-01", 2, 145, 95, rx="nifedipina; Ácido Fólico 5mg"),
        visit_row(ref, "g", "p", "2024-04-01", 3, 165, 105, rx="Carbonato de Cálcio 500mg"),
        visit_row(ref, "g", "p", "2024-05-01", 4, 135, 85, rx="Ácido acetilsalicílico 100mg"),
        visit_row(ref, "g", "p", "2024-05-15", 5, None, 85, rx="ACIDO ACETILSALICILICO 100MG, METFORMINA"),
    ])
    agg = vf.visit_aggregates(vis)
    c = vf.bp_control(agg).first()
    assert (c["qtd_pas_alteradas"], c["teve_pa_grave"], c["total_medicoes_pa"], c["percentual_pa_controlada"]) == (2, 1, 4, 50.0)
    p = vf.peak_bp(agg).first()
    assert (p["maior_pa_sistolica"], p["maior_pa_diastolica"]) == (165.0, 105.0)
    last = vf.last_bp(agg).first()
    assert (last["ultima_pa_sistolica"], last["ultima_pa_controlada"]) == (135.0, 1)
    s = vf.antihypertensive_safety(vf.antihypertensive_flags(agg)).first()
    assert (s["anti_hipertensivos_seguros"], s["anti_hipertensivos_contraindicados"]) == ("METILDOPA", "ENALAPRIL")
    preg = pregnancies(frame(spark, "gestacoes", [cohort_row(ref, "g", "p", "2024-01-10")]))
    sup = vf.supplement_flags(preg, agg).first()
    assert (sup["prescricao_acido_folico"], sup["prescricao_carbonato_calcio"]) == ("sim", "sim")
    a = vf.aspirin_prescriptions(agg).first()
    assert (a["tem_prescricao_aas"], a["data_primeira_prescricao_aas"]) == (1, d("2024-05-15"))
    dm = vf.antidiabetics(preg, agg).first()
    assert (dm["tem_antidiabetico"], dm["antidiabeticos_lista"]) == (1, "METFORMINA")


def test_bp_thresholds(spark):
    ref = "2024-06-30"
    pairs = [(139, 89), (140, 89), (139, 90), (160, 110), (161, 110), (160, 111)]
    vis = frame(spark, "atendimentos", [visit_row(ref, "g", "p", "2024-02-01", i + 1, s, d_) for i, (s, d_) in enumerate(pairs)])
    got = [(r["pa_alterada"], r["pa_grave"], r["pa_controlada"]) for r in vf.classify_bp(vis).orderBy("numero_consulta").collect()]
    assert got == [(0, 0, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0), (1, 1, 0), (1, 1, 0)]


def test_condition_flags_windows(spark):
    preg = pregnancies(frame(spark, "gestacoes", [cohort_row("2024-09-30", "g", "p", "2024-03-01",
                                                             fim_ef="2024-09-20", fim="2024-09-20")]))
    enc = frame(spark, "episodio_assistencial", [encounter("p", d("2024-01-01"), [
        ("E11", "ATIVO", "2022-05-10"), ("O24.4", "ATIVO", "2024-04-15"), ("A51", "RESOLVIDO", "2023-12-01"),
        ("A15", "ATIVO", "2023-06-10"), ("O16", "ATIVO", "2024-04-01"), ("B20", "NAO SE APLICA", "2024-04-01"),
        ("M32", "ATIVO", "2024-05-01"), ("A53", "ATIVO", "2024-01-31"),
    ])])
    f = conditions.condition_flags(preg, conditions.condition_history(enc)).first()
    assert f["diabetes_previo"] == 1 and f["diabetes_gestacional"] == 0 and f["tuberculose"] == 0
    assert f["hipertensao_nao_especificada"] == 0 and f["hiv"] == 0 and f["doenca_autoimune_cid"] == 1
    assert f["sifilis"] == 1 and f["diabetes_total"] == 1 and f["hipertensao_total"] == 0


def test_risk_categories_and_category_flags(spark):
    preg = pregnancies(frame(spark, "gestacoes", [cohort_row("2024-06-30", "g", "p", "2024-01-10")]))
    enc = frame(spark, "episodio_assistencial", [encounter("p", d("2024-02-01"), [
        ("E10", "ATIVO", ""), ("O30", None, None), ("N18", "RESOLVIDO", "x"), ("E10", "ATIVO", "")])])
    lookup = frame(spark, "cids_risco_gestacional", [("E10", "DIABETES", "Sim", "j1"), ("O30", "GEMELARIDADE", "Sim", None),
                                                      ("N18", "NEFROPATIAS", "Avaliar", "j2")])
    cats = conditions.risk_categories(preg, enc, lookup).first()
    assert cats["categorias_risco"] == "DIABETES; GEMELARIDADE; NEFROPATIAS"
    assert cats["encaminhamento_alto_risco"] == "Avaliar; Sim" and cats["justificativa_condicao"] == "j1; j2"
    fl = conditions.category_flags(preg, conditions.risk_categories(preg, enc, lookup)).first()
    assert (fl["doenca_renal_cat"], fl["gemelar_cat"], fl["doenca_autoimune_cat"]) == (1, 1, 0)


def test_nearest_delivery(spark):
    preg = pregnancies(frame(spark, "gestacoes", [cohort_row("2024-09-30", "g", "p", "2024-01-10",
                                                             fim_ef="2024-09-20", fim="2024-09-20")]))
    enc = frame(spark, "episodio_assistencial", [
        encounter("p", d("2024-09-18"), [("O80", "ATIVO", "")], vendor="Vitai"),
        encounter("p", d("2024-09-25"), [("Z39", "ATIVO", "")], vendor="vitai"),
        encounter("p", d("2024-10-02"), [("Z38", "ATIVO", "")], vendor="vitai"),
        encounter("p", d("2024-09-20"), [("O800", "ATIVO", "")], vendor="vitai"),
    ])
    r = deliveries.nearest_delivery(preg, deliveries.delivery_events(enc)).first()
    assert (r["data_parto"], r["tipo_parto"]) == (d("2024-09-18"), "Parto")


def test_probable_hypertension_and_timeline_grain(spark):
    from gestar.operators import timeline as T

    ref = "2024-06-30"
    coh = frame(spark, "gestacoes", [cohort_row(ref, "g", "p", "2024-02-01", cpf="x", age=36),
                                     cohort_row(ref, "g2", "q", "2024-02-01", phase="Puerpério")])
    vis = frame(spark, "atendimentos", [
        visit_row(ref, "g", "p", "2024-03-01", 1, 150, 95, rx="METILDOPA"),
        visit_row(ref, "g", "p", "2024-04-01", 2, 150, 95),
        visit_row(ref, "g", "p", "2024-05-01", 3, 150, 95),
    ])
    pats = frame(spark, "paciente", [patient("p", cpf="123", birth=d("1988-01-01")), patient("p", cpf="123", birth=d("1988-01-01"))])
    src = Sources(
        encounters=empty(spark, "episodio_assistencial"), patients=pats,
        risk_codes=empty(spark, "cids_risco_gestacional"), facilities=empty(spark, "estabelecimento"),
        registrations=empty(spark, "cadastro"), bridge=empty(spark, "acto"), forms=empty(spark, "pre_natal"),
        stock=frame(spark, "movimento", [("123", "65159513221", ts("2024-04-10 09:00:00"))]),
        requests=empty(spark, "solicitacoes"),
        referrals=frame(spark, "encaminhamentos", [("g",) + ("p",) + (None,) * 20,
                                                  ("g", "p", "Sim", None, ts("2024-03-01 08:00:00")) + (None,) * 17]),
        home_visits=empty(spark, "visitas_acs_gestacao_historico"),
        emergencies=empty(spark, "consultas_emergenciais_historico"),
    )
    tl = T.timeline_snapshot(coh, vis, src).collect()
    assert len(tl) == 1 and len(tl[0]) == 114
    r = tl[0]
    assert r["provavel_hipertensa_sem_diagnostico"] == 1 and r["hipertensao_cronica_confirmada"] == 1
    assert r["qtd_pas_alteradas"] == 3 and r["tem_anti_hipertensivo_seguro"] == 1
    assert r["tem_aparelho_pa_dispensado"] == 1 and r["total_consultas_prenatal"] == 3
    assert r["houve_encaminhamento"] == "Sim" and r["Urg_Emrg"] == "não" and r["idade_gestante"] == 36
    assert r["IG_final_semanas"] is None


def test_referral_feeds(spark):
    preg = pregnancies(frame(spark, "gestacoes", [cohort_row("2024-09-30", "g", "p", "2024-03-01")]))
    profile = preg.select("data_snapshot", "id_gestacao", F.lit("123").alias("cpf"))
    base = dict.fromkeys(["houve", "sis_d", "sis_proc", "sis_cid", "ser_d", "ser_cid", "ser_desc"])

    def ref(**kw):
        v = {**base, **kw}
        return ("x-1", "p", v["houve"], None, v["sis_d"], None, None, None, v["sis_proc"], v["sis_cid"], None, None,
                None, None, None, None, v["ser_d"], None, None, v["ser_cid"], v["ser_desc"], None)

    refs = frame(spark, "encaminhamentos", [
        ref(houve="Sim", sis_d=ts("2024-04-01 10:00:00"), sis_proc="0703844", sis_cid="I10"),
        ref(houve="Não", sis_d=ts("2024-03-15 10:00:00"), sis_proc="0703844", sis_cid="O13"),
        ref(houve="Sim", sis_d=ts("2024-03-10 10:00:00"), sis_proc="0703844", sis_cid="I100"),
        ref(houve="Sim", ser_d=ts("2024-05-01 08:00:00"), ser_cid="I11", ser_desc="O10.0 hipertensão"),
    ])
    s = referrals.htn_referral_sisreg(preg, profile, refs).first()
    assert (s["cid_encaminhamento"], s["houve_encaminhamento"]) == ("O13", "Não")
    summary = referrals.htn_referral_summary(referrals.htn_referral_sisreg(preg, profile, refs),
                                             referrals.htn_referral_ser(preg, profile, refs)).first()
    assert summary["tem_encaminhamento_has"] == 1 and summary["cids_encaminhamento_has"] == "I11; O13"


def test_referral_with_a_value_wins_over_one_without(spark):
    fields = referrals.REFERRAL_FIELDS
    when = ts("2024-01-05 10:00:00")

    def row(**values):
        return tuple(["p1-1", "p1"] + [values.get(c) for c in fields])

    types = {f.name: f.dataType.simpleString() for f in empty(spark, "encaminhamentos").schema.fields}
    ddl = "id_gestacao string, id_paciente string, " + ", ".join(f"{c} {types[c]}" for c in fields)
    refs = spark.createDataFrame([row(sisreg_primeira_data_solicitacao=when), row(sisreg_primeira_data_solicitacao=when, ser_cid="O11"), row(ser_cid="A")], ddl)
    preg = spark.createDataFrame([(d("2024-01-31"), "p1-1")], "data_snapshot date, id_gestacao string")
    got = referrals.referral_details(preg, refs).collect()
    assert [(r["sisreg_primeira_data_solicitacao"], r["ser_cid"]) for r in got] == [(when, "O11")]
