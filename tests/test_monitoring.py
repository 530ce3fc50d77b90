"""Worklists and comparisons over small history rows (all names, ids and values are made up)."""

from gestar.operators import monitoring as M
from gestar.operators import visits as V
from gestar.operators.features.conditions import condition_history
from tests.rows import d, encounter, frame
from tests.test_worked_cases import cohort_row, visit_row

JAN, FEB, MAR, APR = d("2024-01-31"), d("2024-02-29"), d("2024-03-31"), d("2024-04-30")

TIMELINE = """data_snapshot date, id_gestacao string, id_paciente string, area_programatica string, clinica_nome string,
    fase_atual string, total_consultas_prenatal bigint, mais_de_30_sem_atd string, teve_pa_grave bigint,
    deve_encaminhar string, houve_encaminhamento string"""


def timeline(spark, rows):
    df = spark.createDataFrame(rows, TIMELINE)
    return df.selectExpr(
        "*", "'Equipe' AS equipe_nome", "0L AS provavel_hipertensa_sem_diagnostico",
        "CAST(NULL AS BIGINT) AS tem_anti_hipertensivo_contraindicado", "CAST(NULL AS STRING) AS adequacao_aas_pe")


def row(day, patient, visits=6, late="não", severe=0, refer=None, referred=None, area="1", clinic="A", preg=None):
    return (day, preg or f"{patient}-1", patient, area, clinic, "Gestação", visits, late, severe, refer, referred)


def test_alerts_count_since_the_start_of_an_unbroken_run(spark):
    rows = [row(JAN, "p", severe=1), row(FEB, "p", severe=1, preg="p-2"), row(MAR, "p"), row(APR, "p", severe=1),
            row(APR, "q", visits=0, late="sim", refer="Não; Sim"), row(APR, "r", refer="Sim", referred="Sim"),
            row(APR, "s", refer="Simples")]
    got = {(r["data_snapshot"], r["id_paciente"], r["alerta"]): (r["total_alertas"], r["desde"])
           for r in M.care_alerts(timeline(spark, rows)).collect()}
    assert got == {
        (JAN, "p", "pa_grave"): (1, JAN), (FEB, "p", "pa_grave"): (1, JAN), (APR, "p", "pa_grave"): (1, APR),
        (APR, "q", "sem_consulta"): (3, APR), (APR, "q", "consulta_atrasada"): (3, APR),
        (APR, "q", "encaminhar"): (3, APR),
    }


def test_scorecard_keeps_missing_names_apart_from_totals(spark):
    rows = [row(JAN, "a"), row(JAN, "b", visits=0, late="sim"), row(JAN, "c", clinic="B"),
            row(JAN, "e", visits=1, clinic=None), row(JAN, "f", area=None, clinic=None)]
    got = {(r["nivel"], r["area_programatica"], r["clinica_nome"]): (r["gestantes"], r["perc_6_ou_mais"], r["posicao"])
           for r in M.unit_scorecard(timeline(spark, rows)).collect()}
    assert got == {
        ("clinica", "1", "A"): (2, 50.0, 2), ("clinica", "1", "B"): (1, 100.0, 1), ("clinica", "1", None): (1, 0.0, 3),
        ("clinica", None, None): (1, 100.0, 1), ("area", "1", None): (4, 50.0, None), ("area", None, None): (1, 100.0, None),
        ("rede", None, None): (5, 60.0, None),
    }


def test_flow_between_snapshots(spark):
    def at(day, patient, phase, n=1):
        return cohort_row(day, f"{patient}-{n}", patient, "2023-10-01", phase=phase)

    cohort = frame(spark, "gestacoes", [
        at("2024-01-31", "p", "Gestação"), at("2024-01-31", "q", "Gestação"), at("2024-01-31", "q", "Puerpério", 2),
        at("2024-02-29", "p", "Puerpério"), at("2024-02-29", "r", "Gestação"), at("2024-04-30", "r", "Gestação")])
    got = {tuple(r) for r in M.cohort_flow(cohort).collect()}
    assert got == {
        (FEB, "Gestação", "Puerpério", JAN, 1), (FEB, "Gestação", "Fora", JAN, 1), (FEB, "Fora", "Gestação", JAN, 1),
        (APR, "Puerpério", "Fora", FEB, 1), (APR, "Gestação", "Gestação", FEB, 1),
    }


def test_conditions_by_code_family(spark):
    enc = frame(spark, "episodio_assistencial", [encounter("p", d("2024-01-01"), [
        ("a51.0", "ATIVO", "2020-05-01"), ("A 53", "RESOLVIDO", "2024-01-02"), ("A53", "ATIVO", "2024-01-02"),
        ("I15", "ATIVO", "2024-05-01"), ("A54", "ATIVO", "2024-01-02"), ("O244", "ATIVO", "not a date")])])
    cohort = frame(spark, "gestacoes", [cohort_row("2024-03-31", "p-1", "p", "2023-12-01")])
    got = [tuple(r) for r in M.pregnancy_conditions(cohort, condition_history(enc)).collect()]
    assert got == [(MAR, "p-1", "sifilis", "A510; A53", d("2020-05-01"), d("2024-01-02"), d("2024-01-02"))]


def test_drugs_with_accents_and_class_lists(spark):
    visits = frame(spark, "atendimentos", [
        visit_row("2024-03-31", "p-1", "p", "2024-01-10", 1, rx="Nifedipina 20mg, Ácido acetilsalicílico"),
        visit_row("2024-03-31", "p-1", "p", "2024-02-10", 2, rx="metildopa, METILDOPA, nifedipina"),
        visit_row("2024-03-31", "p-1", "p", "2024-03-10", 3, rx="ácido fólico"),
        visit_row("2024-03-31", "p-1", "p", "2024-03-11", 4)])
    got = {r["medicamento"]: (r["classe"], r["n_consultas"], r["primeira_data"], r["lista_classe"])
           for r in M.pregnancy_drugs(visits).collect()}
    assert got == {
        "NIFEDIPINA": ("seguro", 2, d("2024-01-10"), "METILDOPA; NIFEDIPINA"),
        "METILDOPA": ("seguro", 1, d("2024-02-10"), "METILDOPA; NIFEDIPINA"),
        "ACIDO ACETILSALICILICO": ("aas", 1, d("2024-01-10"), "ACIDO ACETILSALICILICO"),
    }


def test_followup_after_the_end(spark):
    active = [("Z34", "ATIVO", "2024-01-01")]
    enc = frame(spark, "episodio_assistencial", [
        encounter("p", d("2024-03-01"), active, sys_bp=150.0, dia_bp=90.0),  # the day of the end
        encounter("p", d("2024-03-05"), active, sys_bp=120.0, dia_bp=80.0, hci="b"),
        encounter("p", d("2024-03-05"), active, sys_bp=125.0, dia_bp=85.0, hci="a"),
        encounter("p", d("2024-03-09"), active, sys_bp=110.0),
        encounter("p", d("2024-04-01"), active),
        encounter("p", d("2024-03-02"), [("O14", "ATIVO", "2024-02-20")], subtype="Outro")])
    cohort = frame(spark, "gestacoes", [
        cohort_row("2024-03-31", "p-1", "p", "2023-08-01", fim_ef="2024-03-01", fim="2024-03-01", phase="Puerpério"),
        cohort_row("2024-03-31", "q-1", "q", "2023-08-01", fim_ef="2024-03-01", fim="2024-03-01", phase="Puerpério"),
        cohort_row("2024-03-31", "r-1", "r", "2023-08-01")])
    got = {r["id_gestacao"]: r for r in M.postpartum_followup(
        cohort, V.primary_care_visits(enc), condition_history(enc)).collect()}
    assert set(got) == {"p-1", "q-1"}
    p, q = got["p-1"], got["q-1"]
    assert (p["dias_pos_parto"], p["total_consultas_prenatal"], p["total_consultas_puerperio"]) == (30, 1, 3)
    assert (p["data_primeira_consulta"], p["dias_ate_primeira_consulta"]) == (d("2024-03-05"), 4)
    assert (p["ultima_pa_sistolica"], p["ultima_pa_diastolica"], p["data_ultima_pa"]) == (125.0, 85.0, d("2024-03-05"))
    assert (p["hipertensao_total"], p["diabetes_total"]) == (1, 0)
    assert (q["total_consultas_puerperio"], q["data_primeira_consulta"], q["data_ultima_pa"]) == (0, None, None)
