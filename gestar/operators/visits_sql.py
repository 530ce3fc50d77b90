"""Reference SQL (DuckDB dialect) for the stage-two queries.

Builds on the stage-one CTEs; see ``gestar.operators.pregnancies_sql``.
"""

from gestar.operators.pregnancies_sql import STAGE_ONE

# Specialties whose SOAP encounters count as prenatal visits.
_SPECIALTIES = """(
    'Médico da estratégia de saúde da família', 'Enfermeiro da estratégia saúde da família',
    'Enfermeiro - Modelo B', 'Médico Clínico', 'Médico Ginecologista e Obstetra - NASF',
    'Médico Ginecologista - Modelo B', 'Médico Clinico - Modelo B', 'Enfermeiro obstétrico',
    'Enfermeiro', 'Enfermeiro Obstetrico - Nasf', 'Médico Generalista',
    'Médico de Família e Comunidade', 'Farmacêutico Hospitalar e Clinico - NASF')"""

STAGE_TWO = STAGE_ONE + """,
preg AS (
    SELECT *, coalesce(data_fim_efetiva, data_snapshot) AS fim_janela FROM cohort WHERE fase_atual = 'Gestação'
),
rx AS (
    SELECT e.id_hci,
           CASE WHEN len(list_filter(list_transform(e.prescricoes, lambda p: p.nome), lambda x: x IS NOT NULL)) > 0
                THEN array_to_string(list_filter(list_transform(e.prescricoes, lambda p: p.nome), lambda x: x IS NOT NULL), ', ')
           END AS prescricoes
    FROM episodio_assistencial e
    WHERE e.subtipo = 'Atendimento SOAP' AND lower(e.prontuario.fornecedor) = 'vitacare'
),
pc AS (
    SELECT e.id_hci, any_value(e.paciente.id_paciente) AS id_paciente, any_value(e.entrada_data) AS entrada_data,
           string_agg(c.id, ', ' ORDER BY c.id) AS cid_string,
           any_value(e.estabelecimento.nome) AS estabelecimento,
           any_value(e.profissional_saude_responsavel.nome) AS profissional_nome,
           any_value(e.profissional_saude_responsavel.especialidade) AS profissional_categoria,
           any_value(e.medidas.peso) AS peso,
           any_value(e.medidas.pressao_sistolica) AS pressao_sistolica,
           any_value(e.medidas.pressao_diastolica) AS pressao_diastolica,
           any_value(e.motivo_atendimento) AS descricao_s,
           any_value(e.desfecho_atendimento) AS desfecho
    FROM episodio_assistencial e, unnest(e.condicoes) AS u(c)
    WHERE e.subtipo = 'Atendimento SOAP' AND lower(e.prontuario.fornecedor) = 'vitacare'
      AND c.situacao = 'ATIVO' AND e.profissional_saude_responsavel.especialidade IN """ + _SPECIALTIES + """
    GROUP BY e.id_hci
),
av AS (
    SELECT p.data_snapshot, p.id_gestacao, p.fase_atual, p.data_inicio, v.*,
           CAST(((v.entrada_data - CAST(dayofweek(v.entrada_data) AS INTEGER))
                 - (p.data_inicio - CAST(dayofweek(p.data_inicio) AS INTEGER))) // 7 AS BIGINT) AS ig_consulta
    FROM preg p JOIN pc v ON v.id_paciente = p.id_paciente
     AND v.entrada_data BETWEEN p.data_inicio AND p.fim_janela
),
wt AS (
    SELECT data_snapshot, id_gestacao, peso_inicio, data_peso_inicio FROM (
        SELECT p.data_snapshot, p.id_gestacao, e.medidas.peso AS peso_inicio, e.entrada_data AS data_peso_inicio,
               row_number() OVER (PARTITION BY p.data_snapshot, p.id_gestacao
                                  ORDER BY abs(e.entrada_data - p.data_inicio), e.entrada_data, e.id_hci) AS rn
        FROM preg p JOIN episodio_assistencial e
          ON e.paciente.id_paciente = p.id_paciente AND e.medidas.peso IS NOT NULL
         AND e.entrada_data BETWEEN p.data_inicio - 180 AND p.data_inicio + 84)
    WHERE rn = 1
),
ht_all AS (
    SELECT e.paciente.id_paciente AS id_paciente, e.medidas.altura AS altura, count(*) AS n_all
    FROM episodio_assistencial e
    WHERE e.medidas.altura IS NOT NULL AND e.paciente.id_paciente IS NOT NULL
    GROUP BY 1, 2
),
ht_win AS (
    SELECT p.data_snapshot, p.id_gestacao, p.id_paciente, e.medidas.altura AS altura, count(*) AS n_win
    FROM preg p JOIN episodio_assistencial e
      ON e.paciente.id_paciente = p.id_paciente AND e.medidas.altura IS NOT NULL
     AND e.entrada_data BETWEEN p.data_inicio - 365 AND p.fim_janela
    GROUP BY 1, 2, 3, 4
),
ht_pick_win AS (
    SELECT data_snapshot, id_gestacao, altura FROM (
        SELECT w.*, row_number() OVER (PARTITION BY w.data_snapshot, w.id_gestacao
                                       ORDER BY w.n_win DESC, a.n_all DESC, w.altura ASC) AS rn
        FROM ht_win w JOIN ht_all a ON a.id_paciente = w.id_paciente AND a.altura = w.altura)
    WHERE rn = 1
),
ht_pick_all AS (
    SELECT id_paciente, altura FROM (
        SELECT *, row_number() OVER (PARTITION BY id_paciente ORDER BY n_all DESC, altura ASC) AS rn FROM ht_all)
    WHERE rn = 1
),
ht AS (
    SELECT p.data_snapshot, p.id_gestacao, coalesce(w.altura, a.altura) AS altura_cm
    FROM preg p
    LEFT JOIN ht_pick_win w ON w.data_snapshot = p.data_snapshot AND w.id_gestacao = p.id_gestacao
    LEFT JOIN ht_pick_all a ON a.id_paciente = p.id_paciente
    WHERE coalesce(w.altura, a.altura) IS NOT NULL
),
bmi AS (
    SELECT *, CASE WHEN imc_inicio IS NULL THEN NULL WHEN imc_inicio < 18 THEN 'Baixo peso'
                   WHEN imc_inicio < 25 THEN 'Eutrófico' WHEN imc_inicio < 30 THEN 'Sobrepeso'
                   ELSE 'Obesidade' END AS classificacao_imc_inicio
    FROM (
        SELECT w.data_snapshot, w.id_gestacao, w.peso_inicio, h.altura_cm / 100.0 AS altura_inicio,
               CASE WHEN h.altura_cm <> 0
                    THEN floor(w.peso_inicio / ((h.altura_cm / 100.0) * (h.altura_cm / 100.0)) * 10 + 0.5) / 10
               END AS imc_inicio
        FROM wt w JOIN ht h ON h.data_snapshot = w.data_snapshot AND h.id_gestacao = w.id_gestacao)
),
vis AS (
    SELECT av.data_snapshot, av.id_gestacao, av.id_paciente, av.entrada_data AS data_consulta,
           CAST(row_number() OVER (PARTITION BY av.data_snapshot, av.id_gestacao
                                   ORDER BY av.entrada_data, av.id_hci) AS BIGINT) AS numero_consulta,
           av.ig_consulta,
           CAST(CASE WHEN av.ig_consulta <= 13 THEN 1 WHEN av.ig_consulta <= 27 THEN 2 ELSE 3 END AS BIGINT)
               AS trimestre_consulta,
           av.fase_atual, b.peso_inicio, b.altura_inicio, b.imc_inicio, b.classificacao_imc_inicio, av.peso,
           CASE WHEN b.altura_inicio <> 0 AND av.peso IS NOT NULL
                THEN floor(av.peso / (b.altura_inicio * b.altura_inicio) * 10 + 0.5) / 10 END AS imc_consulta,
           av.peso - b.peso_inicio AS ganho_peso_acumulado,
           av.pressao_sistolica, av.pressao_diastolica, av.descricao_s, av.cid_string, av.desfecho,
           rx.prescricoes, av.estabelecimento, av.profissional_nome, av.profissional_categoria, av.id_hci
    FROM av
    LEFT JOIN bmi b ON b.data_snapshot = av.data_snapshot AND b.id_gestacao = av.id_gestacao
    LEFT JOIN rx ON rx.id_hci = av.id_hci
)"""


def _q(select: str) -> str:
    return "WITH " + STAGE_TWO + "\n" + select


PRIMARY_CARE_ENCOUNTERS_SQL = _q("SELECT id_hci, id_paciente, entrada_data, cid_string FROM pc")

ENCOUNTER_PRESCRIPTIONS_SQL = _q("SELECT id_hci, prescricoes FROM rx")

ASSIGN_VISITS_SQL = _q("""
SELECT data_snapshot, id_gestacao, id_hci, entrada_data AS data_consulta, ig_consulta,
       CAST(CASE WHEN ig_consulta <= 13 THEN 1 WHEN ig_consulta <= 27 THEN 2 ELSE 3 END AS BIGINT)
           AS trimestre_consulta
FROM av""")

BASELINE_WEIGHT_SQL = _q("SELECT data_snapshot, id_gestacao, peso_inicio, data_peso_inicio FROM wt")

MODAL_HEIGHT_SQL = _q("SELECT data_snapshot, id_gestacao, altura_cm FROM ht")

BASELINE_BMI_SQL = _q("""
SELECT data_snapshot, id_gestacao, peso_inicio, altura_inicio, imc_inicio, classificacao_imc_inicio FROM bmi""")

VISIT_PROGRESS_SQL = _q("""
SELECT data_snapshot, id_gestacao, numero_consulta, id_hci, ganho_peso_acumulado, imc_consulta FROM vis""")

VISIT_SNAPSHOT_SQL = _q("""
SELECT data_snapshot, id_gestacao, id_paciente, data_consulta, numero_consulta, ig_consulta, trimestre_consulta,
       fase_atual, peso_inicio, altura_inicio, imc_inicio, classificacao_imc_inicio, peso, imc_consulta,
       ganho_peso_acumulado, pressao_sistolica, pressao_diastolica, descricao_s, cid_string, desfecho,
       prescricoes, estabelecimento, profissional_nome, profissional_categoria
FROM vis""")
