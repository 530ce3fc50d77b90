"""Reference SQL (DuckDB dialect) for the stage-one queries.

Each constant is a complete query over the source tables registered as views
under their own names, for the default history dates (month ends of 2023 to
2025). The SQL states the rules directly, row by row, as a check of the Spark
operators, which compute the same results in a different way.
"""

SNAPSHOT_DATES = """
snapshot_dates AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS data_snapshot
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS t(m)
)"""

CONDITIONS = """
conds AS (
    SELECT e.id_hci, e.paciente.id_paciente AS id_paciente, e.paciente_cpf AS cpf,
           e.entrada_data, c.id AS cid, c.situacao AS situacao, c.data_diagnostico AS diag_text,
           CASE WHEN regexp_full_match(substr(c.data_diagnostico, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(c.data_diagnostico, 1, 10), '%Y-%m-%d') AS DATE) END AS data_diag
    FROM episodio_assistencial e, unnest(e.condicoes) AS u(c)
)"""

STAGE_ONE = SNAPSHOT_DATES + "," + CONDITIONS + """,
pe AS (
    SELECT d.data_snapshot, c.id_hci, c.id_paciente, c.cpf, c.cid, c.data_diag AS data_evento
    FROM conds c JOIN snapshot_dates d
      ON c.data_diag BETWEEN d.data_snapshot - 340 AND d.data_snapshot
    WHERE c.situacao = 'ATIVO' AND (c.cid = 'Z321' OR c.cid LIKE 'Z34%' OR c.cid LIKE 'Z35%')
      AND c.id_paciente IS NOT NULL
      AND c.id_paciente IN (SELECT dados.id_paciente FROM paciente WHERE dados.id_paciente IS NOT NULL)
),
pe_lag AS (
    SELECT *, lag(data_evento) OVER (PARTITION BY data_snapshot, id_paciente ORDER BY data_evento) AS prev
    FROM pe
),
sessions AS (
    SELECT data_snapshot, id_hci, id_paciente, cpf, cid, data_evento,
           CAST(SUM(CASE WHEN prev IS NULL OR data_evento - prev >= 60 THEN 1 ELSE 0 END)
                OVER (PARTITION BY data_snapshot, id_paciente ORDER BY data_evento
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS grupo
    FROM pe_lag
),
starts AS (
    SELECT data_snapshot, id_paciente, grupo, id_hci, cpf, data_evento AS data_inicio
    FROM (SELECT *, row_number() OVER (PARTITION BY data_snapshot, id_paciente, grupo
                                       ORDER BY data_evento DESC, id_hci ASC) AS rn
          FROM sessions)
    WHERE rn = 1
),
oe AS (
    SELECT d.data_snapshot, c.id_paciente, c.data_diag AS data_desfecho, c.cid,
           CASE WHEN c.cid BETWEEN 'O00' AND 'O08' THEN 'aborto'
                WHEN c.cid BETWEEN 'O80' AND 'O84' THEN 'parto'
                WHEN c.cid BETWEEN 'O85' AND 'O92' THEN 'puerperio_confirmado'
                ELSE 'outro_desfecho' END AS tipo_desfecho
    FROM conds c JOIN snapshot_dates d
      ON c.data_diag BETWEEN d.data_snapshot - 365 AND d.data_snapshot
    WHERE c.id_paciente IS NOT NULL AND c.cid BETWEEN 'O00' AND 'O99'
),
fo_match AS (
    SELECT s.data_snapshot, s.id_paciente, s.data_inicio, o.data_desfecho, o.cid, o.tipo_desfecho,
           row_number() OVER (PARTITION BY s.data_snapshot, s.id_paciente, s.data_inicio
                              ORDER BY o.data_desfecho, o.cid) AS rn
    FROM starts s JOIN oe o
      ON o.data_snapshot = s.data_snapshot AND o.id_paciente = s.id_paciente
     AND o.data_desfecho BETWEEN s.data_inicio + 1 AND s.data_inicio + 320
),
fo AS (
    SELECT s.data_snapshot, s.id_paciente, s.id_hci, s.cpf, s.data_inicio,
           m.data_desfecho AS data_fim, m.tipo_desfecho, m.cid AS cid_desfecho
    FROM starts s LEFT JOIN fo_match m
      ON m.rn = 1 AND m.data_snapshot = s.data_snapshot AND m.id_paciente = s.id_paciente
     AND m.data_inicio = s.data_inicio
),
np AS (
    SELECT *, id_paciente || '-' || CAST(numero_gestacao AS VARCHAR) AS id_gestacao
    FROM (SELECT *, row_number() OVER (PARTITION BY data_snapshot, id_paciente
                                       ORDER BY data_inicio, id_hci) AS numero_gestacao
          FROM fo)
),
ee AS (
    SELECT *,
           CASE WHEN data_fim IS NOT NULL THEN data_fim
                WHEN data_inicio + 294 <= data_snapshot THEN data_inicio + 294 END AS data_fim_efetiva,
           data_inicio + 280 AS dpp
    FROM np
),
cp AS (
    SELECT *,
           CASE WHEN ig_atual_semanas <= 13 THEN '1º trimestre'
                WHEN ig_atual_semanas BETWEEN 14 AND 27 THEN '2º trimestre'
                WHEN ig_atual_semanas >= 28 THEN '3º trimestre'
                ELSE 'Não aplicável' END AS trimestre_atual_gestacao
    FROM (
        SELECT *,
               CASE WHEN data_inicio <= data_snapshot AND data_snapshot <= data_inicio + 294
                         AND (data_fim IS NULL OR data_fim >= data_snapshot) THEN 'Gestação'
                    WHEN data_fim IS NOT NULL AND data_fim < data_snapshot
                         AND data_snapshot <= data_fim + 42 THEN 'Puerpério'
                    WHEN (data_fim IS NOT NULL AND data_snapshot > data_fim + 42)
                         OR (data_fim IS NULL AND data_snapshot > data_inicio + 294) THEN 'Encerrada'
                    ELSE 'Status indefinido' END AS fase_atual,
               CAST(((data_snapshot - CAST(dayofweek(data_snapshot) AS INTEGER)) - (data_inicio - CAST(dayofweek(data_inicio) AS INTEGER))) // 7
                    AS BIGINT) AS ig_atual_semanas,
               CAST(CASE WHEN data_fim IS NOT NULL
                         THEN ((data_fim - CAST(dayofweek(data_fim) AS INTEGER)) - (data_inicio - CAST(dayofweek(data_inicio) AS INTEGER))) // 7
                    END AS BIGINT) AS ig_final_semanas
        FROM ee)
),
active AS (
    SELECT * FROM cp WHERE fase_atual IN ('Gestação', 'Puerpério')
),
teams AS (
    SELECT p.dados.id_paciente AS id_paciente, e.datahora_ultima_atualizacao AS ts,
           e.nome AS equipe_nome, e.clinica_familia.nome AS clinica_nome
    FROM paciente p, unnest(p.equipe_saude_familia) AS u(e)
),
ta AS (
    SELECT data_snapshot, id_gestacao, equipe_nome, clinica_nome
    FROM (SELECT a.data_snapshot, a.id_gestacao, t.equipe_nome, t.clinica_nome,
                 row_number() OVER (PARTITION BY a.data_snapshot, a.id_gestacao
                                    ORDER BY t.ts DESC, t.equipe_nome ASC NULLS FIRST,
                                             t.clinica_nome ASC NULLS FIRST) AS rn
          FROM active a JOIN teams t
            ON t.id_paciente = a.id_paciente AND t.ts IS NOT NULL
           AND CAST(t.ts AS DATE) <= coalesce(a.data_fim_efetiva, a.data_snapshot))
    WHERE rn = 1
),
prec AS (
    SELECT * FROM (
        SELECT dados.id_paciente AS id_paciente, dados.nome AS nome, dados.data_nascimento AS data_nascimento,
               cpf, cpf_particao, cns, dados.raca AS raca, dados.obito_indicador AS obito_indicador,
               dados.obito_data AS obito_data, equipe_saude_familia[1].clinica_familia.id_cnes AS id_cnes,
               row_number() OVER (PARTITION BY dados.id_paciente
                                  ORDER BY cpf_particao DESC NULLS LAST, dados.nome ASC NULLS LAST,
                                           cpf ASC NULLS LAST, dados.data_nascimento ASC NULLS LAST,
                                           equipe_saude_familia[1].clinica_familia.id_cnes ASC NULLS LAST) AS rn
        FROM paciente WHERE dados.id_paciente IS NOT NULL)
    WHERE rn = 1
),
cohort AS (
    SELECT a.data_snapshot, a.id_hci, a.id_gestacao, a.id_paciente, a.cpf, p.nome,
           CAST(year(a.data_snapshot) - year(p.data_nascimento) AS BIGINT) AS idade_gestante,
           CAST(a.numero_gestacao AS BIGINT) AS numero_gestacao, a.data_inicio, a.data_fim,
           a.data_fim_efetiva, a.tipo_desfecho, a.cid_desfecho, a.dpp, a.fase_atual,
           a.trimestre_atual_gestacao, a.ig_atual_semanas, a.ig_final_semanas,
           t.equipe_nome, t.clinica_nome
    FROM active a
    LEFT JOIN prec p ON p.id_paciente = a.id_paciente
    LEFT JOIN ta t ON t.data_snapshot = a.data_snapshot AND t.id_gestacao = a.id_gestacao
)"""


def _q(select: str) -> str:
    return "WITH " + STAGE_ONE + "\n" + select


PATIENT_AGE_SQL = _q("""
SELECT d.data_snapshot, p.id_paciente, p.nome,
       CAST(year(d.data_snapshot) - year(p.data_nascimento) AS BIGINT) AS idade_gestante
FROM prec p CROSS JOIN snapshot_dates d""")

PREGNANCY_EVENTS_SQL = _q("SELECT data_snapshot, id_hci, id_paciente, cpf, cid, data_evento FROM pe")

SESSIONIZE_STARTS_SQL = _q("SELECT data_snapshot, id_hci, id_paciente, cpf, cid, data_evento, grupo FROM sessions")

DEDUPE_STARTS_SQL = _q("SELECT data_snapshot, id_paciente, grupo, id_hci, cpf, data_inicio FROM starts")

OUTCOME_EVENTS_SQL = _q("SELECT data_snapshot, id_paciente, data_desfecho, cid, tipo_desfecho FROM oe")

FIRST_OUTCOME_SQL = _q("""
SELECT data_snapshot, id_paciente, id_hci, cpf, data_inicio, data_fim, tipo_desfecho, cid_desfecho FROM fo""")

NUMBER_PREGNANCIES_SQL = _q("""
SELECT data_snapshot, id_gestacao, id_paciente, CAST(numero_gestacao AS BIGINT) AS numero_gestacao, data_inicio
FROM np""")

EFFECTIVE_END_SQL = _q("SELECT data_snapshot, id_gestacao, data_inicio, data_fim, data_fim_efetiva, dpp FROM ee")

CLASSIFY_PHASE_SQL = _q("""
SELECT data_snapshot, id_gestacao, fase_atual, trimestre_atual_gestacao, ig_atual_semanas, ig_final_semanas
FROM cp""")

ACTIVE_COHORT_SQL = _q("""
SELECT data_snapshot, id_gestacao, id_paciente, CAST(numero_gestacao AS BIGINT) AS numero_gestacao,
       data_inicio, data_fim_efetiva, fase_atual
FROM active""")

TEAM_ASOF_SQL = _q("""
SELECT a.data_snapshot, a.id_gestacao, t.equipe_nome, t.clinica_nome
FROM active a LEFT JOIN ta t ON t.data_snapshot = a.data_snapshot AND t.id_gestacao = a.id_gestacao""")

PREGNANCY_SNAPSHOT_SQL = _q("SELECT * FROM cohort")
