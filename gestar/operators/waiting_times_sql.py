"""Reference SQL (DuckDB dialect) for the waiting times: everyone at risk in a week is counted anew for that week."""

from gestar.operators.register_sql import PREGNANCY_REGISTER_SQL
from gestar.operators.timeline_sql import PATIENT_PROFILE_SQL
from gestar.operators.visits_sql import ENCOUNTER_PRESCRIPTIONS_SQL, PRIMARY_CARE_ENCOUNTERS_SQL

TIME_TO_FIRST_CARE_SQL = f"""
WITH reg AS (
    SELECT id_duradouro, id_paciente, primeiro_evento, coalesce(data_fim, least(data_inicio + 294, DATE '2025-12-31')) AS fim
    FROM ({PREGNANCY_REGISTER_SQL})
),
visits AS (
    SELECT v.id_paciente, v.entrada_data, upper(strip_accents(r.prescricoes)) LIKE '%ACIDO ACETILSALICILICO%' AS aas
    FROM ({PRIMARY_CARE_ENCOUNTERS_SQL}) v LEFT JOIN ({ENCOUNTER_PRESCRIPTIONS_SQL}) r ON r.id_hci = v.id_hci
),
areas AS (
    SELECT p.id_paciente, min(e.area_programatica) AS area
    FROM (SELECT DISTINCT id_paciente, id_cnes FROM ({PATIENT_PROFILE_SQL})) p LEFT JOIN estabelecimento e ON e.id_cnes = p.id_cnes
    GROUP BY p.id_paciente
),
first_days AS (
    SELECT r.*, a.area, (SELECT min(entrada_data) FROM visits v WHERE v.id_paciente = r.id_paciente AND v.entrada_data BETWEEN r.primeiro_evento AND r.fim) AS consulta,
           (SELECT min(entrada_data) FROM visits v WHERE v.id_paciente = r.id_paciente AND v.entrada_data BETWEEN r.primeiro_evento AND r.fim AND v.aas) AS aas
    FROM reg r LEFT JOIN areas a ON a.id_paciente = r.id_paciente
),
waits AS (
    SELECT area, 'consulta' AS evento, (coalesce(consulta, fim) - primeiro_evento) // 7 AS semana, consulta IS NOT NULL AS ocorreu FROM first_days
    UNION ALL SELECT area, 'aas', (coalesce(aas, fim) - primeiro_evento) // 7, aas IS NOT NULL FROM first_days
),
steps AS (
    SELECT w.area, w.evento, w.semana, count(*) AS eventos,
           (SELECT count(*) FROM waits x WHERE x.area IS NOT DISTINCT FROM w.area AND x.evento = w.evento AND x.semana >= w.semana) AS em_risco
    FROM waits w WHERE w.ocorreu GROUP BY w.area, w.evento, w.semana
)
SELECT area AS area_programatica, evento, CAST(semana AS BIGINT) AS semana, em_risco, eventos,
       (SELECT product(1 - y.eventos / y.em_risco) FROM steps y
        WHERE y.area IS NOT DISTINCT FROM s.area AND y.evento = s.evento AND y.semana <= s.semana) AS proporcao_sem
FROM steps s"""
