"""Reference SQL (DuckDB dialect) for the source audit, the pregnancy register and the lasting ids.

As in ``pregnancies_sql``, each constant is a complete query over the source tables
and states the rules row by row.
"""

from gestar.operators.pregnancies_sql import CONDITIONS, PREGNANCY_SNAPSHOT_SQL
from gestar.operators.visits_sql import PRIMARY_CARE_ENCOUNTERS_SQL

SOURCE_AUDIT_SQL = f"""
WITH {CONDITIONS},
enc AS (SELECT entrada_data, paciente_cpf AS cpf, paciente.id_paciente AS id FROM episodio_assistencial),
teams AS (SELECT e.clinica_familia.id_cnes AS cnes FROM paciente p, unnest(p.equipe_saude_familia) AS u(e))
SELECT * FROM (
SELECT 'encontro_sem_data' AS verificacao, count(*) AS linhas, count(*) FILTER (entrada_data IS NULL) AS falhas FROM enc
UNION ALL SELECT 'encontro_paciente_desconhecido', count(*),
    count(*) FILTER (id NOT IN (SELECT dados.id_paciente FROM paciente WHERE dados.id_paciente IS NOT NULL)) FROM enc WHERE id <> ''
UNION ALL SELECT 'encontro_cpf_de_outro', count(*),
    count(*) FILTER (EXISTS (SELECT 1 FROM paciente p WHERE p.cpf = enc.cpf)
                     AND NOT EXISTS (SELECT 1 FROM paciente p WHERE p.cpf = enc.cpf AND p.dados.id_paciente = enc.id)) FROM enc WHERE id <> '' AND cpf <> ''
UNION ALL SELECT 'diagnostico_data_invalida', count(*), count(*) FILTER (data_diag IS NULL) FROM conds WHERE diag_text <> ''
UNION ALL SELECT 'clinica_desconhecida', count(*), count(*) FILTER (cnes NOT IN (SELECT id_cnes FROM estabelecimento)) FROM teams WHERE cnes <> ''
UNION ALL SELECT 'cadastro_sem_paciente', count(*),
    count(*) FILTER (cpf NOT IN (SELECT cpf FROM paciente WHERE cpf IS NOT NULL)) FROM cadastro WHERE cpf <> ''
UNION ALL SELECT 'formulario_sem_vinculo', count(*),
    count(*) FILTER (id_prontuario_global NOT IN (SELECT id_prontuario_global FROM acto WHERE id_prontuario_global IS NOT NULL))
    FROM pre_natal WHERE id_prontuario_global <> '')"""

_RUNS = f"""
{CONDITIONS},
event_days AS (
    SELECT DISTINCT id_paciente, data_diag AS dia FROM conds
    WHERE situacao = 'ATIVO' AND (cid = 'Z321' OR cid LIKE 'Z34%' OR cid LIKE 'Z35%') AND data_diag <= DATE '2025-12-31'
      AND id_paciente IN (SELECT dados.id_paciente FROM paciente)
),
opened AS (
    SELECT *, coalesce(dia - lag(dia) OVER (PARTITION BY id_paciente ORDER BY dia), 60) >= 60 AS abre FROM event_days
),
numbered AS (SELECT *, sum(CAST(abre AS INT)) OVER (PARTITION BY id_paciente ORDER BY dia) AS n FROM opened),
runs AS (
    SELECT id_paciente || '-' || min(dia) AS id_duradouro, id_paciente, min(dia) AS primeiro_evento, max(dia) AS data_inicio, list(dia) AS dias
    FROM numbered GROUP BY id_paciente, n
)"""

PREGNANCY_REGISTER_SQL = f"""
WITH {_RUNS},
ended AS (
    SELECT r.*, (SELECT min(struct_pack(dia := c.data_diag, cid := c.cid)) FROM conds c
                 WHERE c.id_paciente = r.id_paciente AND c.cid BETWEEN 'O00' AND 'O99'
                   AND c.data_diag BETWEEN r.data_inicio + 1 AND r.data_inicio + 320 AND c.data_diag <= DATE '2025-12-31') AS o
    FROM runs r
),
windows AS (SELECT *, coalesce(o.dia, least(data_inicio + 294, DATE '2025-12-31')) AS fim FROM ended)
SELECT w.id_duradouro, w.id_paciente, w.primeiro_evento, w.data_inicio, w.o.dia AS data_fim,
       CASE WHEN w.o.cid BETWEEN 'O00' AND 'O08' THEN 'aborto' WHEN w.o.cid BETWEEN 'O80' AND 'O84' THEN 'parto'
            WHEN w.o.cid BETWEEN 'O85' AND 'O92' THEN 'puerperio_confirmado' WHEN w.o.cid IS NOT NULL THEN 'outro_desfecho' END AS tipo_desfecho,
       w.o.cid AS cid_desfecho,
       CAST(EXISTS (SELECT 1 FROM ended e WHERE e.id_paciente = w.id_paciente AND e.data_inicio > w.data_inicio AND e.o.dia = w.o.dia) AS BIGINT) AS desfecho_repetido,
       CASE WHEN w.o.dia IS NOT NULL THEN 'com desfecho' WHEN w.data_inicio + 294 <= DATE '2025-12-31' THEN 'sem desfecho' ELSE 'em curso' END AS situacao,
       count(v.id_hci) AS total_consultas, min(v.entrada_data) AS data_primeira_consulta
FROM windows w LEFT JOIN ({PRIMARY_CARE_ENCOUNTERS_SQL}) v ON v.id_paciente = w.id_paciente AND v.entrada_data BETWEEN w.primeiro_evento AND w.fim
GROUP BY ALL"""

LASTING_PREGNANCY_IDS_SQL = f"""
WITH {_RUNS}
SELECT h.data_snapshot, h.id_gestacao, h.id_paciente, r.id_duradouro, r.primeiro_evento,
       CAST(dense_rank() OVER (PARTITION BY r.id_duradouro ORDER BY h.data_snapshot) AS BIGINT) AS ordem,
       CAST(count(DISTINCT h.data_snapshot) OVER (PARTITION BY r.id_duradouro) AS BIGINT) AS n_datas
FROM ({PREGNANCY_SNAPSHOT_SQL}) h JOIN runs r ON r.id_paciente = h.id_paciente AND list_contains(r.dias, h.data_inicio)"""
