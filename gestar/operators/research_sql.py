"""Reference SQL (DuckDB dialect) for the research extract: each level counts the patients of the rows that are left."""

from gestar.operators.timeline_sql import TIMELINE_SNAPSHOT_SQL

_LEFT = "SELECT *, count(DISTINCT id_paciente) OVER (PARTITION BY data_snapshot, {columns}) AS n{level} FROM {rows}"

RESEARCH_EXTRACT_SQL = f"""
WITH r0 AS ({_LEFT.format(columns="faixa_etaria, raca, area_programatica, trimestre", level=0, rows=f"({TIMELINE_SNAPSHOT_SQL})")}),
r1 AS ({_LEFT.format(columns="faixa_etaria, area_programatica, trimestre", level=1, rows="r0 WHERE n0 < 5")}),
r2 AS ({_LEFT.format(columns="faixa_etaria, trimestre", level=2, rows="r1 WHERE n1 < 5")}),
r3 AS ({_LEFT.format(columns="faixa_etaria", level=3, rows="r2 WHERE n2 < 5")}),
published AS (
    SELECT *, 0 AS nivel FROM r0 WHERE n0 >= 5
    UNION ALL BY NAME SELECT * REPLACE (NULL AS raca), 1 AS nivel FROM r1 WHERE n1 >= 5
    UNION ALL BY NAME SELECT * REPLACE (NULL AS raca, NULL AS area_programatica), 2 AS nivel FROM r2 WHERE n2 >= 5
    UNION ALL BY NAME SELECT * REPLACE (NULL AS raca, NULL AS area_programatica, NULL AS trimestre), 3 AS nivel FROM r3 WHERE n3 >= 5
)
SELECT data_snapshot, CAST(nivel AS BIGINT) AS nivel, faixa_etaria, raca, area_programatica, trimestre, total_consultas_prenatal,
       mais_de_30_sem_atd, hipertensao_total, diabetes_total, sifilis, hiv, adequacao_aas_pe
FROM published"""
