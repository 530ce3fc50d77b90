"""Declared schemas of the source tables and of the three history tables.

Column order is part of the interface of the history tables, so they are
declared here once and every writer selects in this order.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_ENCOUNTERS = """
id_hci STRING, paciente_cpf STRING, paciente STRUCT<id_paciente: STRING>,
entrada_data DATE, subtipo STRING, motivo_atendimento STRING, desfecho_atendimento STRING,
prontuario STRUCT<fornecedor: STRING>,
estabelecimento STRUCT<nome: STRING, estabelecimento_tipo: STRING>,
profissional_saude_responsavel STRUCT<nome: STRING, especialidade: STRING>,
medidas STRUCT<altura: DOUBLE, peso: DOUBLE, imc: DOUBLE,
               pressao_sistolica: DOUBLE, pressao_diastolica: DOUBLE>,
condicoes ARRAY<STRUCT<id: STRING, situacao: STRING, data_diagnostico: STRING>>,
prescricoes ARRAY<STRUCT<nome: STRING>>
"""

_PATIENTS = """
cpf STRING, cpf_particao BIGINT, cns ARRAY<STRING>,
dados STRUCT<id_paciente: STRING, nome: STRING, data_nascimento: DATE, raca: STRING,
             obito_indicador: BOOLEAN, obito_data: DATE>,
equipe_saude_familia ARRAY<STRUCT<nome: STRING, datahora_ultima_atualizacao: TIMESTAMP_NTZ,
                                  clinica_familia: STRUCT<id_cnes: STRING, nome: STRING>>>
"""

_RISK_CODES = "cid STRING, categoria STRING, Encaminhamento_Alto_Risco STRING, Justificativa_Condicao STRING"

_REGISTRATIONS = """
cpf STRING, nome STRING, id_cnes STRING, ap STRING, unidade STRING, situacao_usuario STRING,
cadastro_permanente BOOLEAN, data_atualizacao_cadastro TIMESTAMP_NTZ
"""

_BRIDGE = "patient_cpf STRING, id_prontuario_global STRING"

_FORMS = """
id_prontuario_global STRING, agraval_risco_prenatal_histo_obstet_anterior STRING,
agraval_risco_prenatal_gravidez_actual STRING, agraval_risco_prenatal_histo_reprod STRING
"""

_STOCK = "consumo_paciente_cpf STRING, id_material STRING, data_hora_evento TIMESTAMP_NTZ"

_FACILITIES = "id_cnes STRING, area_programatica STRING"

_REQUESTS = """
paciente_cpf STRING, paciente_cns STRING, paciente_nome STRING, paciente_dt_nasc DATE,
data_solicitacao TIMESTAMP_NTZ, solicitacao_status STRING, solicitacao_situacao STRING,
procedimento STRING, procedimento_id STRING, unidade_solicitante STRING,
medico_solicitante STRING, operador_solicitante_nome STRING
"""

# The 20 referral fields that follow the two ids, in table order.
REFERRAL_FIELDS = (
    "houve_encaminhamento", "origem_encaminhamento",
    "sisreg_primeira_data_solicitacao", "sisreg_primeira_status", "sisreg_primeira_situacao",
    "sisreg_primeira_procedimento_nome", "sisreg_primeira_procedimento_id", "sisreg_primeira_cid",
    "sisreg_primeira_unidade_solicitante", "sisreg_primeira_medico_solicitante",
    "sisreg_primeira_operador_solicitante", "ser_classificacao_risco", "ser_recurso_solicitado",
    "ser_estado_solicitacao", "ser_data_agendamento", "ser_data_execucao",
    "ser_unidade_executante", "ser_cid", "ser_descricao_cid", "ser_unidade_origem",
)

_REFERRALS = """
id_gestacao STRING, id_paciente STRING, houve_encaminhamento STRING, origem_encaminhamento STRING,
sisreg_primeira_data_solicitacao TIMESTAMP_NTZ, sisreg_primeira_status STRING,
sisreg_primeira_situacao STRING, sisreg_primeira_procedimento_nome STRING,
sisreg_primeira_procedimento_id STRING, sisreg_primeira_cid STRING,
sisreg_primeira_unidade_solicitante STRING, sisreg_primeira_medico_solicitante STRING,
sisreg_primeira_operador_solicitante STRING, ser_classificacao_risco STRING,
ser_recurso_solicitado STRING, ser_estado_solicitacao STRING, ser_data_agendamento TIMESTAMP_NTZ,
ser_data_execucao TIMESTAMP_NTZ, ser_unidade_executante STRING, ser_cid STRING,
ser_descricao_cid STRING, ser_unidade_origem STRING
"""

_HOME_VISITS = "data_snapshot DATE, id_gestacao STRING, entrada_data DATE"

_EMERGENCIES = """
data_snapshot DATE, id_gestacao STRING, data_consulta DATE, motivo_atendimento STRING,
nome_estabelecimento STRING
"""

COHORT = """
data_snapshot DATE, id_hci STRING, id_gestacao STRING, id_paciente STRING, cpf STRING, nome STRING,
idade_gestante BIGINT, numero_gestacao BIGINT, data_inicio DATE, data_fim DATE,
data_fim_efetiva DATE, tipo_desfecho STRING, cid_desfecho STRING, dpp DATE, fase_atual STRING,
trimestre_atual_gestacao STRING, ig_atual_semanas BIGINT, ig_final_semanas BIGINT,
equipe_nome STRING, clinica_nome STRING
"""

VISITS = """
data_snapshot DATE, id_gestacao STRING, id_paciente STRING, data_consulta DATE,
numero_consulta BIGINT, ig_consulta BIGINT, trimestre_consulta BIGINT, fase_atual STRING,
peso_inicio DOUBLE, altura_inicio DOUBLE, imc_inicio DOUBLE, classificacao_imc_inicio STRING,
peso DOUBLE, imc_consulta DOUBLE, ganho_peso_acumulado DOUBLE, pressao_sistolica DOUBLE,
pressao_diastolica DOUBLE, descricao_s STRING, cid_string STRING, desfecho STRING,
prescricoes STRING, estabelecimento STRING, profissional_nome STRING, profissional_categoria STRING
"""

TIMELINE = """
data_snapshot DATE, id_paciente STRING, cpf STRING, cns_string STRING, nome STRING,
data_nascimento DATE, idade_gestante BIGINT, faixa_etaria STRING, raca STRING,
numero_gestacao BIGINT, id_gestacao STRING, data_inicio DATE, data_fim DATE, data_fim_efetiva DATE,
dpp DATE, fase_atual STRING, trimestre STRING, IG_atual_semanas BIGINT, IG_final_semanas BIGINT,
diabetes_previo BIGINT, diabetes_gestacional BIGINT, diabetes_nao_especificado BIGINT,
diabetes_total BIGINT, hipertensao_previa BIGINT, preeclampsia BIGINT,
hipertensao_nao_especificada BIGINT, hipertensao_total BIGINT,
qtd_pas_alteradas BIGINT, teve_pa_grave BIGINT, total_medicoes_pa BIGINT,
percentual_pa_controlada DOUBLE, data_ultima_pa DATE, ultima_sistolica DOUBLE,
ultima_diastolica DOUBLE, ultima_pa_controlada BIGINT, tem_anti_hipertensivo BIGINT,
tem_anti_hipertensivo_seguro BIGINT, tem_anti_hipertensivo_contraindicado BIGINT,
anti_hipertensivos_seguros STRING, anti_hipertensivos_contraindicados STRING,
provavel_hipertensa_sem_diagnostico BIGINT, tem_encaminhamento_has BIGINT,
data_primeiro_encaminhamento_has DATE, cids_encaminhamento_has STRING, tem_prescricao_aas BIGINT,
data_primeira_prescricao_aas DATE, tem_aparelho_pa_dispensado BIGINT,
data_primeira_dispensacao_pa DATE, qtd_aparelhos_pa_dispensados BIGINT,
tem_antidiabetico BIGINT, antidiabeticos_lista STRING, doenca_renal_cat BIGINT,
doenca_autoimune_cat BIGINT, gravidez_gemelar_cat BIGINT, hipertensao_cronica_confirmada BIGINT,
diabetes_previo_confirmado BIGINT, total_fatores_risco_pe BIGINT, tem_indicacao_aas BIGINT,
adequacao_aas_pe STRING, hiv BIGINT, sifilis BIGINT, tuberculose BIGINT, categorias_risco STRING,
justificativa_condicao STRING, deve_encaminhar STRING, cid_alto_risco STRING,
max_pressao_sistolica DOUBLE, max_pressao_diastolica DOUBLE, data_max_pa DATE,
total_consultas_prenatal BIGINT, prescricao_acido_folico STRING,
prescricao_carbonato_calcio STRING, dias_desde_ultima_consulta BIGINT, mais_de_30_sem_atd STRING,
total_visitas_acs BIGINT, data_ultima_visita DATE, dias_desde_ultima_visita_acs BIGINT,
obito_indicador BOOLEAN, obito_data DATE, area_programatica STRING, clinica_nome STRING,
equipe_nome STRING, mudanca_equipe_durante_pn BIGINT, data_parto DATE, tipo_parto STRING,
estabelecimento_parto STRING, motivo_atencimento_parto STRING, desfecho_atendimento_parto STRING,
houve_encaminhamento STRING, origem_encaminhamento STRING,
sisreg_primeira_data_solicitacao TIMESTAMP_NTZ, sisreg_primeira_status STRING,
sisreg_primeira_situacao STRING, sisreg_primeira_procedimento_nome STRING,
sisreg_primeira_procedimento_id STRING, sisreg_primeira_cid STRING,
sisreg_primeira_unidade_solicitante STRING, sisreg_primeira_medico_solicitante STRING,
sisreg_primeira_operador_solicitante STRING, ser_classificacao_risco STRING,
ser_recurso_solicitado STRING, ser_estado_solicitacao STRING, ser_data_agendamento TIMESTAMP_NTZ,
ser_data_execucao TIMESTAMP_NTZ, ser_unidade_executante STRING, ser_cid STRING,
ser_descricao_cid STRING, ser_unidade_origem STRING,
Urg_Emrg STRING, ue_data_consulta DATE, ue_motivo_atendimento STRING,
ue_nome_estabelecimento STRING, unidade_cadastro STRING, unidade_atendimento STRING
"""

# Source tables by the name they carry in a source folder.
SOURCE_SCHEMAS: dict[str, str] = {
    "episodio_assistencial": _ENCOUNTERS,
    "paciente": _PATIENTS,
    "cids_risco_gestacional": _RISK_CODES,
    "estabelecimento": _FACILITIES,
    "cadastro": _REGISTRATIONS,
    "acto": _BRIDGE,
    "pre_natal": _FORMS,
    "movimento": _STOCK,
    "solicitacoes": _REQUESTS,
    "encaminhamentos": _REFERRALS,
    "visitas_acs_gestacao_historico": _HOME_VISITS,
    "consultas_emergenciais_historico": _EMERGENCIES,
}

HISTORY_SCHEMAS: dict[str, str] = {"gestacoes": COHORT, "atendimentos": VISITS, "linha_tempo": TIMELINE}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(" ".join(ddl.split()))


def columns(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
