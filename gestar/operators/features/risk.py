"""Hypertension profile, pre-eclampsia risk factors, risk scores and aspirin adequacy.

All four are projections over the wide per-pregnancy feature table (see
``gestar.operators.timeline.feature_table``) or its risk inputs: no joins, so they add nothing
to the plan but column expressions. A missing input counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.operators.features import K
from gestar.rules import DEFAULT_RULES, Rules


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


HYPERTENSION_COLUMNS = [
    "qtd_pas_alteradas", "teve_pa_grave", "total_medicoes_pa", "percentual_pa_controlada", "data_ultima_pa",
    "ultima_sistolica", "ultima_diastolica", "ultima_pa_controlada", "tem_anti_hipertensivo",
    "tem_anti_hipertensivo_seguro", "tem_anti_hipertensivo_contraindicado", "anti_hipertensivos_seguros",
    "anti_hipertensivos_contraindicados", "tem_encaminhamento_has", "data_primeiro_encaminhamento_has",
    "cids_encaminhamento_has", "provavel_hipertensa_sem_diagnostico", "tem_prescricao_aas",
    "data_primeira_prescricao_aas", "data_ultima_prescricao_aas", "tem_aparelho_pa_dispensado",
    "data_primeira_dispensacao_pa", "qtd_aparelhos_pa_dispensados",
]


def with_hypertension_profile(wide: DataFrame) -> DataFrame:
    """Pressure, drug, referral, aspirin and device features with counts defaulting to 0, and
    probable undiagnosed hypertension: two raised readings, a severe one, an
    antihypertensive, a hypertension referral or a monitor, and no hypertension code."""
    signs = ((_z("qtd_pas_alteradas") >= 2) | (_z("teve_pa_grave") == 1) | (_z("tem_anti_hipertensivo") == 1)
             | (_z("tem_encaminhamento_has") == 1) | (_z("tem_aparelho_pa_dispensado") == 1))
    undiagnosed = (_z("hipertensao_previa") == 0) & (_z("preeclampsia") == 0) & (_z("hipertensao_nao_especificada") == 0)
    return wide.withColumns(
        {
            "qtd_pas_alteradas": _z("qtd_pas_alteradas").cast("long"),
            "teve_pa_grave": _z("teve_pa_grave").cast("long"),
            "total_medicoes_pa": _z("total_medicoes_pa").cast("long"),
            "ultima_sistolica": F.col("ultima_pa_sistolica"),
            "ultima_diastolica": F.col("ultima_pa_diastolica"),
            "tem_anti_hipertensivo": _z("tem_anti_hipertensivo").cast("long"),
            "tem_anti_hipertensivo_seguro": _z("tem_anti_hipertensivo_seguro").cast("long"),
            "tem_anti_hipertensivo_contraindicado": _z("tem_anti_hipertensivo_contraindicado").cast("long"),
            "provavel_hipertensa_sem_diagnostico": (signs & undiagnosed).cast("long"),
            "tem_prescricao_aas": _z("tem_prescricao_aas").cast("long"),
            "tem_aparelho_pa_dispensado": _z("tem_aparelho_pa_dispensado").cast("long"),
            "qtd_aparelhos_pa_dispensados": _z("qtd_dispensacoes_pa").cast("long"),
        }
    )


FACTOR_COLUMNS = [
    "numero_gestacao", "data_inicio", "nuliparidade_prenatal", "imc_inicio", "tem_obesidade", "idade_atual",
    "hipertensao_cronica_confirmada", "diabetes_previo_confirmado", "doenca_renal_cat", "doenca_autoimune_total",
    "gravidez_gemelar_total", "reproducao_assistida_cid", "hist_pre_eclampsia", "preeclampsia",
    "hipertensao_nao_especificada", "hipertensao_previa", "diabetes_previo", "tem_anti_hipertensivo",
    "doenca_autoimune_cat", "gravidez_gemelar_cat",
]


def with_preeclampsia_factors(wide: DataFrame) -> DataFrame:
    """Confirmed risk factors: chronic hypertension (code, probable, or form), prior diabetes
    (code or drug), autoimmune (category or code), twins (category or form).
    Expects ``with_hypertension_profile`` to have run."""
    one = F.lit(1)
    return wide.withColumns(
        {
            "nuliparidade_prenatal": _z("nuliparidade_prenatal").cast("long"),
            "tem_obesidade": _z("obesidade").cast("long"),
            "hipertensao_cronica_confirmada": ((_z("hipertensao_previa") == one)
                                               | (_z("provavel_hipertensa_sem_diagnostico") == one)
                                               | (_z("has_cronica_prenatal") == one)).cast("long"),
            "diabetes_previo_confirmado": ((_z("diabetes_previo") == one) | (_z("tem_antidiabetico") == one)).cast("long"),
            "doenca_renal_cat": _z("doenca_renal_cat").cast("long"),
            "doenca_autoimune_total": ((_z("doenca_autoimune_cat") == one)
                                       | (_z("doenca_autoimune_cid") == one)).cast("long"),
            "gravidez_gemelar_total": ((_z("gravidez_gemelar_cat") == one)
                                       | (_z("gestacao_multipla_prenatal") == one)).cast("long"),
            "reproducao_assistida_cid": _z("reproducao_assistida_cid").cast("long"),
            "hist_pre_eclampsia": _z("hist_pre_eclampsia").cast("long"),
            "doenca_autoimune_cat": _z("doenca_autoimune_cat").cast("long"),
            "gravidez_gemelar_cat": _z("gravidez_gemelar_cat").cast("long"),
        }
    )


SCORE_COLUMNS = ["score_alto_risco", "score_moderado", "indicacao_aas", "total_fatores_risco_pe"]


def with_risk_scores(wide: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """High and moderate pre-eclampsia scores, aspirin indication and the legacy total.
    Expects ``with_preeclampsia_factors`` to have run."""
    f = F.col
    high = (
        f("hist_pre_eclampsia") + f("gravidez_gemelar_total") + f("tem_obesidade")
        + ((f("preeclampsia") == 1) | (f("hipertensao_nao_especificada") == 1)).cast("long")
        + f("hipertensao_cronica_confirmada") + f("diabetes_previo_confirmado") + f("doenca_renal_cat")
        + f("doenca_autoimune_total") + f("reproducao_assistida_cid")
    )
    moderate = f("nuliparidade_prenatal") + (F.coalesce(f("idade_atual"), F.lit(0)) >= rules.moderate_age).cast("long")
    legacy = (
        ((f("hipertensao_previa") == 1) & (f("tem_anti_hipertensivo") == 1)).cast("long")
        + (f("diabetes_previo") == 1).cast("long")
        + f("doenca_renal_cat") + f("doenca_autoimune_cat") + f("gravidez_gemelar_cat")
    )
    return wide.withColumns(
        {
            "score_alto_risco": high.cast("long"),
            "score_moderado": moderate.cast("long"),
            "indicacao_aas": ((high >= 1) | (moderate >= 2)).cast("long"),
            "total_fatores_risco_pe": legacy.cast("long"),
        }
    )


def with_aspirin_adequacy(wide: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Six-label adequacy of aspirin use by the week on the snapshot date, indication and
    prescription; ``tem_indicacao_aas`` is the indication inside the week window.
    Expects ``with_risk_scores`` to have run."""
    lo, hi = rules.aspirin_window
    w = F.col("ig_atual_semanas")
    ind = F.col("indicacao_aas") == 1
    rx = F.coalesce(F.col("tem_prescricao_aas"), F.lit(0)) == 1
    inside = (w >= lo) & (w <= hi)
    label = (
        F.when(w < lo, F.lit("Antes de 12s - FORA PERÍODO INDICADO"))
        .when(inside & ind & rx, F.lit("Na janela e prescrito - ADEQUADO"))
        .when(inside & ind, F.lit("Na janela e não prescrito - DEVE INICIAR PRESCRIÇÃO"))
        .when(inside, F.lit("Sem indicação"))
        .when((w > hi) & ind & rx, F.lit("Com indicação e prescrito - MANTER PRESCRIÇÃO"))
        .when((w > hi) & ind, F.lit("Com indicação e não prescrito - FALHA CONDUTA / FORA PERÍODO INDICADO"))
        .when((w > hi) & rx, F.lit("Sem indicação e prescrito - SUSPENDER - SEM INDICAÇÃO"))
        .otherwise(F.lit("Sem indicação"))
    )
    return wide.withColumns({"tem_indicacao_aas": (ind & inside).cast("long"), "adequacao_aas_pe": label})


def with_risk(wide: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All four risk projections in order."""
    return with_aspirin_adequacy(with_risk_scores(with_preeclampsia_factors(with_hypertension_profile(wide)), rules), rules)


def hypertension_profile(wide: DataFrame) -> DataFrame:
    return with_hypertension_profile(wide).select(*K, *HYPERTENSION_COLUMNS)


def preeclampsia_factors(wide: DataFrame) -> DataFrame:
    return with_preeclampsia_factors(with_hypertension_profile(wide)).select(*K, *FACTOR_COLUMNS)


def risk_scores(wide: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return with_risk_scores(with_preeclampsia_factors(with_hypertension_profile(wide)), rules).select(*K, *SCORE_COLUMNS)


def aspirin_adequacy(wide: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return with_risk(wide, rules).select(*K, "tem_indicacao_aas", "adequacao_aas_pe")
