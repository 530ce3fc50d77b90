"""Thresholds, code sets, drug lists and behaviour options in one place.

The defaults reproduce the clinical rules of the snapshot pipeline; callers
may pass a modified ``Rules`` to any operator (``dataclasses.replace``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Pregnancy episodes.
    start_lookback_days: int = 340          # start events diagnosed in [ref-340, ref]
    outcome_lookback_days: int = 365        # outcome events diagnosed in [ref-365, ref]
    session_gap_days: int = 60              # a gap of >= 60 days opens a new start group
    outcome_max_days: int = 320             # an outcome closes a start 1..320 days later
    auto_close_days: int = 294              # open pregnancies close after 294 days
    due_days: int = 280                     # due date = start + 40 weeks
    puerperium_days: int = 42

    # Codes that mark a pregnancy start: exact codes and prefixes.
    start_codes: tuple[str, ...] = ("Z321",)
    start_prefixes: tuple[str, ...] = ("Z34", "Z35")
    start_status: str = "ATIVO"

    # Outcome code range and its text-compared sub-ranges (lo, hi, label).
    outcome_range: tuple[str, str] = ("O00", "O99")
    outcome_types: tuple[tuple[str, str, str], ...] = (
        ("O00", "O08", "aborto"),
        ("O80", "O84", "parto"),
        ("O85", "O92", "puerperio_confirmado"),
    )
    outcome_other: str = "outro_desfecho"

    # Primary-care visits.
    visit_subtype: str = "Atendimento SOAP"
    visit_vendor: str = "vitacare"
    # Specialties whose SOAP encounters count as prenatal visits.
    visit_specialties: tuple[str, ...] = (
        "Médico da estratégia de saúde da família",
        "Enfermeiro da estratégia saúde da família",
        "Enfermeiro - Modelo B",
        "Médico Clínico",
        "Médico Ginecologista e Obstetra - NASF",
        "Médico Ginecologista - Modelo B",
        "Médico Clinico - Modelo B",
        "Enfermeiro obstétrico",
        "Enfermeiro",
        "Enfermeiro Obstetrico - Nasf",
        "Médico Generalista",
        "Médico de Família e Comunidade",
        "Farmacêutico Hospitalar e Clinico - NASF",
    )
    weight_before_days: int = 180
    weight_after_days: int = 84
    height_lookback_days: int = 365

    # Hospital deliveries.
    delivery_vendor: str = "vitai"
    delivery_since: str = "2021-01-01"
    delivery_tolerance_days: int = 15

    # Blood pressure thresholds (mmHg).
    bp_raised_sys: float = 140.0
    bp_raised_dia: float = 90.0
    bp_severe_sys: float = 160.0
    bp_severe_dia: float = 110.0

    # Antihypertensives, in priority order: safe in pregnancy, then contraindicated.
    safe_antihypertensives: tuple[str, ...] = ("METILDOPA", "HIDRALAZINA", "NIFEDIPINA")
    contraindicated_antihypertensives: tuple[str, ...] = (
        "ENALAPRIL", "CAPTOPRIL", "LOSARTANA", "ATENOLOL", "PROPRANOLOL", "CARVEDILOL",
        "ANLODIPINA", "VERAPAMIL", "HIDROCLOROTIAZIDA", "FUROSEMIDA", "ESPIRONOLACTONA",
    )
    # Antidiabetics, in priority order.
    antidiabetics: tuple[str, ...] = ("METFORMINA", "INSULINA", "GLIBENCLAMIDA", "GLICLAZIDA")
    aspirin_name: str = "ACIDO ACETILSALICILICO"
    folic_pattern: str = "f[oó]lico"
    calcium_pattern: str = "c[aá]lcio"

    # Hypertension referral: procedure and code tests.
    htn_referral_procedure: str = "0703844"
    htn_code_prefix: str = "O10"
    htn_code_regex: str = r"\bI1[0-5]\b"
    htn_code_exact: tuple[str, ...] = ("O11", "O13", "O14", "O15", "O16")

    # High-risk prenatal referral procedures.
    high_risk_procedures: tuple[str, ...] = ("0703844", "0703886", "0737024", "0710301", "0710128")
    # Blood-pressure monitor material ids.
    bp_device_materials: tuple[str, ...] = ("65159513221", "65159506608")

    # Risk categories that become flags (upper-case substrings).
    renal_category: str = "NEFROPATIAS"
    twin_category: str = "GEMELARIDADE"
    autoimmune_category: str = "COLAGENOSES"

    # Prenatal form answers (exact text).
    form_pre_eclampsia: str = "Pré-eclampsia/Eclampsia"
    form_multiple: str = "Gravidez múltipla"
    form_hypertension: str = "Hipertensão"
    form_nulliparity: str = "Paridade 0"

    # Aspirin window (weeks) and indication thresholds.
    aspirin_window: tuple[int, int] = (12, 20)
    moderate_age: int = 35
    visits_adequate: int = 6
    recency_days: int = 30

    # Dashboard: which flag makes a hypertensive patient "medicated".
    medicated_htn_flag: str = "tem_anti_hipertensivo_seguro"

    # Range-join bucketing: days per bucket when a patient key is split by date.
    bucket_days: int = 31


DEFAULT_RULES = Rules()
