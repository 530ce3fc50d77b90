"""Diagnosis-based features: condition history, risk categories and condition flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.functions import diagnosis_date, join_sorted_distinct
from gestar.operators.features import K
from gestar.operators.temporal import day_join
from gestar.rules import DEFAULT_RULES, Rules


def condition_history(encounters: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every active or resolved diagnosis with a code and a non-blank date text, no time limit,
    with the encounter columns ``also``.

    ``data_diagnostico`` is the parsed date (NULL when the text is not a valid date).
    """
    def keep(c: Column) -> Column:
        return (
            c["situacao"].isin("ATIVO", "RESOLVIDO") & c["id"].isNotNull()
            & c["data_diagnostico"].isNotNull() & (c["data_diagnostico"] != "")
        )

    return encounters.select(
        *also, F.col("paciente.id_paciente").alias("id_paciente"), F.explode(F.filter("condicoes", keep)).alias("c")
    ).select(
        *also, "id_paciente",
        F.col("c.id").alias("cid"),
        diagnosis_date(F.col("c.data_diagnostico")).alias("data_diagnostico"),
        F.col("c.situacao").alias("situacao"),
    )


@dataclass(frozen=True)
class FlagRule:
    """A 0/1 flag: a code test and the diagnosis-date window it must fall in.

    ``window`` is ``before`` (< END_DUE), ``until`` (<= END_DUE) or ``during``
    ([start - ``lead``, END_DUE]); ``lead`` is days, or months when ``lead_months``.
    """

    name: str
    test: Callable[[Column], Column]
    window: str
    lead: int = 0
    lead_months: bool = False


def _rx(pattern: str) -> Callable[[Column], Column]:
    return lambda c: c.rlike(pattern)


def _any(*tests: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def run(c: Column) -> Column:
        out = tests[0](c)
        for t in tests[1:]:
            out = out | t(c)
        return out

    return run


def _eq(*codes: str) -> Callable[[Column], Column]:
    return lambda c: c.isin(list(codes))


def _prefix(*prefixes: str) -> Callable[[Column], Column]:
    return _any(*[(lambda p: (lambda c: c.startswith(p)))(p) for p in prefixes])


# The eleven condition flags: code tests as in the clinical rules, each with its window.
CONDITION_FLAGS: tuple[FlagRule, ...] = (
    FlagRule("diabetes_previo", _any(_rx(r"\bE1[0-4]\b"), _rx(r"\bO24[0-3]\b")), "before"),
    FlagRule("diabetes_gestacional", _eq("O244"), "during"),
    FlagRule("diabetes_nao_especificado", _eq("O249"), "during"),
    FlagRule("hipertensao_previa", _any(_rx(r"I1[0-5]"), _rx(r"O10")), "before"),
    FlagRule("preeclampsia", _prefix("O11", "O14"), "during"),
    FlagRule("hipertensao_nao_especificada", _eq("%O16%"), "during"),
    FlagRule("hiv", _any(_rx(r"\bB2[0-4]\b"), _eq("Z21")), "until"),
    FlagRule("sifilis", _rx(r"\bA5[1-3]\b"), "during", lead=30),
    FlagRule("tuberculose", _rx(r"\bA1[5-9]\b"), "during", lead=6, lead_months=True),
    FlagRule("doenca_autoimune_cid", _any(_prefix("M32"), _eq("D686", "D68.6")), "during"),
    FlagRule("reproducao_assistida_cid", _eq("Z312", "Z313", "Z318", "Z319"), "during"),
)

FLAG_NAMES = tuple(r.name for r in CONDITION_FLAGS)


def with_totals(flags: DataFrame) -> DataFrame:
    return flags.withColumns(
        {
            "diabetes_total": F.greatest("diabetes_previo", "diabetes_gestacional", "diabetes_nao_especificado"),
            "hipertensao_total": F.greatest("hipertensao_previa", "preeclampsia", "hipertensao_nao_especificada"),
        }
    )


def _lower_bound(rule: FlagRule) -> Column:
    s = F.col("data_inicio")
    if rule.lead_months:
        return F.add_months(s, -rule.lead)
    return F.date_sub(s, rule.lead)


def rule_tags(rules_set: Sequence[FlagRule] = CONDITION_FLAGS) -> Column:
    """Names of the rules whose code test ``cid`` passes, as an array."""
    return F.filter(F.array(*[F.when(r.test(F.col("cid")), F.lit(r.name)) for r in rules_set]), lambda x: x.isNotNull())


def in_rule_window(rules_set: Sequence[FlagRule] = CONDITION_FLAGS) -> Column:
    """Whether ``data_diagnostico`` lies in the window that the rule named ``regra`` has in a pregnancy."""
    day, end = F.col("data_diagnostico"), F.col("fim_prevista")
    windows = {"before": lambda r: day < end, "until": lambda r: day <= end,
               "during": lambda r: day.between(_lower_bound(r), end)}
    return _any(*[lambda name, r=r: (name == r.name) & windows[r.window](r) for r in rules_set])(F.col("regra"))


def condition_flags(preg: DataFrame, conditions: DataFrame, rules_set: tuple[FlagRule, ...] = CONDITION_FLAGS) -> DataFrame:
    """Eleven 0/1 flags per pregnancy plus ``diabetes_total`` and ``hipertensao_total``.

    Diagnoses are tagged once with the rules they satisfy and reduced to one row per patient: for
    rules open to the past only the earliest date matters, for windowed rules each distinct day is
    kept. A pregnancy then meets one row, however many diagnoses its patient has.
    """
    day = F.col("data_diagnostico")
    tagged = conditions.where(F.col("id_paciente").isNotNull() & day.isNotNull()).select(
        "id_paciente", "data_diagnostico", F.explode(rule_tags(rules_set)).alias("regra"))
    windowed = [r.name for r in rules_set if r.window == "during"]
    known = tagged.groupBy("id_paciente").agg(
        *[F.min(F.when(F.col("regra") == r.name, day)).alias(f"_{r.name}") for r in rules_set if r.window != "during"],
        F.collect_set(F.when(F.col("regra").isin(windowed), F.struct("regra", day.alias("dia")))).alias("_dias"),
    )

    def hit(r: FlagRule) -> Column:
        first, end = F.col(f"_{r.name}"), F.col("fim_prevista")
        if r.window == "during":
            return F.exists("_dias", lambda x: (x["regra"] == r.name) & x["dia"].between(_lower_bound(r), end))
        return first < end if r.window == "before" else first <= end

    out = preg.select(*K, "id_paciente", "data_inicio", "fim_prevista").join(known, "id_paciente", "left")
    return with_totals(out.select(*K, *[F.coalesce(hit(r).cast("long"), F.lit(0)).alias(r.name) for r in rules_set]))


def risk_categories(preg: DataFrame, encounters: DataFrame, risk_codes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Risk categories from codes (any status) of encounters dated in [start, END] that match
    the lookup exactly; four sorted distinct '; ' lists per pregnancy with a match."""
    codes = (
        encounters.where(F.col("paciente.id_paciente").isNotNull() & F.col("entrada_data").isNotNull())
        .select(F.col("paciente.id_paciente").alias("id_paciente"), "entrada_data",
                F.explode(F.transform("condicoes", lambda c: c["id"])).alias("cid"))
        .where(F.col("cid").isNotNull())
        .join(risk_codes.select("cid").distinct(), "cid", "left_semi")
        .distinct()
    )
    p = preg.select(*K, "id_paciente", "data_inicio", "fim_janela")
    matched = day_join(p, codes, "id_paciente", F.col("data_inicio"), F.col("fim_janela"), "entrada_data")
    per_code = matched.select(*K, "cid").distinct().join(risk_codes, "cid", "inner")
    return per_code.groupBy(*K).agg(
        join_sorted_distinct(F.collect_set("categoria")).alias("categorias_risco"),
        join_sorted_distinct(F.collect_set("cid")).alias("cids_risco"),
        join_sorted_distinct(F.collect_set("Encaminhamento_Alto_Risco")).alias("encaminhamento_alto_risco"),
        join_sorted_distinct(F.collect_set("Justificativa_Condicao")).alias("justificativa_condicao"),
    )


def with_category_flags(pregnancies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the flags of ``category_flags`` to rows that hold ``categorias_risco``."""
    up = F.upper(F.col("categorias_risco"))

    def flag(word: str) -> Column:
        return F.coalesce(up.contains(word).cast("long"), F.lit(0))

    return pregnancies.withColumns({
        "doenca_renal_cat": flag(rules.renal_category),
        "gemelar_cat": flag(rules.twin_category),
        "doenca_autoimune_cat": flag(rules.autoimmune_category),
    })


def category_flags(preg: DataFrame, categories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Renal, twin and autoimmune flags from the upper-cased category list (default 0)."""
    j = preg.select(*K).join(categories.select(*K, "categorias_risco"), K, "left")
    return with_category_flags(j, rules).drop("categorias_risco")
