"""Referral features: hypertension referrals from both feeds, high-risk requests and the
referral summary passed through to the timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.functions import join_sorted_distinct
from gestar.operators.features import K, with_person
from gestar.operators.temporal import asc, day_join, interval_join, sequence_number, top_per_group
from gestar.rules import DEFAULT_RULES, Rules
from gestar.sources.schemas import REFERRAL_FIELDS


def hypertension_code(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Hypertension referral codes: O10*, whole-word I10-I15, or exactly O11, O13-O16."""
    return c.startswith(rules.htn_code_prefix) | c.rlike(rules.htn_code_regex) | c.isin(list(rules.htn_code_exact))


def _with_cpf(preg: DataFrame, profile: DataFrame) -> DataFrame:
    """Pregnancies whose patient has a cpf that is neither NULL nor blank."""
    return with_person(preg, profile, ["id_paciente", "data_inicio", "data_fim_efetiva"]).where(F.col("cpf") != "")


def _earliest_per_day(referrals: DataFrame, when: str, code: str) -> DataFrame:
    """Each patient's first referral of each day, as ``b`` = struct(time, code, answer).

    The first referral of a window is the first of its days' firsts, so a patient
    with a large share of all referrals meets the cohort as one row per day.
    """
    day = F.to_date(when)
    return (
        referrals.where(F.col("id_paciente").isNotNull() & day.isNotNull())
        .groupBy("id_paciente", day.alias("dia"))
        .agg(F.min(F.struct(F.col(when).alias("d"), F.col(code).alias("c"),
                            F.col("houve_encaminhamento").alias("h"))).alias("b"))
    )


def _first_referral(p: DataFrame, daily: DataFrame, end: Column) -> DataFrame:
    j = day_join(p, daily, "id_paciente", F.col("data_inicio"), end, "dia")
    best = j.groupBy(*K).agg(F.min("b").alias("b"))
    return best.select(*K, F.col("b.d").alias("data_encaminhamento"), F.col("b.c").alias("cid_encaminhamento"),
                       F.col("b.h").alias("houve_encaminhamento"))


def htn_referral_sisreg(preg: DataFrame, profile: DataFrame, referrals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Earliest request-feed referral for the high-risk obstetric procedure with a
    hypertension code, dated in [start, END]; ties by code. Needs a patient cpf."""
    p = _with_cpf(preg, profile)
    r = referrals.where(
        (F.col("sisreg_primeira_procedimento_id") == rules.htn_referral_procedure)
        & hypertension_code(F.col("sisreg_primeira_cid"), rules)
    )
    daily = _earliest_per_day(r, "sisreg_primeira_data_solicitacao", "sisreg_primeira_cid")
    return _first_referral(p, daily, F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot")))


def htn_referral_ser(preg: DataFrame, profile: DataFrame, referrals: DataFrame, as_of: Column | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Earliest scheduling-feed referral whose code description names a hypertension code,
    scheduled in [start, coalesce(data_fim_efetiva, as_of)]; ``as_of`` defaults to the
    snapshot date. The emitted code is ``ser_cid``."""
    p = _with_cpf(preg, profile)
    r = referrals.where(hypertension_code(F.col("ser_descricao_cid"), rules))
    daily = _earliest_per_day(r, "ser_data_agendamento", "ser_cid")
    end = F.coalesce(F.col("data_fim_efetiva"), as_of if as_of is not None else F.col("data_snapshot"))
    return _first_referral(p, daily, end)


def htn_referral_summary(sisreg: DataFrame, ser: DataFrame) -> DataFrame:
    """Both feeds merged: flag 1 when any row says 'Sim', earliest date, distinct codes."""
    both = sisreg.unionByName(ser).where(F.col("data_encaminhamento").isNotNull())
    return both.groupBy(*K).agg(
        F.coalesce(F.max((F.col("houve_encaminhamento") == "Sim").cast("long")), F.lit(0)).alias("tem_encaminhamento_has"),
        F.min("data_encaminhamento").alias("data_primeiro_encaminhamento_has"),
        join_sorted_distinct(F.collect_set("cid_encaminhamento")).alias("cids_encaminhamento_has"),
    )


def high_risk_requests(preg: DataFrame, profile: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every high-risk prenatal request by the patient's cpf dated in [start, END], numbered
    by request time then procedure."""
    p = _with_cpf(preg, profile).withColumn("fim_janela", F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot")))
    r = (
        requests.where(F.col("procedimento_id").isin(list(rules.high_risk_procedures))
                       & F.col("paciente_cpf").isNotNull() & (F.col("paciente_cpf") != ""))
        .withColumn("cpf", F.col("paciente_cpf"))
        .withColumn("dia_solicitacao", F.to_date("data_solicitacao"))
    )
    j = interval_join(p, r, "cpf", F.col("data_inicio"), F.col("fim_janela"), "dia_solicitacao", rules.bucket_days)
    ties = ["data_solicitacao", "procedimento_id", "procedimento", "solicitacao_status", "unidade_solicitante",
            "solicitacao_situacao", "medico_solicitante", "operador_solicitante_nome"]
    # Numbered by day first: the window runs over a pregnancy's distinct days, and only
    # one day's requests are sorted together.
    numbered = sequence_number(j, K, "dia_solicitacao", ties, "ordem")
    return numbered.select(
        *K, "ordem", "data_solicitacao", "procedimento_id", "procedimento", "solicitacao_status", "unidade_solicitante",
    )


def referral_details(preg: DataFrame, referrals: DataFrame) -> DataFrame:
    """The referral summary row of each pregnancy id: the earliest request, then the
    earliest scheduling, then the other fields ascending; NULLs come last in each."""
    order = [
        asc("sisreg_primeira_data_solicitacao", nulls_first=False),
        asc("ser_data_agendamento", nulls_first=False),
        *[asc(c, nulls_first=False) for c in REFERRAL_FIELDS if c not in ("sisreg_primeira_data_solicitacao", "ser_data_agendamento")],
    ]
    one = top_per_group(referrals.select("id_gestacao", *REFERRAL_FIELDS), ["id_gestacao"], order)
    return preg.select(*K).join(one, "id_gestacao", "inner").select(*K, *REFERRAL_FIELDS)
