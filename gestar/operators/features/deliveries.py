"""Hospital delivery and abortion records, and the one nearest each pregnancy's end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.operators.features import K
from gestar.operators.temporal import day_join
from gestar.rules import DEFAULT_RULES, Rules

# Code tests of delivery records (whole-word code ranges and prefixes).
_DELIVERY = r"\bO8[0-4]\b"
_ABORTION = r"\bO0[0-4]\b"


def delivery_events(encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Delivery ('Parto'), abortion ('Aborto') and newborn ('Outro') diagnoses recorded by the
    hospital vendor since 2021, one row per matching diagnosis; first match wins."""
    cid = F.col("c.id")
    tipo = (
        F.when(cid.rlike(_DELIVERY) | cid.startswith("Z37") | cid.startswith("Z39"), F.lit("Parto"))
        .when(cid.rlike(_ABORTION), F.lit("Aborto"))
        .when(cid.startswith("Z38"), F.lit("Outro"))
    )
    hosp = encounters.where(
        (F.lower(F.col("prontuario.fornecedor")) == F.lit(rules.delivery_vendor))
        & (F.col("entrada_data") >= F.lit(rules.delivery_since).cast("date"))
    )
    return (
        hosp.select("id_hci", F.col("paciente.id_paciente").alias("id_paciente"), "entrada_data",
                    F.col("estabelecimento.nome").alias("estabelecimento"),
                    F.col("motivo_atendimento").alias("motivo"), F.col("desfecho_atendimento").alias("desfecho"),
                    F.explode("condicoes").alias("c"))
        .withColumn("tipo_parto", tipo)
        .where(F.col("tipo_parto").isNotNull())
        .select("id_hci", "id_paciente", F.col("entrada_data").alias("data_parto"), F.col("c.id").alias("cid"),
                "tipo_parto", "estabelecimento", "motivo", "desfecho")
    )


def nearest_delivery(preg: DataFrame, deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The delivery record in [start, END_DUE+15] nearest ``data_fim_efetiva``; with no
    effective end, or on ties, the earlier date, then the smallest ``id_hci``, then code."""
    p = preg.select(*K, "id_paciente", "data_inicio", "data_fim_efetiva", "fim_prevista")
    # The distance depends on the day alone, so each day keeps one record before the join.
    d = deliveries.where(F.col("id_paciente").isNotNull() & F.col("data_parto").isNotNull()).groupBy(
        "id_paciente", "data_parto").agg(F.min(F.struct(
            "id_hci", "cid", "tipo_parto", "estabelecimento", "motivo", "desfecho")).alias("registro"))
    j = day_join(p, d, "id_paciente", F.col("data_inicio"),
                 F.date_add("fim_prevista", rules.delivery_tolerance_days), "data_parto")
    dist = F.abs(F.datediff("data_parto", "data_fim_efetiva"))
    best = j.groupBy(*K).agg(
        F.min(F.struct(dist.alias("dist"), "data_parto", "registro")).alias("b")
    )
    return best.select(
        *K, F.col("b.data_parto").alias("data_parto"), F.col("b.registro.tipo_parto").alias("tipo_parto"),
        F.col("b.registro.estabelecimento").alias("estabelecimento_parto"),
        F.col("b.registro.motivo").alias("motivo_atencimento_parto"),
        F.col("b.registro.desfecho").alias("desfecho_atendimento_parto"),
    )
