"""Stage-three features of each ongoing pregnancy, keyed by (data_snapshot, id_gestacao).

Each module computes one family of features from the cohort, the visits and
the side tables. Features over visits come from one fused aggregate
(``visit_features.visit_aggregates``) so the visit table is scanned and
shuffled once for all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.operators.pregnancies import PHASE_GESTATION

K = ["data_snapshot", "id_gestacao"]


def pregnancies(cohort: DataFrame) -> DataFrame:
    """Ongoing pregnancies with their windows."""
    return windows(cohort.where(F.col("fase_atual") == PHASE_GESTATION))


def windows(cohort: DataFrame) -> DataFrame:
    """Add ``fim_janela`` = END = coalesce(data_fim_efetiva, data_snapshot) and
    ``fim_prevista`` = END_DUE = coalesce(data_fim_efetiva, dpp, data_snapshot)."""
    return cohort.withColumns(
        {
            "fim_janela": F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot")),
            "fim_prevista": F.coalesce(F.col("data_fim_efetiva"), F.col("dpp"), F.col("data_snapshot")),
        }
    )


def with_person(preg: DataFrame, profile: DataFrame, carried: Sequence[str], person: Sequence[str] = ("cpf",)) -> DataFrame:
    """The columns ``carried`` of each pregnancy and the columns ``person`` of its profile.

    A profile that already carries the pregnancy's columns (see ``patients.pregnancy_profile``) is
    only projected; any other one row per pregnancy is joined."""
    if set(carried) <= set(profile.columns):
        return profile.select(*K, *carried, *person)
    return preg.select(*K, *carried).join(profile.select(*K, *person), K, "left")


def keys_of(preg: DataFrame) -> DataFrame:
    return preg.select(*K)
