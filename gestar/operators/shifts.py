"""Lasting changes in a clinic's prenatal care, found in its series of scorecards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ("perc_6_ou_mais", "perc_atrasadas", "perc_sem_consulta")
#: Costs closer than this are equal.
_SAME = 1e-9


def stretches(x: np.ndarray, w: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """First positions of the stretches that make the weighted squared distance to their means, plus
    ``penalty`` for each cut, smallest. Of equal choices the one with fewer cuts wins, then that with earlier ones.

    Works backwards: the best division from each position on is its first stretch and the best division of the rest.
    """
    n = len(x)
    x = x - np.average(x, weights=w)  # small numbers keep the sums exact
    sums = [np.append(0.0, np.cumsum(v)) for v in (w, w * x, w * x * x)]
    cost, cuts, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        if not len(ends):
            continue
        weight, first, second = (s[ends] - s[start] for s in sums)
        more = ends < n
        total = second - first * first / weight + penalty * more + cost[ends]
        if not np.isfinite(total.min()):
            continue
        equal = np.flatnonzero(total < total.min() + _SAME)
        best = min(equal, key=lambda i: (cuts[ends[i]] + more[i], ends[i]))
        cost[start], cuts[start], after[start] = total[best], cuts[ends[best]] + more[best], ends[best]
    firsts, at = [0], after[0]
    while at < n:
        firsts.append(int(at))
        at = after[at]
    return firsts


def clinic_shifts(scorecard: DataFrame, penalty: float = 5.0, shortest: int = 3) -> DataFrame:
    """One row per date from which an indicator of a clinic keeps another level, with the levels before and after.

    ``scorecard`` is that of ``monitoring.unit_scorecard``. A series has one value per
    snapshot date, weighted by the clinic's pregnancies; only the series of one clinic and
    indicator are in a task together. A raised ``penalty`` leaves only larger or longer changes.
    """
    by = ["area_programatica", "clinica_nome", "indicador"]
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("indicador"), F.col(name).alias("valor")) for name in INDICATORS]))
    series = scorecard.where("nivel = 'clinica'").select("area_programatica", "clinica_nome", "data_snapshot", "gestantes", values).where("valor IS NOT NULL")

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("data_snapshot", ignore_index=True)
        value, weight = rows["valor"].to_numpy(float), rows["gestantes"].to_numpy(float)
        firsts = stretches(value / 100, weight, penalty, shortest)
        levels = [np.average(v, weights=u) for v, u in zip(np.split(value, firsts[1:]), np.split(weight, firsts[1:]))]
        found = rows.loc[firsts[1:], [*by, "data_snapshot"]]
        return found.assign(media_antes=levels[:-1], media_depois=levels[1:])

    return series.groupBy(*by).applyInPandas(
        shifts, "area_programatica string, clinica_nome string, indicador string, data_snapshot date, media_antes double, media_depois double")
