"""Prenatal-care snapshot analytics on Spark.

From nested encounter and patient records, the library rebuilds which
pregnancies were ongoing (or in puerperium) on any set of snapshot dates,
attaches prenatal visits, measurements, diagnoses, prescriptions and
referrals to each one, scores clinical risk and adequacy of care, and writes
date-partitioned history tables and dashboard indicator series.

Every operator is a DataFrame -> DataFrame function built from Spark's own
functions; ``data_snapshot`` is part of every key, so one plan serves many
snapshot dates at once.
"""

from gestar.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
