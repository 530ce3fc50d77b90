"""Stage one: pregnancy episodes as of each snapshot date.

A pregnancy starts with an active pregnancy-code diagnosis (Z321, Z34*, Z35*)
dated within 340 days before the snapshot. Each patient's start events are
grouped into runs split by gaps of 60 days or more, and the latest event of a
run is the start. The earliest outcome code (O00-O99) 1 to 320 days later
ends it; without one it closes on its own after 294 days. The phase on the
snapshot date is then gestation, puerperium (42 days after the end), closed,
or undetermined.

Every per-patient step works on distinct (snapshot, patient, day) rows first:
a look-back window holds at most 341 days, so window functions see bounded
groups even for a patient id shared by a large share of all encounters. A start
day, its outcome and its patient do not depend on the snapshot, so they are put
together once per day; the copies for the snapshots come last and are not sorted.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gestar.functions import calendar_years, diagnosis_date, sunday_weeks
from gestar.operators.temporal import (
    asc, dated_near, dates_array, day_join, desc, fan_out_snapshots, first_match, top_per_group,
)
from gestar.rules import DEFAULT_RULES, Rules

PHASE_GESTATION = "Gestação"
PHASE_PUERPERIUM = "Puerpério"
PHASE_CLOSED = "Encerrada"
PHASE_UNDETERMINED = "Status indefinido"


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def is_start_condition(c: Column, rules: Rules) -> Column:
    code = c["id"]
    return (c["situacao"] == F.lit(rules.start_status)) & _any(
        [code.isin(list(rules.start_codes))] + [code.startswith(p) for p in rules.start_prefixes]
    )


# ---------------------------------------------------------------- patients


def patient_record(patients: DataFrame) -> DataFrame:
    """One record per ``dados.id_paciente``: highest ``cpf_particao`` (NULL lowest),
    then smallest name, then smallest cpf. Columns are flattened."""
    flat = patients.where(F.col("dados.id_paciente").isNotNull()).select(
        F.col("dados.id_paciente").alias("id_paciente"),
        "cpf",
        "cpf_particao",
        "cns",
        F.col("dados.nome").alias("nome"),
        F.col("dados.data_nascimento").alias("data_nascimento"),
        F.col("dados.raca").alias("raca"),
        F.col("dados.obito_indicador").alias("obito_indicador"),
        F.col("dados.obito_data").alias("obito_data"),
        F.get(F.col("equipe_saude_familia"), 0)["clinica_familia"]["id_cnes"].alias("id_cnes"),
    )
    order = [
        desc("cpf_particao"),
        asc("nome", nulls_first=False),
        asc("cpf", nulls_first=False),
        asc("data_nascimento", nulls_first=False),
        asc("id_cnes", nulls_first=False),
    ]
    return top_per_group(flat, ["id_paciente"], order)


def patient_age(patients: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Name and age in calendar years of every patient on every snapshot date."""
    rec = patient_record(patients).select("id_paciente", "nome", "data_nascimento")
    return rec.withColumn("data_snapshot", F.explode(F.array(*[F.lit(d) for d in dates]))).select(
        "data_snapshot",
        "id_paciente",
        "nome",
        calendar_years("data_snapshot", "data_nascimento").alias("idade_gestante"),
    )


# ---------------------------------------------------------------- events


def start_conditions(encounters: DataFrame, rules: Rules = DEFAULT_RULES, also: Sequence[str] = ()) -> DataFrame:
    """Dated active pregnancy-code diagnoses, one row each, with the encounter columns ``also``."""
    return (
        encounters.where(F.col("paciente.id_paciente").isNotNull())
        .select(
            "id_hci", *also,
            F.col("paciente.id_paciente").alias("id_paciente"),
            F.col("paciente_cpf").alias("cpf"),
            F.explode(F.filter("condicoes", lambda c: is_start_condition(c, rules))).alias("c"),
        )
        .select(
            "id_hci", *also, "id_paciente", "cpf",
            F.col("c.id").alias("cid"),
            diagnosis_date(F.col("c.data_diagnostico")).alias("data_evento"),
        )
        .where(F.col("data_evento").isNotNull())
    )


def of_known_patients(events: DataFrame, patients: DataFrame) -> DataFrame:
    known = patients.select(F.col("dados.id_paciente").alias("id_paciente")).where(F.col("id_paciente").isNotNull())
    return events.join(known, "id_paciente", "left_semi")


def pregnancy_events(
    encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Active pregnancy-code diagnoses of known patients, one row per snapshot whose
    look-back window holds the diagnosis date."""
    conds = of_known_patients(start_conditions(encounters, rules), patients)
    out = fan_out_snapshots(conds, "data_evento", dates, rules.start_lookback_days)
    return out.select("data_snapshot", "id_hci", "id_paciente", "cpf", "cid", "data_evento")


def _event_days(events: DataFrame, *by: str) -> DataFrame:
    """Distinct (``by``, patient, day) with the day's smallest encounter id and its cpf."""
    return events.groupBy(*by, "id_paciente", "data_evento").agg(
        F.min(F.struct("id_hci", "cpf")).alias("first")
    )


def _sessionize_days(days: DataFrame, rules: Rules) -> DataFrame:
    w = Window.partitionBy("data_snapshot", "id_paciente").orderBy("data_evento")
    prev = F.lag("data_evento").over(w)
    opens = F.when(prev.isNull() | (F.datediff("data_evento", prev) >= rules.session_gap_days), 1).otherwise(0)
    return days.withColumn("_open", opens).withColumn(
        "grupo", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
    ).drop("_open")


def sessionize_starts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Event rows plus ``grupo``: runs of a patient's event days split by gaps >= 60 days.

    Rows on the same day share a group; snapshots never mix.
    """
    groups = _sessionize_days(_event_days(events, "data_snapshot"), rules).select(
        "data_snapshot", "id_paciente", "data_evento", "grupo"
    )
    return events.join(groups, ["data_snapshot", "id_paciente", "data_evento"], "inner").select(
        "data_snapshot", "id_hci", "id_paciente", "cpf", "cid", "data_evento", "grupo"
    )


def _starts_from_days(days_grouped: DataFrame) -> DataFrame:
    latest = days_grouped.groupBy("data_snapshot", "id_paciente", "grupo").agg(
        F.max(F.struct("data_evento", "first")).alias("s")
    )
    return latest.select(
        "data_snapshot", "id_paciente", "grupo",
        F.col("s.first.id_hci").alias("id_hci"),
        F.col("s.first.cpf").alias("cpf"),
        F.col("s.data_evento").alias("data_inicio"),
    )


def dedupe_starts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One start per event group: its latest day, and on that day the smallest ``id_hci``."""
    return _starts_from_days(_sessionize_days(_event_days(events, "data_snapshot"), rules))


def pregnancy_starts(
    encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The starts that ``dedupe_starts`` finds for any of ``dates``, one row per patient and day.

    A day is the latest of its run from itself until the patient's next event day, or until it
    leaves the look-back window if the next comes after a gap. ``vale_ate`` is the last such date."""
    events = dated_near(start_conditions(encounters, rules), "data_evento", dates, rules.start_lookback_days)
    days = of_known_patients(_event_days(events), patients)
    following = F.lead("data_evento").over(Window.partitionBy("id_paciente").orderBy("data_evento"))
    return days.withColumn("_next", following).select(
        "id_paciente", F.col("first.id_hci").alias("id_hci"), F.col("first.cpf").alias("cpf"),
        F.col("data_evento").alias("data_inicio"),
        F.when(F.datediff("_next", "data_evento") < rules.session_gap_days, F.date_sub("_next", 1))
        .otherwise(F.date_add("data_evento", rules.start_lookback_days)).alias("vale_ate"))


def outcome_conditions(encounters: DataFrame, rules: Rules = DEFAULT_RULES, also: Sequence[str] = ()) -> DataFrame:
    """Dated outcome diagnoses (codes compared as text in the outcome range), any status, with
    the encounter columns ``also``."""
    lo, hi = rules.outcome_range
    tipo = reduce(
        lambda acc, t: acc.when((F.col("cid") >= t[0]) & (F.col("cid") <= t[1]), F.lit(t[2])),
        rules.outcome_types[1:],
        F.when((F.col("cid") >= rules.outcome_types[0][0]) & (F.col("cid") <= rules.outcome_types[0][1]),
               F.lit(rules.outcome_types[0][2])),
    ).otherwise(F.lit(rules.outcome_other))
    return (
        encounters.where(F.col("paciente.id_paciente").isNotNull())
        .select(
            *also, F.col("paciente.id_paciente").alias("id_paciente"),
            F.explode(F.filter("condicoes", lambda c: (c["id"] >= lo) & (c["id"] <= hi))).alias("c"),
        )
        .select(
            *also, "id_paciente",
            diagnosis_date(F.col("c.data_diagnostico")).alias("data_desfecho"),
            F.col("c.id").alias("cid"),
        )
        .where(F.col("data_desfecho").isNotNull())
        .withColumn("tipo_desfecho", tipo)
    )


def outcome_events(encounters: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outcome diagnoses, one row per snapshot whose 365-day look-back holds the date."""
    out = fan_out_snapshots(outcome_conditions(encounters, rules), "data_desfecho", dates, rules.outcome_lookback_days)
    return out.select("data_snapshot", "id_paciente", "data_desfecho", "cid", "tipo_desfecho")


def first_outcome(starts: DataFrame, outcomes: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES,
                  people: DataFrame | None = None) -> DataFrame:
    """Earliest outcome of the same patient 1..320 days after each start and not after the snapshot
    date, for every start on every snapshot; the smallest code wins a tie. NULLs when there is none.

    ``starts`` come from ``pregnancy_starts``. ``outcomes`` are undated outcome conditions
    (``outcome_conditions``): they are first reduced to one row per (patient, day), which bounds
    the join per patient. The earliest outcome of all is also that of each snapshot that has
    seen it, so starts meet outcomes before they are copied to the snapshots. ``anteriores`` counts
    the patient's earlier starts on the snapshot. ``people`` may give columns by ``id_paciente``.
    """
    days = outcomes.groupBy("id_paciente", "data_desfecho").agg(F.min(F.struct("cid", "tipo_desfecho")).alias("o"))
    keys = ["id_paciente", "data_inicio", "id_hci", "cpf", "vale_ate"]
    matched = day_join(
        starts.select(*keys), days, "id_paciente", F.date_add("data_inicio", 1),
        F.date_add("data_inicio", rules.outcome_max_days), "data_desfecho", how="left",
    )
    best = first_match(matched, keys, ["data_desfecho"], ["o"], "data_desfecho", "b")
    # Starts are days apart, so those that can still stand are among as many rows as the look-back has days.
    before = Window.partitionBy("id_paciente").orderBy("data_inicio").rowsBetween(-rules.start_lookback_days, -1)
    best = best.withColumn("_antes", F.filter(F.collect_list("vale_ate").over(before), lambda d: d >= F.col("data_inicio")))
    if people is not None:
        best = best.join(people, "id_paciente", "left")
    standing = F.filter(dates_array(dates), lambda s: s.between(F.col("data_inicio"), F.col("vale_ate")))
    seen = F.when(F.col("b.data_desfecho") <= F.col("data_snapshot"), F.col("b"))
    return best.withColumn("data_snapshot", F.explode(standing)).select(
        "data_snapshot", "id_paciente", "id_hci", "cpf", "data_inicio",
        seen["data_desfecho"].alias("data_fim"),
        seen["o"]["tipo_desfecho"].alias("tipo_desfecho"),
        seen["o"]["cid"].alias("cid_desfecho"),
        F.size(F.filter("_antes", lambda d: d >= F.col("data_snapshot"))).alias("anteriores"),
        *[c for c in (people.columns if people is not None else []) if c != "id_paciente"],
    )


# ---------------------------------------------------------------- episodes


def number_pregnancies(episodes: DataFrame) -> DataFrame:
    """``numero_gestacao`` 1, 2, ... per snapshot and patient in start order (ties by
    ``id_hci``) and ``id_gestacao`` = '<id_paciente>-<n>'. Other columns are carried.

    Where ``anteriores`` already counts a row's earlier pregnancies, rows need not be sorted."""
    if "anteriores" in episodes.columns:
        numbered = episodes.withColumn("numero_gestacao", (F.col("anteriores") + 1).cast("long")).drop("anteriores")
    else:
        w = Window.partitionBy("data_snapshot", "id_paciente").orderBy("data_inicio", "id_hci")
        numbered = episodes.withColumn("numero_gestacao", F.row_number().over(w).cast("long"))
    return numbered.withColumn(
        "id_gestacao", F.concat_ws("-", F.col("id_paciente"), F.col("numero_gestacao").cast("string"))
    )


def effective_end(episodes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``data_fim_efetiva``: the outcome date, else start+294 once that is on or before
    the snapshot date; ``dpp``: start+280."""
    auto = F.date_add("data_inicio", rules.auto_close_days)
    return episodes.withColumn(
        "data_fim_efetiva",
        F.coalesce(F.col("data_fim"), F.when(auto <= F.col("data_snapshot"), auto)),
    ).withColumn("dpp", F.date_add("data_inicio", rules.due_days))


def classify_phase(episodes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Phase, trimester and gestational weeks on the snapshot date (first match wins)."""
    ref, s, f = F.col("data_snapshot"), F.col("data_inicio"), F.col("data_fim")
    auto = F.date_add(s, rules.auto_close_days)
    post = F.date_add(f, rules.puerperium_days)
    phase = (
        F.when((s <= ref) & (ref <= auto) & (f.isNull() | (f >= ref)), F.lit(PHASE_GESTATION))
        .when(f.isNotNull() & (f < ref) & (ref <= post), F.lit(PHASE_PUERPERIUM))
        .when((f.isNotNull() & (ref > post)) | (f.isNull() & (ref > auto)), F.lit(PHASE_CLOSED))
        .otherwise(F.lit(PHASE_UNDETERMINED))
    )
    weeks = sunday_weeks(s, ref)
    trimester = (
        F.when(weeks <= 13, F.lit("1º trimestre"))
        .when(weeks.between(14, 27), F.lit("2º trimestre"))
        .when(weeks >= 28, F.lit("3º trimestre"))
        .otherwise(F.lit("Não aplicável"))
    )
    return episodes.withColumns(
        {
            "fase_atual": phase,
            "trimestre_atual_gestacao": trimester,
            "ig_atual_semanas": weeks,
            "ig_final_semanas": F.when(f.isNotNull(), sunday_weeks(s, f)),
        }
    )


def active_cohort(episodes: DataFrame) -> DataFrame:
    """Pregnancies in gestation or puerperium."""
    return episodes.where(F.col("fase_atual").isin(PHASE_GESTATION, PHASE_PUERPERIUM))


def team_entries(patients: DataFrame) -> DataFrame:
    """Every dated care-team entry over all records of each patient."""
    return (
        patients.where(F.col("dados.id_paciente").isNotNull())
        .select(F.col("dados.id_paciente").alias("id_paciente"), F.explode("equipe_saude_familia").alias("e"))
        .select(
            "id_paciente",
            F.col("e.datahora_ultima_atualizacao").alias("atualizado"),
            F.col("e.nome").alias("equipe_nome"),
            F.col("e.clinica_familia.nome").alias("clinica_nome"),
        )
        .where(F.col("atualizado").isNotNull())
        .distinct()
    )


def team_history(patients: DataFrame) -> DataFrame:
    """One row per patient: ``equipes`` holds the last care-team entry of each day.

    Entries are first reduced per (patient, day), an aggregate that is partial on the map side, so
    a placeholder id that holds a large share of all records has no more entries than days."""
    order = [desc("atualizado"), asc("equipe_nome"), asc("clinica_nome")]
    per_day = top_per_group(team_entries(patients).withColumn("dia", F.to_date("atualizado")), ["id_paciente", "dia"], order)
    return per_day.groupBy("id_paciente").agg(
        F.collect_list(F.struct("dia", "equipe_nome", "clinica_nome")).alias("equipes"))


def _latest_team(pregnancies: DataFrame, bound: Column, strict: bool) -> DataFrame:
    """Replace ``equipes`` by the team and clinic of its latest entry dated on or before ``bound``
    (strictly before with ``strict``); NULLs when none qualifies."""
    def counts(e: Column) -> Column:
        return e["dia"] < bound if strict else e["dia"] <= bound

    best = F.array_max(F.filter("equipes", counts))
    return pregnancies.withColumn("_equipe", best).withColumns(
        {n: F.col("_equipe")[n] for n in ("equipe_nome", "clinica_nome")}).drop("equipes", "_equipe")


def team_asof(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Care team and clinic last updated on or before END = coalesce(data_fim_efetiva, snapshot),
    over all of the patient's records; NULL when no entry qualifies."""
    end = F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot"))
    base = cohort.select("data_snapshot", "id_gestacao", "id_paciente", "data_fim_efetiva")
    return _latest_team(base.join(team_history(patients), "id_paciente", "left"), end, strict=False).select(
        "data_snapshot", "id_gestacao", "equipe_nome", "clinica_nome"
    )


def team_before_start(pregnancies: DataFrame, patients: DataFrame) -> DataFrame:
    """Team with the latest update strictly before the start date (NULL when none)."""
    base = pregnancies.select("data_snapshot", "id_gestacao", "id_paciente", "data_inicio")
    known = base.join(team_history(patients), "id_paciente", "left")
    return _latest_team(known, F.col("data_inicio"), strict=True).select(
        "data_snapshot", "id_gestacao", "equipe_nome", "clinica_nome"
    )


# ---------------------------------------------------------------- stage job

COHORT_COLUMNS = [
    "data_snapshot", "id_hci", "id_gestacao", "id_paciente", "cpf", "nome", "idade_gestante",
    "numero_gestacao", "data_inicio", "data_fim", "data_fim_efetiva", "tipo_desfecho", "cid_desfecho",
    "dpp", "fase_atual", "trimestre_atual_gestacao", "ig_atual_semanas", "ig_final_semanas",
    "equipe_nome", "clinica_nome",
]


def classified_episodes(
    encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES,
    people: DataFrame | None = None,
) -> DataFrame:
    """All numbered episodes with end, due date and phase, before the phase filter, and the
    columns that ``people`` has for the patient."""
    starts = pregnancy_starts(encounters, patients, dates, rules)
    outcomes = dated_near(outcome_conditions(encounters, rules), "data_desfecho", dates, before=rules.start_lookback_days)
    ends = first_outcome(starts, outcomes, dates, rules, people)
    return classify_phase(effective_end(number_pregnancies(ends), rules), rules)


def pregnancy_snapshot(
    encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Current pregnancies and puerperia on each snapshot date: the 20-column cohort."""
    person = patient_record(patients).select("id_paciente", "nome", "data_nascimento")
    people = person.join(team_history(patients), "id_paciente", "left")
    cohort = active_cohort(classified_episodes(encounters, patients, dates, rules, people))
    end = F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot"))
    return _latest_team(cohort, end, strict=False).withColumn(
        "idade_gestante", calendar_years("data_snapshot", "data_nascimento")
    ).select(*COHORT_COLUMNS)
