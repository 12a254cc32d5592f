"""Profiles and summaries of the crash tables.

Inputs are the de-duplicated tables unless a docstring says otherwise.
Per-crash counts are built bottom-up (first per crash and unit or person,
then per crash), so the partial aggregates collapse a crash with very many
rows before any shuffle, and joins between tables happen only after each
side holds one row per crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import (
    INSURED_RESPONSES,
    LICENSED_DRIVER_TYPES,
    casualties,
    contains_any,
    is_number,
    present_and_not,
    utc_month,
)
from crashlens.operators.aggregates import count_rows, distinct_keys, keep_top_values, sum_by, value_counts
from crashlens.operators.pairs import product_counts
from crashlens.operators.ranking import rank_rows, top_per_group
from crashlens.plans.analyses import CONTRIBUTING_FACTORS, alcohol_units, charge_profile, speeding_lists, unit_profile
from crashlens.sources.sinks import shared_dir


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).cast("long").alias(name)


# --------------------------------------------------------------------------
# Single-table profiles of units
# --------------------------------------------------------------------------


def distinct_crash_ids(units: DataFrame) -> DataFrame:
    """Each crash id that has a unit, once. Works on raw or de-duplicated units."""
    return units.select("CRASH_ID").distinct()


def body_style_counts(units: DataFrame) -> DataFrame:
    """Unit rows per body style, ranked; the NULL style is a group with measure 0."""
    counts = value_counts(units, "VEH_BODY_STYL_ID")
    return rank_rows(counts, "measure", "VEH_BODY_STYL_ID")


def non_numeric_plate_states(units: DataFrame) -> DataFrame:
    """Each plate-state value with a numeric-code flag and its unit rows.

    ``is_numeric`` is true for values such as ``98`` or ``00`` (a decimal
    number after trimming), false for ``TX``, ``NA`` or ``tx``, NULL for NULL.
    """
    return units.groupBy("VEH_LIC_STATE_ID").agg(_count("n_units")).select(
        "VEH_LIC_STATE_ID", is_number("VEH_LIC_STATE_ID").alias("is_numeric"), "n_units"
    )


def unit_casualty_totals(units: DataFrame) -> DataFrame:
    """Per unit row, injuries plus deaths truncated to a long; NULL when a count is missing."""
    return units.select(
        "CRASH_ID", "UNIT_NBR", "REPORTED_AT", casualties().cast("long").alias("casualties")
    )


def insured_share_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style (not NULL, not ``NA``): unit rows, insured rows and their share."""
    kept = units.where(present_and_not("VEH_BODY_STYL_ID", "NA"))
    counts = kept.groupBy("VEH_BODY_STYL_ID").agg(
        _count("n_units"),
        F.count(F.when(F.col("FIN_RESP_TYPE_ID").isin(*INSURED_RESPONSES), F.lit(1))).cast("long").alias("n_insured"),
    )
    return counts.withColumn("share", F.col("n_insured").cast("double") / F.col("n_units").cast("double"))


def casualties_by_body_style(units: DataFrame) -> DataFrame:
    """Summed injuries plus deaths per body style (not NULL, not ``NA``), ranked."""
    kept = units.where(present_and_not("VEH_BODY_STYL_ID", "NA"))
    measure = sum_by(kept, "VEH_BODY_STYL_ID", casualties())
    return rank_rows(measure, "measure", "VEH_BODY_STYL_ID")


def casualties_by_plate_state_and_make(units: DataFrame, n: int = 3) -> DataFrame:
    """For each plate state, the ``n`` makes with the most summed injuries plus deaths."""
    kept = units.where(F.col("VEH_LIC_STATE_ID").isNotNull() & present_and_not("VEH_MAKE_ID", "NA"))
    measure = sum_by(kept, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"], casualties())
    order = [F.col("measure").desc_nulls_last(), F.col("VEH_MAKE_ID").asc_nulls_last()]
    return top_per_group(measure, "VEH_LIC_STATE_ID", order, n, rank_col="rank").select(
        "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "measure", "rank"
    )


def motorcycle_crash_count(units: DataFrame) -> DataFrame:
    """One row, ``n_crashes``: distinct non-NULL crash ids with a ``MOTORCYCLE`` unit."""
    crashes = distinct_keys(
        units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE") & F.col("CRASH_ID").isNotNull()), "CRASH_ID"
    )
    return count_rows(crashes, "n_crashes")


def units_per_crash_distribution(units: DataFrame) -> DataFrame:
    """How many crashes have exactly n distinct unit numbers, for each n present."""
    per_crash = units.select("CRASH_ID", "UNIT_NBR").distinct().groupBy("CRASH_ID").agg(_count("n_units"))
    return per_crash.groupBy("n_units").agg(_count("n_crashes"))


def monthly_crash_counts(units: DataFrame) -> DataFrame:
    """Per UTC month of crash time: distinct crashes, distinct units and late units.

    A unit is late when its earliest report came more than 720 hours after
    the crash. Works on raw or de-duplicated units.
    """
    per_unit = units.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min("CRASH_TIME").alias("crash_time"), F.min("REPORTED_AT").alias("first_report")
    )
    late = F.col("first_report") > F.col("crash_time") + F.expr("INTERVAL 720 HOURS")
    per_crash = (
        per_unit.withColumn("month", utc_month("crash_time"))
        .groupBy("month", "CRASH_ID")
        .agg(_count("units"), F.count(F.when(late, F.lit(1))).alias("late"))
    )
    return per_crash.groupBy("month").agg(
        F.count("CRASH_ID").cast("long").alias("n_crashes"),
        F.sum("units").cast("long").alias("n_units"),
        F.sum("late").cast("long").alias("n_late_units"),
    )


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """VINs found in at least two crashes, with crash count and first and last crash time."""
    per_crash = (
        units.where(F.col("VIN").isNotNull())
        .groupBy("VIN", "CRASH_ID")
        .agg(F.min("CRASH_TIME").alias("first"), F.max("CRASH_TIME").alias("last"))
    )
    per_vin = per_crash.groupBy("VIN").agg(
        F.count("CRASH_ID").cast("long").alias("n_crashes"),
        F.min("first").alias("first_crash"),
        F.max("last").alias("last_crash"),
    )
    return per_vin.where(F.col("n_crashes") >= 2)


def repeat_vehicle_severity(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For VINs seen in two or more crashes: crashes, killed persons and the vehicle's casualties.

    ``n_killed`` counts distinct (crash, unit, person) keys recorded exactly
    ``KILLED`` across the VIN's crashes; ``casualties`` sums injuries plus
    deaths over the VIN's own distinct unit rows, truncated to a long (NULL
    when no row has both counts). Each side is reduced to one row per
    (VIN, crash) or per crash before the join. Pass de-duplicated units.
    """
    sightings = units.where(F.col("VIN").isNotNull() & F.col("CRASH_ID").isNotNull())
    per_crash = sightings.groupBy("VIN", "CRASH_ID").agg(F.sum(casualties()).alias("casualties"))
    killed = (
        persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .distinct()
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("killed"))
    )
    per_vin = per_crash.join(killed, "CRASH_ID", "left").groupBy("VIN").agg(
        F.count(F.lit(1)).cast("long").alias("n_crashes"),
        F.coalesce(F.sum("killed"), F.lit(0)).cast("long").alias("n_killed"),
        F.sum("casualties").cast("long").alias("casualties"),
    )
    return per_vin.where(F.col("n_crashes") >= 2)


# --------------------------------------------------------------------------
# Persons and charges
# --------------------------------------------------------------------------


def person_severity_by_gender(persons: DataFrame) -> DataFrame:
    """Person rows per (gender, injury severity), NULL being a group value in either."""
    return persons.groupBy("PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID").agg(_count("n_persons"))


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Each charge text with its charge rows, its distinct crashes and two keyword flags."""
    per_crash = charges.groupBy("CHARGE", "CRASH_ID").agg(_count("n"))
    counts = per_crash.groupBy("CHARGE").agg(
        F.sum("n").cast("long").alias("n_charges"), F.count("CRASH_ID").cast("long").alias("n_crashes")
    )
    return counts.select(
        "CHARGE",
        "n_charges",
        "n_crashes",
        F.col("CHARGE").contains("SPEED").alias("is_speed"),
        F.col("CHARGE").contains("OFFENSE").alias("is_offence"),
    )


def crashes_with_only_male_fatalities(persons: DataFrame) -> DataFrame:
    """Crashes with a killed person where every killed person row is ``MALE``.

    ``n_killed`` counts distinct (unit, person) numbers among the killed rows.
    Works on raw or de-duplicated persons.
    """
    killed = persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("CRASH_ID").isNotNull())
    male = F.coalesce(F.col("PRSN_GNDR_ID") == "MALE", F.lit(False))
    per_person = killed.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(F.bool_and(male).alias("male"))
    per_crash = per_person.groupBy("CRASH_ID").agg(_count("n_killed"), F.bool_and("male").alias("all_male"))
    return per_crash.where("all_male").select("CRASH_ID", "n_killed")


def top_state_by_female_crashes(persons: DataFrame) -> DataFrame:
    """Licence states ranked by distinct crashes with a female person.

    ``NA``, ``Unknown`` and NULL states are left out. Works on raw or
    de-duplicated persons.
    """
    kept = persons.where(
        (F.col("PRSN_GNDR_ID") == "FEMALE")
        & F.col("CRASH_ID").isNotNull()
        & present_and_not("DRVR_LIC_STATE_ID", "NA", "Unknown")
    )
    pairs = kept.select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
    counts = pairs.groupBy("DRVR_LIC_STATE_ID").agg(_count("measure"))
    return rank_rows(counts, "measure", "DRVR_LIC_STATE_ID")


def charges_by_licence_type(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Per licence type, distinct charged persons and distinct charge rows.

    Each charge is matched to its own person by crash, unit and person number.
    A person with versions of different licence types counts under each.
    """
    person_key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    types = persons.where(F.col("CRASH_ID").isNotNull()).select(*person_key, "DRVR_LIC_TYPE_ID").distinct()
    charged = charges.where(F.col("CRASH_ID").isNotNull()).groupBy(*person_key).agg(_count("n"))
    return (
        types.join(charged, person_key)
        .groupBy("DRVR_LIC_TYPE_ID")
        .agg(_count("n_persons"), F.sum("n").cast("long").alias("n_charges"))
    )


def alcohol_result_by_unit_factor(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct persons per alcohol test result, split by their own unit's alcohol factor.

    A person's unit is flagged when any of its unit rows lists ``ALCOHOL`` in a
    contributing-factor column. Persons without a unit row count as not
    flagged. Works on raw or de-duplicated tables.
    """
    unit_key = ["CRASH_ID", "UNIT_NBR"]
    flagged = alcohol_units(units).select(*unit_key).distinct().withColumn("flagged", F.lit(True))
    results = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .select("PRSN_ALC_RSLT_ID", *unit_key, "PRSN_NBR").distinct()
    )
    tagged = results.join(flagged, unit_key, "left")
    return tagged.groupBy("PRSN_ALC_RSLT_ID").agg(
        F.count(F.when(F.col("flagged"), F.lit(1))).cast("long").alias("n_flagged"),
        F.count(F.when(F.col("flagged").isNull(), F.lit(1))).cast("long").alias("n_unflagged"),
    )


def driver_licence_profile(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per unit, the sorted distinct endorsements and restrictions of its driver.

    Repeats collapse before collection, so each unit gathers at most one entry
    per distinct licence code.
    """
    unit_key = ["CRASH_ID", "UNIT_NBR"]

    def codes(df: DataFrame, column: str, name: str) -> DataFrame:
        pairs = df.select(*unit_key, column).distinct()
        return pairs.groupBy(*unit_key).agg(F.array_sort(F.collect_list(column)).alias(name))

    joined = codes(endorsements, "DRVR_LIC_ENDORS_ID", "endorsements").join(
        codes(restrictions, "DRVR_LIC_RESTRIC_ID", "restrictions"), unit_key, "full"
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        *unit_key,
        F.coalesce("endorsements", empty).alias("endorsements"),
        F.coalesce("restrictions", empty).alias("restrictions"),
    )


# --------------------------------------------------------------------------
# Crash-level summaries
# --------------------------------------------------------------------------


def crash_fanout_counts(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash: distinct rows per table and the sizes of the all-pairs joins.

    ``unit_person_pairs`` and ``triples`` are the rows each crash contributes
    to the unit-person and unit-charge-person joins of the analyses.
    """

    def per_crash(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(_count(name))

    joined = per_crash(units, "n_units").join(per_crash(persons, "n_persons"), "CRASH_ID", "full")
    joined = joined.join(per_crash(charges, "n_charges"), "CRASH_ID", "full")
    filled = joined.select(
        "CRASH_ID", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_units", "n_persons", "n_charges")]
    )
    return filled.withColumn("unit_person_pairs", F.col("n_units") * F.col("n_persons")).withColumn(
        "triples", F.col("n_units") * F.col("n_charges") * F.col("n_persons")
    )


def crash_severity_summary(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per crash in units or persons: units, persons, killed, charges, crash time.

    Units and persons are counted by their numbers, so repeated and amended
    rows never inflate the counts; charges are distinct rows. Pass the
    de-duplicated charges table.
    """
    unit_side = (
        units.groupBy("CRASH_ID", "UNIT_NBR")
        .agg(F.min("CRASH_TIME").alias("t"))
        .groupBy("CRASH_ID")
        .agg(_count("n_units"), F.min("t").alias("crash_time"))
    )
    killed = F.col("PRSN_INJRY_SEV_ID") == "KILLED"
    person_side = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .agg(F.max(F.coalesce(killed, F.lit(False))).alias("killed"))
        .groupBy("CRASH_ID")
        .agg(_count("n_persons"), F.count(F.when(F.col("killed"), F.lit(1))).alias("n_killed"))
    )
    charge_side = charges.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(_count("n_charges"))
    joined = unit_side.join(person_side, "CRASH_ID", "full").join(charge_side, "CRASH_ID", "left")
    return joined.select(
        "CRASH_ID",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_units", "n_persons", "n_killed", "n_charges")],
        "crash_time",
    )


def fatal_crash_factors(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Contributing factors ranked by the distinct fatal crashes whose units list them.

    A crash is fatal when a person row of it is ``KILLED``. Factor values are
    reduced to distinct (crash, factor) pairs before they meet the fatal
    crash ids. Works on raw or de-duplicated tables.
    """
    fatal = (
        persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID")
        .distinct()
    )
    factors = (
        units.select("CRASH_ID", F.explode(F.array(*CONTRIBUTING_FACTORS)).alias("factor"))
        .where(present_and_not("factor", "NA"))
        .select("CRASH_ID", "factor").distinct()
    )
    counts = factors.join(fatal, "CRASH_ID", "left_semi").groupBy("factor").agg(_count("measure"))
    return rank_rows(counts, "measure", "factor")


# --------------------------------------------------------------------------
# Questions read literally, pairing persons with their own unit
# --------------------------------------------------------------------------


def body_style_ethnicity_by_own_unit(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity per body style, pairing each person with their own unit.

    Pairs match on crash id and unit number. Ties go to the ethnicity first in
    code-point order, NULL last.
    """
    styled = units.where(present_and_not("VEH_BODY_STYL_ID", "NA"))
    counts = product_counts(
        [(styled, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])],
        on=["CRASH_ID", "UNIT_NBR"],
        counted_when=F.col("PRSN_ETHNICITY_ID").isNotNull(),
    )
    order = [F.col("measure").desc(), F.col("PRSN_ETHNICITY_ID").asc_nulls_last()]
    return top_per_group(counts, "VEH_BODY_STYL_ID", order).select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "measure")


def alcohol_zip_codes_by_own_unit(units: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """Driver ZIPs ranked by distinct crashes where the driver's own unit lists ALCOHOL.

    Works on raw or de-duplicated tables.
    """
    unit_key = ["CRASH_ID", "UNIT_NBR"]
    flagged = units.where(contains_any(CONTRIBUTING_FACTORS, "ALCOHOL")).select(*unit_key).distinct()
    zips = persons.where(F.col("DRVR_ZIP").isNotNull()).select(*unit_key, "DRVR_ZIP").distinct()
    crashes = zips.join(flagged, unit_key).select("DRVR_ZIP", "CRASH_ID").distinct()
    counts = crashes.groupBy("DRVR_ZIP").agg(_count("measure"))
    return rank_rows(counts, "measure", "DRVR_ZIP", last=n)


def speeding_makes_by_own_driver(
    units: DataFrame, persons: DataFrame, charges: DataFrame, n: int = 5, n_colours: int = 10, n_states: int = 25
) -> DataFrame:
    """Makes ranked by distinct units whose own licensed driver had a SPEED charge.

    Units match persons on crash id and unit number, persons match charges on
    crash id, unit and person number. The colour and plate-state lists are
    the top colours and offence states of the same de-duplicated tables.
    """
    unit_key = ["CRASH_ID", "UNIT_NBR"]
    person_key = unit_key + ["PRSN_NBR"]
    # One profile per table feeds both the lists and the matches.
    shared_dir(units.sparkSession)
    units_by_unit = unit_profile(units, "UNIT_NBR").checkpoint(eager=True)
    charges_by_person = charge_profile(charges, "UNIT_NBR", "PRSN_NBR").checkpoint(eager=True)
    colours, states = speeding_lists(units_by_unit, charges_by_person, n_colours, n_states)
    # The two lists are bounded by n_colours and n_states rows.
    with_make = units_by_unit.where(present_and_not("VEH_MAKE_ID", "NA"))
    qualified = keep_top_values(
        keep_top_values(with_make, "VEH_COLOR_ID", colours, n_colours), "VEH_LIC_STATE_ID", states, n_states
    )
    makes = distinct_keys(qualified, [*unit_key, "VEH_MAKE_ID"])
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(*LICENSED_DRIVER_TYPES)).select(*person_key).distinct()
    speeding = charges_by_person.where(F.col("is_speed")).select(*person_key).distinct()
    charged_units = licensed.join(speeding, person_key).select(*unit_key).distinct()
    counts = makes.join(charged_units, unit_key).groupBy("VEH_MAKE_ID").agg(_count("measure"))
    return rank_rows(counts, "measure", "VEH_MAKE_ID", last=n)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names)
# --------------------------------------------------------------------------

_NUMBER_PATTERN_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

CASUALTIES_SQL = f"""
CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), {_NUMBER_PATTERN_SQL})
      AND regexp_full_match(trim(DEATH_CNT), {_NUMBER_PATTERN_SQL})
     THEN CAST(trim(TOT_INJRY_CNT) AS DOUBLE) + CAST(trim(DEATH_CNT) AS DOUBLE) END
"""

DISTINCT_CRASH_IDS_SQL = "SELECT DISTINCT CRASH_ID FROM units"

DISTINCT_UNIT_ROWS_SQL = "SELECT DISTINCT * FROM units"

BODY_STYLE_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_BODY_STYL_ID ASC NULLS LAST) AS rank
FROM (SELECT VEH_BODY_STYL_ID, CAST(count(VEH_BODY_STYL_ID) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_BODY_STYL_ID)
"""

NON_NUMERIC_PLATE_STATES_SQL = f"""
SELECT VEH_LIC_STATE_ID, regexp_full_match(trim(VEH_LIC_STATE_ID), {_NUMBER_PATTERN_SQL}) AS is_numeric,
       CAST(count(*) AS BIGINT) AS n_units
FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_LIC_STATE_ID
"""

UNIT_CASUALTY_TOTALS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, REPORTED_AT, CAST(trunc({CASUALTIES_SQL}) AS BIGINT) AS casualties
FROM (SELECT DISTINCT * FROM units)
"""

INSURED_SHARE_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS n_units,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY'))
            AS BIGINT) AS n_insured,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY'))
            AS DOUBLE) / count(*) AS share
FROM (SELECT DISTINCT * FROM units)
WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_BODY_STYL_ID <> 'NA'
GROUP BY VEH_BODY_STYL_ID
"""

CASUALTIES_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_BODY_STYL_ID ASC NULLS LAST) AS rank
FROM (SELECT VEH_BODY_STYL_ID, CAST(trunc(sum({CASUALTIES_SQL})) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units)
      WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_BODY_STYL_ID <> 'NA'
      GROUP BY VEH_BODY_STYL_ID)
"""

CASUALTIES_BY_PLATE_STATE_AND_MAKE_SQL = f"""
SELECT * FROM (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, measure,
         row_number() OVER (PARTITION BY VEH_LIC_STATE_ID
                            ORDER BY measure DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS rank
  FROM (SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(trunc(sum({CASUALTIES_SQL})) AS BIGINT) AS measure
        FROM (SELECT DISTINCT * FROM units)
        WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
        GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID))
WHERE rank <= 3
"""

MOTORCYCLE_CRASH_COUNT_SQL = """
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes FROM units
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

UNITS_PER_CRASH_DISTRIBUTION_SQL = """
SELECT n_units, CAST(count(*) AS BIGINT) AS n_crashes FROM (
  SELECT CRASH_ID, CAST(count(DISTINCT UNIT_NBR) AS BIGINT) AS n_units FROM units GROUP BY CRASH_ID)
GROUP BY n_units
"""

MONTHLY_CRASH_COUNTS_SQL = """
SELECT CAST(date_trunc('month', crash_time AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes,
       CAST(count(*) AS BIGINT) AS n_units,
       CAST(count(*) FILTER (WHERE first_report > crash_time + INTERVAL 720 HOUR) AS BIGINT) AS n_late_units
FROM (SELECT CRASH_ID, UNIT_NBR, min(CRASH_TIME) AS crash_time, min(REPORTED_AT) AS first_report
      FROM units GROUP BY CRASH_ID, UNIT_NBR)
GROUP BY 1
"""

REPEAT_VEHICLES_SQL = """
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes,
       min(CRASH_TIME) AS first_crash, max(CRASH_TIME) AS last_crash
FROM units WHERE VIN IS NOT NULL GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""

PERSON_SEVERITY_BY_GENDER_SQL = """
SELECT PRSN_GNDR_ID, PRSN_INJRY_SEV_ID, CAST(count(*) AS BIGINT) AS n_persons
FROM (SELECT DISTINCT * FROM persons) GROUP BY PRSN_GNDR_ID, PRSN_INJRY_SEV_ID
"""

CHARGE_TEXT_COUNTS_SQL = """
SELECT CHARGE, CAST(count(*) AS BIGINT) AS n_charges, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS n_crashes,
       contains(CHARGE, 'SPEED') AS is_speed, contains(CHARGE, 'OFFENSE') AS is_offence
FROM (SELECT DISTINCT * FROM charges) GROUP BY CHARGE
"""

CRASHES_WITH_ONLY_MALE_FATALITIES_SQL = """
SELECT CRASH_ID, CAST(count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS BIGINT) AS n_killed
FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL
GROUP BY CRASH_ID
HAVING bool_and(coalesce(PRSN_GNDR_ID = 'MALE', false))
"""

TOP_STATE_BY_FEMALE_CRASHES_SQL = """
SELECT DRVR_LIC_STATE_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rank
FROM (SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS measure FROM persons
      WHERE PRSN_GNDR_ID = 'FEMALE' AND CRASH_ID IS NOT NULL AND DRVR_LIC_STATE_ID IS NOT NULL
        AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
      GROUP BY DRVR_LIC_STATE_ID)
"""

CHARGES_BY_LICENCE_TYPE_SQL = """
SELECT p.DRVR_LIC_TYPE_ID,
       CAST(count(DISTINCT (c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR)) AS BIGINT) AS n_persons,
       CAST(count(DISTINCT c) AS BIGINT) AS n_charges
FROM (SELECT DISTINCT * FROM charges) c
JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM persons) p
  ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
GROUP BY p.DRVR_LIC_TYPE_ID
"""

ALCOHOL_RESULT_BY_UNIT_FACTOR_SQL = """
WITH flagged AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
  WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
     OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL')),
results AS (
  SELECT DISTINCT PRSN_ALC_RSLT_ID, CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons WHERE CRASH_ID IS NOT NULL)
SELECT r.PRSN_ALC_RSLT_ID,
       CAST(count(*) FILTER (WHERE f.CRASH_ID IS NOT NULL) AS BIGINT) AS n_flagged,
       CAST(count(*) FILTER (WHERE f.CRASH_ID IS NULL) AS BIGINT) AS n_unflagged
FROM results r LEFT JOIN flagged f ON r.CRASH_ID = f.CRASH_ID AND r.UNIT_NBR = f.UNIT_NBR
GROUP BY r.PRSN_ALC_RSLT_ID
"""

DRIVER_LICENCE_PROFILE_SQL = """
WITH e AS (SELECT CRASH_ID, UNIT_NBR,
                  list_sort(list(DISTINCT DRVR_LIC_ENDORS_ID) FILTER (WHERE DRVR_LIC_ENDORS_ID IS NOT NULL)) AS v
           FROM endorsements GROUP BY CRASH_ID, UNIT_NBR),
     r AS (SELECT CRASH_ID, UNIT_NBR,
                  list_sort(list(DISTINCT DRVR_LIC_RESTRIC_ID) FILTER (WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL)) AS v
           FROM restrictions GROUP BY CRASH_ID, UNIT_NBR)
SELECT coalesce(e.CRASH_ID, r.CRASH_ID) AS CRASH_ID, coalesce(e.UNIT_NBR, r.UNIT_NBR) AS UNIT_NBR,
       coalesce(e.v, CAST([] AS VARCHAR[])) AS endorsements, coalesce(r.v, CAST([] AS VARCHAR[])) AS restrictions
FROM e FULL JOIN r ON e.CRASH_ID = r.CRASH_ID AND e.UNIT_NBR = r.UNIT_NBR
"""

CRASH_FANOUT_COUNTS_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM units) WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     p AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM persons) WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM c)
SELECT ids.CRASH_ID, CAST(coalesce(u.n, 0) AS BIGINT) AS n_units, CAST(coalesce(p.n, 0) AS BIGINT) AS n_persons,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_charges,
       CAST(coalesce(u.n, 0) * coalesce(p.n, 0) AS BIGINT) AS unit_person_pairs,
       CAST(coalesce(u.n, 0) * coalesce(c.n, 0) * coalesce(p.n, 0) AS BIGINT) AS triples
FROM ids LEFT JOIN u ON ids.CRASH_ID = u.CRASH_ID LEFT JOIN p ON ids.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON ids.CRASH_ID = c.CRASH_ID
"""

CRASH_SEVERITY_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n_units, min(CRASH_TIME) AS crash_time
           FROM units WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     p AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS n_persons,
                  count(DISTINCT (UNIT_NBR, PRSN_NBR)) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed
           FROM persons WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM charges) WHERE CRASH_ID IS NOT NULL GROUP BY 1),
     ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p)
SELECT ids.CRASH_ID, CAST(coalesce(u.n_units, 0) AS BIGINT) AS n_units,
       CAST(coalesce(p.n_persons, 0) AS BIGINT) AS n_persons, CAST(coalesce(p.n_killed, 0) AS BIGINT) AS n_killed,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_charges, u.crash_time
FROM ids LEFT JOIN u ON ids.CRASH_ID = u.CRASH_ID LEFT JOIN p ON ids.CRASH_ID = p.CRASH_ID
LEFT JOIN c ON ids.CRASH_ID = c.CRASH_ID
"""

FATAL_CRASH_FACTORS_SQL = """
WITH fatal AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL),
     factors AS (SELECT CRASH_ID, CONTRIB_FACTR_1_ID AS factor FROM units
                 UNION SELECT CRASH_ID, CONTRIB_FACTR_2_ID FROM units
                 UNION SELECT CRASH_ID, CONTRIB_FACTR_P1_ID FROM units)
SELECT factor, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, factor ASC NULLS LAST) AS rank
FROM (SELECT factor, CAST(count(DISTINCT f.CRASH_ID) AS BIGINT) AS measure
      FROM factors f JOIN fatal USING (CRASH_ID)
      WHERE factor IS NOT NULL AND factor <> 'NA' GROUP BY factor)
"""

BODY_STYLE_ETHNICITY_BY_OWN_UNIT_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, measure FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY measure DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM (SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(p.PRSN_ETHNICITY_ID) AS BIGINT) AS measure
        FROM (SELECT DISTINCT * FROM units) u
        JOIN (SELECT DISTINCT * FROM persons) p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
        WHERE u.VEH_BODY_STYL_ID IS NOT NULL AND u.VEH_BODY_STYL_ID <> 'NA'
        GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID))
WHERE rn = 1
"""

ALCOHOL_ZIP_CODES_BY_OWN_UNIT_SQL = """
SELECT * FROM (
  SELECT DRVR_ZIP, measure,
         row_number() OVER (ORDER BY measure DESC NULLS LAST, DRVR_ZIP ASC NULLS LAST) AS rank
  FROM (SELECT p.DRVR_ZIP, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS measure
        FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
        WHERE (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')
               OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
          AND p.DRVR_ZIP IS NOT NULL
        GROUP BY p.DRVR_ZIP))
WHERE rank <= 5
"""

SPEEDING_MAKES_BY_OWN_DRIVER_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges),
colours AS (
  SELECT VEH_COLOR_ID FROM (
    SELECT VEH_COLOR_ID, row_number() OVER (ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS rank
    FROM u WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID)
  WHERE rank <= 10),
states AS (
  SELECT VEH_LIC_STATE_ID FROM (
    SELECT u.VEH_LIC_STATE_ID,
           row_number() OVER (ORDER BY count(u.VEH_LIC_STATE_ID) DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST) AS rank
    FROM u JOIN c ON u.CRASH_ID = c.CRASH_ID
    WHERE contains(c.CHARGE, 'OFFENSE')
      AND (u.VEH_LIC_STATE_ID IS NULL
           OR NOT regexp_full_match(trim(u.VEH_LIC_STATE_ID), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
    GROUP BY u.VEH_LIC_STATE_ID)
  WHERE rank <= 25)
SELECT * FROM (
  SELECT VEH_MAKE_ID, measure,
         row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS rank
  FROM (SELECT u.VEH_MAKE_ID, CAST(count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS BIGINT) AS measure
        FROM u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
        JOIN c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
        WHERE contains(c.CHARGE, 'SPEED')
          AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
          AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
          AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
          AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
        GROUP BY u.VEH_MAKE_ID))
WHERE rank <= 5
"""

REPEAT_VEHICLE_SEVERITY_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM units),
per_crash AS (
  SELECT VIN, CRASH_ID, sum({CASUALTIES_SQL}) AS casualties
  FROM u WHERE VIN IS NOT NULL AND CRASH_ID IS NOT NULL GROUP BY VIN, CRASH_ID),
killed AS (
  SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS killed
  FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL GROUP BY CRASH_ID)
SELECT VIN, CAST(count(*) AS BIGINT) AS n_crashes, CAST(coalesce(sum(killed), 0) AS BIGINT) AS n_killed,
       CAST(trunc(sum(casualties)) AS BIGINT) AS casualties
FROM per_crash LEFT JOIN killed USING (CRASH_ID)
GROUP BY VIN HAVING count(*) >= 2
"""
