"""The eight crash analyses and the full rankings behind them.

Every function takes crash tables as DataFrames and returns a lazy DataFrame.
Unless a docstring says otherwise, inputs are the de-duplicated tables of
:func:`crashlens.sources.load_crash_tables`: a row counts once per distinct
row, and rows that differ in any column (such as amended versions) each
count. Functions whose result is a set of ids give the same answer for raw
tables, so callers may skip the de-duplication for them.

Rankings order by measure descending, then key ascending in code-point
order, NULL last in both; ties never share a rank.

Each query has a reference SQL constant beside it, written for DuckDB over
the raw tables registered as views under their table names; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import (
    DAMAGE_LEVELS_ABOVE_FOUR,
    INSURED_RESPONSES,
    LICENSED_DRIVER_TYPES,
    NO_DAMAGE_PROPERTY_LABELS,
    all_in,
    casualties,
    contains_any,
    equals_all,
    non_numeric,
    present_and_not,
)
from crashlens.operators.aggregates import count_rows, distinct_keys, keep_top_values, sum_by, value_counts
from crashlens.operators.pairs import product_counts
from crashlens.operators.ranking import rank_rows, top_per_group
from crashlens.sources.sinks import shared_dir

CONTRIBUTING_FACTORS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


# --------------------------------------------------------------------------
# Analysis 1: crashes with a killed male person
# --------------------------------------------------------------------------


def killed_male_persons(persons: DataFrame) -> DataFrame:
    """Persons rows recorded as ``KILLED`` and ``MALE`` (exact text)."""
    return persons.where(equals_all({"PRSN_INJRY_SEV_ID": "KILLED", "PRSN_GNDR_ID": "MALE"}))


def male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Distinct crash ids with at least one person killed and male.

    One killed male is enough, whoever else died. A NULL crash id is one
    distinct value and gives one row. Works on raw or de-duplicated persons.
    """
    return distinct_keys(killed_male_persons(persons), "CRASH_ID")


def male_fatality_crash_count(persons: DataFrame) -> DataFrame:
    """One row, ``n_crashes``: the rows :func:`male_fatality_crashes` returns."""
    return count_rows(male_fatality_crashes(persons), "n_crashes")


MALE_FATALITY_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
"""

MALE_FATALITY_CRASH_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_crashes FROM (
  SELECT DISTINCT CRASH_ID FROM persons
  WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE')
"""

# --------------------------------------------------------------------------
# Analysis 2: two-wheeler units
# --------------------------------------------------------------------------


def two_wheeler_units(units: DataFrame) -> DataFrame:
    """The crash id of every distinct unit row whose body style contains ``MOTORCYCLE``.

    Units, not crashes: a crash appears once per matching unit row.
    """
    return units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select("CRASH_ID")


def two_wheeler_unit_count(units: DataFrame) -> DataFrame:
    """One row, ``n_units``: the rows :func:`two_wheeler_units` returns."""
    return count_rows(two_wheeler_units(units), "n_units")


TWO_WHEELER_UNITS_SQL = """
SELECT CRASH_ID FROM (SELECT DISTINCT * FROM units)
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

TWO_WHEELER_UNIT_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_units FROM (SELECT DISTINCT * FROM units)
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

# --------------------------------------------------------------------------
# Analysis 3: licence state with the most female persons
# --------------------------------------------------------------------------


def female_persons_by_licence_state(persons: DataFrame) -> DataFrame:
    """Female persons counted per licence state, every state ranked.

    ``NA``, ``Unknown`` and NULL states are left out; other spellings such as
    ``UNKNOWN`` or ``Texas `` are states of their own. Persons are counted,
    not crashes.
    """
    kept = persons.where(
        (F.col("PRSN_GNDR_ID") == "FEMALE") & present_and_not("DRVR_LIC_STATE_ID", "NA", "Unknown")
    )
    counts = value_counts(kept, "DRVR_LIC_STATE_ID")
    return rank_rows(counts, "measure", "DRVR_LIC_STATE_ID")


def top_state_for_female_involvement(persons: DataFrame) -> DataFrame:
    """The rank-1 row of the female-persons-by-licence-state ranking; no row if none."""
    kept = persons.where(
        (F.col("PRSN_GNDR_ID") == "FEMALE") & present_and_not("DRVR_LIC_STATE_ID", "NA", "Unknown")
    )
    counts = value_counts(kept, "DRVR_LIC_STATE_ID")
    return rank_rows(counts, "measure", "DRVR_LIC_STATE_ID", last=1)


FEMALE_PERSONS_BY_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rank
FROM (SELECT DRVR_LIC_STATE_ID, count(*) AS measure FROM (SELECT DISTINCT * FROM persons)
      WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
        AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
      GROUP BY DRVR_LIC_STATE_ID)
"""

TOP_STATE_FOR_FEMALE_INVOLVEMENT_SQL = f"""
SELECT * FROM ({FEMALE_PERSONS_BY_LICENCE_STATE_SQL}) WHERE rank = 1
"""

# --------------------------------------------------------------------------
# Analysis 4: makes ranked 5th to 15th by injuries plus deaths
# --------------------------------------------------------------------------


def _casualties_by(units: DataFrame, *keys: str) -> DataFrame:
    """Summed injuries plus deaths per key, truncated toward zero to a long.

    A row whose count is missing or not a number adds nothing; a group with
    no complete row gets NULL.
    """
    return sum_by(units, keys, casualties())


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Every make (not NULL, not ``NA``) with its summed casualties, ranked."""
    kept = units.where(present_and_not("VEH_MAKE_ID", "NA"))
    return rank_rows(_casualties_by(kept, "VEH_MAKE_ID"), "measure", "VEH_MAKE_ID")


def makes_by_casualty_rank(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes ranked ``first`` to ``last`` (inclusive) by summed casualties."""
    kept = units.where(present_and_not("VEH_MAKE_ID", "NA"))
    return rank_rows(_casualties_by(kept, "VEH_MAKE_ID"), "measure", "VEH_MAKE_ID", first=first, last=last)


_CASUALTIES_SQL = """
CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      AND regexp_full_match(trim(DEATH_CNT), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
     THEN CAST(trim(TOT_INJRY_CNT) AS DOUBLE) + CAST(trim(DEATH_CNT) AS DOUBLE) END
"""

CASUALTIES_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS rank
FROM (SELECT VEH_MAKE_ID, CAST(trunc(sum({_CASUALTIES_SQL})) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units)
      WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
      GROUP BY VEH_MAKE_ID)
"""

MAKES_BY_CASUALTY_RANK_SQL = f"""
SELECT * FROM ({CASUALTIES_BY_MAKE_SQL}) WHERE rank BETWEEN 5 AND 15
"""

# --------------------------------------------------------------------------
# Analysis 5: most frequent ethnicity per body style
# --------------------------------------------------------------------------


def ethnicity_counts_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Unit-person pairs sharing a crash id, counted per body style and ethnicity.

    Every unit row pairs with every person row of the same crash. Pairs with a
    NULL or ``NA`` body style are dropped. ``measure`` counts pairs with a
    non-NULL ethnicity, so the NULL-ethnicity group has 0. The pairs are
    never built: per-crash counts of each side are multiplied.
    """
    styled = units.where(present_and_not("VEH_BODY_STYL_ID", "NA"))
    return product_counts(
        [(styled, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])],
        counted_when=F.col("PRSN_ETHNICITY_ID").isNotNull(),
    )


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style, the ethnicity with the highest pair count.

    Ties go to the ethnicity first in code-point order, NULL last; ``NA`` is an
    ordinary ethnicity and can win.
    """
    counts = ethnicity_counts_by_body_style(units, persons)
    order = [F.col("measure").desc(), F.col("PRSN_ETHNICITY_ID").asc_nulls_last()]
    return top_per_group(counts, "VEH_BODY_STYL_ID", order).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "measure"
    )


ETHNICITY_COUNTS_BY_BODY_STYLE_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(p.PRSN_ETHNICITY_ID) AS BIGINT) AS measure
FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM persons) p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_BODY_STYL_ID IS NOT NULL AND u.VEH_BODY_STYL_ID <> 'NA'
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, measure FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY measure DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
  FROM ({ETHNICITY_COUNTS_BY_BODY_STYLE_SQL}))
WHERE rn = 1
"""

# --------------------------------------------------------------------------
# Analysis 6: driver ZIP codes in crashes with an alcohol factor
# --------------------------------------------------------------------------


def alcohol_units(units: DataFrame) -> DataFrame:
    """Unit rows where any contributing-factor column contains ``ALCOHOL``."""
    return units.where(contains_any(CONTRIBUTING_FACTORS, "ALCOHOL"))


def _alcohol_zip_measure(units: DataFrame, persons: DataFrame) -> DataFrame:
    return product_counts(
        [(alcohol_units(units), []), (persons, ["DRVR_ZIP"])],
        counted_when=F.col("DRVR_ZIP").isNotNull(),
    )


def alcohol_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every driver ZIP with its count of unit-person pairs in alcohol-factor units, ranked.

    A pair is an alcohol-factor unit row and any person row of the same crash,
    whichever unit the person belongs to; there is no body-style filter. The
    NULL ZIP counts 0 but still takes a rank. ZIPs are text.
    """
    return rank_rows(_alcohol_zip_measure(units, persons), "measure", "DRVR_ZIP")


def top_alcohol_zip_codes(units: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of :func:`alcohol_zip_counts`."""
    return rank_rows(_alcohol_zip_measure(units, persons), "measure", "DRVR_ZIP", last=n)


_ALCOHOL_TEST_SQL = """
(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
 OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
"""

ALCOHOL_ZIP_COUNTS_SQL = f"""
SELECT DRVR_ZIP, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, DRVR_ZIP ASC NULLS LAST) AS rank
FROM (SELECT p.DRVR_ZIP, CAST(count(p.DRVR_ZIP) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units WHERE {_ALCOHOL_TEST_SQL}) u
      JOIN (SELECT DISTINCT * FROM persons) p ON u.CRASH_ID = p.CRASH_ID
      GROUP BY p.DRVR_ZIP)
"""

TOP_ALCOHOL_ZIP_CODES_SQL = f"""
SELECT * FROM ({ALCOHOL_ZIP_COUNTS_SQL}) WHERE rank <= 5
"""

ALCOHOL_UNITS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID, REPORTED_AT
FROM (SELECT DISTINCT * FROM units) WHERE {_ALCOHOL_TEST_SQL}
"""

# --------------------------------------------------------------------------
# Analysis 7: insured, severely damaged units in crashes with no property damage
# --------------------------------------------------------------------------


def severe_insured_units(units: DataFrame) -> DataFrame:
    """Unit rows rated 5 to 7 on both damage scales and showing liability insurance."""
    return units.where(
        all_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], DAMAGE_LEVELS_ABOVE_FOUR)
        & F.col("FIN_RESP_TYPE_ID").isin(*INSURED_RESPONSES)
    )


def severe_insured_no_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a "no damage" property note and a severe insured unit.

    All three unit tests hold on one unit row. One "no damage" row is enough
    even beside real damage; a crash without a damages row never qualifies.
    Both sides are reduced to distinct crash ids before they meet, so the
    join is one-to-one. Works on raw or de-duplicated tables.
    """
    unit_crashes = distinct_keys(severe_insured_units(units), "CRASH_ID")
    undamaged = distinct_keys(damages.where(F.col("DAMAGED_PROPERTY").isin(*NO_DAMAGE_PROPERTY_LABELS)), "CRASH_ID")
    return unit_crashes.join(undamaged, "CRASH_ID")


def severe_insured_no_property_damage_count(units: DataFrame, damages: DataFrame) -> DataFrame:
    """One row, ``n_crashes``: the rows :func:`severe_insured_no_property_damage` returns."""
    return count_rows(severe_insured_no_property_damage(units, damages), "n_crashes")


SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL = """
SELECT DISTINCT u.CRASH_ID FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  AND u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND d.DAMAGED_PROPERTY IN ('NONE', 'NONE1', 'NO DAMAGES TO THE CITY POLE 214385')
"""

SEVERE_INSURED_NO_PROPERTY_DAMAGE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_crashes FROM ({SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL})
"""

# --------------------------------------------------------------------------
# Analysis 8: speeding makes, with its two ranked inputs
# --------------------------------------------------------------------------


def unit_profile(units: DataFrame, *keys: str) -> DataFrame:
    """Unit rows counted per crash (and ``keys``), colour, plate state and make, as ``n``.

    Analysis 8 and its lists read only these columns, so one pre-aggregate
    serves all of them; the partial aggregate collapses a crash with very many
    units before the shuffle.
    """
    return units.groupBy("CRASH_ID", *keys, "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("n")
    )


def charge_profile(charges: DataFrame, *keys: str) -> DataFrame:
    """Charge rows counted per crash (and ``keys``) and keyword flags, as ``n``."""
    return charges.groupBy(
        "CRASH_ID",
        *keys,
        F.col("CHARGE").contains("OFFENSE").alias("is_offence"),
        F.col("CHARGE").contains("SPEED").alias("is_speed"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _offence_state_measure(units_by_crash: DataFrame, charges_by_crash: DataFrame) -> DataFrame:
    plates = units_by_crash.where(non_numeric("VEH_LIC_STATE_ID"))
    offences = charges_by_crash.where(F.col("is_offence"))
    return product_counts(
        [(plates, ["VEH_LIC_STATE_ID"], "n"), (offences, [], "n")],
        counted_when=F.col("VEH_LIC_STATE_ID").isNotNull(),
    )


def offence_counts_by_plate_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Non-numeric plate states with their count of OFFENSE unit-charge pairs, ranked.

    A pair is a unit row and a charges row of the same crash whose charge
    contains ``OFFENSE``. Numeric codes such as ``98`` drop out; ``NA`` and
    lower-case codes stay, and NULL stays with 0.
    """
    measure = _offence_state_measure(unit_profile(units), charge_profile(charges))
    return rank_rows(measure, "measure", "VEH_LIC_STATE_ID")


def top_offence_states(units: DataFrame, charges: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` rows of :func:`offence_counts_by_plate_state`."""
    measure = _offence_state_measure(unit_profile(units), charge_profile(charges))
    return rank_rows(measure, "measure", "VEH_LIC_STATE_ID", last=n)


def _colour_measure(units_by_crash: DataFrame) -> DataFrame:
    kept = units_by_crash.where(present_and_not("VEH_COLOR_ID", "NA"))
    return kept.groupBy("VEH_COLOR_ID").agg(F.sum("n").cast("long").alias("measure"))


def colour_counts(units: DataFrame) -> DataFrame:
    """Every colour (not NULL, not ``NA``) with its number of unit rows, ranked."""
    counts = value_counts(units.where(present_and_not("VEH_COLOR_ID", "NA")), "VEH_COLOR_ID")
    return rank_rows(counts, "measure", "VEH_COLOR_ID")


def top_vehicle_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`colour_counts`."""
    counts = value_counts(units.where(present_and_not("VEH_COLOR_ID", "NA")), "VEH_COLOR_ID")
    return rank_rows(counts, "measure", "VEH_COLOR_ID", last=n)


def speeding_lists(units_by_crash: DataFrame, charges_by_crash: DataFrame, n_colours: int, n_states: int):
    """The top colours and top offence states, from the per-crash profiles."""
    colours = rank_rows(_colour_measure(units_by_crash), "measure", "VEH_COLOR_ID", last=n_colours)
    states = rank_rows(
        _offence_state_measure(units_by_crash, charges_by_crash), "measure", "VEH_LIC_STATE_ID", last=n_states
    )
    return colours.select("VEH_COLOR_ID"), states.select("VEH_LIC_STATE_ID")


def _speeding_measure(
    units: DataFrame, charges: DataFrame, persons: DataFrame, n_colours: int, n_states: int
) -> DataFrame:
    # The profiles feed three branches each; checkpointing them de-duplicates and
    # shuffles units and charges once instead of once per branch.
    shared_dir(units.sparkSession)
    units_by_crash = unit_profile(units).checkpoint(eager=True)
    charges_by_crash = charge_profile(charges).checkpoint(eager=True)
    colours, states = speeding_lists(units_by_crash, charges_by_crash, n_colours, n_states)
    # Both lists hold at most n_colours and n_states rows, so broadcasting them is bounded.
    with_make = units_by_crash.where(present_and_not("VEH_MAKE_ID", "NA"))
    qualified = keep_top_values(
        keep_top_values(with_make, "VEH_COLOR_ID", colours, n_colours), "VEH_LIC_STATE_ID", states, n_states
    )
    speeding = charges_by_crash.where(F.col("is_speed"))
    licensed = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(*LICENSED_DRIVER_TYPES))
    return product_counts([(qualified, ["VEH_MAKE_ID"], "n"), (speeding, [], "n"), (licensed, [])])


def speeding_counts_by_make(
    units: DataFrame, charges: DataFrame, persons: DataFrame, n_colours: int = 10, n_states: int = 25
) -> DataFrame:
    """Makes with their count of qualifying unit-charge-person triples, ranked.

    A triple is a unit, a charge and a person row of one crash; the charge and
    the person need not belong to that unit. It qualifies when the charge
    contains ``SPEED``, the person holds a driver or commercial licence, and
    the unit's make is set and its colour and plate state are among the top
    colours and offence states derived from the same tables.
    """
    return rank_rows(_speeding_measure(units, charges, persons, n_colours, n_states), "measure", "VEH_MAKE_ID")


def top_speeding_makes(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    n: int = 5,
    n_colours: int = 10,
    n_states: int = 25,
) -> DataFrame:
    """The first ``n`` rows of :func:`speeding_counts_by_make`."""
    measure = _speeding_measure(units, charges, persons, n_colours, n_states)
    return rank_rows(measure, "measure", "VEH_MAKE_ID", last=n)


OFFENCE_COUNTS_BY_PLATE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_LIC_STATE_ID ASC NULLS LAST) AS rank
FROM (SELECT u.VEH_LIC_STATE_ID, CAST(count(u.VEH_LIC_STATE_ID) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units) u JOIN (SELECT DISTINCT * FROM charges) c ON u.CRASH_ID = c.CRASH_ID
      WHERE contains(c.CHARGE, 'OFFENSE')
        AND (u.VEH_LIC_STATE_ID IS NULL
             OR NOT regexp_full_match(trim(u.VEH_LIC_STATE_ID), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
      GROUP BY u.VEH_LIC_STATE_ID)
"""

TOP_OFFENCE_STATES_SQL = f"""
SELECT * FROM ({OFFENCE_COUNTS_BY_PLATE_STATE_SQL}) WHERE rank <= 25
"""

COLOUR_COUNTS_SQL = """
SELECT VEH_COLOR_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_COLOR_ID ASC NULLS LAST) AS rank
FROM (SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS measure FROM (SELECT DISTINCT * FROM units)
      WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
      GROUP BY VEH_COLOR_ID)
"""

TOP_VEHICLE_COLOURS_SQL = f"""
SELECT * FROM ({COLOUR_COUNTS_SQL}) WHERE rank <= 10
"""

SPEEDING_COUNTS_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, measure,
       row_number() OVER (ORDER BY measure DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS rank
FROM (SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS measure
      FROM (SELECT DISTINCT * FROM units) u
      JOIN (SELECT DISTINCT * FROM charges) c ON u.CRASH_ID = c.CRASH_ID
      JOIN (SELECT DISTINCT * FROM persons) p ON u.CRASH_ID = p.CRASH_ID
      WHERE contains(c.CHARGE, 'SPEED')
        AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_VEHICLE_COLOURS_SQL}))
        AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ({TOP_OFFENCE_STATES_SQL}))
        AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
        AND u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
      GROUP BY u.VEH_MAKE_ID)
"""

TOP_SPEEDING_MAKES_SQL = f"""
SELECT * FROM ({SPEEDING_COUNTS_BY_MAKE_SQL}) WHERE rank <= 5
"""
