"""Person records for publication, coarsened until nobody stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions
from crashlens.plans.causes import age_band
from crashlens.plans.versions import PERSON_KEY, UNIT_KEY
from crashlens.sources.sinks import stored

#: At least this many released persons share any combination of the four describing values.
LEAST_ALIKE = 10

DESCRIBING = ("area", "age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")


def home_area(zip_code: Column) -> Column:
    """The five digits that a trimmed ZIP code begins with, or ``*``."""
    area = F.regexp_extract(F.trim(zip_code), r"^[0-9]{5}", 0)
    return F.when(area != "", area).otherwise("*")


def _at_level(level: int) -> Column:
    """The describing values of a cell at a level of detail, 1 being the finest."""
    area = {1: F.col("cell.area"), 2: F.left(F.col("cell.area"), F.lit(3))}.get(level, F.lit("*"))
    age = F.lit("*") if level == 4 else F.col("cell.age_band")
    return F.struct(area.alias("area"), age.alias("age_band"), "cell.PRSN_GNDR_ID", "cell.PRSN_ETHNICITY_ID")


def public_person_release(units: DataFrame, persons: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """One row per released person: home area, age band, sex, ethnicity and injury severity.

    Takes persons whose unit has a record, in the version reported last. Each is
    released at the finest of four levels of detail at which ``least`` persons not
    released before share the four describing values: all of them; the area cut
    to three digits; no area; neither area nor age. Others are withheld. NULL is
    a value like any other.

    Persons alike in all four values share their level, so the levels are worked
    out on counts, and one join brings them to the persons.
    """
    units = units.select(*UNIT_KEY).distinct()
    latest = latest_versions(persons.where("CRASH_ID IS NOT NULL"), PERSON_KEY).join(units, list(UNIT_KEY), "left_semi")
    cell = F.struct(home_area(F.col("DRVR_ZIP")).alias("area"), age_band(F.col("PRSN_AGE")).alias("age_band"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")
    people = stored(latest.select(cell.alias("cell"), "PRSN_INJRY_SEV_ID"), "described-persons")
    left = people.groupBy("cell").agg(F.count("*").alias("n"))
    released = []
    for level in (1, 2, 3, 4):
        shown = left.withColumn("shown", _at_level(level))
        enough = shown.groupBy("shown").agg(F.sum("n").alias("alike")).where(F.col("alike") >= least).drop("alike")
        left = stored(shown.join(enough.withColumn("enough", F.lit(True)), "shown", "left"), f"release-level-{level}")
        released.append(left.where("enough").select("cell", "shown"))
        left = left.where("enough IS NULL").select("cell", "n")
    levels = released[0].union(released[1]).union(released[2]).union(released[3])
    return people.join(levels, "cell").select(*[f"shown.{name}" for name in DESCRIBING], "PRSN_INJRY_SEV_ID")
