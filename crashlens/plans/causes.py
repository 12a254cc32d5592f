"""Which contributing factors and charges come together, and who is at risk of being killed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.itemsets import frequent_sets
from crashlens.operators.versions import latest_versions
from crashlens.plans.versions import PERSON_KEY, UNIT_KEY
from crashlens.sources.sinks import stored

FACTORS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


def frequent_cause_charge_sets(units: DataFrame, charges: DataFrame, least_per_mille: int = 1) -> DataFrame:
    """Combinations of contributing factors and charges that many units have in full.

    A unit has the factors of all its rows, without NULL and ``NA``, and all charges
    filed against it. Returns, for every combination of at least one of each that
    ``least_per_mille`` units in a thousand have: ``factors``, ``charges``, ``n_units``,
    ``confidence`` (the share of units with these factors that have these charges
    too) and ``lift`` (confidence over the share of all units with these charges).
    Repeated rows change nothing. Charges of units without a record are left out.
    """
    # One letter tells the kind of an item, and puts factors before charges.
    factors = F.array_compact(F.array(*[F.when(F.col(c) != "NA", F.concat(F.lit("a"), c)) for c in FACTORS]))
    listed = units.select(*UNIT_KEY, F.explode(F.array_append(factors, F.lit(""))).alias("item"))
    filed = charges.where("CHARGE IS NOT NULL").select(*UNIT_KEY, F.concat(F.lit("b"), "CHARGE").alias("item"))
    items = F.sort_array(F.collect_set("item"))
    baskets = listed.unionByName(filed).groupBy(*UNIT_KEY).agg(items.alias("items")).where("items[0] = ''")
    baskets = stored(baskets.groupBy(F.array_remove("items", "").alias("items")).agg(F.count("*").alias("n")), "unit-baskets")
    total = baskets.agg(F.sum("n")).first()[0] or 0
    found = frequent_sets(baskets.where(F.size("items") > 0), max(1, -(-total * least_per_mille // 1000)))

    def of_kind(kind: str) -> Column:
        return F.transform(F.filter("items", lambda item: item.startswith(kind)), lambda item: F.substr(item, F.lit(2)))

    found = found.select(of_kind("a").alias("factors"), of_kind("b").alias("charges"), "n")
    both = found.where((F.size("factors") > 0) & (F.size("charges") > 0))
    causes = found.where(F.size("charges") == 0).select("factors", F.col("n").alias("with_factors"))
    outcomes = found.where(F.size("factors") == 0).select("charges", F.col("n").alias("with_charges"))
    confidence = F.col("n") / F.col("with_factors")
    return both.join(causes, "factors").join(outcomes, "charges").select(
        "factors", "charges", F.col("n").alias("n_units"), confidence.alias("confidence"), (confidence * total / F.col("with_charges")).alias("lift")
    )


#: What the risk of being killed depends on. Values count as stored, and NULL is one more value.
RISK_ATTRIBUTES = ("PRSN_TYPE_ID", "PRSN_GNDR_ID", "age_band", "VEH_BODY_STYL_ID")

#: Values of all attributes together that one model can hold; its equations grow with their square.
MOST_VALUES = 2000


def age_band(age: Column) -> Column:
    """``0-9``, ``10-19`` and so on, or ``*`` for text that is no whole number once outer spaces are gone."""
    text = F.trim(age)
    tens = F.floor(F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)")) / 10) * 10
    return F.when(tens.isNull(), "*").otherwise(F.concat_ws("-", tens, tens + 9))


def risk_cases(units: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person whose unit has a record: the person's key, ``killed`` and the ``RISK_ATTRIBUTES``.

    Both are taken in the version reported last.
    """
    units = latest_versions(units, UNIT_KEY).select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    persons = latest_versions(persons.where("CRASH_ID IS NOT NULL"), PERSON_KEY)
    killed = F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False))
    return persons.select(
        *PERSON_KEY, killed.alias("killed"), "PRSN_TYPE_ID", "PRSN_GNDR_ID", age_band(F.col("PRSN_AGE")).alias("age_band")
    ).join(units, list(UNIT_KEY))


def fit_risk_model(cases: DataFrame, most_rounds: int = 100) -> DataFrame:
    """The terms of a logistic model of ``killed``: ``attribute``, ``value`` and ``weight``.

    The log-odds are the weight of the row without an attribute plus one weight
    for each attribute's value. They make the outcomes most likely, so over the
    cases with any one value, risks add up to the number killed.

    Cases alike in all attributes are counted once. Each Newton step adds up the
    model's error and curvature over these counts on the cluster; only one number
    for each pair of values comes back, and their number is checked.
    """
    counts = stored(
        cases.groupBy(*RISK_ATTRIBUTES).agg(F.count("*").alias("n"), F.sum(F.col("killed").cast("long")).alias("killed")), "risk-counts"
    )
    named = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in RISK_ATTRIBUTES])
    found = counts.select(F.explode(named).alias("v")).select("v.*").distinct().limit(MOST_VALUES + 1).collect()
    if len(found) > MOST_VALUES:
        raise ValueError(f"the attributes have more than {MOST_VALUES} values")
    terms = [(None, None), *sorted((tuple(row) for row in found), key=repr)]
    schema = "attribute string, value string, term int"
    numbers = cases.sparkSession.createDataFrame([(*term, i) for i, term in enumerate(terms)], schema)
    for a in RISK_ATTRIBUTES:
        own = numbers.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.col("term").alias(f"_{a}"))
        counts = counts.join(F.broadcast(own), F.col(a).eqNullSafe(F.col("_value"))).drop("_value")
    counts = stored(counts.select(F.array(F.lit(0), *[f"_{a}" for a in RISK_ATTRIBUTES]).alias("terms"), "n", "killed"), "risk-terms")
    total = counts.agg(F.sum("killed"), F.sum("n")).first()
    weights = np.zeros(len(terms))
    if total[1]:
        weights[0] = np.log((total[0] + 0.5) / (total[1] - total[0] + 0.5))
    for _ in range(most_rounds if total[1] else 0):
        known = F.lit(weights.tolist())
        odds = F.aggregate("terms", F.lit(0.0), lambda sum_, term: sum_ + F.get(known, term))
        risk = 1 / (1 + F.exp(-odds))
        pairs = F.flatten(F.transform("terms", lambda i: F.transform("terms", lambda j: F.struct(i.alias("i"), j.alias("j")))))
        sums = (
            counts.select(F.explode(pairs).alias("at"), (F.col("killed") - F.col("n") * risk).alias("error"), (F.col("n") * risk * (1 - risk)).alias("curve"), "killed")
            .groupBy("at.i", "at.j")
            .agg(F.sum("error").alias("error"), F.sum("curve").alias("curve"), F.sum("killed").alias("killed"))
            .collect()
        )
        error, killed, curvature = np.zeros(len(terms)), np.zeros(len(terms)), np.zeros((len(terms), len(terms)))
        for row in sums:
            curvature[row.i, row.j] = row.curve
            if row.i == row.j:
                error[row.i], killed[row.i] = row.error, row.killed
        if (np.abs(error) <= np.maximum(0.01, 1e-4 * killed)).all():
            break
        # One attribute's terms add up to the constant, so the equations have many solutions; take the smallest step.
        step = np.linalg.lstsq(curvature, error, rcond=1e-12)[0]
        weights += step * min(1, 4 / np.abs(step).max())
    rows = [(*term, float(weight)) for term, weight in zip(terms, weights, strict=True)]
    return cases.sparkSession.createDataFrame(rows, "attribute string, value string, weight double")


def score_risk(cases: DataFrame, model: DataFrame) -> DataFrame:
    """``cases`` with ``risk``, the probability of being killed that ``model`` gives. Values new to it weigh nothing."""
    constant = model.where("attribute IS NULL").first()["weight"]
    odds = F.lit(constant)
    scored = cases
    for a in RISK_ATTRIBUTES:
        own = model.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.col("weight").alias(f"_{a}"))
        scored = scored.join(F.broadcast(own), F.col(a).eqNullSafe(F.col("_value")), "left").drop("_value")
        odds = odds + F.coalesce(f"_{a}", F.lit(0.0))
    return scored.select(*cases.columns, (1 / (1 + F.exp(-odds))).alias("risk"))
