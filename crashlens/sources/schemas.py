"""Declared schemas of the crash tables, for readers that must not infer types."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type, True) for name, data_type in fields])


_S = T.StringType()
_TS = T.TimestampType()

UNITS_SCHEMA = _schema(
    ("CRASH_ID", T.LongType()),
    ("UNIT_NBR", T.IntegerType()),
    ("UNIT_DESC_ID", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S),
    ("VEH_MOD_YEAR", _S),
    ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_MOD_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S),
    ("CONTRIB_FACTR_2_ID", _S),
    ("CONTRIB_FACTR_P1_ID", _S),
    ("TOT_INJRY_CNT", _S),
    ("DEATH_CNT", _S),
    ("CRASH_TIME", _TS),
    ("REPORTED_AT", _TS),
)

PERSONS_SCHEMA = _schema(
    ("CRASH_ID", T.LongType()),
    ("UNIT_NBR", T.IntegerType()),
    ("PRSN_NBR", T.IntegerType()),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AGE", _S),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_LIC_CLS_ID", _S),
    ("DRVR_ZIP", _S),
    ("TOT_INJRY_CNT", _S),
    ("DEATH_CNT", _S),
    ("REPORTED_AT", _TS),
)

CHARGES_SCHEMA = _schema(
    ("CRASH_ID", T.LongType()),
    ("UNIT_NBR", T.IntegerType()),
    ("PRSN_NBR", T.IntegerType()),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
    ("REPORTED_AT", _TS),
)

SCHEMAS = {"units": UNITS_SCHEMA, "persons": PERSONS_SCHEMA, "charges": CHARGES_SCHEMA}
