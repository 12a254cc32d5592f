"""A small hand-made crash extract as CSV text, with the answers worked out by hand.

Every value is made up for the tests. ``ROW_TAG`` stands for the columns no
analysis reads: rows differing only there are different rows.
"""

UNITS_CSV = """\
CRASH_ID,ROW_TAG,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,CONTRIB_FACTR_P1_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,a,MOTORCYCLE,M1,RED,TX,7,2,ALCOHOL,NA,NA,DAMAGED 5,DAMAGED 6,LIABILITY INSURANCE POLICY
1,a,MOTORCYCLE,M1,RED,TX,7,2,ALCOHOL,NA,NA,DAMAGED 5,DAMAGED 6,LIABILITY INSURANCE POLICY
1,b,POLICE MOTORCYCLE,M2,RED,98,6,0,NA,NA,NA,DAMAGED 6,DAMAGED 6,LIABILITY INSURANCE POLICY
2,a,"CAR, 4-DOOR",M3,BLU,NA,4,1,NA,NA,HAD ALCOHOL,DAMAGED 7 HIGHEST,DAMAGED 4,PROOF OF LIABILITY INSURANCE
3,a,VAN,M4,NA,TX,4,0,NA,HAD ALCOHOL,,DAMAGED 5,DAMAGED 5,PROOF OF LIABILITY INSURANCE
4,a,NA,M5,BLU,OK,3,0,NA,NA,NA,DAMAGED 5,DAMAGED 5,NA
4,b,motorcycle,M6,RED,,1,0,NA,NA,NA,DAMAGED 4,DAMAGED 4,LIABILITY INSURANCE POLICY
5,a,,M6,RED,TX,,9,NA,NA,NA,NA,NA,NA
5,b,,M7,,TX,,1,NA,NA,NA,NA,NA,NA
5,c,,NA,RED,TX,50,0,NA,NA,NA,NA,NA,NA
5,d,,NA,RED,TX,50,0,NA,NA,NA,NA,NA,NA
"""

PERSONS_CSV = """\
CRASH_ID,ROW_TAG,PRSN_INJRY_SEV_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,DRVR_LIC_STATE_ID,DRVR_LIC_TYPE_ID,DRVR_ZIP
1,a,KILLED,MALE,E1,Texas,DRIVER LICENSE,07001
1,b,KILLED,MALE,E1,Texas,COMMERCIAL DRIVER LIC.,07001
1,c,NOT INJURED,FEMALE,E2,Ohio,UNLICENSED,75002
2,a,KILLED,FEMALE,E2,Texas,DRIVER LICENSE,75003
2,b,NOT INJURED,FEMALE,E1,Texas,UNLICENSED,
3,a,NOT INJURED,FEMALE,,Unknown,DRIVER LICENSE,
4,a,NOT INJURED,FEMALE,NA,Unknown,DRIVER LICENSE,75004
6,a,NOT INJURED,FEMALE,E1,Unknown,DRIVER LICENSE,75005
,a,KILLED,MALE,E1,NA,UNLICENSED,75006
"""

CHARGES_CSV = """\
CRASH_ID,ROW_TAG,CHARGE
1,a,SPEEDING
1,b,SPEED 2ND OFFENSE
2,a,SPEED 2ND OFFENSE
3,a,SPEED 2ND OFFENSE
4,a,DWI 1ST OFFENSE
5,a,SPEEDING
"""

DAMAGES_CSV = """\
CRASH_ID,ROW_TAG,DAMAGED_PROPERTY
1,a,NONE
1,b,FENCE
2,a,NONE1
4,a,NONE
"""

REPEATED_ROW_CSV = """\
CRASH_ID,ROW_TAG
1,a
1,a
"""

TABLES = {
    "units": UNITS_CSV,
    "persons": PERSONS_CSV,
    "charges": CHARGES_CSV,
    "damages": DAMAGES_CSV,
    "endorsements": REPEATED_ROW_CSV,
    "restrictions": REPEATED_ROW_CSV,
}

# Answers worked out by hand. Ranked rows are [key, measure, rank]; ties go
# to the key first in code-point order, NULL last.
EXPECTED = {
    "male_fatality_crashes": [("1",), (None,)],
    "two_wheeler_units": [("1",), ("1",)],
    "top_state_for_female_involvement": [("Texas", 2, 1)],
    "makes_by_casualty_rank": [("M5", 3, 5), ("M6", 1, 6), ("M7", None, 7)],
    "top_ethnicity_by_body_style": [
        ("MOTORCYCLE", "E1", 2),
        ("POLICE MOTORCYCLE", "E1", 2),
        ("CAR, 4-DOOR", "E1", 1),
        ("VAN", None, 0),
        ("motorcycle", "NA", 1),
    ],
    "top_alcohol_zip_codes": [("07001", 2, 1), ("75002", 1, 2), ("75003", 1, 3), (None, 0, 4)],
    "severe_insured_no_property_damage": [("1",)],
    "top_offence_states": [("TX", 2, 1), ("NA", 1, 2), ("OK", 1, 3), (None, 0, 4)],
    "top_vehicle_colours": [("RED", 6, 1), ("BLU", 2, 2)],
    "top_speeding_makes": [("M1", 4, 1), ("M3", 1, 2)],
}
