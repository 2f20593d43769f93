"""Key, target and feature columns of the `screenings` table."""

TABLE = "screenings"
KEY = "case_no"
TARGET = "asd_traits"
NUMERIC_INPUTS = (*(f"a{i}" for i in range(1, 11)), "age_mons", "qchat_10_score")
TEXT_INPUTS = ("sex", "ethnicity", "jaundice", "family_mem_with_asd", "who_completed")
INPUTS = NUMERIC_INPUTS + TEXT_INPUTS
