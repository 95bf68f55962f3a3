"""Declared column types of the raw record tables and of the labelled dataset.

Raw tables are read by column name and cast to these types, never by position,
so extra columns in an export are ignored.
"""

from __future__ import annotations

# Raw columns each table must provide, with their Spark SQL types.
RAW_COLUMNS: dict[str, dict[str, str]] = {
    "patients": {
        "Id": "string",
        "BIRTHDATE": "date",
        "GENDER": "string",
        "RACE": "string",
        "ETHNICITY": "string",
        "MARITAL": "string",
        "INCOME": "bigint",
    },
    "encounters": {
        "Id": "string",
        "PATIENT": "string",
        "START": "timestamp",
        "STOP": "timestamp",
        "ENCOUNTERCLASS": "string",
        "REASONDESCRIPTION": "string",
        "TOTAL_CLAIM_COST": "double",
        "PAYER_COVERAGE": "double",
    },
    "conditions": {"ENCOUNTER": "string"},
    "medications": {"ENCOUNTER": "string"},
    "procedures": {"ENCOUNTER": "string"},
}

# Tables the data explorer offers.
EXPLORER_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "observations",
    "medications",
    "procedures",
    "claims",
)

# Encounter classes that form the admission cohort (exact, case-sensitive).
ADMISSION_CLASSES = ("inpatient", "emergency")

# The six encounter classes a clean export uses.
CANONICAL_CLASSES = (
    "ambulatory",
    "wellness",
    "outpatient",
    "urgentcare",
    "emergency",
    "inpatient",
)

# The labelled dataset, column by column, in output order.
DATASET_COLUMNS: list[tuple[str, str]] = [
    ("encounter_id", "string"),
    ("patient_id", "string"),
    ("admit_time", "timestamp"),
    ("discharge_time", "timestamp"),
    ("length_of_stay_days", "double"),
    ("encounter_class", "string"),
    ("admit_reason", "string"),
    ("total_claim_cost", "double"),
    ("payer_coverage", "double"),
    ("gender", "string"),
    ("race", "string"),
    ("ethnicity", "string"),
    ("marital_status", "string"),
    ("age_at_admit", "bigint"),
    ("income", "bigint"),
    ("encounters_prior_year", "bigint"),
    ("n_conditions", "bigint"),
    ("n_medications", "bigint"),
    ("n_procedures", "bigint"),
    ("readmitted_30d", "int"),
]

DATASET_DDL = ", ".join(f"{name} {kind}" for name, kind in DATASET_COLUMNS)

# Model inputs: numeric block then categorical block, and the label.
NUMERIC_FEATURES = [
    "length_of_stay_days",
    "total_claim_cost",
    "age_at_admit",
    "income",
    "encounters_prior_year",
    "n_conditions",
    "n_medications",
    "n_procedures",
]
CATEGORICAL_FEATURES = ["gender", "race", "ethnicity", "marital_status", "encounter_class"]
LABEL = "readmitted_30d"
KEY = "encounter_id"
