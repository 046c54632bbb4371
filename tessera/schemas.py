"""Declared schemas of the input tables and of the warehouse tables.

Inputs are read with these schemas so that a drifted file fails loudly
instead of silently changing types.  Warehouse schemas drive casts and the
integrity checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()
D = T.DateType()
PRICE = T.DecimalType(18, 4)
F4 = T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs -----------------------------------------------------------------

ORDER_EXTRACT = _struct(
    ("src_file", S), ("line_no", L), ("cust_name", S), ("address", S), ("city", S),
    ("country", S), ("region", S), ("product_names", S), ("product_categories", S),
    ("category_descriptions", S), ("unit_prices", S), ("quantities", S), ("order_dates", S),
)

# The eleven data fields of an extract line, in file order.
EXTRACT_FIELDS = [f.name for f in ORDER_EXTRACT.fields[2:]]

STAGE_PATIENTS = _struct(
    ("PatientID", S), ("PatientGender", S), ("PatientDateOfBirth", TS), ("PatientRace", S),
    ("PatientMaritalStatus", S), ("PatientLanguage", S),
    ("PatientPopulationPercentageBelowPoverty", S), ("src_file", S),
)
STAGE_ADMISSIONS = _struct(
    ("PatientID", S), ("AdmissionID", S), ("AdmissionStartDate", TS),
    ("AdmissionEndDate", TS), ("src_file", S),
)
STAGE_DIAGNOSES = _struct(
    ("PatientID", S), ("AdmissionID", S), ("PrimaryDiagnosisCode", S),
    ("PrimaryDiagnosisDescription", S), ("src_file", S),
)
STAGE_LABS = _struct(
    ("PatientID", S), ("AdmissionID", S), ("LabName", S), ("LabValue", S), ("LabUnits", S),
    ("LabDateTime", TS), ("src_file", S),
)
ASSISTANT_RESPONSES = _struct(
    ("response_id", L), ("asked_at", TS), ("question", S), ("response_text", S),
)

INPUTS = {
    "order_extract": ORDER_EXTRACT,
    "stage_patients": STAGE_PATIENTS,
    "stage_admissions": STAGE_ADMISSIONS,
    "stage_diagnoses": STAGE_DIAGNOSES,
    "stage_labs": STAGE_LABS,
    "assistant_responses": ASSISTANT_RESPONSES,
}

# Sales warehouse ------------------------------------------------------------

SALES = {
    "Region": _struct(("RegionID", L), ("Region", S)),
    "Country": _struct(("CountryID", L), ("Country", S), ("RegionID", L)),
    "Customer": _struct(
        ("CustomerID", L), ("FirstName", S), ("LastName", S), ("Address", S), ("City", S),
        ("CountryID", L),
    ),
    "ProductCategory": _struct(
        ("ProductCategoryID", L), ("ProductCategory", S), ("ProductCategoryDescription", S),
    ),
    "Product": _struct(
        ("ProductID", L), ("ProductName", S), ("ProductUnitPrice", PRICE), ("ProductCategoryID", L),
    ),
    "OrderDetail": _struct(
        ("OrderID", L), ("CustomerID", L), ("ProductID", L), ("OrderDate", D),
        ("QuantityOrdered", L),
    ),
}

SALES_KEYS = {
    "Region": ["RegionID"],
    "Country": ["CountryID"],
    "Customer": ["CustomerID"],
    "ProductCategory": ["ProductCategoryID"],
    "Product": ["ProductID"],
    "OrderDetail": ["OrderID"],
}

# (child table, column, parent table, parent column)
SALES_FOREIGN_KEYS = [
    ("Country", "RegionID", "Region", "RegionID"),
    ("Customer", "CountryID", "Country", "CountryID"),
    ("Product", "ProductCategoryID", "ProductCategory", "ProductCategoryID"),
    ("OrderDetail", "CustomerID", "Customer", "CustomerID"),
    ("OrderDetail", "ProductID", "Product", "ProductID"),
]

SALES_ORDER = ["Region", "Country", "Customer", "ProductCategory", "Product", "OrderDetail"]

# Clinical warehouse ---------------------------------------------------------

CLINICAL = {
    "genders": _struct(("gender_id", I), ("gender_desc", S)),
    "races": _struct(("race_id", I), ("race_desc", S)),
    "marital_statuses": _struct(("marital_status_id", I), ("marital_status_desc", S)),
    "languages": _struct(("language_id", I), ("language_desc", S)),
    "lab_units": _struct(("unit_id", I), ("unit_string", S)),
    "lab_tests": _struct(("lab_test_id", I), ("lab_name", S), ("unit_id", I)),
    "diagnosis_codes": _struct(("diagnosis_code", S), ("diagnosis_description", S)),
    "patients": _struct(
        ("patient_id", S), ("patient_gender", I), ("patient_dob", TS), ("patient_race", I),
        ("patient_marital_status", I), ("patient_language", I),
        ("patient_population_pct_below_poverty", F4),
    ),
    "admissions": _struct(
        ("patient_id", S), ("admission_id", I), ("admission_start", TS), ("admission_end", TS),
    ),
    "admission_primary_diagnoses": _struct(
        ("patient_id", S), ("admission_id", I), ("diagnosis_code", S),
    ),
    "admission_lab_results": _struct(
        ("patient_id", S), ("admission_id", I), ("lab_test_id", I), ("lab_value", F4),
        ("lab_datetime", TS),
    ),
}

CLINICAL_ORDER = list(CLINICAL)

CLINICAL_KEYS = {
    "genders": ["gender_id"],
    "races": ["race_id"],
    "marital_statuses": ["marital_status_id"],
    "languages": ["language_id"],
    "lab_units": ["unit_id"],
    "lab_tests": ["lab_test_id"],
    "diagnosis_codes": ["diagnosis_code"],
    "patients": ["patient_id"],
    "admissions": ["patient_id", "admission_id"],
    "admission_primary_diagnoses": ["patient_id", "admission_id"],
    "admission_lab_results": ["patient_id", "admission_id", "lab_test_id", "lab_datetime"],
}

# Label column of each lookup that has one; labels are unique.
CLINICAL_LABELS = {
    "genders": "gender_desc",
    "races": "race_desc",
    "marital_statuses": "marital_status_desc",
    "languages": "language_desc",
    "lab_units": "unit_string",
    "lab_tests": "lab_name",
}

# Columns that may hold NULL; every other column is required.
CLINICAL_NULLABLE = {
    "patients": {
        "patient_gender", "patient_race", "patient_marital_status", "patient_language",
        "patient_population_pct_below_poverty",
    },
    "admissions": {"admission_end"},
    "admission_lab_results": {"lab_value"},
}

# (child table, child columns, parent table, parent columns, check name)
CLINICAL_FOREIGN_KEYS = [
    ("patients", ["patient_gender"], "genders", ["gender_id"], "fk_patient_gender"),
    ("patients", ["patient_race"], "races", ["race_id"], "fk_patient_race"),
    ("patients", ["patient_marital_status"], "marital_statuses", ["marital_status_id"],
     "fk_patient_marital_status"),
    ("patients", ["patient_language"], "languages", ["language_id"], "fk_patient_language"),
    ("lab_tests", ["unit_id"], "lab_units", ["unit_id"], "fk_unit_id"),
    ("admissions", ["patient_id"], "patients", ["patient_id"], "fk_patient_id"),
    ("admission_primary_diagnoses", ["patient_id", "admission_id"], "admissions",
     ["patient_id", "admission_id"], "fk_admission"),
    ("admission_primary_diagnoses", ["diagnosis_code"], "diagnosis_codes", ["diagnosis_code"],
     "fk_diagnosis_code"),
    ("admission_lab_results", ["patient_id", "admission_id"], "admissions",
     ["patient_id", "admission_id"], "fk_admission"),
    ("admission_lab_results", ["lab_test_id"], "lab_tests", ["lab_test_id"], "fk_lab_test_id"),
]
