"""The clinical warehouse: lookups, patients, admissions and the two fact tables.

``build_clinical`` derives all eleven tables from the four staging tables
for an empty warehouse, as lazy DataFrames.  ``load_clinical`` loads a
batch of staging rows into a (possibly filled) warehouse folder: only rows
whose key is absent are inserted, stored rows win and keep their ids, and
new labels are numbered after the stored maximum in code-point order.  Every
insert is checked (not-null, unique, foreign keys) before it is written, so
a rerun, or a resume after a stop, adds nothing twice.

Drops do not arrive in order: an admission can come before its patient, a result before its admission, and
a test can first be sent without a unit.  Such rows wait in the quarantine, and the load that brings what they
lack loads them too.

Duplicate rules: a patient, admission, diagnosis or lab result takes the
row of its earliest drop (drop files are named by date); rows of one drop
that differ are resolved by their values, so the choice is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.functions.numbers import blank_to_null_float, is_integer_text, to_int
from tessera.functions.text import non_blank
from tessera.operators import checks
from tessera.operators.joins import dimension_join
from tessera.operators.keys import aggregate_rare_keys, dense_ids, first_per_key, materialize
from tessera.operators.loads import conform, insert_if_absent, replace_table, run_together, stored_beside
from tessera.operators.publish import PublishConflict, new_folder, publish, published
from tessera.plans.clinical.staging import (DROP_ORDER, admission_rows, diagnosis_rows, lab_rows,
                                            patient_rows)

# Patient label lookups: (lookup table, staging column).
PATIENT_LABELS = [
    ("genders", "PatientGender"),
    ("races", "PatientRace"),
    ("marital_statuses", "PatientMaritalStatus"),
    ("languages", "PatientLanguage"),
]
# Lookup table -> (id column, label column).
LOOKUP_COLUMNS = {
    "genders": ("gender_id", "gender_desc"),
    "races": ("race_id", "race_desc"),
    "marital_statuses": ("marital_status_id", "marital_status_desc"),
    "languages": ("language_id", "language_desc"),
    "lab_units": ("unit_id", "unit_string"),
    "lab_tests": ("lab_test_id", "lab_name"),
}
LOOKUPS = list(LOOKUP_COLUMNS)

QUARANTINE = T.StructType([
    T.StructField("stage_table", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("PatientID", T.StringType()),
    T.StructField("copies", T.LongType()),
])
QUARANTINE_KEY = ["stage_table", "src_file", "record", "reason"]
# Records keep times to the microsecond, so that a waiting row can be read back as it was.
RECORD_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Staging = dict[str, DataFrame]
Tables = dict[str, DataFrame]


def label_candidates(staging: Staging) -> DataFrame:
    """``(lookup, label, unit)`` of every non-blank label of the staging rows.

    ``unit`` is set only for lab tests: the smallest non-blank unit seen
    with the test name.  A test name never seen with a unit is no candidate.
    Each staging table is scanned once: every row emits its labels, and one
    aggregation per table reduces them (map-side first).
    """
    patients = staging["stage_patients"].select(F.explode(F.array(*[
        F.struct(F.lit(lookup).alias("lookup"), F.col(col).alias("label"),
                 F.lit(None).cast("string").alias("unit"))
        for lookup, col in PATIENT_LABELS
    ])).alias("c")).select("c.*")
    labs = staging["stage_labs"].where(non_blank("LabUnits")).select(F.explode(F.array(
        F.struct(F.lit("lab_units").alias("lookup"), F.col("LabUnits").alias("label"),
                 F.lit(None).cast("string").alias("unit")),
        F.struct(F.lit("lab_tests").alias("lookup"), F.col("LabName").alias("label"),
                 F.col("LabUnits").alias("unit")),
    )).alias("c")).select("c.*")
    # A minimum of texts would sort every staging row, so the few different labels are written first.
    different = materialize(patients.unionByName(labs).where(non_blank("label")).distinct(), "labels")
    return different.groupBy("lookup", "label").agg(F.min("unit").alias("unit"))


def number_new_labels(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids for candidate labels not yet stored, after each lookup's stored maximum.

    ``stored`` is ``(lookup, label, id)`` of labels already in the
    warehouse.  New labels are numbered in code-point order.
    """
    new = candidates.join(stored.select("lookup", "label"), ["lookup", "label"], "left_anti")
    top = stored.groupBy("lookup").agg(F.max("id").alias("_max"))
    new = new.join(top, "lookup", "left").withColumn("_max", F.coalesce("_max", F.lit(0)))
    # Labels are few but come from whole-table scans: write them once so the
    # sort's sampling pass does not scan the staging tables again.
    new = materialize(new, "new-labels")
    return dense_ids(new, ["label"], "id", group_by=["lookup"], id_type="int",
                     offset=F.col("_max")).drop("_max")


def stored_labels(lookups: Tables) -> DataFrame:
    """``(lookup, label, id)`` of the labels stored in the six lookups."""
    return reduce(
        DataFrame.unionByName,
        [
            lookups[name].select(F.lit(name).alias("lookup"), F.col(label).alias("label"),
                                 F.col(id_col).cast("int").alias("id"))
            for name, (id_col, label) in LOOKUP_COLUMNS.items()
        ],
    )


def lookup_tables(numbered: DataFrame, units: DataFrame) -> Tables:
    """Split numbered labels into the lookup tables.

    ``units`` is the lab_units table the lab tests' units resolve against.
    """
    out = {}
    for name, (id_col, label) in LOOKUP_COLUMNS.items():
        rows = numbered.where(F.col("lookup") == name)
        if name == "lab_tests":
            unit_ids = units.select(F.col("unit_string").alias("unit"), "unit_id")
            rows = rows.join(unit_ids, "unit", "left")
            out[name] = rows.select(F.col("id").alias(id_col), F.col("label").alias(label),
                                    "unit_id")
        else:
            out[name] = rows.select(F.col("id").alias(id_col), F.col("label").alias(label))
    return out


def diagnosis_code_rows(stage_diagnoses: DataFrame) -> DataFrame:
    """One row per non-blank code with the smallest description seen (NULL read as '')."""
    return stage_diagnoses.where(non_blank("PrimaryDiagnosisCode")).groupBy(
        F.col("PrimaryDiagnosisCode").alias("diagnosis_code")
    ).agg(F.min(F.coalesce("PrimaryDiagnosisDescription", F.lit(""))).alias(
        "diagnosis_description"))


def patient_table(valid_patients: DataFrame, lookups: Tables) -> DataFrame:
    """One patient per id from its earliest drop, labels encoded as lookup ids."""
    values = ["PatientGender", "PatientDateOfBirth", "PatientRace", "PatientMaritalStatus",
              "PatientLanguage", "PatientPopulationPercentageBelowPoverty"]
    first = first_per_key(valid_patients, ["PatientID"], DROP_ORDER, values)
    out = first
    for (lookup, col), target in zip(
        PATIENT_LABELS,
        ["patient_gender", "patient_race", "patient_marital_status", "patient_language"],
    ):
        id_col, label = LOOKUP_COLUMNS[lookup]
        dim = lookups[lookup].select(F.col(label).alias(col), F.col(id_col).alias(target))
        out = dimension_join(out, dim, [col], "left")
    return out.select(
        F.col("PatientID").alias("patient_id"),
        "patient_gender",
        F.col("PatientDateOfBirth").alias("patient_dob"),
        "patient_race", "patient_marital_status", "patient_language",
        blank_to_null_float(F.col("PatientPopulationPercentageBelowPoverty")).alias(
            "patient_population_pct_below_poverty"),
    )


def admission_table(valid_admissions: DataFrame) -> DataFrame:
    """One admission per (patient, integer id) from its earliest drop."""
    first = first_per_key(valid_admissions, ["PatientID", "admission_id"], DROP_ORDER,
                          ["AdmissionStartDate", "AdmissionEndDate"])
    return first.select(
        F.col("PatientID").alias("patient_id"), "admission_id",
        F.col("AdmissionStartDate").alias("admission_start"),
        F.col("AdmissionEndDate").alias("admission_end"),
    )


def diagnosis_table(valid_diagnoses: DataFrame) -> DataFrame:
    """One primary diagnosis per admission from its earliest drop."""
    first = first_per_key(valid_diagnoses, ["PatientID", "admission_id"], DROP_ORDER,
                          ["PrimaryDiagnosisCode"])
    return first.select(F.col("PatientID").alias("patient_id"), "admission_id",
                        F.col("PrimaryDiagnosisCode").alias("diagnosis_code"))


def lab_result_table(valid_labs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One result per (patient, admission, test, time) from its earliest drop; results of one admission lie together.

    ``within`` names columns that depend on the patient; they are kept, and results that share them lie together first.
    """
    key = [*within, "patient_id", "admission_id", "lab_test_id", "lab_datetime"]
    rows = valid_labs.select(*within, F.col("PatientID").alias("patient_id"), "admission_id", "lab_test_id",
                             F.col("LabDateTime").alias("lab_datetime"), *DROP_ORDER,
                             blank_to_null_float(F.col("LabValue")).alias("lab_value"))
    first = aggregate_rare_keys(rows, key, F.min(F.struct(*DROP_ORDER, "lab_value")).alias("first"))
    return first.select(*key[:-1], F.col("first.lab_value").alias("lab_value"), "lab_datetime")


def _written_together(tables: Tables, schema_of: dict) -> Tables:
    """Materialise several small tables in one write and split them again."""
    columns = sorted({(f.name, f.dataType.simpleString()) for n in tables
                      for f in schema_of[n].fields})
    names = [c for c, _ in columns]
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(n).alias("_table"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns])
        for n, df in tables.items()
    ])
    if len(set(names)) != len(names):
        raise ValueError("tables to stack disagree on a column type")
    snap = materialize(stacked, "new-lookups")
    return {n: snap.where(F.col("_table") == n).select(*schema_of[n].fieldNames())
            for n in tables}


def rejected(rows: DataFrame, stage_table: str, columns: list[str]) -> DataFrame:
    """Rejected staging rows in quarantine form: one row per distinct record, with its copies."""
    return rows.where(F.col("reason").isNotNull()).groupBy(
        F.lit(stage_table).alias("stage_table"), "src_file",
        F.to_json(F.struct(*columns), RECORD_FORMAT).alias("record"), "reason", "PatientID",
    ).agg(F.count(F.lit(1)).alias("copies"))


def waiting(quarantine: DataFrame, stage_table: str, reason: str, found: DataFrame) -> DataFrame:
    """The quarantined rows of ``stage_table`` that lacked something now ``found``, as staging rows.

    ``found`` has one column, ``PatientID`` or ``LabName``, that says whom the news concern.  A row may come back in vain; it
    is then rejected for the same reason and not stored again.
    """
    column = found.columns[0]
    rows = quarantine.where((F.col("stage_table") == stage_table) & (F.col("reason") == reason))
    if column not in rows.columns:
        rows = rows.withColumn(column, F.get_json_object("record", f"$.{column}"))
    back = dimension_join(rows, found.distinct(), [column], "left_semi", salt_by=["record"])
    return back.select(F.from_json("record", schemas.INPUTS[stage_table], RECORD_FORMAT).alias("row"),
                       F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def still_rejected(quarantine: DataFrame, tables: Tables) -> DataFrame:
    """Quarantined rows without those that a later load has taken up.

    Results of names that are no test are left out, as the warehouse has no place for them.
    """
    admission_id = to_int(F.get_json_object("record", "$.AdmissionID"))
    rows = quarantine.where("reason <> 'unknown_test'").withColumn("admission_id", F.when(
        (F.col("reason") == "unknown_admission") & is_integer_text(F.get_json_object("record", "$.AdmissionID")), admission_id))
    patients = tables["patients"].select(F.col("patient_id").alias("PatientID"), F.lit("unknown_patient").alias("reason"))
    admissions = tables["admissions"].select(F.col("patient_id").alias("PatientID"), "admission_id", F.lit("unknown_admission").alias("reason"))
    return rows.join(patients, ["PatientID", "reason"], "left_anti").join(
        admissions, ["PatientID", "admission_id", "reason"], "left_anti").select(*QUARANTINE.fieldNames())


# --------------------------------------------------------------------------------------------
# Whole-table derivation (an empty warehouse)


def build_clinical(staging: Staging) -> tuple[Tables, dict[str, DataFrame]]:
    """All eleven tables for an empty warehouse and the classified staging rows."""
    empty = stored_labels({
        name: staging["stage_patients"].sparkSession.createDataFrame([], schemas.CLINICAL[name])
        for name in LOOKUPS
    })
    numbered = number_new_labels(label_candidates(staging), empty)
    units = numbered.where(F.col("lookup") == "lab_units").select(
        F.col("id").alias("unit_id"), F.col("label").alias("unit_string"))
    tables = lookup_tables(numbered, units)
    tables["diagnosis_codes"] = diagnosis_code_rows(staging["stage_diagnoses"])
    prows = patient_rows(staging["stage_patients"])
    tables["patients"] = patient_table(prows.where(F.col("reason").isNull()), tables)
    arows = admission_rows(staging["stage_admissions"],
                           tables["patients"].select(F.col("patient_id").alias("PatientID")))
    tables["admissions"] = admission_table(arows.where(F.col("reason").isNull()))
    drows = diagnosis_rows(staging["stage_diagnoses"], tables["admissions"])
    tables["admission_primary_diagnoses"] = diagnosis_table(drows.where(F.col("reason").isNull()))
    lrows = lab_rows(staging["stage_labs"], tables["lab_tests"], tables["admissions"])
    tables["admission_lab_results"] = lab_result_table(lrows.where(F.col("reason").isNull()))
    classified = {"stage_patients": prows, "stage_admissions": arows,
                  "stage_diagnoses": drows, "stage_labs": lrows}
    return tables, classified


def classify_staging(staging: Staging) -> dict[str, DataFrame]:
    """Every staging row with its reject reason (NULL when it loads), for an empty warehouse.

    Only what decides a row's fate is derived: which patients and
    admissions load and which lab test names exist; no ids are assigned.
    """
    prows = patient_rows(staging["stage_patients"])
    known = prows.where(F.col("reason").isNull()).select("PatientID").distinct()
    arows = admission_rows(staging["stage_admissions"], known)
    # Diagnoses and labs are both looked up here, so the keys are worked out once.
    admissions = materialize(arows.where(F.col("reason").isNull()).select(
        F.col("PatientID").alias("patient_id"), "admission_id").distinct(), "admission-keys")
    labs = staging["stage_labs"]
    tests = labs.where(non_blank("LabName") & non_blank("LabUnits")).select(
        F.col("LabName").alias("lab_name")).distinct().withColumn("lab_test_id", F.lit(0))
    return {
        "stage_patients": prows,
        "stage_admissions": arows,
        "stage_diagnoses": diagnosis_rows(staging["stage_diagnoses"], admissions),
        "stage_labs": lab_rows(labs, tests, admissions),
    }


def stage_validation(staging: Staging) -> DataFrame:
    """Rows per staging table and reason that would break the load (repeats included)."""
    return reduce(
        DataFrame.unionByName,
        [
            rows.where(F.col("reason").isNotNull()).groupBy("reason").agg(
                F.count(F.lit(1)).alias("bad_rows")
            ).select(F.lit(name).alias("stage_table"), "reason", "bad_rows")
            for name, rows in classify_staging(staging).items()
        ],
    )


# --------------------------------------------------------------------------------------------
# Integrity


def integrity_checks(tables: Tables) -> DataFrame:
    """Not-null, key, label and reference violation counts of the eleven tables (38 rows)."""
    parts = []
    for name in schemas.CLINICAL_ORDER:
        df = tables[name]
        required = [c for c in schemas.CLINICAL[name].fieldNames()
                    if c not in schemas.CLINICAL_NULLABLE.get(name, set())]
        parts.append(checks.key_checks(df, name, required, schemas.CLINICAL_KEYS[name]))
        if name in schemas.CLINICAL_LABELS:
            parts.append(checks.unique(df, name, [schemas.CLINICAL_LABELS[name]], "unique_label"))
    for child, cols, parent, pcols, check in schemas.CLINICAL_FOREIGN_KEYS:
        parts.append(checks.foreign_key(tables[child], child, cols, tables[parent], pcols, check))
    return checks.report(parts)


# --------------------------------------------------------------------------------------------
# Incremental load into a warehouse folder


def _stored(spark: SparkSession, folders: list[str]) -> Tables:
    """The tables that the published folders hold together, and the quarantine."""
    schema_of = schemas.CLINICAL | {"quarantine": QUARANTINE}
    out = {}
    for name in [*schemas.CLINICAL_ORDER, "quarantine"]:
        schema = schema_of[name]
        out[name] = (spark.read.schema(schema).parquet(*(f"{f}/{name}" for f in folders)) if folders
                     else spark.createDataFrame([], schema))
    return out


def read_clinical(spark: SparkSession, home: str) -> Tables:
    """The eleven published tables."""
    tables = _stored(spark, published(spark, home)[1])
    return {name: tables[name] for name in schemas.CLINICAL_ORDER}


def read_quarantine(spark: SparkSession, home: str) -> DataFrame:
    """The staging rows that were rejected and have not been loaded since."""
    tables = _stored(spark, published(spark, home)[1])
    return still_rejected(tables["quarantine"], tables)


def _phase(new_rows: Tables, stored: Tables, folder: str, what: str) -> tuple[Tables, int]:
    """Write new rows into the load's folder, check them there, and return the tables with them and their number.

    The checks cover the written rows: required columns, keys unique among
    them (stored keys were excluded already), and references resolved
    against the parent tables as they will stand after this load.
    """
    counts = run_together({name: (lambda df=df, name=name: replace_table(
        df, f"{folder}/{name}", schemas.CLINICAL[name])) for name, df in new_rows.items()})
    after, parts = dict(stored), []
    written = {}
    for name in new_rows:
        schema = schemas.CLINICAL[name]
        written[name] = stored[name].sparkSession.read.schema(schema).parquet(f"{folder}/{name}")
        after[name] = stored[name].unionByName(written[name])
    for name, df in written.items():
        required = [c for c in schemas.CLINICAL[name].fieldNames()
                    if c not in schemas.CLINICAL_NULLABLE.get(name, set())]
        if name != "admission_lab_results" or checks.may_violate_keys(df, required, schemas.CLINICAL_KEYS[name]):
            parts.append(checks.key_checks(df, name, required, schemas.CLINICAL_KEYS[name]))
        if name in schemas.CLINICAL_LABELS:
            parts.append(checks.unique(after[name], name, [schemas.CLINICAL_LABELS[name]],
                                       "unique_label"))
    for child, cols, parent, pcols, check in schemas.CLINICAL_FOREIGN_KEYS:
        if child in written:
            parts.append(checks.foreign_key(written[child], child, cols, after[parent], pcols,
                                            check))
    checks.require_clean(checks.report(parts), what)
    return after, sum(counts.values())


def load_clinical(staging: Staging, home: str, attempts: int = 5) -> DataFrame:
    """Insert a batch of staging rows into the warehouse ``home``: stored rows win and keep their ids.

    The new rows are written to a folder of their own and published together at the end, so a stopped load
    leaves nothing behind that a reader sees.  If another load was published meanwhile, this one starts again on top
    of it; no key is ever stored twice.  A load that finds nothing new publishes nothing.  Returns ``(table_name, row_count)``
    after the load.
    """
    spark = staging["stage_patients"].sparkSession
    for attempt in range(attempts):
        version, folders = published(spark, home)
        folder = new_folder(home)
        inserted = _insert(staging, _stored(spark, folders), folder, retry=bool(folders))
        try:
            if inserted or not folders:
                publish(spark, home, folder, version)
            break
        except PublishConflict:
            if attempt == attempts - 1:
                raise
    return table_counts(spark, home)


def _insert(staging: Staging, stored: Tables, folder: str, retry: bool) -> int:
    """Write the rows that ``stored`` lacks: lookups, then patients, admissions, and the facts; returns their number.

    Rejected staging rows go to ``quarantine`` (one row per distinct rejected record, with its number of copies).  With ``retry``,
    quarantined rows that waited for something this load brings are loaded with it.
    """
    schema_of, spark = schemas.CLINICAL, staging["stage_patients"].sparkSession
    quarantined = stored["quarantine"]

    def with_waiting(table: str, news: dict[str, DataFrame]) -> DataFrame:
        """Incoming rows of ``table`` and those that waited for ``news``, by the reason they were kept back."""
        return reduce(DataFrame.unionByName, [waiting(quarantined, table, reason, found) for reason, found in news.items()],
                      staging[table]) if retry else staging[table]

    def brought(table: str, column: str, name: str) -> DataFrame:
        return spark.read.schema(schema_of[table]).parquet(f"{folder}/{table}").select(F.col(column).alias(name))

    numbered = number_new_labels(label_candidates(staging), stored_labels(stored)).persist()
    new_units = numbered.where(F.col("lookup") == "lab_units").select(
        F.col("id").alias("unit_id"), F.col("label").alias("unit_string"))
    new_lookups = lookup_tables(numbered, stored["lab_units"].unionByName(new_units))
    new_lookups = {n: conform(df, schema_of[n]) for n, df in new_lookups.items()}
    new_lookups["diagnosis_codes"] = insert_if_absent(
        diagnosis_code_rows(staging["stage_diagnoses"]), stored["diagnosis_codes"],
        ["diagnosis_code"], schema_of["diagnosis_codes"])
    # The (small) new lookup rows are written together, stacked, in one job.
    stored, n_lookups = _phase(_written_together(new_lookups, schema_of), stored, folder, "clinical lookups")
    numbered.unpersist()

    # Patients, then admissions (which need the patients that now exist).
    prows = patient_rows(staging["stage_patients"])
    patients = insert_if_absent(patient_table(prows.where(F.col("reason").isNull()), stored),
                                stored["patients"], ["patient_id"], schema_of["patients"])
    stored, n_patients = _phase({"patients": patients}, stored, folder, "clinical patients")
    arows = admission_rows(with_waiting("stage_admissions", {"unknown_patient": brought("patients", "patient_id", "PatientID")}),
                           stored["patients"].select(F.col("patient_id").alias("PatientID")))
    admissions = insert_if_absent(admission_table(arows.where(F.col("reason").isNull())),
                                  stored["admissions"], ["patient_id", "admission_id"],
                                  schema_of["admissions"])
    stored, n_admissions = _phase({"admissions": admissions}, stored, folder, "clinical admissions")

    # Facts.  The lab rows, the largest table, are classified once and read twice.
    admitted = brought("admissions", "patient_id", "PatientID")
    drows = diagnosis_rows(with_waiting("stage_diagnoses", {"unknown_admission": admitted}), stored["admissions"])
    labs = with_waiting("stage_labs", {"unknown_admission": admitted, "unknown_test": brought("lab_tests", "lab_name", "LabName")})
    lrows = materialize(lab_rows(labs, stored["lab_tests"], stored["admissions"], keep_unknown=True), "lab-rows")
    results, stored_results = lrows.where(F.col("reason").isNull()), stored["admission_lab_results"]
    lab_key = schemas.CLINICAL_KEYS["admission_lab_results"]
    if retry:
        stored_results = stored_beside(results.select(F.col("PatientID").alias("patient_id"), "admission_id"), stored_results,
                                       ["patient_id", "admission_id"], lab_key)
    facts = {
        "admission_primary_diagnoses": insert_if_absent(
            diagnosis_table(drows.where(F.col("reason").isNull())),
            stored["admission_primary_diagnoses"], ["patient_id", "admission_id"],
            schema_of["admission_primary_diagnoses"]),
        "admission_lab_results": insert_if_absent(
            lab_result_table(results), stored_results, lab_key, schema_of["admission_lab_results"]),
    }
    stored, n_facts = _phase(facts, stored, folder, "clinical facts")

    quarantine = reduce(DataFrame.unionByName, [
        rejected(prows, "stage_patients", staging["stage_patients"].columns),
        rejected(arows, "stage_admissions", staging["stage_admissions"].columns),
        rejected(drows, "stage_diagnoses", staging["stage_diagnoses"].columns),
        rejected(lrows, "stage_labs", staging["stage_labs"].columns),
    ])
    # Insert-if-absent on the record, so a rerun adds no reject twice.
    n_rejects = replace_table(insert_if_absent(quarantine, quarantined, QUARANTINE_KEY, QUARANTINE), f"{folder}/quarantine", QUARANTINE)
    return n_lookups + n_patients + n_admissions + n_facts + n_rejects


def table_counts(spark: SparkSession, home: str) -> DataFrame:
    tables = read_clinical(spark, home)
    return reduce(DataFrame.unionByName, [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count")
        for n in schemas.CLINICAL_ORDER
    ])


def table_growth(spark: SparkSession, home: str, loads: int) -> DataFrame:
    """Rows of each table after the first ``loads`` loads, those inserted since, and all rows now."""
    folders = published(spark, home)[1]
    before, since = _stored(spark, folders[:loads]), _stored(spark, folders[loads:])
    counted = reduce(DataFrame.unionByName, [
        part[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), F.lit(new).alias("new"), "n")
        for n in schemas.CLINICAL_ORDER for new, part in ((False, before), (True, since))])
    return counted.groupBy("table_name").agg(F.sum(F.when(~F.col("new"), F.col("n"))).alias("rows_before"),
                                             F.sum(F.when(F.col("new"), F.col("n"))).alias("rows_inserted"),
                                             F.sum("n").alias("rows_after"))
