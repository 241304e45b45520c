"""Schemas for the hospital's operational tables and two supplementary feeds.

Rows reference each other by names and dates, never by id. The source enforces neither natural key
uniqueness nor referential integrity, so duplicates, orphans and nulls are all valid input.
"""

from __future__ import annotations

from carehouse.model.spec import Table, bigint, date, integer, money, text

# Natural keys that other tables use to reference a patient, a visit and a medical record.
PATIENT_KEY = ("patientfullname", "patientbirthdate")
VISIT_KEY = (*PATIENT_KEY, "doctorfullname", "appointmentdate")
RECORD_KEY = (*PATIENT_KEY, "doctorfullname", "recorddate")

DOCTORS = Table(
    "doctors",
    id="doctorid",
    fields=(
        text("fullname", 100),
        text("specialty", 100),
        text("phone", 25),
        text("email", 100),
    ),
    natural_key=("fullname",),
)

PATIENTS = Table(
    "patients",
    id="patientid",
    fields=(
        text("fullname", 100),
        date("birthdate"),
        text("gender", 1),
        text("phone", 25),
        text("email", 100),
        text("address", 255),
    ),
    natural_key=("fullname", "birthdate"),
)

APPOINTMENTS = Table(
    "appointments",
    id="appointmentid",
    fields=(
        text("doctorfullname", 100),
        text("patientfullname", 100),
        date("patientbirthdate"),
        date("appointmentdate"),
        text("reason", 255),
        text("status", 50),
    ),
    natural_key=VISIT_KEY,
)

MEDICAL_RECORDS = Table(
    "medicalrecords",
    id="recordid",
    fields=(
        text("patientfullname", 100),
        date("patientbirthdate"),
        text("doctorfullname", 100),
        date("recorddate"),
        text("diagnosis", 255),
        text("treatment"),
        text("notes"),
    ),
    natural_key=RECORD_KEY,
)

BILLING = Table(
    "billing",
    id="billid",
    fields=(
        text("patientfullname", 100),
        date("patientbirthdate"),
        text("doctorfullname", 100),
        date("appointmentdate"),
        money("amount"),
        date("billingdate"),
        text("status", 50),
    ),
    natural_key=VISIT_KEY,
)

PRESCRIPTIONS = Table(
    "prescriptions",
    id="prescriptionid",
    fields=(
        text("patientfullname", 100),
        date("patientbirthdate"),
        text("doctorfullname", 100),
        date("recorddate"),
        text("medication", 100),
        text("dosage", 50),
        text("frequency", 50),
        text("notes"),
    ),
    natural_key=RECORD_KEY,
)

INSURANCE = Table(
    "insurancedetails",
    id="insuranceid",
    fields=(
        text("patientfullname", 100),
        date("patientbirthdate"),
        text("provider", 100),
        text("policynumber", 50),
        date("expirationdate"),
    ),
    natural_key=(*PATIENT_KEY, "provider", "policynumber"),
)

FEEDBACK = Table(
    "appointmentfeedback",
    id="feedbackid",
    fields=(
        text("patientfullname", 100),
        text("doctorfullname", 100),
        date("appointmentdate"),
        integer("rating"),
        text("comments"),
        date("feedbackdate"),
    ),
    natural_key=("patientfullname", "doctorfullname", "appointmentdate"),
)

OPERATIONAL_TABLES = (
    DOCTORS,
    PATIENTS,
    APPOINTMENTS,
    MEDICAL_RECORDS,
    BILLING,
    PRESCRIPTIONS,
    INSURANCE,
    FEEDBACK,
)

# Medical records and prescriptions are not loaded into the warehouse.
WAREHOUSE_SOURCES = (DOCTORS, PATIENTS, APPOINTMENTS, BILLING, INSURANCE, FEEDBACK)

# Full snapshots of the doctors table, as received by earlier warehouse runs.
DOCTOR_EXTRACTS = Table(
    "doctor_extracts",
    fields=(
        bigint("doctorid", required=True),
        date("extractdate", required=True),
        *DOCTORS.fields,
    ),
)

# Raw records of delivered CSV files. Record 0 of a file is its header.
CSV_FILE_KEY = ("delivered", "tablename", "filename")
CSV_RECORDS = Table(
    "csv_records",
    id="csvid",
    fields=(
        date("delivered"),
        text("tablename"),
        text("filename"),
        integer("recordno"),
        text("rawtext"),
    ),
)
