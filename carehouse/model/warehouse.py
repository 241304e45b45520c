"""Warehouse schemas: six dimensions, two fact tables and the specialty allow-list.

Rows keep their source id alongside the surrogate key (e.g. `billid` and `billing_id`), so that
incremental runs can detect what is already loaded.
"""

from __future__ import annotations

from carehouse.model.spec import Table, bigint, date, boolean, integer, money, text

# Specialties that are always allowed. More can be added to the stored allow-list.
DEFAULT_SPECIALTIES = (
    "Cardiology",
    "Neurology",
    "Orthopedics",
    "Pediatrics",
    "Dermatology",
)

# A change in any of these columns creates a new SCD Type 2 version of the doctor.
TRACKED_DOCTOR_COLUMNS = ("specialty", "phone", "email")

ALLOWED_SPECIALTIES = Table(
    "allowed_specialties",
    fields=(text("specialty", 100, required=True),),
    natural_key=("specialty",),
)

DIM_SPECIALTY = Table(
    "dim_specialty",
    id="specialty_id",
    fields=(text("specialty", 100),),
    natural_key=("specialty",),
)

DIM_DOCTOR = Table(
    "dim_doctor",
    id="doctor_id",
    fields=(
        bigint("doctorid", required=True),
        text("fullname", 100, required=True),
        text("specialty", 100),
        text("phone", 25),
        text("email", 100),
        date("effective_date"),
        date("expiration_date"),
        boolean("iscurrent"),
    ),
    natural_key=("fullname",),
)

DIM_PATIENT = Table(
    "dim_patient",
    id="patient_id",
    fields=(
        bigint("patientid", required=True),
        text("fullname", 100, required=True),
        date("birthdate", required=True),
        text("gender", 1),
        text("phone", 25),
        text("email", 100),
        text("address", 255),
    ),
    natural_key=("patientid",),
)

DIM_INSURANCE = Table(
    "dim_insurance",
    id="insurance_id",
    fields=(
        bigint("insuranceid", required=True),
        bigint("patient_id"),
        text("provider", 100),
        text("policy_number", 50),
        date("expiration_date"),
    ),
    natural_key=("insuranceid", "patient_id"),
)

DIM_DATETIME = Table(
    "dim_datetime",
    id="datetime_id",
    fields=(
        date("full_datetime", required=True),
        date("date"),
        integer("year"),
        integer("month"),
        integer("day"),
    ),
    natural_key=("full_datetime",),
)

# The visit's natural key is denormalized here, so billing lookups need one join instead of four.
DIM_APPOINTMENT = Table(
    "dim_appointment",
    id="appointment_id",
    fields=(
        bigint("appointmentid", required=True),
        text("reason", 255),
        text("status", 50),
        bigint("patient_id"),
        bigint("doctor_id"),
        bigint("datetime_id"),
        text("patient_fullname"),
        date("patient_birthdate"),
        text("doctor_fullname"),
        date("appointment_date"),
        integer("appointment_year"),
    ),
    natural_key=("appointmentid", "patient_id"),
    partition_by=("appointment_year",),
    sort_by=("appointment_date",),
)

FACT_BILLING = Table(
    "fact_billing",
    id="billing_id",
    fields=(
        bigint("billid", required=True),
        bigint("patient_id"),
        bigint("doctor_id"),
        bigint("datetime_id"),
        bigint("appointment_id"),
        money("amount"),
        date("billing_date"),
        text("status", 50),
        integer("billing_year"),
    ),
    natural_key=("billid", "patient_id"),
    partition_by=("billing_year",),
)

FACT_SATISFACTION = Table(
    "fact_satisfaction",
    id="satisfaction_id",
    fields=(
        bigint("feedbackid", required=True),
        bigint("patient_id"),
        bigint("doctor_id"),
        bigint("datetime_id"),
        bigint("appointment_id"),
        integer("rating"),
        text("comments"),
        date("feedback_date"),
    ),
    natural_key=("feedbackid", "patient_id"),
)

# In dependency order: each table references only earlier ones.
WAREHOUSE_TABLES = (
    DIM_SPECIALTY,
    DIM_DOCTOR,
    DIM_PATIENT,
    DIM_DATETIME,
    DIM_INSURANCE,
    DIM_APPOINTMENT,
    FACT_BILLING,
    FACT_SATISFACTION,
)
