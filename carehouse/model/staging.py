"""Staging table schemas: operational rows with warehouse column names and their source ids."""

from __future__ import annotations

from carehouse.model.operational import DOCTORS, PATIENTS
from carehouse.model.spec import Table, bigint, date, integer, money, text, timestamp

# Natural keys that staged rows use to reference a patient and a visit.
STAGED_PATIENT_KEY = ("patient_fullname", "patient_birthdate")
STAGED_VISIT_KEY = (*STAGED_PATIENT_KEY, "doctor_fullname", "appointment_date")

STG_DOCTOR = Table(
    "stg_doctor",
    id="doctorid",
    fields=(*DOCTORS.fields, date("effective_date"), timestamp("last_modified")),
)

STG_PATIENT = Table(
    "stg_patient",
    id="patientid",
    fields=(*PATIENTS.fields, timestamp("last_modified")),
)

STG_APPOINTMENT = Table(
    "stg_appointment",
    id="appointmentid",
    fields=(
        text("doctor_fullname", 100),
        text("patient_fullname", 100),
        date("patient_birthdate"),
        date("appointment_date"),
        text("reason", 255),
        text("status", 50),
        timestamp("last_modified"),
    ),
)

STG_BILLING = Table(
    "stg_billing",
    id="billid",
    fields=(
        text("patient_fullname", 100),
        date("patient_birthdate"),
        text("doctor_fullname", 100),
        date("appointment_date"),
        money("amount"),
        date("billing_date"),
        text("status", 50),
        bigint("appointment_id"),
        timestamp("last_modified"),
    ),
)

STG_INSURANCE = Table(
    "stg_insurance",
    id="insuranceid",
    fields=(
        text("patient_fullname", 100),
        date("patient_birthdate"),
        text("provider", 100),
        text("policy_number", 50),
        date("expiration_date"),
        timestamp("last_modified"),
    ),
)

STG_FEEDBACK = Table(
    "stg_feedback",
    id="feedbackid",
    fields=(
        text("patient_fullname", 100),
        text("doctor_fullname", 100),
        date("appointment_date"),
        integer("rating"),
        text("comments"),
        date("feedback_date"),
        timestamp("last_modified"),
    ),
)

# Maps operational table names to their staging tables.
STAGING_TABLES = {
    "doctors": STG_DOCTOR,
    "patients": STG_PATIENT,
    "appointments": STG_APPOINTMENT,
    "billing": STG_BILLING,
    "insurancedetails": STG_INSURANCE,
    "appointmentfeedback": STG_FEEDBACK,
}
