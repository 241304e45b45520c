"""Small source tables sampled from a few edge-case values to force every kind of collision.

All people, contact details and corrupted CSV records here are synthetic test data.
"""

import random
from datetime import date
from decimal import Decimal

from carehouse.model.operational import DOCTORS, OPERATIONAL_TABLES
from tests.support import write_tables

DOCTOR_NAMES = [
    "Ada",
    "Ada",
    "Ada",
    "ada",
    "Ada ",
    "Béa",
    "Béa",
    "Cy, Jr.",
    "",
    "𝒟",
    "￦",
]
PATIENT_NAMES = [
    "Pia Moor",
    "Pia Moor",
    "Pia Mor",
    "PIA MOOR",
    'Quin "Q"',
    "Rui",
    "",
    "Sol🙂",
]
BIRTHDAYS = [date(1900, 1, 1)] * 3 + [
    date(2025, 3, 1),
    date(2025, 5, 31),
    date(2025, 6, 1),
]
VISIT_DATES = [
    *map(date.fromisoformat, ["2024-08-31", "2024-12-31", "2025-01-30", "2025-02-27"]),
    *map(date.fromisoformat, ["2025-02-28", "2025-03-31", "2025-05-31", "2025-06-01"]),
]
OTHER_DATES = [
    *VISIT_DATES,
    *map(date.fromisoformat, ["2024-02-28", "2024-02-29", "2024-05-31", "2024-06-01"]),
    *map(date.fromisoformat, ["0001-01-01", "1582-10-10", "2025-01-01", "2025-12-31"]),
    date.max,
]
AMOUNTS = [
    "-0.01",
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "10.01",
    "12.50",
    "500.00",
    "99999999.99",
]
TEXTS = [
    "",
    " ",
    "NULL",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "\r",
    "back\\",
    '\\"',
    "\t",
    "#",
    "é🙂",
    "\0",
]
EXTRACT_DATES = [date(2024, 5, 31), date(2024, 8, 31), date(2025, 2, 28)]
DELIVERY_DATES = [date(2025, 5, 29), date(2025, 5, 30), date(2025, 5, 31)]

VALUES_BY_COLUMN = {
    "doctors.fullname": DOCTOR_NAMES,
    "doctorfullname": [*DOCTOR_NAMES, "Unknown"],
    "patients.fullname": PATIENT_NAMES,
    "patientfullname": [*PATIENT_NAMES, "Pia Mooor", "pia moor", "Nobody"],
    "birthdate": BIRTHDAYS,
    "patientbirthdate": BIRTHDAYS,
    "specialty": [
        "Cardiology",
        "Neurology",
        "Pediatrics",
        "cardiology",
        "Oncology",
        "",
        None,
    ],
    "phone": ["007", "008", ""],
    "email": ["a@example.org", "b@example.org", ""],
    "gender": ["F", "m", ""],
    "appointmentdate": VISIT_DATES,
    "recorddate": VISIT_DATES[:3],
    "billingdate": OTHER_DATES,
    "feedbackdate": OTHER_DATES,
    "expirationdate": OTHER_DATES,
    "appointments.status": ["Completed"] * 4
    + ["Cancelled", "No-show", "completed", ""],
    "billing.status": ["Paid", "Pending", "Overdue", "paid"],
    "amount": [Decimal(amount) for amount in AMOUNTS],
    "rating": [1, 2, 3, 4, 5, 0, -7, 2**31 - 1],
    "diagnosis": ["Cough", "Rash", ""],
    "medication": ["Syrup", "Cream", ""],
    "provider": ["Mutual", "Fund, Ltd.", ""],
    "policynumber": ["1", "2"],
}
ROW_COUNTS = {"doctors": 70, "patients": 45, "insurancedetails": 50}
CORRUPTIONS = [
    lambda text: text + ",extra",
    lambda text: text + ',"cut off',
    lambda text: 'stray"' + text,
    lambda text: text + "\n",
    lambda text: text.replace("-01-01", "-02-30"),
    lambda text: text.replace("1900-01-01", "1900-1-1"),
    lambda text: "x" * 101 + "," + text.partition(",")[2],
    lambda text: "",
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    tables = {
        table.name: _assign_random_ids(
            rng, table.id, _rows(rng, table, ROW_COUNTS.get(table.name, 700))
        )
        for table in OPERATIONAL_TABLES
    }
    tables["doctor_extracts"] = [
        {**row, "extractdate": extract_date}
        for extract_date in EXTRACT_DATES
        for row in _assign_random_ids(rng, "doctorid", _rows(rng, DOCTORS, 25))
    ]
    tables["csv_records"] = _assign_random_ids(
        rng, "csvid", list(_generate_csv_records(rng))
    )
    return write_tables(data_dir, tables)


def format_csv_record(values, quote_all=False):
    """Format values as one CSV record in the delivery format."""

    def format_field(value):
        if value is None:
            return ""
        text = str(value)
        if quote_all or text == "" or set(text) & set('",\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    return ",".join(map(format_field, values))


def _rows(rng, table, num_rows):
    def sample_value(column):
        options = VALUES_BY_COLUMN.get(
            f"{table.name}.{column}", VALUES_BY_COLUMN.get(column, TEXTS)
        )
        return None if rng.random() < 0.07 else rng.choice(options)

    return [
        {column: sample_value(column) for column in table.field_names}
        for _ in range(num_rows)
    ]


def _assign_random_ids(rng, id_column, rows):
    """Assign shuffled unique IDs, mixing negative, small and far larger than 32-bit values."""
    ids = [n + rng.choice([-len(rows), 0, 2**20, 2**50]) for n in range(len(rows))]
    rng.shuffle(ids)
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def _generate_csv_records(rng):
    named_tables = [(table, table.name) for table in OPERATIONAL_TABLES] + [
        (DOCTORS, "Doctors")
    ]
    for delivery_date in DELIVERY_DATES:
        for table, table_name in named_tables:
            for filename in ("a.csv", "b.csv", "c.csv"):
                rows = _rows(rng, table, 12)
                rows[0][table.natural_key[0]] = "Newcomer"
                records = [
                    format_csv_record(row.values(), quote_all=filename == "b.csv")
                    for row in rows
                ]
                if rng.random() < 0.35:
                    records[-3:] = [
                        rng.choice(CORRUPTIONS)(record) for record in records[-3:]
                    ]
                for record_number, record in enumerate(['any "header', *records]):
                    yield {
                        "delivered": delivery_date,
                        "tablename": table_name,
                        "filename": filename,
                        "recordno": record_number,
                        "rawtext": record,
                    }
