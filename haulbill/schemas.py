"""Declared schemas of the freight tables and the defaults of their columns.

A default applies only when a column is absent from an input; an explicit NULL
stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)
PERCENT = T.DecimalType(5, 2)
TONS = T.DecimalType(10, 2)
FRACTION = T.DecimalType(7, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DRIVERS = _schema(
    ("driver_id", T.LongType()),
    ("company_name", T.StringType()),
    ("driver_name", T.StringType()),
    ("truck_number", T.StringType()),
    ("is_active", T.BooleanType()),
    ("statement_type", T.StringType()),
)

RATES = _schema(
    ("rate_id", T.LongType()),
    ("pick_up", T.StringType()),
    ("drop_off", T.StringType()),
    ("company_name", T.StringType()),
    ("rate_per_ton", T.DecimalType(10, 2)),
    ("rate_type", T.StringType()),
    ("apply_fsc", T.BooleanType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

FSC_RATES = _schema(
    ("id", T.LongType()),
    ("fsc_percentage", PERCENT),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

DISPATCH_RATES = _schema(
    ("id", T.LongType()),
    ("company_name", T.StringType()),
    ("driver_name", T.StringType()),
    ("fee_percentage", PERCENT),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

LOADS = _schema(
    ("load_id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("company_name", T.StringType()),
    ("driver_name", T.StringType()),
    ("delivery_date", T.DateType()),
    ("statement_date", T.DateType()),
    ("truck_number", T.StringType()),
    ("ticket_number", T.StringType()),
    ("material", T.StringType()),
    ("pick_up", T.StringType()),
    ("drop_off", T.StringType()),
    ("tons", TONS),
    ("ticket_image_url", T.StringType()),
)

# The raw feed: ledger columns without load_id, plus a unique arrival order.
TICKETS = T.StructType(
    [T.StructField("arrival_seq", T.LongType(), True)]
    + [f for f in LOADS.fields if f.name != "load_id"]
)

TICKET_PAYLOADS = _schema(
    ("delivery_id", T.StringType()),
    ("sent_at", T.TimestampType()),
    ("channel", T.StringType()),
    ("payload", T.StringType()),
)

STATEMENT_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("statement_recipient", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "drivers": DRIVERS,
    "rates": RATES,
    "fsc_rates": FSC_RATES,
    "dispatch_rates": DISPATCH_RATES,
    "loads": LOADS,
    "tickets": TICKETS,
    "ticket_payloads": TICKET_PAYLOADS,
    "statement_requests": STATEMENT_REQUESTS,
}

# Columns a row must carry, per table (the NOT NULL constraints of the model).
REQUIRED: dict[str, tuple[str, ...]] = {
    "drivers": ("company_name", "driver_name"),
    "rates": ("pick_up", "drop_off", "start_date", "end_date"),
    "fsc_rates": ("fsc_percentage", "start_date", "end_date"),
    "dispatch_rates": ("company_name", "fee_percentage", "start_date", "end_date"),
    "loads": ("driver_name", "delivery_date", "truck_number", "ticket_number",
              "pick_up", "drop_off", "tons"),
    "tickets": ("delivery_date", "truck_number", "ticket_number", "pick_up",
                "drop_off", "tons"),
}

# Columns that identify a row in reports (each table's first column).
ROW_KEY: dict[str, str] = {
    "drivers": "driver_id",
    "rates": "rate_id",
    "fsc_rates": "id",
    "dispatch_rates": "id",
    "loads": "load_id",
    "tickets": "arrival_seq",
}

# Allowed values of the checked text columns; NULL always passes.
ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("drivers", "statement_type"): ("company", "individual"),
    ("rates", "rate_type"): ("per_ton", "flat"),
}

OPEN_START = dt.date(2025, 1, 1)
OPEN_END = dt.date(2099, 12, 31)

# Declared defaults of absent columns. "now" is the read time; "delivery_date"
# copies that column of the same row.
DEFAULTS: dict[str, dict[str, object]] = {
    "drivers": {"is_active": True, "statement_type": "company"},
    "rates": {"rate_type": "per_ton", "apply_fsc": True,
              "start_date": OPEN_START, "end_date": OPEN_END},
    "fsc_rates": {"start_date": OPEN_START, "end_date": OPEN_END},
    "dispatch_rates": {"fee_percentage": "8.00",
                       "start_date": OPEN_START, "end_date": OPEN_END},
    "loads": {"created_at": "now", "statement_date": "delivery_date"},
    "tickets": {"created_at": "now", "statement_date": "delivery_date"},
}

LEDGER_COLUMNS = [f.name for f in LOADS.fields]
