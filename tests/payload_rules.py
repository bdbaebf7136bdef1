"""A plain-Python statement of the payload rules, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

FIELDS = ("company_name", "driver_name", "delivery_date", "statement_date", "truck_number",
          "ticket_number", "material", "pick_up", "drop_off", "tons", "ticket_image_url")
DATES = ("delivery_date", "statement_date")
TONS_TEXT = re.compile(r"-?[0-9]+(\.[0-9]{0,2})?")
LIMIT = decimal.Decimal("99999999.99")


def _tons(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        d = decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    elif isinstance(v, str) and TONS_TEXT.fullmatch(v):
        d = decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    else:
        return None
    return d if abs(d) <= LIMIT else None


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def parse(payload):
    """(malformed, {field: value}, sorted bad fields, missing fields)."""
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return True, {f: None for f in FIELDS}, [], []
    values, bad, missing = {}, [], []
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            values[f] = None
            missing.append(f)
            continue
        if f == "tons":
            out = _tons(v)
        elif f in DATES:
            out = _date(v)
        else:
            out = v if isinstance(v, str) else None
        values[f] = out
        if out is None:
            bad.append(f)
    return False, values, sorted(bad), missing
