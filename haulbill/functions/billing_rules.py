"""The money rules, each written once as a SQL expression.

``pricing`` applies them to DataFrames and the ``statements`` view holds them as text.

Inputs are a load's columns with what was found for it: ``price`` (its rate: rate_id,
rate_per_ton, rate_type, apply_fsc), ``statement_type`` of its driver, ``fsc_percentage``
of the fuel index, and the dispatcher's ``driver_fee`` and ``company_fee``. Percentages
are points. Nothing is rounded before an amount is final, and halves go away from zero.
"""

from __future__ import annotations

_FUEL = "if(apply_fsc <=> TRUE, subtotal * cast(active_fsc_rate * 0.01BD AS DECIMAL(7,4)), 0)"
_DISPATCH = "cast(active_dispatch_rate * 0.01BD AS DECIMAL(7,4))"


def _cents(amount: str) -> str:
    return f"cast(round({amount}, 2) AS DECIMAL(18,2))"


def sql_text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def terms(exempt_companies: tuple[str, ...] = ()) -> dict[str, str]:
    """Who is paid for a load, its base amount, and the percentages that apply.

    A flat rate is the whole amount, whatever the tons. Exempt companies pay no surcharge.
    """
    exempt = f"company_name IN ({', '.join(map(sql_text, exempt_companies))}) OR " if exempt_companies else ""
    return {
        "statement_recipient": "if(statement_type <=> 'individual', driver_name, company_name)",
        "rate": "cast(if(price.rate_type <=> 'flat', NULL, price.rate_per_ton) AS DECIMAL(10,2))",
        "subtotal": _cents("if(price.rate_type <=> 'flat', price.rate_per_ton, tons * price.rate_per_ton)"),
        "active_dispatch_rate": "cast(coalesce(driver_fee, company_fee) AS DECIMAL(5,2))",
        "active_fsc_rate": f"cast(if({exempt}NOT price.apply_fsc, 0, coalesce(fsc_percentage, 0)) AS DECIMAL(5,2))",
        "apply_fsc": "price.apply_fsc",
    }


#: The surcharge, the dispatcher's commission on base amount and surcharge, and what is left, from ``terms``.
CHARGES = {
    "fsc_amount": _cents(_FUEL),
    "dispatch_fee_total": _cents(f"(subtotal + {_FUEL}) * {_DISPATCH}"),
    "final_total": _cents(f"(subtotal + {_FUEL}) - (subtotal + {_FUEL}) * {_DISPATCH}"),
}
