"""Business settings that the billing rules depend on."""

from __future__ import annotations

from dataclasses import dataclass, field

from haulbill.operators.dimension import BROADCAST_ROW_LIMIT


@dataclass(frozen=True)
class BillingConfig:
    """Settings of one billing deployment.

    exempt_companies: companies that never pay fuel surcharge (exact names),
        typically the dispatcher's own house fleet.
    truck_prefix: text put before every truck number on statement lines.
    broadcast_row_limit: largest dimension table, in rows, that a join may
        broadcast; larger ones are joined with a shuffle instead.
    fold_registry: fold accents of registry names too when matching typed
        names. Off by default: registry accents are then deleted, not folded,
        so a registry name with accents only matches typed text without them.
    """

    exempt_companies: tuple[str, ...] = field(default_factory=tuple)
    truck_prefix: str = ""
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT
    fold_registry: bool = False
