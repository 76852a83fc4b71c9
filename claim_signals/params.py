"""Screening thresholds and study settings.

Every operator reads its thresholds from one frozen :class:`ScreeningParams`
so that a run is fully described by the parameters it was given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Taxonomies that the concentration screen never flags: services that bill one
# code by nature. Matched exactly; the renal facility entry is spelled with a
# non-breaking hyphen (U+2011), so the ASCII spelling is not exempt.
CONCENTRATION_EXEMPT_TAXONOMIES = (
    "Ambulance",
    "Clinical Medical Laboratory",
    "End‑Stage Renal Disease (ESRD) Treatment Facility",
    "Interpreter",
    "Transportation Broker",
    "Non-emergency Medical Transport (NEMT)",
)

# Provider names containing this text (case-sensitive) are exempt as well.
CONCENTRATION_EXEMPT_NAME_PART = "TRANSPORT"


@dataclass(frozen=True)
class ScreeningParams:
    # price screen
    price_z: float = 5.0
    price_min_peers: int = 3
    price_paid_floor: float = 20_000.0
    # concentration screen
    concentration_share: float = 0.95
    concentration_min_total: float = 250_000.0
    concentration_exempt_taxonomies: tuple[str, ...] = CONCENTRATION_EXEMPT_TAXONOMIES
    concentration_exempt_name_part: str = CONCENTRATION_EXEMPT_NAME_PART
    # new-entrant screen
    new_entrant_spend: float = 1_000_000.0
    new_entrant_after: dt.date = dt.date(2020, 1, 1)
    # volume screen
    volume_multiple: float = 10.0
    volume_min_claims: int = 500
    volume_min_peers: int = 5
    # percentile screen
    percentile_rank: float = 0.99
    percentile_paid_floor: float = 50_000.0
    # peer groups with more rows above the floor are ranked in value buckets
    percentile_split_buckets: int = 128
    # claim density screen
    density_ratio: float = 20.0
    density_paid_floor: float = 10_000.0
    # anomaly model
    contamination: float = 0.03
    seed: int = 42
    n_trees: int = 100
    sample_size: int = 256
    # exploratory studies
    top_n: int = 10
    spend_z: float = 3.0
    signature_share: float = 0.20
    signature_ratio: float = 2.0
    signature_paid_floor: float = 10_000.0
    spike_window: int = 6
    spike_factor: float = 2.0
    # list sizes
    leaderboard_size: int = 20
    leads_size: int = 20
    queue_size: int = 100


DEFAULT_PARAMS = ScreeningParams()
