"""Tunable thresholds of the desk's rules, in one frozen object.

Every operator takes a ``Settings`` argument that defaults to
``DEFAULT_SETTINGS``, so a desk can change a threshold once and have the flag,
the reason text, the memo and the SQL views follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Hard-to-borrow axes: supply (utilization %), cost (fee bps), crowding (days to cover).
    util_threshold_pct: float = 85.0
    fee_threshold_bps: float = 300.0
    dtc_threshold_days: float = 2.0
    # A name is flagged when at least this many axes fire.
    axes_required: int = 2
    # Momentum escalators: they add reason phrases but never count toward the flag.
    avail_drop_pct: float = -15.0
    fee_jump_bps: float = 100.0
    # Sector pressure weights for utilization, fee and hard-to-borrow share; they sum to 1.
    sector_weights: tuple[float, float, float] = (1.0 / 3.0, 1.0 / 3.0, 1.0 / 3.0)
    # A min-max range below this is treated as flat (every sector scores 0 on it).
    flat_range_eps: float = 1e-12
    # Dashboard watch-list colour: amber at or above these means.
    amber_util_pct: float = 75.0
    amber_fee_bps: float = 200.0
    # Largest allowed absolute correlation between two axes.
    max_axis_correlation: float = 0.9
    # The short-eligible list the fact table uses.
    eligibility_list_name: str = "H1-2026"
    # Key length limits of the published table.
    max_symbol_len: int = 16
    max_sector_len: int = 64
    # Fault rates used to make a dirty test feed: missing fee, negative quantity, duplicate.
    fault_rates: tuple[float, float, float] = (0.006, 0.004, 0.004)
    memo_disclaimer: str = field(
        default="*Figures are computed from the desk's borrow feed; they are not advice.*"
    )

    def __post_init__(self) -> None:
        if abs(sum(self.sector_weights) - 1.0) > 1e-9:
            raise ValueError("sector_weights must sum to 1")


DEFAULT_SETTINGS = Settings()
