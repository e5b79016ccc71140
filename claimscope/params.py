"""Run parameters, passed to operators as plain Python values (folded into plans as literals)."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Every tunable of the claims job, with the program's defaults.

    ``years`` are the measured service years; ``y0`` and ``y1`` (the first two of them) are the
    pair used for driver analysis. ``truncation`` caps each claim's allowed amount for trend
    measures, and also splits members into high-cost and not by their all-years total.
    """

    years: tuple[int, ...] = (2021, 2022, 2023)
    target_growth_rate: float = 0.034
    truncation: int = 50_000
    volume_drop: float = 0.30
    volume_spike: float = 0.45
    completeness_ratio: float = 0.50
    min_member_months: int = 500
    high_cost_multiple: float = 1.0
    overpay_tolerance: Decimal = Decimal("0.01")
    top_fractions: tuple[float, ...] = (0.01, 0.05, 0.10)
    detail_rows_per_check: int = 1000
    broad_based_breadth: float = 0.75
    concentrated_share: float = 0.55
    over_concentration_index: float = 1.5
    top_providers: int = 4
    lorenz_quantile: float = 0.95
    driver_years: tuple[int, int] | None = field(default=None)

    @property
    def first_year(self) -> int:
        return min(self.years)

    @property
    def last_year(self) -> int:
        return max(self.years)

    @property
    def y0(self) -> int:
        return self.driver_years[0] if self.driver_years else sorted(self.years)[0]

    @property
    def y1(self) -> int:
        return self.driver_years[1] if self.driver_years else sorted(self.years)[1]

    @property
    def window_start(self) -> str:
        return f"{self.first_year:04d}-01-01"

    @property
    def window_end(self) -> str:
        return f"{self.last_year:04d}-12-31"

    @property
    def high_cost_review_amount(self) -> Decimal:
        return Decimal(self.truncation) * Decimal(str(self.high_cost_multiple))


DEFAULT = Params()
