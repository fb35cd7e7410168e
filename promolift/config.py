"""Parameters of the promotion baseline pipeline.

Defaults: four-character product
codes, a 900-unit high-volume threshold over an eight-week lookback, an
eight-row moving sum (four rows before, three after), a 20% category
promotion share that marks a regular week as cannibalized, four neighbours
per side for the baseline, and a seasonal lift for runs of three or more
promotion weeks.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class PipelineConfig:
    id_width: int = 4
    high_volume_threshold: int = 900
    high_volume_lookback: int = 8
    moving_sum_before: int = 4
    moving_sum_after: int = 3
    cannibalization_threshold: Decimal = Decimal("0.2")
    neighbors: int = 4
    min_run: int = 3
    lift_floor: Decimal = Decimal("1")
    cross_series_markers: bool = False


DEFAULT_CONFIG = PipelineConfig()
