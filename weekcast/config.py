"""Constants of the forecasting job, gathered in one frozen preset.

Every operator takes its constants as arguments; :data:`STANDARD` supplies
the job's standard values, including two deliberate irregularities kept so
that forecasts follow their fixed definition (a recency weight applied
twice to one week, horizon factors that compound on week 3).  A different
preset is just another value, e.g. a backtest that moves the anchor back by
some weeks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FrameSpec:
    """One supervised frame: eight consecutive weeks of features per SKU.

    ``week_offset`` is the week number of lag 0 (week k counts backwards
    from the anchor).  ``as_of`` is the date at which product age is taken.
    ``recency_weights`` are the weights of smoothed lags 0..7 in the recency
    score, whose denominator is ``recency_divisor``.
    """

    name: str
    week_offset: int
    as_of: dt.date
    recency_weights: tuple[float, ...]
    has_label: bool


@dataclass(frozen=True)
class Preset:
    anchor: dt.date
    frames: tuple[FrameSpec, ...]
    # Weeks 0..n_weeks-1 are pivoted into sales_k / traffic columns.
    n_weeks: int = 15
    n_lags: int = 8
    # Multipliers of the raw weekly sales of older weeks, applied after
    # smoothing (weeks not listed keep weight 1).
    week_weights: dict[int, float] = field(default_factory=dict)
    recency_divisor: float = 41.0
    # goods_season code -> factor; every other code and NULL give 1.
    season_factors: dict[int, float] = field(default_factory=dict)
    # Factors turning one weekly prediction into week1..week5.
    horizon_factors: tuple[float, ...] = ()
    # Boosted trees.
    n_trees: int = 70
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 256
    seed: int = 666
    # Value given to a NULL feature before it reaches the learner: below
    # every real feature value, so trees can split missing values apart.
    missing_feature_value: float = -1.0e9

    def frame(self, name: str) -> FrameSpec:
        for spec in self.frames:
            if spec.name == name:
                return spec
        raise KeyError(name)

    def shifted(self, weeks: int) -> "Preset":
        """The same preset with the anchor and every as-of date moved back."""
        delta = dt.timedelta(days=7 * weeks)
        frames = tuple(replace(f, as_of=f.as_of - delta) for f in self.frames)
        return replace(self, anchor=self.anchor - delta, frames=frames)


ANCHOR = dt.date(2018, 3, 16)

# Standard horizon factors: week1..week3 are 1, 1.3 and 1.7 times
# the prediction; weeks 4 and 5 are written as 2.1 and 0.7 but applied to the
# already-scaled week 3, so they are 1.7 / 1.6 * 2.1 and 1.7 / 1.6 * 0.7.
_WEEK3 = 1.7
STANDARD_HORIZON = (1.0, 1.3, _WEEK3, _WEEK3 / 1.6 * 2.1, _WEEK3 / 1.6 * 0.7)

STANDARD = Preset(
    anchor=ANCHOR,
    frames=(
        # Training frame: lags are weeks 7..14, the label is week 0.  Its
        # recency weights count lag 5 twice and skip lag 6, as the forecast defines them.
        FrameSpec("train", 7, ANCHOR, (13, 7, 6, 5, 4, 5, 0, 1), True),
        # Scoring frame: lags are weeks 0..7; product age is taken 52 days
        # after the anchor.
        FrameSpec("score", 0, ANCHOR + dt.timedelta(days=52), (13, 7, 6, 5, 4, 3, 2, 1), False),
    ),
    # Older-week multipliers for weeks 8 to 14, in week order.
    week_weights={8: 1.1, 9: 1.2, 10: 1.0, 11: 0.6, 12: 0.7, 13: 0.8, 14: 0.9},
    # Season 4 is halved, seasons 1 to 3 lose a tenth.
    season_factors={4: 0.5, 1: 0.9, 2: 0.9, 3: 0.9},
    horizon_factors=STANDARD_HORIZON,
)
