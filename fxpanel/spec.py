"""Column names, presets and model settings shared by every job.

The panel is a set of daily time series keyed by ``(currency, country)``.
Two feature presets exist: the *research* preset keeps the long column
names and derives a fixed list of 18 model inputs; the *pipeline* preset
renames to short names and uses every column but the label and the date.
"""

from __future__ import annotations

from dataclasses import dataclass

# Series key columns.
CURRENCY = "currency"
COUNTRY = "country"
KEYS = (CURRENCY, COUNTRY)
DATE = "date"
TARGET = "target"
SPLIT = "split"

# The six measure columns of the raw panel, in file order.
MEASURES = (
    "exchange_rate",
    "pct_change_1d",
    "pct_change_7d",
    "pct_change_30d",
    "rolling_7d_vol",
    "rolling_30d_avg",
)
PANEL_COLUMNS = (DATE, CURRENCY, COUNTRY) + MEASURES

# Row offsets used for lag features, counted in surviving rows of a series.
LAGS = (1, 2, 3, 5, 7, 10, 14)

# Short names of the pipeline preset: long name -> short name.  Renames are
# applied all at once; an entry whose source column is absent is ignored.
PIPELINE_RENAMES = {
    "pct_change_1d": "pct1",
    "pct_change_7d": "pct7",
    "pct_change_30d": "pct30",
    "rolling_7d_vol": "rolling7",
    "rolling_30d_avg": "rolling30",
    "lag_1": "lag_1",
    "lag_2": "lag_2",
    "lag_3": "lag_3",
    "lag_5": "lag_5",
    "lag_7": "lag_7",
    "lag_10": "lag_10",
    "lag_14": "lag_14",
    "momentum_7_1": "mom7",
    "momentum_30_7": "mom30",
    "trend_strength": "trend",
    "vol_ratio": "vol",
    "currency": "currency",
    "country": "country",
}

# The 18 model inputs of the research preset, in model order.
RESEARCH_FEATURES = (
    "pct_change_1d",
    "pct_change_7d",
    "pct_change_30d",
    "rolling_7d_vol",
    "rolling_30d_avg",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_5",
    "lag_7",
    "lag_10",
    "lag_14",
    "momentum_7_1",
    "momentum_30_7",
    "trend_strength",
    "vol_ratio",
    "currency",
    "country",
)

CATEGORICAL = (CURRENCY, COUNTRY)

# Columns lagged by the pipeline preset.
PIPELINE_LAGGED = ("pct1", "pct7", "pct30")

# Additive guard against a zero denominator in the ratio features.
RATIO_EPSILON = 1e-8

# Quantile of 7-day volatility below which a day counts as quiet.
VOLATILITY_QUANTILE = 0.4

# Confidence band: a prediction is confident when p > high or p < low.
CONFIDENCE_LOW = 0.49
CONFIDENCE_HIGH = 0.51
DECISION_THRESHOLD = 0.5

TRAIN_FRACTION = 0.8
MIN_HISTORY = 2000


@dataclass(frozen=True)
class BoostingParams:
    """Log-loss gradient-boosted trees.  No step is random, so ``seed`` is only
    recorded with the model."""

    max_iter: int = 800
    max_depth: int = 6
    step_size: float = 0.05
    seed: int = 42
    l2_leaf_reg: float = 1.0


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 100
    max_depth: int = 6
    feature_subset_strategy: str = "sqrt"
    min_instances_per_node: int = 1
    seed: int = 42


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` rounds without a better evaluation accuracy."""

    max_rounds: int = 1200
    patience: int = 80
