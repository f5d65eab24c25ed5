"""Accounting concepts, model columns and job configuration."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal


@dataclass(frozen=True)
class Concept:
    """A column of the fundamentals table and its source filing tags, in priority order."""

    name: str
    tags: tuple[str, ...]
    unit: str = "USD"


TAXONOMY = "us-gaap"

# Maps each of the nine concepts to its us-gaap tags.
TAG_MAP = (
    Concept("assets", ("Assets",)),
    Concept("liabilities", ("Liabilities",)),
    Concept(
        "equity",
        (
            "StockholdersEquity",
            "StockholdersEquityIncludingPortionAttributableToParent",
            "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
            "TotalEquityGross",
        ),
    ),
    Concept("revenue", ("Revenues",)),
    Concept("cogs", ("CostOfRevenue",)),
    Concept("net_income", ("NetIncomeLoss",)),
    Concept("operating_cf", ("NetCashProvidedByUsedInOperatingActivities",)),
    Concept("capex", ("CapitalExpenditures",)),
    Concept("eps_diluted", ("EarningsPerShareDiluted",)),
)

# TAG_MAP with earnings per share read in USD/shares, the unit most companies report it in.
PER_SHARE_TAG_MAP = tuple(
    replace(concept, unit="USD/shares") if concept.name == "eps_diluted" else concept
    for concept in TAG_MAP
)

CONCEPTS = tuple(concept.name for concept in TAG_MAP)

# The fiscal periods that count as regular reports.
FISCAL_PERIODS = ("Q1", "Q2", "Q3", "Q4", "FY")

# The model's feature columns, in input order, and its target column.
MODEL_INPUTS = ("rev_qoq", "debt_equity", "gross_margin", "market_cap_log")
TARGET = "excess_ret"
PREDICTION = "pred_excess_ret"

TRADING_DAYS_PER_YEAR = 252

# Caps on the block momentum horizon, in epochs and in syncs. Larger values would make the weights oscillate.
_MOMENTUM_EPOCHS, _MOMENTUM_SYNCS = 10, 20
_SHARDS_PER_SYNC = 8


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for building daily features and labels from reports and prices.

    Attributes:
        benchmark: Ticker of the index that returns are measured against.
        history_start: Price bars before this date are ignored.
        report_lag_days: Days after the period end at which a report is assumed to be public.
        max_age_days: Maximum number of days a reported value is used after it becomes public.
        extend_tail: Whether to forward-fill a company's values past its last report. If false, features
            end on the day that report became public.
        figures_as_filed: Whether to use the ``first`` or ``last`` filing of a period that was filed more than once.
        growth_periods: Lookback for revenue growth, in rows; 63 is a quarter and 252 a year.
        horizon: Forward horizon of the return label, in rows.
        eps: Added to the leverage and margin denominators. If 0, a zero denominator yields null.
        unknown_label: Direction label for rows whose excess return is unknown.
    """

    benchmark: str = "MKT500"
    history_start: date = date(2010, 1, 1)
    report_lag_days: int = 45
    max_age_days: int = 400
    extend_tail: bool = False
    figures_as_filed: Literal["first", "last"] = "last"
    growth_periods: int = 400
    horizon: int = 63
    eps: float = 1e-9
    unknown_label: int | None = 0


@dataclass(frozen=True)
class RateCycle:
    """A triangular learning-rate cycle (Smith, WACV 2017) that peaks after ``half_period`` epochs."""

    low: float = 0.0001
    high: float = 0.003
    half_period: int = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        hidden: Sizes of the hidden ReLU layers.
        classify: Whether to train a binary classifier (sigmoid, log loss) instead of a regressor (squared error).
        epochs: Number of passes over the training data.
        batch_size: Rows per Adam step.
        learning_rate: Adam learning rate, used unless ``rate_cycle`` is set.
        rate_cycle: Cyclical learning-rate schedule, stepped once per epoch.
        dropout: Probability of dropping a hidden unit for a training row.
        test_size: Fraction of rows held out for testing.
        seed: Random seed for the split, weight initialization, shuffling and dropout masks.
        shards: Number of data shards trained in parallel and then averaged. This is a hyperparameter: it does not
            depend on the row count, and changing it changes the model. Set it to the number of available cores.
        syncs_per_epoch: Model averaging steps per epoch; defaults to one for every eight shards.
    """

    hidden: tuple[int, ...] = (64, 32)
    classify: bool = False
    epochs: int = 50
    batch_size: int = 32
    learning_rate: float = 0.001
    rate_cycle: RateCycle | None = None
    dropout: float = 0.0
    test_size: float = 0.2
    seed: int = 42
    shards: int = 8
    syncs_per_epoch: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )
        if not 0 <= self.test_size < 1:
            raise ValueError(
                f"test_size must be at least 0 and below 1, not {self.test_size}"
            )
        if min(self.epochs, self.batch_size, self.shards, self.syncs, *self.hidden) < 1:
            raise ValueError(
                "the numbers of epochs, rows, shards, syncs and hidden units must be positive"
            )

    @property
    def syncs(self) -> int:
        """The number of model averaging steps per epoch."""
        return (
            math.ceil(self.shards / _SHARDS_PER_SYNC)
            if self.syncs_per_epoch is None
            else self.syncs_per_epoch
        )

    @property
    def _momentum_gain(self) -> int:
        return min(self.shards, _MOMENTUM_EPOCHS * self.syncs, _MOMENTUM_SYNCS)

    @property
    def block_momentum(self) -> float:
        """The fraction of each sync's weight update carried over to the next. Zero for a single shard."""
        return 1 - 1 / self._momentum_gain

    @property
    def rate_factor(self) -> float:
        """The learning-rate multiplier for Adam.

        Shards not compensated for by block momentum increase the effective batch size, so square-root scaling applies.
        """
        return math.sqrt(self.shards / self._momentum_gain)

    def rate_in(self, epoch: int) -> float:
        """Return the learning rate for ``epoch`` (1-based)."""
        cycle = self.rate_cycle
        if cycle is None:
            return self.learning_rate
        phase = (epoch - 1) % (2 * cycle.half_period) / cycle.half_period
        return cycle.low + (cycle.high - cycle.low) * (1 - abs(phase - 1))


DEFAULT_FEATURES = FeatureConfig()
DEFAULT_TRAINING = TrainingConfig()
