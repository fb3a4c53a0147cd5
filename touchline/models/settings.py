"""Training configuration: boosting hyperparameters, season splits and standard model specs."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

from touchline.schema import ALL_FEATURES, CLASSES, REDUCED_FEATURES


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for second-order gradient boosting. The defaults are the untuned baseline.

    Attributes:
        n_estimators: number of boosting rounds. A three-way model grows one tree per class per round.
        subsample: fraction of rows sampled per round.
        colsample_bytree: fraction of features sampled per round.
        min_child_weight: minimum sum of Hessians in a leaf.
        gamma: minimum gain required to split a node.
        reg_lambda: L2 penalty on leaf values.
        reg_alpha: L1 penalty on leaf values.
        max_bins: maximum number of bins per feature for split finding.
    """

    learning_rate: float = 0.3
    max_depth: int = 6
    n_estimators: int = 100
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: int = 1
    gamma: float = 0.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    max_bins: int = 32
    seed: int = 42


TUNABLE_HYPERPARAMETERS = tuple(
    field.name for field in fields(Settings) if field.name not in ("max_bins", "seed")
)

BASELINE_HYPERPARAMETERS = Settings()
# Tuned hyperparameters for the two forecasting models.
TUNED_THREE_WAY = Settings(
    learning_rate=0.1513,
    max_depth=6,
    n_estimators=422,
    subsample=0.9372,
    colsample_bytree=0.9207,
    min_child_weight=6,
    gamma=3.3895,
    reg_lambda=0.0116,
    reg_alpha=0.2752,
)
TUNED_TWO_WAY = Settings(
    learning_rate=0.0464,
    max_depth=3,
    n_estimators=678,
    subsample=0.4995,
    colsample_bytree=0.5426,
    min_child_weight=6,
    gamma=5.2048,
    reg_lambda=0.3751,
    reg_alpha=0.1839,
)


@dataclass(frozen=True)
class Splits:
    """Training, validation and test splits, made of whole seasons to prevent temporal leakage."""

    train: tuple[str, ...] = ("17-18", "18-19", "19-20", "20-21", "21-22")
    valid: tuple[str, ...] = ("22-23", "23-24")
    test: tuple[str, ...] = ("24-25", "25-26")

    @classmethod
    def before(cls, new_season: str, first_season: str = train[0]) -> Splits:
        """Test on the two seasons before `new_season`, validate on the two before those, and train on the rest."""
        if not all(
            re.fullmatch(r"\d\d-\d\d", label) for label in (first_season, new_season)
        ):
            raise ValueError(
                f"seasons must be labelled like 24-25, not {first_season!r} and {new_season!r}"
            )
        first_year = int(first_season[:2])
        years = range(first_year, first_year + (int(new_season[:2]) - first_year) % 100)
        seasons = tuple(f"{year % 100:02d}-{(year + 1) % 100:02d}" for year in years)
        return cls(seasons[:-4], seasons[-4:-2], seasons[-2:])


DEFAULT_SPLITS = Splits()


@dataclass(frozen=True)
class Recipe:
    """Specification of a model to train on `seasons`, or on all seasons if None.

    `ways` is the number of classes: 3 for home/draw/away, 2 for home/away. Setting `patience` enables early
    stopping for in-task boosting after that many rounds without a lower loss on the `watched` seasons.
    """

    name: str
    ways: int
    settings: Settings
    features: tuple[str, ...] = ALL_FEATURES
    seasons: tuple[str, ...] | None = None
    watched: tuple[str, ...] = ()
    patience: int | None = None

    @property
    def classes(self) -> tuple[str, ...]:
        """The model's target classes, in label order."""
        return CLASSES[self.ways]


THREE_WAY_SPEC = Recipe("three_way", 3, TUNED_THREE_WAY, REDUCED_FEATURES)
TWO_WAY_SPEC = Recipe("two_way", 2, TUNED_TWO_WAY)
