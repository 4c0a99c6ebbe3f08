"""Model specifications: label and feature columns, and the naming convention for terms."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

INTERCEPT = "intercept"
# Separates a categorical feature from its level in an indicator term's name, as in ``hour=8``.
LEVEL_SEPARATOR = "="


@dataclass(frozen=True)
class Design:
    """A label, numeric features (``measures``) and one-hot encoded features (``categories``)."""

    label: str
    measures: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = [INTERCEPT, self.label, *self.features]
        if len(set(names)) < len(names) or any(
            LEVEL_SEPARATOR in name for name in names
        ):
            raise ValueError(
                f"names must be distinct and free of {LEVEL_SEPARATOR!r}, got {names}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.measures + self.categories

    def choose(self, label: str, features: Collection[str]) -> Self:
        """Return a design with the given label and a subset of this design's features."""
        if unknown := set(features) - set(self.features):
            raise ValueError(
                f"unknown features {sorted(unknown)}; choose from {self.features}"
            )
        groups = (self.measures, self.categories)
        return Design(
            label,
            *(tuple(name for name in group if name in features) for group in groups),
        )


def feature_of(term: str) -> str:
    """Return the name of the feature that a term belongs to."""
    return term.partition(LEVEL_SEPARATOR)[0]


def parse_level(term: str) -> str:
    return term.partition(LEVEL_SEPARATOR)[2]


# Predicts per-trip earnings from features available at pickup time.
EARNINGS_DESIGN = Design(
    label="earnings",
    measures=("trip_miles", "feelslike", "precip", "holiday"),
    categories=("service", "weekday", "hour", "pulocationid", "preciptype"),
)
