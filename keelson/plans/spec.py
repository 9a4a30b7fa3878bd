"""The pipeline specification and the passenger-manifest preset.

A :class:`PipelineSpec` names every column and rule the stages need, so the
operators themselves stay generic.  :data:`PASSENGERS` holds the values for the
ship's manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame

from keelson.functions import (
    extract_title,
    keyword_class,
    leading_char,
    letter_code,
    recode,
    row_sum,
    token_count,
)

# Raw titles folded into a smaller set of groups; matching is case-sensitive and
# titles in no group are kept as they are.
TITLE_GROUPS: dict[str, tuple[str, ...]] = {
    "Military": ("Capt", "Col", "Major"),
    "Royalty": ("Don", "Dona", "Jonkheer", "Lady", "Sir", "the Countess"),
    "Miss": ("Mlle",),
    "Mrs": ("Mme", "Ms"),
}

# Ticket classes by keywords in the lower-cased ticket letters, tried in this
# order; a ticket matching none of them is "NA".
TICKET_CLASS_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("PC", ("pc",)),
    ("CA", ("ca",)),
    ("SC", ("sc", "soc", "soton", "stono")),
)
TICKET_CLASS_DEFAULT = "NA"

# The tuning grid: impurity x bins x depth.
GRID_IMPURITIES = ("entropy", "gini")
GRID_MAX_BINS = (4, 6, 7, 8, 9, 10, 12, 16, 32)
GRID_MAX_DEPTHS = (2, 3, 4, 5)


@dataclass(frozen=True)
class GridPoint:
    grid_id: int
    impurity: str
    max_bins: int
    max_depth: int


def default_grid() -> tuple[GridPoint, ...]:
    """The 72-point grid, ordered by depth, then bins, then impurity (entropy first)."""
    points = product(GRID_MAX_DEPTHS, GRID_MAX_BINS, GRID_IMPURITIES)
    return tuple(
        GridPoint(i, imp, bins, depth) for i, (depth, bins, imp) in enumerate(points, start=1)
    )


@dataclass(frozen=True)
class PipelineSpec:
    """Columns, derivations and learning settings of one classification pipeline."""

    id_col: str
    label: str
    consumed: tuple[str, ...]
    categories: tuple[str, ...]
    features: tuple[str, ...]
    fill: float = 0.0
    seed: int = 42
    folds: int = 4
    train_fraction: float = 0.7
    # Trees fitted at once; Spark ML caches a copy of the training rows for each.
    parallelism: int = 4
    # About how many labelled rows the cross-validation fits use; None for all.  The winner is always fitted on all.
    search_rows: int | None = None
    # Values of derived columns that are folded into groups: column -> group -> members.
    groups: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=lambda: {"Title": TITLE_GROUPS})
    index_suffix: str = "_discrete"
    grid: tuple[GridPoint, ...] = field(default_factory=default_grid)

    def derived(self, df: DataFrame) -> dict[str, Column]:
        """New columns of the clean stage, in output order, before :meth:`grouped`."""
        return {
            "Title": extract_title(df["Name"]),
            "FamilySize": row_sum(df["SibSp"], df["Parch"]).cast("int"),
            "TicketCode": letter_code(df["Ticket"], 3),
            "Deck": leading_char(df["Cabin"]),
            "NumCabins": token_count(df["Cabin"]),
        }

    def grouped(self) -> dict[str, Column]:
        """Derived columns with their values folded into groups; apart, so that each text is searched once per row."""
        return {c: recode(c, members) for c, members in self.groups.items()}

    def ticket_class(self, ticket: Column) -> Column:
        return keyword_class(ticket, TICKET_CLASS_RULES, TICKET_CLASS_DEFAULT)

    def index_col(self, category: str) -> str:
        return f"{category}{self.index_suffix}"

    @property
    def index_cols(self) -> tuple[str, ...]:
        return tuple(self.index_col(c) for c in self.categories)


PASSENGERS = PipelineSpec(
    id_col="PassengerId",
    label="Survived",
    consumed=("Name", "Cabin", "Ticket", "Parch", "SibSp"),
    categories=("Sex", "Embarked", "Title", "TicketCode", "Deck"),
    features=(
        "Pclass", "Age", "Fare", "FamilySize", "NumCabins",
        "Sex_discrete", "Embarked_discrete", "Title_discrete",
        "TicketCode_discrete", "Deck_discrete",
    ),
)
