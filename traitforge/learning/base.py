"""Shared interfaces and data structures for learners.

Each model is identified by its held-out fold. A learner fits all its models in one call so they
can share computation. A holdout split is represented as two folds with fold 0 held out, and the
``ALL_FOLDS`` model is trained on every fold.
"""

import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.learning.ledger import Ledger
from traitforge.runtime import collect_bounded, materialize

Prepared = TypeVar("Prepared")

ALL_FOLDS = -1
HOLDOUT_FOLD = 0
MAX_FOLD_CLASS_CELLS = 100_000


@dataclass(frozen=True)
class Examples:
    """A materialized dataset for training and scoring.

    ``target`` is the 0-based class index and ``fold`` is the row's fold; both are null for
    unlabelled rows. ``features`` must match the learner's ``form``. The remaining columns include
    a key and are passed through to the scored output. If ``ledger_dir`` is set, completed fits are
    cached there.
    """

    rows: DataFrame
    n_classes: int
    n_features: int
    ledger_dir: str | None = None
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def store(cls, df: DataFrame, n_classes: int, n_features: int) -> "Examples":
        return cls(materialize(df), n_classes, n_features)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter(F.isnotnull("target"))

    @property
    def sizes(self) -> dict[tuple[int, int], int]:
        """Row counts for each non-empty (fold, class) pair."""

        def count_by_fold_and_class() -> dict[tuple[int, int], int]:
            counts_df = self.labelled.groupBy("fold", "target").count()
            counts = collect_bounded(
                counts_df, MAX_FOLD_CLASS_CELLS, "combinations of fold and class"
            )
            return {(fold, target): n_rows for fold, target, n_rows in counts}

        return self.once("sizes", count_by_fold_and_class)

    @property
    def ledger(self) -> Ledger:
        shape = self.n_classes, self.n_features
        return self.once(
            "ledger", lambda: Ledger.open(self.ledger_dir, self.labelled, shape)
        )

    def with_ledger(self, ledger_dir: str | None) -> "Examples":
        return replace(self, ledger_dir=ledger_dir)

    def once(self, cache_key: Hashable, compute_fn: Callable[[], Prepared]) -> Prepared:
        """Memoize the result of ``compute_fn`` under ``cache_key`` for all learners and threads."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._prepared:
                self._prepared[cache_key] = compute_fn()
        return self._prepared[cache_key]

    def training_sizes(self, held_out_fold: int) -> list[int]:
        """Return per-class row counts, excluding the held-out fold."""
        counts = [0] * self.n_classes
        for (fold, target), count in self.sizes.items():
            counts[target] += count if fold != held_out_fold else 0
        return counts

    def validation_sizes(self, held_out_fold: int) -> list[int]:
        """Return per-class row counts for the held-out fold."""
        return [
            self.sizes.get((held_out_fold, target), 0)
            for target in range(self.n_classes)
        ]


class FeatureForm(Enum):
    """The format a learner expects for the ``features`` column."""

    TOKENS = "an array of tokens of any type"
    TOKEN_IDS = "an array of ids below n_features"
    VECTOR = "an MLlib vector of n_features numbers"


class Models(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Score each row with the models listed in its ``models`` array.

        Returns one row per input row and ``model``, with the class ``probabilities`` replacing
        the ``features`` and ``models`` columns.
        """


class Learner(Protocol):
    form: FeatureForm

    def fit(self, examples: Examples, held_out_folds: Sequence[int]) -> Models:
        """Fit one model per held-out fold on the labelled rows of the remaining folds."""


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns that are passed through to the scored output."""
    return [column for column in df.columns if column not in ("features", "models")]
