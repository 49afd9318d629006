"""Hyperparameter search for binary classification boosters, scored by held-out accuracy.

Each (trial, fold) pair is one fit in a shared queue. All fits read the same stored training data,
and each result is saved to a ledger on completion, so an interrupted search loses only the fits
that were in progress.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import functions as F

from traitforge.learning.base import HOLDOUT_FOLD, Examples
from traitforge.learning.boosting import Booster
from traitforge.learning.crossfit import score_with_model
from traitforge.learning.trees import Extent
from traitforge.operators.metrics import binary_accuracy
from traitforge.operators.splits import SEED
from traitforge.runtime import parallel_map

SearchSpace = Mapping[str, Sequence[Any]]
BoosterFactory = Callable[..., Booster]
# A fit's ``accuracy`` (None for an empty fold) and, if computed, the ``extent`` of its trees.
FitResult = dict[str, Any]


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination and its per-fold accuracies (None for an empty fold)."""

    settings: Mapping[str, Any]
    accuracies: Sequence[float | None]

    @property
    def accuracy(self) -> float | None:
        valid_accuracies = [
            accuracy for accuracy in self.accuracies if accuracy is not None
        ]
        return fmean(valid_accuracies) if valid_accuracies else None


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest accuracy, choosing the first on ties."""
    return max(trials, key=lambda trial: round(trial.accuracy or 0.0, 14))


class FitQueue:
    """Runs the fits of a search, each at most once.

    With ``reuse``, a fit is also skipped when a completed fit shows it would grow identical trees,
    because the two differ only in non-binding constraints. Reuse never changes a result.
    """

    def __init__(
        self, examples: Examples, ledger_dir: str | None = None, reuse: bool = False
    ):
        self._examples, self._reuse = examples, reuse
        self._ledger = examples.with_ledger(ledger_dir).ledger
        self._finished: dict[tuple[Booster, int], FitResult] = {}
        self._sources: dict[tuple[Booster, int], str] = {}

    def plateau(self, booster: Booster, held_out: int) -> int:
        """Return the round count at which the booster plateaus, cached like any other fit."""
        ledger_key = "plateau", booster, held_out
        return self._ledger.recall(
            ledger_key, lambda: booster.plateau(self._examples, held_out)
        )

    def trials(
        self,
        booster_factory: BoosterFactory,
        settings: Sequence[Mapping[str, Any]],
        folds: Sequence[int],
    ) -> list[Trial]:
        boosters = [booster_factory(**params) for params in settings]
        pending_fits = [
            fit
            for fit in product(dict.fromkeys(boosters), folds)
            if fit not in self._finished
        ]
        parallel_map(self._examples.spark, self._finish, pending_fits)
        return [
            Trial(params, [self._finished[booster, fold]["accuracy"] for fold in folds])
            for params, booster in zip(settings, boosters)
        ]

    def tally(self) -> dict[str, int]:
        """Count fits by source: 'grown', 'reused' from another fit or 'recalled' from the ledger."""
        sources = [self._sources.get(fit, "recalled") for fit in self._finished]
        return {
            source: sources.count(source) for source in ("grown", "reused", "recalled")
        }

    def _finish(self, fit: tuple[Booster, int]) -> None:
        def reuse_or_fit() -> FitResult:
            reusable_result = self._twin(*fit) if self._reuse else None
            self._sources[fit] = "reused" if reusable_result else "grown"
            return reusable_result or fit_and_measure(
                self._examples, *fit, with_extent=self._reuse
            )

        self._finished[fit] = self._ledger.recall(("trial", *fit), reuse_or_fit)

    def _twin(self, booster: Booster, fold: int) -> FitResult | None:
        n_rows = sum(booster.fitted_rows(self._examples).training_sizes(fold))
        for (other_booster, other_fold), result in self._finished.copy().items():
            if other_fold == fold and (extent := result.get("extent")):
                if booster.would_regrow(other_booster, Extent(*extent), n_rows):
                    return result
        return None


def random_search(
    booster_factory: BoosterFactory,
    space: SearchSpace,
    queue: FitQueue,
    n_folds: int,
    n_trials: int,
    seed: int = SEED,
) -> list[Trial]:
    """Cross-validate combinations sampled without replacement, returning trials in grid order."""
    grid_size = math.prod(map(len, space.values()))
    indices = sorted(
        random.Random(seed).sample(range(grid_size), min(n_trials, grid_size))
    )
    return queue.trials(
        booster_factory,
        [_get_combination(space, index) for index in indices],
        range(n_folds),
    )


def coordinate_search(
    booster_factory: BoosterFactory, space: SearchSpace, queue: FitQueue
) -> list[list[Trial]]:
    """Sweep one hyperparameter at a time on the holdout fold, fixing each at its best value.

    Hyperparameters that have not been tuned yet use their first candidate value.
    """
    best_params, sweeps = {
        name: candidates[0] for name, candidates in space.items()
    }, []
    for name, candidates in space.items():
        settings = [{**best_params, name: candidate} for candidate in candidates]
        sweeps.append(queue.trials(booster_factory, settings, [HOLDOUT_FOLD]))
        best_params = best_trial(sweeps[-1]).settings
    return sweeps


def fit_and_measure(
    examples: Examples, booster: Booster, fold: int, with_extent: bool
) -> FitResult:
    """Fit the booster with ``fold`` held out, then evaluate it on that fold."""
    if not any(examples.validation_sizes(fold)):
        return {"accuracy": None}
    models = booster.fit(examples, [fold])
    scored_df = score_with_model(
        models, fold, examples.labelled.filter(F.col("fold") == fold)
    )
    accuracy = scored_df.agg(
        binary_accuracy(F.col("target"), F.col("probabilities")[1])
    ).first()[0]
    if with_extent and models.ensembles:
        return {
            "accuracy": accuracy,
            "extent": models.ensembles[fold].tried[1:].extent(),
        }
    return {"accuracy": accuracy}


def _get_combination(space: SearchSpace, index: int) -> dict[str, Any]:
    params = {}
    for name in reversed(list(space)):
        index, position = divmod(index, len(space[name]))
        params[name] = space[name][position]
    return {name: params[name] for name in space}
