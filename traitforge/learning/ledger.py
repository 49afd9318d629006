"""A persistent cache of completed fits, so a restarted job does not repeat them.

Entries are keyed by a hash of the labelled rows and all other inputs that affect the fit, so
changing the data or parameters creates a new entry instead of returning a stale one. Only fully
written entries are read. Long-running fits can also write checkpoints to resume from.
"""

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.sources.folders import write_text
from traitforge.sources.store import Version, new_version, list_versions

Fit = TypeVar("Fit")

DESCRIPTION_FILE = "fit.txt"
# Roughly how much work an interrupted fit can lose. Shorter fits write no checkpoints.
CHECKPOINT_INTERVAL_SECONDS = 120


class FitCheckpoint:
    """An incremental checkpoint of an in-progress fit. Disabled if ``checkpoint_dir`` is None."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str | None):
        self._spark = spark
        self._folder = checkpoint_dir
        self._saved_at = time.monotonic()

    def parts(self) -> list[Version]:
        """Return the fully written checkpoint parts, oldest first."""
        return list_versions(self._spark, self._folder) if self._folder else []

    def add_if_due(self, save_fn: Callable[[Version], None]) -> None:
        """Write the next part with ``save_fn`` if the checkpoint interval has elapsed."""
        if (
            self._folder
            and time.monotonic() - self._saved_at >= CHECKPOINT_INTERVAL_SECONDS
        ):
            with new_version(self._spark, self._folder) as version:
                save_fn(version)
            self._saved_at = time.monotonic()


@dataclass(frozen=True)
class Ledger:
    """The fit cache for one dataset. Disabled if ``folder`` is None."""

    spark: SparkSession
    folder: str | None

    @classmethod
    def open(cls, ledger_dir: str | None, df: DataFrame, shape: Any = None) -> "Ledger":
        """Open the cache subdirectory keyed by ``shape`` and an order-independent hash of ``df``."""
        if ledger_dir is None:
            return cls(df.sparkSession, None)
        fingerprint = df.agg(
            F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))
        ).first()
        return cls(
            df.sparkSession, f"{ledger_dir}/rows-{_digest(repr((*fingerprint, shape)))}"
        )

    def recall(
        self,
        cache_key: Any,
        fit_fn: Callable[[], Fit],
        save_fn: Callable[
            [Fit, Version], None
        ] = lambda result, version: version.write_note(result),
        load_fn: Callable[[Version], Fit] = Version.read_note,
    ) -> Fit:
        """Return the cached fit, or run ``fit_fn`` and save its result on a cache miss.

        ``repr(cache_key)`` must include all fit parameters. Results are saved as JSON by default.
        """
        if self.folder is None:
            return fit_fn()
        entry_dir = f"{self.folder}/fit-{_digest(repr(cache_key))}"
        if versions := list_versions(self.spark, entry_dir):
            return load_fn(versions[-1])
        result = fit_fn()
        with new_version(self.spark, entry_dir) as version:
            write_text(self.spark, version.path(DESCRIPTION_FILE), repr(cache_key))
            save_fn(result, version)
        return result

    def draft(self, cache_key: Any) -> FitCheckpoint:
        """Return the checkpoint for a fit. ``repr(cache_key)`` must include all fit parameters."""
        return FitCheckpoint(
            self.spark,
            self.folder and f"{self.folder}/draft-{_digest(repr(cache_key))}",
        )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]
