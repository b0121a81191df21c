"""Variance thresholds and the defaults used by the standard searches."""

import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

_COMPARISONS = {"at_most": operator.le, "below": operator.lt, "above": operator.gt}


@dataclass(frozen=True)
class Threshold:
    """A bound on a score. ``at_most`` includes ``tau``; ``below`` and ``above`` are strict."""

    mode: str
    tau: float

    def __post_init__(self) -> None:
        if self.mode not in _COMPARISONS:
            raise ValueError(
                f"mode must be one of {sorted(_COMPARISONS)}, not {self.mode!r}"
            )
        if not isinstance(self.tau, int | float) or math.isnan(self.tau):
            raise ValueError(f"tau must be a number, not {self.tau!r}")

    def passes(self, score):
        """Compare a number, a NumPy array or a Spark column with the threshold."""
        return _COMPARISONS[self.mode](score, self.tau)

    def may_pass(self, min_score, max_score):
        """Return whether any score in ``[min_score, max_score]`` passes."""
        return self.passes(max_score if self.mode == "above" else min_score)

    def must_pass(self, min_score, max_score):
        """Return whether every score in ``[min_score, max_score]`` passes."""
        return self.passes(min_score if self.mode == "above" else max_score)


def at_most(tau: float) -> Threshold:
    """Return the inclusive upper bound ``score <= tau``."""
    return Threshold("at_most", tau)


def below(tau: float) -> Threshold:
    """Return the strict upper bound ``score < tau``."""
    return Threshold("below", tau)


def above(tau: float) -> Threshold:
    """Return the strict lower bound ``score > tau``."""
    return Threshold("above", tau)


def tau_field_ddl(taus: Iterable[float]) -> str:
    """Return the DDL for a ``tau`` column: int if all values are 32-bit integers, else double."""
    fits_int32 = all(isinstance(tau, int) and abs(tau) < 2**31 for tau in taus)
    return "tau int" if fits_int32 else "tau double"


def sort_tightest_first(thresholds: Sequence[Threshold]) -> list[Threshold]:
    """Sort thresholds of the same mode from most to least restrictive."""
    if len({threshold.mode for threshold in thresholds}) != 1:
        raise ValueError("expected one or more thresholds of the same mode")
    descending = thresholds[0].mode == "above"
    return sorted(thresholds, key=operator.attrgetter("tau"), reverse=descending)


def get_loosest_threshold(thresholds: Sequence[Threshold]) -> Threshold:
    """Return the least restrictive threshold, whose matches include those of all the others."""
    return sort_tightest_first(thresholds)[-1]


# Maximum variance at which a combined load is considered flat.
FLAT_TAU = 410

# Default thresholds for the exact search and for the low- and high-variance sketch searches.
FLAT_THRESHOLDS = tuple(at_most(tau) for tau in (20, 50, 310, 360, 410))
CALM_THRESHOLDS = (below(400),)
VOLATILE_THRESHOLDS = (above(200_000), above(1_000_000))
