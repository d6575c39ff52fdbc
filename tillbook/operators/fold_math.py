"""Floating-point arithmetic that ``tillbook.operators.fold`` runs on one slice of amounts.

Two properties of doubles allow a slice to be folded before its exact opening total is known:

* An amount that is not within rounding error of half a cent changes any total by its own value in rounded cents.
  Only the remaining, *ambiguous* amounts have to be added sequentially.
* 0.25 is a multiple of the spacing of doubles (ULP), so a total that is 25 cents higher rounds identically,
  as long as no intermediate value crosses a power of two. The results for 25 consecutive opening totals
  therefore determine the result for every opening total within a bounded distance (``reach``) of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

# One addition incurs five roundings with relative error 2**-53; the rest is a margin for shifted totals.
_ROUNDING_ERROR = 2.0**-50
_CENTS_PER_QUARTER = 25
_MAX_QUARTERS = 256


def add(total, amount):
    """Return ``total + amount`` in rounded cents. Accepts scalars or arrays."""
    return np.floor((total + amount) * 100 + 0.5)


def running_totals(amounts: np.ndarray, opening_cents: float | None) -> np.ndarray:
    """Return the running total after each amount.

    ``opening_cents`` is the total after the first amount, or None if that is the key's first and stays unrounded.
    """
    if opening_cents is None:
        if len(amounts) == 1:
            return amounts
        return np.concatenate(
            [amounts[:1], running_totals(amounts[1:], add(amounts[0], amounts[1]))]
        )
    remaining = amounts[1:]
    is_ambiguous, prefix_sums = _classify_amounts(
        remaining, _magnitude_bound(max_total_change(remaining), opening_cents)
    )
    base_cents = [opening_cents]
    for amount, prefix_sum in zip(
        remaining[is_ambiguous].tolist(), prefix_sums[is_ambiguous].tolist()
    ):
        base_cents.append(add((base_cents[-1] + prefix_sum) / 100, amount) - prefix_sum)
    return (
        np.concatenate(
            [
                [opening_cents],
                np.array(base_cents)[np.cumsum(is_ambiguous)] + prefix_sums,
            ]
        )
        / 100
    )


def compute_candidate_closings(
    chunks: Iterable[np.ndarray], guess: float, max_change: float
) -> tuple[np.ndarray, float]:
    """Return a slice's closing cents for one period of opening totals centred on ``guess``, and their ``reach``.

    ``reach`` bounds how many cents the results can be shifted by and remain exact. ``chunks`` holds the slice's
    amounts after the first, and ``max_change`` must be at least their combined ``max_total_change``.
    """
    magnitude = _magnitude_bound(max_change, guess)
    # Where adjacent doubles are a cent or more apart, the period spans several 25-cent steps.
    quarters = max(2 * math.ulp(1.5 * magnitude), 1)
    period = _CENTS_PER_QUARTER * int(quarters) if quarters <= _MAX_QUARTERS else 1
    candidates = guess + (np.arange(period) - period // 2)
    margin = magnitude / 2
    for amounts in chunks:
        is_ambiguous, prefix_sums = _classify_amounts(amounts, magnitude)
        bounds = np.empty((2, np.count_nonzero(is_ambiguous)))
        for step, (amount, prefix_sum) in enumerate(
            zip(amounts[is_ambiguous], prefix_sums[is_ambiguous])
        ):
            previous_cents = candidates + prefix_sum
            bounds[:, step] = previous_cents[0], previous_cents[-1]
            candidates = add(previous_cents / 100, amount) - prefix_sum
        candidates = candidates + prefix_sums[-1:].sum()

        totals = bounds / 100
        sums = totals + amounts[is_ambiguous]
        margin = min(
            margin,
            100 * _exponent_boundary_margin(totals),
            100 * _exponent_boundary_margin(sums),
            _exponent_boundary_margin(sums * 100),
            _exponent_boundary_margin(sums * 100 + 0.5),
        )
    return candidates, margin - period if period > 1 else 0.0


def max_total_change(amounts: np.ndarray) -> float:
    """Return an upper bound, in cents, on how much these amounts can change a total."""
    return float(100 * np.abs(amounts).sum() + len(amounts))


def resolve_closing_cents(
    opening_cents: float, guess: float, closings: list[float], reach: float
) -> tuple[float, bool]:
    """Return the closing cents for ``opening_cents`` from the candidate ``closings``, and whether they are exact."""
    if not (math.isfinite(opening_cents) and math.isfinite(guess)):
        return closings[0], bool(np.array_equal(opening_cents, guess, equal_nan=True))
    periods, index = divmod(
        int(opening_cents) - int(guess) + len(closings) // 2, len(closings)
    )
    shift = periods * len(closings)
    return closings[index] + shift, shift == 0 or abs(shift) < reach


def _magnitude_bound(max_change: float, opening_cents: float) -> float:
    """Return an upper bound, in cents, on all intermediate magnitudes when starting near ``opening_cents``."""
    return abs(opening_cents) + max_change + _CENTS_PER_QUARTER


def _classify_amounts(
    amounts: np.ndarray, magnitude: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ambiguous amounts and the prefix sums, in cents, of the unambiguous ones."""
    scaled = amounts * 100
    cents = np.floor(scaled + 0.5)
    is_unambiguous = np.abs(scaled - cents) < 0.5 - magnitude * _ROUNDING_ERROR
    return ~is_unambiguous, np.cumsum(np.where(is_unambiguous, cents, 0.0))


def _exponent_boundary_margin(ranges: np.ndarray) -> float:
    """Return the minimum distance from any range to a power of two or zero.

    ``ranges`` has one row of lower bounds and one row of upper bounds.
    """
    min_abs, max_abs = np.sort(np.abs(ranges), axis=0)
    power = np.ldexp(0.5, np.frexp(min_abs)[1])
    margins = np.where(
        np.sign(ranges).prod(axis=0) > 0,
        np.minimum(min_abs - power, 2 * power - max_abs),
        0.0,
    )
    return float(margins.min(initial=math.inf))
