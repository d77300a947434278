"""Weighted budget allocation with caps: fractional shares, and integer seats by the Sainte-Laguë method."""

import numpy as np


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each share and redistributing the excess.

    The shares sum to less than the budget only if every party with a positive weight is at its cap.
    """
    positive_idx = np.flatnonzero(weights > 0)
    order = positive_idx[
        np.argsort(caps[positive_idx] / weights[positive_idx], kind="stable")
    ]
    # Allocation per unit of weight, assuming all earlier parties (which saturate first) are at their caps.
    rates = (budget - (np.cumsum(caps[order]) - caps[order])) / np.cumsum(
        weights[order][::-1]
    )[::-1]
    return np.minimum(weights * rates.max(initial=0), caps)


def sainte_lague(weights: np.ndarray, caps: np.ndarray, n_seats: int) -> np.ndarray:
    """Allocate seats to parties by the highest quotients weight / 1, weight / 3, weight / 5 and so on.

    No party exceeds its cap, zero-weight parties get no seats, and ties go to the earlier party. Increasing
    ``n_seats`` never reduces a party's allocation. Running time is independent of the number of seats.
    """
    caps = np.where(weights > 0, caps, 0)
    # Rounding the fractional shares selects exactly the quotients above some divisor, and changes each share by
    # at most half a seat. So two seat totals bound the result, and only the quotients in between need sorting.
    lower, upper = (
        np.floor(
            allocate_capped_shares(weights, caps, max(n_seats + slack, 0)) + 0.5
        ).astype(np.int64)
        for slack in (-len(weights), len(weights))
    )
    lower = np.maximum(lower - 1, 0)
    upper = np.minimum(upper + 1, caps)
    party = np.repeat(np.arange(len(weights)), upper - lower)
    seat = np.arange(len(party)) - (np.cumsum(upper - lower) - upper)[party]
    winners = party[
        np.argsort(-weights[party] / (2 * seat + 1), kind="stable")[
            : n_seats - lower.sum()
        ]
    ]
    return lower + np.bincount(winners, minlength=len(weights))
