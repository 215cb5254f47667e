"""BagMinHash signatures (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).

Weights are discretised into integer levels. Each (element, level) pair has its own unit-rate
Poisson process, whose points are randomly assigned to signature components. A component holds the
earliest arrival time from any level up to an element's weight, so the probability that two bags
match on a component equals their weighted Jaccard similarity.

Rather than iterating over levels, a process covers a range of them at their combined rate, and is
split in half only when its next point is early enough to affect the signature. The cost is about
one draw per element plus ``m log m`` per bag, instead of ``m`` per element. The computation is
vectorised across all bags in a batch.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.shingles import ShingleBags
from tillhouse.llm.words import splitmix64_advance, splitmix64_finalise

# Target number of points per step. When few processes remain, each draws several at once.
_POINTS_PER_STEP = 8192


class _Processes(NamedTuple):
    """Poisson processes over the ``width`` levels above ``low``, with their next arrival times."""

    owner: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _concat_processes(*parts: _Processes) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _exponential_variates(draws: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to unit-rate exponential variates."""
    return -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)


def compute_signatures(bags: ShingleBags, n_components: int) -> np.ndarray:
    """Return a signature of ``n_components`` values per bag, independent of the other bags."""
    minima = np.full((bags.n_texts, n_components), np.inf)
    time_per_round = n_components / bags.sizes()
    horizon = time_per_round * (np.log(n_components) + 1.5)
    processes = _init_root_processes(bags)
    while len(processes.time):
        processes = _advance_processes(horizon, processes, minima)
        unfinished = minima.max(1) > horizon
        processes = processes.where(unfinished[processes.owner])
        horizon += 2 * time_per_round
    # Cast to float32 to mask platform-dependent rounding differences in the logarithm.
    return minima.astype(np.float32)


def _init_root_processes(bags: ShingleBags) -> _Processes:
    """Create a process per level range (0, 1], (1, 2], (2, 4], ... up to each element's weight."""
    parts = []
    low = 0
    indices = np.arange(len(bags.weight))
    while len(indices := indices[bags.weight[indices] > low]):
        width = max(low, 1)
        seed = splitmix64_finalise(splitmix64_advance(bags.shingle[indices], low + 1))
        levels = np.full(len(indices), low), np.full(len(indices), width)
        time = _exponential_variates(seed) / width
        parts.append(
            _Processes(bags.owner[indices], bags.weight[indices], *levels, seed, time)
        )
        low += width
    return _concat_processes(*parts)


def _advance_processes(
    horizon: np.ndarray, processes: _Processes, minima: np.ndarray
) -> _Processes:
    """Record all points up to each bag's time horizon and return the updated processes."""
    leaves = []
    while len(processes.time):
        needs_split = (processes.width > 1) & (
            processes.time <= horizon[processes.owner]
        )
        leaves.append(processes.where(~needs_split))
        processes = _split_processes(processes.where(needs_split))
    processes = _concat_processes(*leaves)
    active = np.arange(len(processes.time))
    while len(
        active := active[processes.time[active] <= horizon[processes.owner[active]]]
    ):
        _record_points(processes, active, minima)
    return processes


def _split_processes(parents: _Processes) -> _Processes:
    """Bisect each range. A random half inherits the pending point; the other draws a new one."""
    draw = splitmix64_finalise(splitmix64_advance(parents.seed, 1))
    half_width = parents.width // 2
    is_upper = (draw & np.uint64(1)).view(np.int64)
    inherited = parents._replace(
        low=parents.low + is_upper * half_width,
        seed=splitmix64_finalise(splitmix64_advance(draw, 1)),
    )
    resampled = parents._replace(
        low=parents.low + (1 - is_upper) * half_width,
        seed=splitmix64_finalise(splitmix64_advance(draw, 2)),
        time=parents.time + _exponential_variates(draw) / half_width,
    )
    children = _concat_processes(
        inherited._replace(width=half_width), resampled._replace(width=half_width)
    )
    return children.where(children.low < children.weight)


def _record_points(
    processes: _Processes, active: np.ndarray, minima: np.ndarray
) -> None:
    """Advance the ``active`` single-level processes in place, recording points in ``minima``."""
    n_components = minima.shape[1]
    n_points = np.clip(_POINTS_PER_STEP // len(active), 1, n_components)
    states = splitmix64_advance(
        processes.seed[active, None], np.arange(1, n_points + 1)
    )
    draws = splitmix64_finalise(states)
    times = np.hstack(
        [processes.time[active, None], _exponential_variates(draws)]
    ).cumsum(1)
    component = ((draws & np.uint64(2**24 - 1)).view(np.int64) * n_components) >> 24
    flat_indices = processes.owner[active, None] * n_components + component
    np.minimum.at(minima.reshape(-1), flat_indices.ravel(), times[:, :-1].ravel())
    processes.seed[active], processes.time[active] = states[:, -1], times[:, -1]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each with its position."""
    bits = signatures.view(np.uint32).astype(np.uint64)
    salted_bits = splitmix64_advance(bits, np.arange(signatures.shape[1]))
    return (
        splitmix64_finalise(salted_bits)
        .reshape(len(signatures), n_bands, -1)
        .sum(2)
        .view(np.int64)
    )
