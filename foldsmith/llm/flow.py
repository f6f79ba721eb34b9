"""Minimum-cost flow for moving bytes from old shards to new ones, using successive shortest paths."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute the flow from each source to each sink, given integer unit costs.

    The flow routes all supply at minimum total cost without exceeding any sink's capacity.
    """
    remaining_supply = np.array(supplies, np.int64)
    remaining_capacity = np.array(capacities, np.int64)
    if remaining_supply.sum() > remaining_capacity.sum():
        raise ValueError(
            f"{remaining_supply.sum()} bytes don't fit into a capacity of {remaining_capacity.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while remaining_supply.any():
        sources, sinks = _find_augmenting_path(
            flow, costs, remaining_supply > 0, remaining_capacity > 0
        )
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(
            remaining_supply[sources[-1]],
            remaining_capacity[sinks[0]],
            *flow[reverse_edges],
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        remaining_supply[sources[-1]] -= bottleneck
        remaining_capacity[sinks[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and sinks on the cheapest augmenting path, in reverse order. It may cancel existing flow."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    while (
        is_closer := (forward := source_dist[:, None] + costs).min(axis=0) < sink_dist
    ).any():
        sink_dist[is_closer], prev_source[is_closer] = (
            forward.min(axis=0)[is_closer],
            forward.argmin(axis=0)[is_closer],
        )
        reverse = np.where(flow > 0, sink_dist - costs, np.inf)
        is_closer = reverse.min(axis=1) < source_dist
        source_dist[is_closer], prev_sink[is_closer] = (
            reverse.min(axis=1)[is_closer],
            reverse.argmin(axis=1)[is_closer],
        )
    sinks = [np.where(has_capacity, sink_dist, np.inf).argmin()]
    while (predecessor := prev_sink[prev_source[sinks[-1]]]) >= 0:
        sinks.append(predecessor)
    return prev_source[sinks], np.array(sinks)
