"""The best single transfer for many squads at once, as array arithmetic inside one task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.game import MIN_STARTERS, MAX_PER_TEAM, MAX_STARTERS, STARTERS


class Market(NamedTuple):
    """A gameweek's players as parallel arrays. The last one, `nobody`, pads short squads."""

    ids: np.ndarray
    position: np.ndarray
    team: np.ndarray
    cost: np.ndarray
    tradable: np.ndarray
    expected: np.ndarray

    @classmethod
    def of(cls, players: pa.Table, also_held: np.ndarray) -> Market:
        """Held players that `players` doesn't list get a place but neither score nor trade."""
        ids = np.union1d(players["id"], also_held)
        listed = np.searchsorted(ids, players["id"])

        def spread(values: np.ndarray, otherwise: int) -> np.ndarray:
            column = np.full((len(ids) + 1, *values.shape[1:]), otherwise, values.dtype)
            column[listed] = values
            return column

        position = players["position"].fill_null(0).to_numpy()
        cost = players["now_cost"].fill_null(0).to_numpy()
        teams = players["team_id"].combine_chunks().dictionary_encode().indices
        expected = players["expected"].combine_chunks().flatten().to_numpy()
        return cls(
            ids=np.append(ids, 0),
            position=spread(position, 0),
            team=spread(teams.fill_null(-1).to_numpy(), -1),
            cost=spread(cost, 0),
            tradable=spread((position > 0) & (cost > 0), False),
            expected=spread(expected.reshape(len(players), -1), 0),
        )

    @property
    def nobody(self) -> int:
        """The place that stands for an empty slot."""
        return len(self.ids) - 1

    def places_of(self, held: pa.ListArray) -> np.ndarray:
        """Lists of ids as a matrix of places, with one row per squad."""
        sizes = held.value_lengths().to_numpy()
        places = np.full((len(held), max(sizes.max(), STARTERS)), self.nobody)
        filled = np.arange(places.shape[1]) < sizes[:, None]
        places[filled] = np.searchsorted(self.ids[:-1], held.flatten().to_numpy())
        return np.sort(places, axis=1)

    def ids_at(self, places: np.ndarray) -> pa.ListArray:
        """A matrix of places as lists of ids again."""
        filled = places != self.nobody
        bounds = np.append(0, filled.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, self.ids[places[filled]])


def find_best_transfers(
    market: Market, places: np.ndarray, bank: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per squad: the slot to sell, the place to buy, and whether that gains anything.

    Each slot is offered the most promising player it can afford. The offers are then compared by
    what the whole line-up would score from `step` on, so a better substitute earns nothing.
    """
    expected = market.expected[:, step:]
    by_promise = np.argsort(-expected.sum(axis=1), kind="stable")
    allowed = _get_valid_swap_mask(market, places, bank)[:, :, by_promise]
    offers = np.where(allowed.any(axis=2), by_promise[allowed.argmax(axis=2)], places)

    squads, slots = places.shape
    swapped = np.where(np.eye(slots, dtype=bool), offers[:, None], places[:, None])
    swapped = swapped.reshape(squads * slots, slots)
    as_is = _compute_lineup_points(market.position[places], expected[places])
    gains = _compute_lineup_points(market.position[swapped], expected[swapped]).reshape(
        squads, slots
    )
    gains -= as_is[:, None]
    best = gains.argmax(axis=1)
    return best, offers[np.arange(squads), best], gains.max(axis=1) > 1e-9


def _get_valid_swap_mask(
    market: Market, places: np.ndarray, bank: np.ndarray
) -> np.ndarray:
    """Per squad, slot and player on the market, whether the rules allow that swap."""
    squad = np.arange(len(places))[:, None]
    free = np.tile(market.tradable, (len(places), 1))
    free[squad, places] = False
    teammate = (market.team[places, None] == market.team) & (market.team >= 0)
    teammates_left = teammate.sum(axis=1, keepdims=True, dtype=np.int16) - teammate
    return (
        market.tradable[places, None]
        & free[:, None]
        & (market.position[places, None] == market.position)
        & (market.cost <= (market.cost[places] + bank[:, None])[:, :, None])
        & (teammates_left < MAX_PER_TEAM)
    )


def _compute_lineup_points(position: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Per squad, the points of its best eleven and captain, summed over the gameweeks."""
    depth_chart, compulsory = [], []
    for wanted, most in MAX_STARTERS.items():
        in_position = np.where((position == wanted)[:, :, None], expected, -np.inf)
        depth_chart.append(-np.sort(-in_position, axis=1)[:, :most])
        compulsory.extend(depth < MIN_STARTERS[wanted] for depth in range(most))
    points = np.concatenate(depth_chart, axis=1)
    claim = np.where(
        np.array(compulsory)[:, None] & np.isfinite(points), np.inf, points
    )
    eleven = np.take_along_axis(
        points, np.argsort(-claim, axis=1)[:, :STARTERS], axis=1
    )
    eleven = np.where(np.isfinite(eleven), eleven, 0)
    return (eleven.sum(axis=1) + eleven.max(axis=1)).sum(axis=1)
