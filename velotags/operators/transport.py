"""The cheapest way to carry goods from where there are too many to where they lack."""

from __future__ import annotations

import numpy as np

_FAR = 1 << 60


def cheapest_transport(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much to carry from each supplier (row) to each receiver (column), at the least total cost.

    All of the smaller side is carried. ``cost`` is a matrix of whole numbers, not below 0. Suppliers are
    served one by one, each along the cheapest ways still open, which may redirect what earlier ones sent.
    """
    if supply.sum() > demand.sum():
        return cheapest_transport(demand, supply, cost.T).T
    wanted, sent = demand.astype(np.int64), np.zeros(cost.shape, np.int64)
    # Costs less what their row and column are worth are never below 0, and 0 wherever something is sent.
    extra = cost.astype(np.int64)
    for supplier, amount in enumerate(supply.tolist()):
        while amount:
            amount -= _send(supplier, amount, wanted, sent, extra)
    return sent


def _send(supplier: int, amount: int, wanted: np.ndarray, sent: np.ndarray, extra: np.ndarray) -> int:
    """Send up to ``amount`` along the cheapest way from ``supplier`` to a receiver that wants more; return how much.

    Receivers are settled nearest first. One that has enough passes the way on to those who send to it.
    """
    rows, columns = sent.shape
    row_cost, row_from = np.full(rows, _FAR), np.full(rows, -1)
    row_cost[supplier] = 0
    column_cost, column_from = extra[supplier].copy(), np.full(columns, supplier)
    open_cost = column_cost.copy()  # out of reach once settled
    while True:
        column = int(open_cost.argmin())
        reached = open_cost[column]
        if wanted[column]:
            break
        open_cost[column] = _FAR
        senders = np.flatnonzero((sent[:, column] > 0) & (row_cost == _FAR))
        if len(senders):
            row_cost[senders], row_from[senders] = reached, column
            ways = extra[senders]
            nearest = ways.argmin(axis=0)
            ways = ways[nearest, np.arange(columns)] + reached
            cheaper = ways < column_cost
            column_cost[cheaper], column_from[cheaper] = ways[cheaper], senders[nearest[cheaper]]
            open_cost[cheaper] = ways[cheaper]
    extra -= np.maximum(reached - row_cost, 0)[:, None]
    extra += np.maximum(reached - column_cost, 0)

    last, row = column, int(column_from[column])
    more, less = [(row, column)], []
    while row != supplier:
        column = int(row_from[row])
        less.append((row, column))
        row = int(column_from[column])
        more.append((row, column))
    amount = min(amount, int(wanted[last]), *(int(sent[place]) for place in less))
    for place in more:
        sent[place] += amount
    for place in less:
        sent[place] -= amount
    wanted[last] -= amount
    return amount
