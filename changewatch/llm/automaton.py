"""Deterministic automata over small alphabets, run over many stretches of text at once.

An automaton is built from a nondeterministic one by subset construction and
then minimised into one transition array. :func:`trace` steps through thousands
of stretches side by side, so each text byte is looked at once and no Python
code runs for a single byte.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

import numpy as np


def determinise(start: frozenset, step: Callable[[frozenset, int], frozenset], symbols: int, output: Callable[[frozenset], Hashable]) -> tuple[np.ndarray, list]:
    """Subset construction: the transition array (state by symbol) and each state's output. State 0 is the start."""
    number = {start: 0}
    found = [start]
    rows = []
    for state in found:
        row = []
        for symbol in range(symbols):
            after = step(state, symbol)
            if after not in number:
                number[after] = len(found)
                found.append(after)
            row.append(number[after])
        rows.append(row)
    return np.array(rows, np.int32), [output(state) for state in found]


def minimise(moves: np.ndarray, outputs: list) -> tuple[np.ndarray, list]:
    """Merge states that no input tells apart: split classes by output and by where they lead until none splits."""
    names: dict = {}
    kind = np.array([names.setdefault(x, len(names)) for x in outputs])
    while True:
        rows = np.column_stack([kind, kind[moves]])
        _, first, finer = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if len(first) == kind.max() + 1:
            break
        kind = finer
    order = np.concatenate([[finer[0]], np.delete(np.arange(len(first)), finer[0])])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place[finer[moves[first[order]]]].astype(np.int32), [outputs[i] for i in first[order]]


def symbol_classes(sets: Iterable[frozenset[int]], size: int) -> np.ndarray:
    """Number the values below ``size`` so that those which are in the same ones of the sets share a number."""
    table = np.zeros((size, 0), bool)
    for one in set(sets):
        column = np.zeros((size, 1), bool)
        column[list(one)] = True
        table = np.hstack([table, column])
    return np.unique(table, axis=0, return_inverse=True)[1].reshape(-1).astype(np.uint8) if table.shape[1] else np.zeros(size, np.uint8)


def stretches(breaks: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Where to cut: at each text's start, and at the first break after every ``length`` symbols.

    A break is a position behind which the automaton is at its start, whatever
    came before.
    """
    if not len(breaks):
        return np.unique(bounds)
    wanted = np.searchsorted(breaks, np.arange(0, int(bounds[-1]), length))
    return np.unique(np.concatenate([bounds, breaks[wanted[wanted < len(breaks)]]]))


def trace(moves: np.ndarray, symbols: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The state after each symbol, starting at state 0 at each cut. The last cut is the end."""
    size = np.diff(cuts)
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    at, size = cuts[:-1][order], size[order]
    out = np.empty(len(symbols), np.int32)
    if not len(at):
        return out
    flat, width = moves.reshape(-1), moves.shape[1]
    running = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), "right")
    state = np.zeros(len(at), np.int32)
    for count in running.tolist():
        at, state = at[:count], state[:count]
        state = flat[state * width + symbols[at]]
        out[at] = state
        at = at + 1
    return out
