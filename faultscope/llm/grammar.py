"""A text as a run-length grammar, built by recompression, that tells how far two places agree.

The text is compressed in turns. A block step replaces every run of one symbol
by a single symbol; a pair step splits the symbols into left and right ones and
joins each left symbol with a right one that follows it. What a step does to a
symbol depends on its direct neighbours only, so equal stretches of text become
equal symbols but for their edges. Steps end when no symbol occurs twice.

To compare two places, both climb the levels as long as they agree, matching at
most one symbol or run on each level, and then descend to the first difference.
All queries of a call take these steps together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


@dataclass
class Level:
    symbols: np.ndarray
    above: np.ndarray | None = None  # index of the symbol one level up that holds this one
    starts: np.ndarray | None = None  # for each symbol one level up, its first one here; then the length of this level
    by_blocks: bool = False


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where both arrays are."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


class Grammar:
    """Grammar of ``text``, an array of integers whose last one occurs nowhere else."""

    def __init__(self, text: np.ndarray) -> None:
        symbols = np.unique(text, return_inverse=True)[1]
        self.levels = [Level(symbols)]
        step = 0
        while len(symbols) > symbols.max() + 1:
            level, step = self.levels[-1], step + 1
            level.by_blocks = step % 2 == 1
            starts = np.ones(len(symbols), dtype=bool)
            if level.by_blocks:
                starts[1:] = symbols[1:] != symbols[:-1]
            else:
                left = ((symbols + step).astype(np.uint64) * SPREAD * np.uint64(2 * step + 1)) >> np.uint64(63) == 1
                starts[1:] = ~(left[:-1] & ~left[1:])
            level.starts = np.append(np.flatnonzero(starts), len(symbols))
            level.above = np.cumsum(starts) - 1
            first, sizes = level.starts[:-1], np.diff(level.starts)
            second = sizes if level.by_blocks else np.where(sizes == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
            symbols = _names(symbols[first], second)
            self.levels.append(Level(symbols))

    def _run_left(self, level: Level, at: np.ndarray) -> np.ndarray:
        """How many symbols of its run follow from ``at`` on, itself included."""
        return level.starts[level.above[at] + 1] - at

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places ``a`` and ``b`` on; no place is compared with itself."""
        at_a, at_b = a.copy(), b.copy()
        top = len(self.levels) - 1
        turned = np.full(len(a), top)
        climbing = np.arange(len(a))
        for depth, level in enumerate(self.levels[:-1]):
            x, y = at_a[climbing], at_b[climbing]
            inside = (level.starts[level.above[x]] != x) | (level.starts[level.above[y]] != y)
            same = level.symbols[x] == level.symbols[y]
            go_on = ~inside | same
            step = np.zeros(len(x), dtype=x.dtype)
            if level.by_blocks:
                checked = np.flatnonzero(inside & same)
                run_x, run_y = self._run_left(level, x[checked]), self._run_left(level, y[checked])
                step[checked] = np.minimum(run_x, run_y)
                go_on[checked] = run_x == run_y
            else:
                step[inside & same] = 1
            x, y = x + step, y + step
            at_a[climbing], at_b[climbing] = x, y
            turned[climbing[~go_on]] = depth
            climbing = climbing[go_on]
            at_a[climbing], at_b[climbing] = level.above[at_a[climbing]], level.above[at_b[climbing]]
        for depth in range(top - 1, -1, -1):
            level = self.levels[depth]
            falling = np.flatnonzero(turned > depth)
            x, y = level.starts[at_a[falling]], level.starts[at_b[falling]]
            same = level.symbols[x] == level.symbols[y]
            step = np.where(same, np.minimum(self._run_left(level, x), self._run_left(level, y)), 0) if level.by_blocks else same.astype(x.dtype)
            at_a[falling], at_b[falling] = x + step, y + step
        return at_a - a
