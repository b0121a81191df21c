"""Deficit round-robin scheduling over token queues, resumable at any window.

See Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin", 1996.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class RoundRobin:
    """Scheduler that fills windows from queues of ``totals`` tokens in proportion to ``weights``.

    Weights must be positive. An exhausted queue's share is redistributed to the others. Windows are
    grouped into *segments* of ``stretch_windows``, which can be filled independently: a queue's
    offset and deficit at the start of a segment can be derived from the totals alone.

    A *light* queue is credited fewer than ``min_run`` tokens per window. It accumulates credit and
    emits a full run at once, truncated only by the end of a window or of its quota for the segment.
    """

    totals: np.ndarray
    weights: np.ndarray
    window: int
    stretch_windows: int
    min_run: int = 1
    _marks: dict = field(default_factory=dict, repr=False)

    @property
    def stretches(self) -> int:
        """Number of segments needed to hold all tokens."""
        return -(-int(self.totals.sum()) // (self.window * self.stretch_windows))

    def cut(self, queue: int, start: int, stop: int) -> tuple[int, np.ndarray]:
        """Return the segment containing a queue's token ``start``, and segment offsets in the queue.

        The offsets run from the start of that segment to the first boundary at or after ``stop``.
        """

        def get_start_offset(segment: int) -> int:
            return self._sent(segment, queue)

        segments = range(self.stretches)
        first, last = (
            bisect_right(segments, offset, key=get_start_offset)
            for offset in (start, stop - 1)
        )
        return first - 1, np.array(
            [get_start_offset(segment) for segment in range(first - 1, last + 1)]
        )

    def fill(self, segment: int) -> np.ndarray:
        """Return a segment's token counts by window (row) and queue (column)."""
        return np.array(list(self.windows(segment)))

    def windows(self, segment: int) -> Iterator[np.ndarray]:
        """Yield the rows of `fill` lazily, avoiding a large matrix when there are many queues."""
        queues = np.arange(len(self.totals))
        sent = self._sent(segment, queues)
        end_offsets = self._sent(segment + 1, queues)
        get_fair_shares = self._fair_parts(queues)
        targets = get_fair_shares(sent.sum())
        while capacity := min(self.window, (end_offsets - sent).sum()):
            prev_targets = targets
            targets = get_fair_shares(sent.sum() + capacity)
            deficits = targets - sent
            remaining = end_offsets - sent
            allocation = np.zeros_like(sent)
            is_heavy = np.maximum(np.rint(targets - prev_targets), 1) >= self.min_run
            if remaining[~is_heavy].any():
                min_tokens = capacity - remaining[is_heavy].sum()
                allocation[~is_heavy] = self._whole_runs(
                    deficits[~is_heavy], remaining[~is_heavy], min_tokens, capacity
                )
            allocation[is_heavy] = _allocate_tokens(
                deficits[is_heavy], remaining[is_heavy], capacity - allocation.sum()
            )
            sent += allocation
            yield allocation

    def _whole_runs(
        self,
        deficits: np.ndarray,
        remaining: np.ndarray,
        min_tokens: int,
        max_tokens: int,
    ) -> np.ndarray:
        """Allocate the light queues' combined deficit in runs, largest deficit first."""
        order = np.argsort(-deficits, kind="stable")
        runs = np.where(remaining < 2 * self.min_run, remaining, self.min_run)[order]
        num_tokens = min(
            max(runs[runs.cumsum() - runs / 2 <= deficits.sum()].sum(), min_tokens),
            max_tokens,
        )
        if num_tokens > runs.sum():
            runs = remaining[order]
        allocation = np.empty_like(remaining)
        allocation[order] = (num_tokens - runs.cumsum() + runs).clip(0, runs)
        return allocation

    @cached_property
    def _quanta(self) -> np.ndarray:
        """Credit per round for each queue, never more than one token."""
        return self.weights / self.weights.max() / 2

    @cached_property
    def _bands(self) -> np.ndarray:
        """Weight band of each queue. Bands span a factor of two and are numbered heaviest first."""
        return np.unique(np.floor(-np.log2(self._quanta)), return_inverse=True)[1]

    def _fair_parts(self, queues: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a function that splits a token count into fractional fair shares per queue."""
        totals = self.totals[queues]
        quanta = self._quanta[queues]
        order = np.argsort(totals / quanta, kind="stable")
        drained = totals[order].cumsum() - totals[order]
        rates = quanta[order][::-1].cumsum()[::-1]
        return lambda num_tokens: np.minimum(
            ((num_tokens - drained) / rates).max() * quanta, totals
        )

    def _earned(self, rounds: np.ndarray | int, queues: np.ndarray | int) -> np.ndarray:
        return np.minimum(rounds * self._quanta[queues], self.totals[queues]).astype(
            np.int64
        )

    def _sent(self, segment: int, queues: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens each of ``queues`` has sent before ``segment``."""
        if segment not in self._marks:
            self._marks[segment] = self._after(
                segment * self.stretch_windows * self.window
            )
        rounds, last_served = self._marks[segment][self._bands[queues]].T
        return self._earned(rounds + (queues <= last_served), queues)

    def _after(self, num_tokens: int) -> np.ndarray:
        """Return each band's `_replay` state after sending its fair share of ``num_tokens``.

        If all queues were replayed together, a heavy queue would absorb the fractional shares of
        all the light ones.
        """
        num_tokens = min(num_tokens, int(self.totals.sum()))
        band_states = []
        for band in range(self._bands.max() + 1):
            queues = np.flatnonzero(self._bands >= band)
            in_band = self._bands[queues] == band
            band_tokens = round(self._fair_parts(queues)(num_tokens)[in_band].sum())
            band_states.append(self._replay(queues[in_band], band_tokens))
            num_tokens -= band_tokens
        return np.array(band_states)

    def _replay(self, queues: np.ndarray, num_tokens: int) -> tuple[int, int]:
        """Return the full rounds to send ``num_tokens``, and the last queue served after them."""
        rounds = range(int((self.totals[queues] / self._quanta[queues]).max()) + 2)
        full_rounds = (
            bisect_right(
                rounds, num_tokens, key=lambda r: self._earned(r, queues).sum()
            )
            - 1
        )
        sent = self._earned(full_rounds, queues)
        ready_queues = queues[self._earned(full_rounds + 1, queues) > sent]
        return full_rounds, ready_queues[: num_tokens - sent.sum()].max(initial=-1)


def _allocate_tokens(
    deficits: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Split ``capacity`` into integer token counts as close as possible to the queues' deficits."""
    deficits = deficits + (capacity - deficits.sum()) / max(len(deficits), 1)
    allocation = deficits.astype(np.int64).clip(0, remaining)
    # Under capacity, the queues with the largest remainders each borrow a token from the next
    # window. Over capacity, those with the smallest each defer one.
    while shortfall := capacity - allocation.sum():
        step = np.sign(shortfall)
        eligible = np.flatnonzero(
            allocation < remaining if shortfall > 0 else allocation
        )
        order = np.argsort(step * (allocation - deficits)[eligible], kind="stable")
        allocation[eligible[order[: abs(shortfall)]]] += step
    return allocation
