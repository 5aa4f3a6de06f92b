"""Deficit round-robin scheduling over token queues, with random access to any round.

Based on Shreedhar and Varghese, "Efficient fair queuing using deficit round robin" (1995). In every round each queue is
credited its quantum, emits as many whole tokens as its credit covers, and carries the deficit into the next round. The
quanta sum to one window and are reallocated whenever a queue is exhausted.

Within a *phase*, the interval between two reallocations, credit grows linearly. A table with one row per phase thus
lets any task compute the deficits at any round, without waiting for the tasks that process earlier rounds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Credit uses fixed-point units of 1/65,536 token, so that all tasks compute exactly the same schedule.
UNITS_PER_TOKEN = 1 << 16


class RoundRobin(NamedTuple):
    """A schedule: queue lengths in tokens, plus each phase's first round and per-queue quanta and cumulative credit."""

    lengths: np.ndarray
    first_rounds: np.ndarray
    quanta: np.ndarray
    credits: np.ndarray

    @classmethod
    def over(
        cls, lengths: Sequence[int], weights: Sequence[float], window: int
    ) -> "RoundRobin":
        """Schedule queues in proportion to their weights. Zero-weight queues start once all others are exhausted."""
        lengths = np.array(lengths, np.int64)
        weights = np.array(weights, float)
        first_rounds = [0]
        quanta = []
        credits = [np.zeros(len(lengths), np.int64)]
        while (is_active := credits[-1] < lengths * UNITS_PER_TOKEN).any():
            cum_weights = np.cumsum(
                is_active * (weights if weights[is_active].any() else lengths)
            )
            quantum = np.diff(
                np.rint(
                    cum_weights / cum_weights[-1] * window * UNITS_PER_TOKEN
                ).astype(np.int64),
                prepend=0,
            )
            credit_needed = (lengths * UNITS_PER_TOKEN - credits[-1])[quantum > 0]
            n_rounds = (-(-credit_needed // quantum[quantum > 0])).min()
            quanta.append(quantum)
            first_rounds.append(first_rounds[-1] + n_rounds)
            credits.append(credits[-1] + n_rounds * quantum)
        return cls(
            lengths,
            np.array(first_rounds),
            np.array([*quanta, 0 * lengths]),
            np.array(credits),
        )

    def rounds_of(self, queue_id: int, queue_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue offset is emitted."""
        credit_threshold = (queue_offsets + 1) * UNITS_PER_TOKEN - 1
        credits = self.credits[:, queue_id]
        quanta = self.quanta[:, queue_id]
        phase = np.searchsorted(credits, credit_threshold, side="right") - 1
        return (
            self.first_rounds[phase]
            + (credit_threshold - credits[phase]) // quanta[phase]
        )

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each given round, with one row per round."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[phase]
            + (rounds - self.first_rounds[phase])[:, None] * self.quanta[phase]
        )
        return np.minimum(credit // UNITS_PER_TOKEN, self.lengths)

    def output_positions(self, queue_id: int, queue_offsets: np.ndarray) -> np.ndarray:
        """Map token offsets in one queue to their positions in the interleaved output."""
        rounds = self.rounds_of(queue_id, queue_offsets)
        preceding_queue_tokens = self.sent_before(rounds + 1)[:, :queue_id].sum(axis=1)
        return (
            preceding_queue_tokens
            + queue_offsets
            + self.sent_before(rounds)[:, queue_id + 1 :].sum(axis=1)
        )
