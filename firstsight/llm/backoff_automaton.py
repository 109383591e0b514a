"""An n-gram model as a weighted automaton with failure arcs.

See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT_STATE = 0
# Tokens per lane. Lanes advance in lockstep, so each step is one vectorized operation.
LANE = 64


@dataclass(frozen=True)
class BackoffAutomaton:
    """Backoff automaton whose states are contexts of at most ``memory`` tokens. The root is the empty context.

    Arcs are keyed by ``state * label_count + label``. A state with no arc for a label follows its failure arc, which
    drops the oldest context token, and retries. The root has an arc for every label. ``start_label`` marks the start
    of a text: it transitions from any state to ``start_state`` with zero weight.
    """

    memory: int
    label_count: int
    start_label: int
    start_state: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and the summed weights of the arcs taken."""
        is_start = labels == self.start_label
        states, weights = np.where(is_start, self.start_state, states), np.zeros(
            len(states)
        )
        pending = np.flatnonzero(~is_start)
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.label_count + labels[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        Each lane first consumes the preceding ``memory`` labels, so it starts in the previous lane's final state.
        """
        num_lanes = -(-len(labels) // LANE)
        padded = np.pad(
            labels,
            (self.memory, num_lanes * LANE - len(labels)),
            constant_values=self.start_label,
        )
        states = np.full(num_lanes, ROOT_STATE)
        weights = np.empty((self.memory + LANE, num_lanes))
        for step in range(self.memory + LANE):
            states, weights[step] = self.step(states, padded[step::LANE][:num_lanes])
        return weights[self.memory :].T.ravel()[: len(labels)]
