"""Logistic mixing of bit predictors with an adaptive probability map, based on Mahoney's PAQ compressors (2005).

Each predictor outputs log-odds from the counts of zeros and ones seen after a context. The mixer's input matrix
has one column per binary decision, and one row per predictor followed by a constant bias row.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ordermart.llm.logistic import sigmoid
from ordermart.llm.texts import sizes_to_offsets

NUM_PREDICTORS = 5
NUM_INPUTS = NUM_PREDICTORS + 1
# A gate encodes the log2-bucketed count of the longest context and whether that context is deterministic.
CONFIDENCE_LEVELS = 16
NUM_GATES = 2 * CONFIDENCE_LEVELS
MAX_LOGIT = 14
MAP_CELLS = 2 * MAX_LOGIT + 1
ERROR_CELLS = NUM_GATES * NUM_INPUTS * (NUM_INPUTS + 1)
OUTCOME_CELLS = 4 * NUM_GATES * MAP_CELLS
PRIOR_PRECISION = 5.0
# Fraction of the precision carried over to the next step. It decays because earlier weights were less accurate.
FORGETTING_FACTOR = 0.2
MAP_PRIOR = 5.0


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (zeros + 0.05))


def select_gates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the gate (weight set index) for each decision, given the bit counts of its longest context."""
    level = np.minimum(np.frexp(zeros + ones)[1], CONFIDENCE_LEVELS - 1)
    return 2 * level.astype(np.int64) + (np.minimum(zeros, ones) > 0)


class Mixer(NamedTuple):
    """Gated mixer with weights and a precision matrix per gate, and a correction per gate and rounded logit."""

    weights: np.ndarray
    precision: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        weights = np.tile([0.8 / NUM_PREDICTORS] * NUM_PREDICTORS + [0], (NUM_GATES, 1))
        return cls(
            weights,
            np.zeros((NUM_GATES, NUM_INPUTS, NUM_INPUTS)),
            np.zeros(NUM_GATES * MAP_CELLS),
        )

    def _mix(
        self, inputs: np.ndarray, gates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = (
            (inputs * self.weights.T.astype(np.float32).take(gates, 1))
            .sum(axis=0)
            .clip(-MAX_LOGIT, MAX_LOGIT)
        )
        return (
            logits.astype(np.float64),
            gates * MAP_CELLS + np.rint(logits).astype(np.int64) + MAX_LOGIT,
        )

    def cost(
        self, inputs: np.ndarray, gates: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Return each decision's log loss in bits, after mixing and applying the probability map."""
        logits, map_indices = self._mix(inputs, gates)
        refined_logits = logits + self.corrections[map_indices]
        return np.log2(1 + np.exp((1 - 2 * bits) * refined_logits))

    def errors(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the approximate Hessian and negative gradient of the loss per gate, weighted by `counts`."""
        probs = sigmoid(self._mix(inputs, gates)[0])
        # Floor the curvature at the squared error so that a few confident mispredictions can't destabilize the weights.
        curvature = counts * np.maximum(probs * (1 - probs), np.square(bits - probs))
        order = np.argsort(gates.astype(np.uint8), kind="stable")
        sorted_inputs = inputs.take(order, 1).astype(np.float64)
        terms = np.vstack(
            [sorted_inputs * curvature[order], (counts * (bits - probs))[order]]
        )
        gate_ranges = pairwise(
            sizes_to_offsets(np.bincount(gates, minlength=NUM_GATES)).tolist()
        )
        return np.stack(
            [
                sorted_inputs[:, start:end] @ terms[:, start:end].T
                for start, end in gate_ranges
            ]
        )

    def stepped(self, derivatives: np.ndarray) -> "Mixer":
        """Return the mixer after one online Newton step, given the summed output of `errors()`."""
        derivatives = derivatives.reshape(NUM_GATES, NUM_INPUTS, NUM_INPUTS + 1)
        precision = FORGETTING_FACTOR * self.precision + derivatives[:, :, :-1]
        step = np.linalg.solve(
            precision + PRIOR_PRECISION * np.eye(NUM_INPUTS), derivatives[:, :, -1:]
        )[:, :, 0]
        return self._replace(weights=self.weights + step, precision=precision)

    def outcomes(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the observed and expected counts of zeros and ones for each gate and rounded logit."""
        logits, map_indices = self._mix(inputs, gates)
        outcome_weights = [1 - bits, bits, sigmoid(-logits), sigmoid(logits)]
        return np.stack(
            [
                np.bincount(map_indices, counts * weight, len(self.corrections))
                for weight in outcome_weights
            ]
        )

    def refined(self, outcomes: np.ndarray) -> "Mixer":
        """Return the mixer with a probability map that calibrates its logits against the summed `outcomes`."""
        zeros, ones, expected_zeros, expected_ones = outcomes.reshape(4, -1) + MAP_PRIOR
        return self._replace(
            corrections=np.log(ones / expected_ones) - np.log(zeros / expected_zeros)
        )
