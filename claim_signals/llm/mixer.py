"""Bit predictions by hashed contexts, combined by gated weights that are learned online."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CELLS = 24


class Mixer:
    """Counts of the bits seen by predictor and slot, the predictors' weights by gate, and the rates observed by gate and mixed probability.

    A bit's gate is the number of predictors that have seen its context.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, rates: np.ndarray | None = None):
        predictors = len(counts)
        self.counts = counts  # by predictor, slot and value of the bit
        self.odds: np.ndarray | None = None
        self.weights = np.full((predictors + 1, predictors), 1 / predictors, np.float32) if weights is None else weights.astype(np.float32)
        self.rates = np.zeros(((predictors + 1) * CELLS, 2)) if rates is None else rates

    @staticmethod
    def _log_odds(counts: np.ndarray) -> np.ndarray:
        """The log odds of a 1 after the given counts; 0 only where nothing was seen."""
        odds = np.log((counts[..., 1] + np.float32(0.05)) / (counts[..., 0] + np.float32(0.05)))
        return np.where((odds == 0) & (counts[..., 0] > 0), np.float32(1e-6), odds)

    def mixed(self, odds: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed log odds of a 1, and its cell in the table of rates."""
        total = sum(w.take(gate) * line for w, line in zip(self.weights.T.copy(), odds)).clip(-11.9, 11.9)
        return total, gate * CELLS + ((total + np.float32(12)) * np.float32(CELLS / 24)).astype(np.int64)

    def learn(self, slots: Sequence[np.ndarray], values: np.ndarray, counted: bool, rate: float = 0.5) -> None:
        """Predict bits, then correct the weights by the errors.

        Where the counts hold these bits already (``counted``), each is
        predicted without itself; else the bits are counted afterwards.
        """
        odds, gate = [], np.zeros(len(values), np.int64)
        for c, s in zip(self.counts, slots):
            seen = c.view(np.int64)[:, 0].take(s).view(np.int32).reshape(-1, 2)
            zeros, ones = seen[:, 0], seen[:, 1]
            if counted:
                zeros, ones = np.maximum(zeros - (values == 0), 0), np.maximum(ones - values, 0).astype(np.int32)
            gate += (zeros | ones) != 0
            odds.append(np.log((ones.astype(np.float32) + np.float32(0.05)) / (zeros.astype(np.float32) + np.float32(0.05))))
        total, cell = self.mixed(odds, gate)
        by_value = np.bincount(cell * 2 + values, minlength=2 * len(self.rates)).reshape(-1, 2)
        self.rates += np.stack([by_value[:, 1], by_value.sum(axis=1)], axis=1)
        error = values.astype(np.float32) - 1 / (1 + np.exp(-total))
        many = np.maximum(1, np.bincount(gate, minlength=len(self.weights)))
        for i, line in enumerate(odds):
            self.weights[:, i] += rate * np.bincount(gate, error * line, len(self.weights)) / many
        if not counted:
            for c, s in zip(self.counts, slots):
                np.add.at(c.reshape(-1), s * 2 + values, np.int32(1))

    def prepare(self) -> None:
        """Turn the counts into odds, once."""
        if self.odds is None:
            self.odds = np.stack([self._log_odds(c.astype(np.float32)) for c in self.counts])

    def log10(self, slots: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
        """The log10 probability of each bit."""
        self.prepare()
        odds = [o.take(s) for o, s in zip(self.odds, slots)]
        total, cell = self.mixed(odds, sum((o != 0).astype(np.int64) for o in odds))
        p = 1 / (1 + np.exp(np.where(values == 1, -total, total)))  # of the value that came
        ones, seen = self.rates.T
        kept = (0.5 + 1 / (seen + 2)).astype(np.float32)
        observed = (np.stack([seen - ones, ones], axis=1) / (2 * seen + 4)[:, None]).astype(np.float32).ravel()
        return np.log10(p * kept.take(cell) + observed.take(cell * 2 + values))

    def __getstate__(self) -> dict:
        """What tasks need: counts only where they are not yet turned into odds."""
        return self.__dict__ | ({} if self.odds is None else {"counts": None})
