"""A recurrent labeller of page blocks: bidirectional LSTM in numpy.

A page is a sequence of vectors, one per text block.  One LSTM reads them from
the top, one from the bottom, and a logistic unit on both states says whether
the block belongs to the main text, so each decision uses the whole page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """``inputs`` (2 directions, features, 4 gates x units), ``states``
    (2, units, 4 x units), ``biases`` (2, 4 x units), ``out`` (2 x units + 1)."""

    inputs: np.ndarray
    states: np.ndarray
    biases: np.ndarray
    out: np.ndarray

    @classmethod
    def untrained(cls, features: int, units: int, rng: np.random.Generator) -> BlockLabeller:
        scale = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        biases = np.zeros((2, 4 * units), dtype=np.float32)
        biases[:, units:2 * units] = 1  # forget gates start open
        return cls(scale(2, features, 4 * units, by=0.1), scale(2, units, 4 * units, by=0.2), biases,
                   scale(2 * units + 1, by=0.1))

    def _run(self, x: np.ndarray, mask: np.ndarray, way: int) -> list[tuple]:
        """Steps of one direction over padded pages (pages, blocks, features)."""
        units = self.states.shape[1]
        h = c = np.zeros((len(x), units), dtype=np.float32)
        drive, steps = x @ self.inputs[way] + self.biases[way], []
        for t in range(x.shape[1]) if way == 0 else reversed(range(x.shape[1])):
            gates = drive[:, t] + h @ self.states[way]
            i, f, o = (_sigmoid(gates[:, k * units:(k + 1) * units]) for k in range(3))
            g, on = np.tanh(gates[:, 3 * units:]), mask[:, t, None]
            c_new = np.where(on, f * c + i * g, c)
            steps.append((t, h, c, i, f, o, g, c_new, on))
            h, c = np.where(on, o * np.tanh(c_new), h), c_new
        return steps

    def _both(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list[list[tuple]]]:
        units = self.states.shape[1]
        hidden, runs = np.ones((*mask.shape, 2 * units + 1), dtype=np.float32), []
        for way in (0, 1):
            runs.append(self._run(x, mask, way))
            for t, _, _, _, _, o, _, c, _ in runs[way]:
                hidden[:, t, way * units:(way + 1) * units] = o * np.tanh(c)
        return hidden, runs

    def label(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of main text for each block of padded pages."""
        return _sigmoid(self._both(x, mask)[0] @ self.out)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        units = self.states.shape[1]
        hidden, runs = self._both(x, mask)
        error = np.where(mask, _sigmoid(hidden @ self.out) - y, 0).astype(np.float32) / mask.sum()
        d_inputs, d_states, d_biases = map(np.zeros_like, (self.inputs, self.states, self.biases))
        for way in (0, 1):
            d_h = d_c = np.zeros((len(x), units), dtype=np.float32)
            d_drive = np.zeros((*mask.shape, 4 * units), dtype=np.float32)
            for t, h, c, i, f, o, g, c_new, on in reversed(runs[way]):
                wide = np.tanh(c_new)
                into_h = np.where(on, d_h + error[:, t, None] * self.out[way * units:(way + 1) * units], 0)
                into_c = np.where(on, d_c + into_h * o * (1 - wide ** 2), 0)
                d_gates = np.concatenate((into_c * g * i * (1 - i), into_c * c * f * (1 - f),
                                          into_h * wide * o * (1 - o), into_c * i * (1 - g ** 2)), axis=1)
                d_drive[:, t] = d_gates
                d_states[way] += h.T @ d_gates
                d_h = np.where(on, d_gates @ self.states[way].T, d_h)
                d_c = np.where(on, into_c * f, d_c)
            flat = d_drive.reshape(-1, 4 * units)
            d_inputs[way], d_biases[way] = x.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)
        return [d_inputs, d_states, d_biases, np.einsum("pt,pth->h", error, hidden)]


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array, and which blocks are real."""
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, *pages[0].shape[1:]), dtype=np.float32)
    for row, page in zip(x, pages):
        row[:len(page)] = page
    return x, np.arange(longest) < np.array([[len(p)] for p in pages])


def train(pages: list[np.ndarray], labels: list[np.ndarray], units: int = 16, rounds: int = 8,
          batch: int = 32, rate: float = 0.01, seed: int = 7) -> BlockLabeller:
    """Fit a labeller by Adam over shuffled batches of labelled pages."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller.untrained(pages[0].shape[1], units, rng)
    weights = [model.inputs, model.states, model.biases, model.out]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        for some in np.array_split(rng.permutation(len(pages)), max(1, len(pages) // batch)):
            x, mask = pad([pages[i] for i in some])
            y = pad([labels[i] for i in some])[0]
            step += 1
            for w, g, m, s in zip(weights, model.gradients(x, mask, y), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model
