"""A small bidirectional LSTM in numpy that gives each item of a sequence a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Input, recurrent and bias weights for each direction, and the output layer."""

    inputs: np.ndarray      # direction x features x 4 units
    recurrent: np.ndarray   # direction x units x 4 units
    bias: np.ndarray        # direction x 4 units
    out: np.ndarray         # 2 units + 1

    @classmethod
    def new(cls, features: int, units: int, rng: np.random.Generator) -> Labeller:
        bias = np.zeros((2, 4 * units))
        bias[:, units:2 * units] = 1        # remember at first
        return cls(rng.normal(0, 0.1, (2, features, 4 * units)), rng.normal(0, 0.2, (2, units, 4 * units)), bias,
                   rng.normal(0, 0.1, 2 * units + 1))

    def single_precision(self) -> Labeller:
        return Labeller(*(p.astype(np.float32) for p in self.parts()))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.bias, self.out]


def run(model: Labeller, side: int, items: np.ndarray, inside: np.ndarray, learn: bool = True) -> tuple[np.ndarray, list]:
    """States of one direction; items is time x batch x features. Places past a sequence's end keep state zero.

    To ``learn``, what the steps computed is returned too.
    """
    units = model.recurrent.shape[1]
    projected = items @ model.inputs[side] + model.bias[side]
    state = np.zeros((items.shape[1], units), projected.dtype)
    cell = state
    states, trace = np.zeros((*items.shape[:2], units), projected.dtype), []
    for t in range(len(items)) if side == 0 else range(len(items) - 1, -1, -1):
        gates = projected[t] + state @ model.recurrent[side]
        opened = sigmoid(gates[:, :3 * units])
        new = np.tanh(gates[:, 3 * units:])
        before = (state, cell)
        mask = inside[t][:, None]
        cell = (opened[:, units:2 * units] * cell + opened[:, :units] * new) * mask
        squashed = np.tanh(cell)
        state = opened[:, 2 * units:] * squashed * mask
        states[t] = state
        if learn:
            trace.append((t, before, opened, new, squashed, mask))
    return states, trace


def predict(model: Labeller, items: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Probability of each item, time x batch."""
    both = np.concatenate([run(model, side, items, inside, learn=False)[0] for side in (0, 1)], axis=2)
    return sigmoid(both @ model.out[:-1] + model.out[-1])


def slopes(model: Labeller, items: np.ndarray, inside: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross entropy for all weights, by going back through time."""
    units = model.recurrent.shape[1]
    runs = [run(model, side, items, inside) for side in (0, 1)]
    both = np.concatenate([r[0] for r in runs], axis=2)
    error = (sigmoid(both @ model.out[:-1] + model.out[-1]) - wanted) * inside / inside.sum()
    out = np.append(np.einsum("tbu,tb->u", both, error), error.sum())
    found = [np.zeros_like(p) for p in model.parts()[:3]]
    for side, (_, trace) in enumerate(runs):
        from_above = error[:, :, None] * model.out[side * units:(side + 1) * units]
        d_state = np.zeros((items.shape[1], units))
        d_cell = d_state
        d_gates = np.zeros((*items.shape[:2], 4 * units))
        for t, (state, cell), opened, new, squashed, mask in reversed(trace):
            d_state = (d_state + from_above[t]) * mask
            let_in, keep, show = opened[:, :units], opened[:, units:2 * units], opened[:, 2 * units:]
            d_cell = (d_cell + d_state * show * (1 - squashed ** 2)) * mask
            d = np.concatenate([d_cell * new * let_in * (1 - let_in), d_cell * cell * keep * (1 - keep),
                                d_state * squashed * show * (1 - show), d_cell * let_in * (1 - new ** 2)], axis=1)
            d_gates[t] = d
            found[1][side] += state.T @ d
            d_state = d @ model.recurrent[side].T
            d_cell = d_cell * keep
        found[0][side] = items.reshape(-1, items.shape[2]).T @ d_gates.reshape(-1, 4 * units)
        found[2][side] = d_gates.sum(axis=(0, 1))
    return [*found, out]


def train(model: Labeller, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], passes: int, rate: float = 0.01) -> None:
    """Adam over (items, inside, wanted) batches."""
    first = [np.zeros_like(p) for p in model.parts()]
    second = [np.zeros_like(p) for p in model.parts()]
    step = 0
    for _ in range(passes):
        for batch in batches:
            step += 1
            for weights, slope, m, v in zip(model.parts(), slopes(model, *batch), first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                weights -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
