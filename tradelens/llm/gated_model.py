"""A small gated recurrent language model in numpy."""

from __future__ import annotations

import numpy as np

STATE = 16
CLASSES = 32
SYMBOLS = CLASSES * CLASSES
WINDOW = 32
PADDING = -1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_chance(x: np.ndarray, chosen: np.ndarray | int) -> np.ndarray:
    """Log softmax of one column per row.  States stay within -1 .. 1, so the
    scores are small enough to need no shift."""
    return x[np.arange(len(x)), chosen] - np.log(np.exp(x) @ np.ones(x.shape[1], x.dtype))


def new_parameters(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters that predict the symbols by their frequency alone.

    Symbol s belongs to class s // CLASSES; its probability is that of its
    class times that of the symbol within the class.
    """
    draw = np.random.default_rng(5)
    share = (counts + 0.5).reshape(CLASSES, CLASSES)
    p = {
        "inputs": draw.normal(0, 0.1, (SYMBOLS, 3 * STATE)), "gates": draw.normal(0, 0.2, (STATE, 2 * STATE)),
        "candidate": draw.normal(0, 0.2, (STATE, STATE)), "class_out": np.zeros((STATE, CLASSES)),
        "class_bias": np.log(share.sum(axis=1) / share.sum()), "word_out": np.zeros((CLASSES, STATE, CLASSES)),
        "word_bias": np.log(share / share.sum(axis=1, keepdims=True)),
    }
    return {k: v.astype(np.float32) for k, v in p.items()}


def _step(p: dict[str, np.ndarray], x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Next state."""
    given = p["inputs"][x]
    gates = _sigmoid(given[:, :2 * STATE] + h @ p["gates"])
    z, r = gates[:, :STATE], gates[:, STATE:]
    c = np.tanh(given[:, 2 * STATE:] + (r * h) @ p["candidate"])
    return h + z * (c - h)


def log_likelihood(p: dict[str, np.ndarray], symbols: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """Natural log probability of each whole text, in one pass.

    ``symbols`` holds the texts one after the other, ``ends`` their bounds.
    Texts run side by side, longest first, in windows of WINDOW steps; the state
    is carried from window to window.
    """
    lengths = np.diff(ends)
    order = np.argsort(-lengths, kind="stable")
    lengths, first = lengths[order], ends[:-1][order]
    total = np.zeros(len(lengths))
    h, x = np.zeros((len(lengths), STATE), np.float32), np.full(len(lengths), start)
    for begin in range(0, int(lengths.max(initial=0)), WINDOW):
        n = int(np.searchsorted(-lengths, -begin))
        h, x = h[:n], x[:n]
        steps = min(WINDOW, int(lengths[0]) - begin)
        at = first[:n] + begin
        left = lengths[:n] - begin
        states, targets, rows = [], [], []
        for t in range(steps):
            live = int(np.searchsorted(-left, -t)) if t else n
            new = _step(p, x[:live], h[:live])
            h[:live] = new
            x = symbols[at[:live] + t]
            states.append(new), targets.append(x), rows.append(np.arange(live))
        if len(x) < n:
            x = np.append(x, np.zeros(n - len(x), x.dtype))
        states, targets, rows = np.concatenate(states), np.concatenate(targets), np.concatenate(rows)
        order_now = np.argsort((targets >> 5).astype(np.int16), kind="stable")
        states, targets, rows = states[order_now], targets[order_now], rows[order_now]
        found = _log_chance(states @ p["class_out"] + p["class_bias"], targets >> 5)
        cut = np.searchsorted(targets >> 5, np.arange(CLASSES + 1))
        for k in range(CLASSES):
            own = slice(cut[k], cut[k + 1])
            found[own] += _log_chance(states[own] @ p["word_out"][k] + p["word_bias"][k], targets[own] & 31)
        total[:n] += np.bincount(rows, found, n)
    out = np.empty(len(total))
    out[order] = total
    return out


def _errors(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, float]:
    """What softmax gives to each column too much, one being right per row, and
    the loss.  As in ``_log_chance``, scores need no shift.  Changes ``x``."""
    each = np.arange(len(x))
    right = x[each, chosen]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    x /= total[:, None]
    x[each, chosen] -= 1
    return x, float((np.log(total) - right).sum())


def gradients(p: dict[str, np.ndarray], symbols: np.ndarray, start: int) -> tuple[dict[str, np.ndarray], float]:
    """Gradients and mean loss over windows (steps x texts), each from a fresh
    state.  Windows that end early are filled up with PADDING, which counts for nothing.

    Only what depends on the state before runs step by step; the rest is worked
    out for all steps at once.
    """
    steps, n = symbols.shape
    inputs = np.vstack([np.full((1, n), start), np.maximum(symbols[:-1], 0)])
    given = p["inputs"][inputs]
    states = np.zeros((steps + 1, n, STATE), np.float32)
    gates, c = np.empty((steps, n, 2 * STATE), np.float32), np.empty((steps, n, STATE), np.float32)
    for t in range(steps):
        h = states[t]
        gates[t] = _sigmoid(given[t, :, :2 * STATE] + h @ p["gates"])
        c[t] = np.tanh(given[t, :, 2 * STATE:] + (gates[t, :, STATE:] * h) @ p["candidate"])
        states[t + 1] = h + gates[t, :, :STATE] * (c[t] - h)

    live = np.flatnonzero(symbols.ravel() != PADDING)
    targets = symbols.ravel()[live]
    order = np.argsort((targets >> 5).astype(np.int16), kind="stable")
    live, targets = live[order], targets[order]
    s = states[1:].reshape(-1, STATE)[live]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    scale = np.float32(1 / len(targets))
    wrong, loss = _errors(s @ p["class_out"] + p["class_bias"], targets >> 5)
    wrong *= scale
    g["class_out"], g["class_bias"] = s.T @ wrong, wrong.sum(axis=0)
    ds = wrong @ p["class_out"].T
    cut = np.searchsorted(targets >> 5, np.arange(CLASSES + 1))
    own = [(k, slice(cut[k], cut[k + 1])) for k in range(CLASSES) if cut[k] < cut[k + 1]]
    for k, rows in own:
        wrong[rows] = s[rows] @ p["word_out"][k] + p["word_bias"][k]
    wrong, more = _errors(wrong, targets & 31)
    wrong *= scale
    for k, rows in own:
        g["word_out"][k], g["word_bias"][k] = s[rows].T @ wrong[rows], wrong[rows].sum(axis=0)
        ds[rows] += wrong[rows] @ p["word_out"][k].T

    whole = np.zeros((steps * n, STATE), np.float32)
    whole[live] = ds
    ds, dh = whole.reshape(steps, n, STATE), np.zeros((n, STATE), np.float32)
    h, z, r = states[:-1], gates[..., :STATE], gates[..., STATE:]
    to_candidate, to_z, to_r, stay = z * (1 - c * c), (c - h) * z * (1 - z), h * r * (1 - r), 1 - z
    candidate, into_gates = np.ascontiguousarray(p["candidate"].T), np.ascontiguousarray(p["gates"].T)
    for t in range(steps - 1, -1, -1):
        dh += ds[t]
        dc = dh * to_candidate[t]
        back = dc @ candidate
        row = given[t]
        row[:, :STATE], row[:, STATE:2 * STATE], row[:, 2 * STATE:] = dh * to_z[t], back * to_r[t], dc
        dh = dh * stay[t] + back * r[t] + row[:, :2 * STATE] @ into_gates
    given = given.reshape(-1, 3 * STATE)
    g["candidate"] = (r * h).reshape(-1, STATE).T @ given[:, 2 * STATE:]
    g["gates"] = h.reshape(-1, STATE).T @ given[:, :2 * STATE]
    flat = inputs.ravel()
    order = np.argsort(flat.astype(np.int16), kind="stable")
    cut = np.flatnonzero(np.append(True, np.diff(flat[order]) > 0))
    g["inputs"][flat[order][cut]] = np.add.reduceat(given[order], cut)
    return g, (loss + more) / len(targets)


class Trainer:
    """Adam steps on a copy of the parameters."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters = {k: v.copy() for k, v in parameters.items()}
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.rate, self.steps = rate, 0

    def learn(self, symbols: np.ndarray, start: int) -> float:
        g, loss = gradients(self.parameters, symbols, start)
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, x in g.items():
            self.mean[k] += 0.1 * (x - self.mean[k])
            self.square[k] += 0.01 * (x * x - self.square[k])
            self.parameters[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)).astype(np.float32)
        return loss
