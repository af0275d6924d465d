"""A small gated recurrent language model in numpy.

The model reads a text token by token and gives each next token a probability
in two steps: first that of its class, then that of the token within the class.
So a token costs as many outputs as there are classes plus the members of one
class, and not one for every word.

The most frequent words are tokens of their own, in classes of equal size.  All
other words share a token with those that end alike.  Such a token is a class by
itself; the share that a word has in it does not depend on the text, so the
caller adds it from the counts of the words.

Many texts are read side by side in lanes, a window of steps at a time.  The state of a
lane is carried into its next window and is cleared only where a text begins.
Learning goes back no further than the start of the window.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Classes of words with a token of their own, and words in each.
CLASSES, MEMBERS = 48, 48
WORDS = CLASSES * MEMBERS
#: Tokens shared by the words that end alike.
ENDINGS = 32
TOKENS = WORDS + ENDINGS
#: What is read before the first token of a text.
BEGIN = TOKENS
STATE = 32
#: Lanes read side by side, and steps in a window.
LANES, STEPS = 512, 24
RATE = 0.05
#: Rows of each group that are added to those of the other groups at once.
TOGETHER = 16
#: Largest exponent of an output.
LARGEST = np.float32(60)

Weights = dict[str, np.ndarray]


def start(shares: np.ndarray) -> Weights:
    """Weights of a model that has read nothing: every token has its share, whatever came before."""
    random = np.random.default_rng(5)
    shares = np.maximum(shares, 1e-12)
    own = shares[:WORDS].reshape(CLASSES, MEMBERS)

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape)

    weights = {
        "gates_of_token": small(TOKENS + 1, 3 * STATE), "gates_of_state": small(STATE, 3 * STATE) * 2,
        "class": small(CLASSES + ENDINGS, STATE) * 0.1, "class_bias": np.log(np.append(own.sum(axis=1), shares[WORDS:]))[:, None],
        "word": small(CLASSES, MEMBERS, STATE) * 0.1, "word_bias": np.log(own / own.sum(axis=1, keepdims=True))[:, :, None],
    }
    # Squares of past steps, one for each row, by which later steps shrink.
    weights |= {f"{name}_past": np.full((*value.shape[:-1], 1), 1e-3) for name, value in weights.items()}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _exp(logits: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of ``logits`` with their bias, in place, and the sum of each row; they stay far below the largest number."""
    logits += bias
    np.minimum(logits, LARGEST, out=logits)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


def class_of(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens < WORDS, tokens // MEMBERS, tokens - WORDS + CLASSES)


def sums_by_group(rows: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the rows of each group; ``order`` lists the rows group by group, and ``first`` tells where each group begins there.

    The n-th rows of all groups are added at once.  What large groups have beyond ``TOGETHER`` rows is added group by group.
    """
    sizes = np.diff(first, append=len(order))
    largest = np.argsort(-sizes, kind="stable")
    first, sizes = first[largest], sizes[largest]
    total = rows[order[first]]
    for n in range(1, min(TOGETHER, sizes[0])):
        going_on = np.searchsorted(-sizes, -n, "left")
        total[:going_on] += rows[order[first[:going_on] + n]]
    for i in range(np.searchsorted(-sizes, -TOGETHER, "left")):
        total[i] += np.add.reduce(rows[order[first[i] + TOGETHER : first[i] + sizes[i]]], axis=0)
    out = np.empty_like(total)
    out[largest] = total
    return out


def _before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What is read before each token of texts laid end to end."""
    return np.where(starts, BEGIN, np.append(BEGIN, tokens[:-1]))


class GatedModel:
    """A model with its weights; ``learn`` changes them."""

    def __init__(self, weights: Weights) -> None:
        self.weights = {name: value.copy() for name, value in weights.items()}

    def _gates(self) -> list[list[np.ndarray]]:
        """Weights of each gate by token and by state, each gate in an array of its own; halved where ``_read`` needs halves."""
        halves = np.repeat(np.float32([0.5, 0.5, 1]), STATE)
        parts = [np.split(self.weights[name] * halves, 3, axis=1) for name in ("gates_of_token", "gates_of_state")]
        return [[np.ascontiguousarray(gate) for gate in gates] for gates in parts]

    def _read(
        self, gates: list[list[np.ndarray]], before: np.ndarray, fresh: np.ndarray, state: np.ndarray, trace: list | None = None
    ) -> np.ndarray:
        """States after each step of a window; ``before`` holds the tokens read, ``fresh`` marks where texts begin."""
        into, across = gates
        states, half = np.empty((*before.shape, STATE), np.float32), np.float32(0.5)
        for t, begins in enumerate(fresh.any(axis=1).tolist()):
            if begins:
                state = state * ~fresh[t][:, None]
            keep, reset, new = (gate.take(before[t], axis=0) for gate in into)
            keep += state @ across[0]
            reset += state @ across[1]
            for gate in (keep, reset):
                np.tanh(gate, out=gate)
                gate *= half
                gate += half
            own = state @ across[2]
            new += reset * own
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((state, own, keep, reset, new))
            state = states[t] = new + keep * (state - new)
        return states

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        past = self.weights[f"{name}_past"]
        past[rows] += np.add.reduce(gradient * gradient, axis=-1, keepdims=True) / np.float32(gradient.shape[-1])
        self.weights[name][rows] -= np.float32(RATE) * gradient / np.sqrt(past[rows])

    def _predict(self, states: np.ndarray, tokens: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each token after its state, and the gradient by the states where the outputs learn."""
        w, rows, classes = self.weights, np.arange(len(tokens)), class_of(tokens)
        p, total = _exp(states @ w["class"].T, w["class_bias"][:, 0])
        logs = np.log(p[rows, classes] / total)
        back = None
        if learn:
            p /= total[:, None]
            p[rows, classes] -= 1
            back = p @ w["class"]
            self._step("class", p.T @ states)
            self._step("class_bias", p.sum(axis=0)[:, None])
        # Each class's part side by side, so that its rows are taken once and not class by class.
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        order = order[: cuts[-1]]
        own, members, rows = states[order], tokens[order] % MEMBERS, rows[: cuts[-1]]
        in_class = np.empty(len(order), np.float32)
        if learn:
            own_back, gradient, bias = np.empty_like(own), np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        for c, (first, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if first == end:
                continue
            part, at = own[first:end], (rows[: end - first], members[first:end])
            p, total = _exp(part @ w["word"][c].T, w["word_bias"][c, :, 0])
            in_class[first:end] = p[at] / total
            if learn:
                p /= total[:, None]
                p[at] -= 1
                np.matmul(p, w["word"][c], out=own_back[first:end])
                np.matmul(p.T, part, out=gradient[c])
                np.add.reduce(p, axis=0, out=bias[c, :, 0])
        logs[order] += np.log(in_class)
        if learn:
            back[order] += own_back
            self._step("word", gradient)
            self._step("word_bias", bias)
        return logs, back

    def learn(self, tokens: np.ndarray, starts: np.ndarray) -> None:
        """Read texts laid end to end once and learn from each window.  ``starts`` marks the first token of each text."""
        before = _before(tokens, starts)
        lanes = max(1, min(LANES, len(tokens) // STEPS))
        length = len(tokens) // lanes  # what does not fill the lanes, less than a token for each, is left out
        before, tokens, starts = (x[: lanes * length].reshape(lanes, length).T for x in (before, tokens, starts))
        state = np.zeros((lanes, STATE), np.float32)
        for t in range(0, length, STEPS):
            window = slice(t, t + STEPS)
            trace: list = []
            states = self._read(self._gates(), before[window], starts[window], state, trace)
            state = states[-1]
            _, back = self._predict(states.reshape(-1, STATE), tokens[window].ravel(), learn=True)
            self._learn_gates(before[window], starts[window], back.reshape(states.shape), trace)

    def _learn_gates(self, before: np.ndarray, fresh: np.ndarray, back: np.ndarray, trace: list) -> None:
        """Carry the gradient by the states back to the start of the window."""
        across = self.weights["gates_of_state"]
        into, own = (np.empty((*before.shape, 3 * STATE), np.float32) for _ in range(2))
        one = np.float32(1)
        carried = np.zeros_like(back[0])
        back_across = np.ascontiguousarray(across.T)
        for t in range(len(back) - 1, -1, -1):
            state, part, keep, reset, new = trace[t]
            d = back[t] + carried
            kept = d * keep
            d_new = (d - kept) * (one - new * new)
            to_reset = d_new * reset
            own[t, :, :STATE] = kept * (one - keep) * (state - new)
            own[t, :, STATE : 2 * STATE] = to_reset * (one - reset) * part
            own[t, :, 2 * STATE :] = to_reset
            into[t, :, : 2 * STATE] = own[t, :, : 2 * STATE]
            into[t, :, 2 * STATE :] = d_new
            carried = kept + own[t] @ back_across
            if fresh[t].any():
                carried *= ~fresh[t][:, None]
        earlier = np.stack([step[0] for step in trace]).reshape(-1, STATE)
        gradient = earlier.T @ own.reshape(-1, 3 * STATE)
        self._step("gates_of_state", gradient)
        order = np.argsort(before, axis=None, kind="stable")
        tokens, first = np.unique(before.ravel()[order], return_index=True)
        self._step("gates_of_token", sums_by_group(into.reshape(-1, 3 * STATE), order, first), tokens)

    def score(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probability of each text, laid end to end; each has at least one token."""
        # Long texts first, each into the shortest lane.
        lanes = [(0, lane) for lane in range(min(LANES, len(sizes)))]
        place = np.empty((len(sizes), 2), np.int64)
        for i in np.argsort(-sizes, kind="stable"):
            length, lane = lanes[0]
            place[i] = length, lane
            heapq.heapreplace(lanes, (length + int(sizes[i]), lane))
        lengths = np.zeros(len(lanes), np.int64)
        for length, lane in lanes:
            lengths[lane] = length
        # Lanes by length, so that those still going on are always the first ones.
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        lane_of = np.argsort(order)[place[:, 1]]
        first = np.cumsum(sizes) - sizes
        row = np.arange(len(tokens)) + np.repeat(place[:, 0] - first, sizes)
        lane = np.repeat(lane_of, sizes)

        # Tokens in the order in which they are read: by step, then by lane.  Lanes are filled
        # up to whole windows, so that each window has the same lanes all along.
        steps = -(-lengths // STEPS) * STEPS
        going_on = np.searchsorted(-steps, -np.arange(steps[0] if len(steps) else 0), "left")
        offsets = np.append(0, np.cumsum(going_on))
        at = offsets[row] + lane
        starts = np.zeros(len(tokens), bool)
        starts[first] = True
        before, now, fresh = (np.zeros(offsets[-1], kind) for kind in (np.int32, np.int32, bool))
        before[at], now[at], fresh[at] = _before(tokens, starts), tokens, starts
        logs = np.empty(offsets[-1], np.float32)
        state = np.zeros((len(lanes), STATE), np.float32)
        # Where few lanes go on, the outputs of several windows are worked out together.
        gates, waiting, done = self._gates(), [], 0
        for t in range(0, len(going_on), STEPS):
            end, width = offsets[t + STEPS], going_on[t]
            window = slice(offsets[t], end)
            states = self._read(gates, before[window].reshape(-1, width), fresh[window].reshape(-1, width), state[:width])
            state = states[-1]
            waiting.append(states.reshape(-1, STATE))
            if end - done >= LANES * STEPS // 2 or end == offsets[-1]:
                logs[done:end], _ = self._predict(np.concatenate(waiting), now[done:end])
                waiting, done = [], end
        return np.add.reduceat(logs[at].astype(float), first) if len(sizes) else np.zeros(0)
