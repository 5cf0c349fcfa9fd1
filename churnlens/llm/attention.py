"""A small causal self-attention model in numpy: one layer, one head, from symbols to the next symbol.

The next symbol is found by choices between two sides on a path through a Huffman tree. Its probability is
the product of theirs, so those of all symbols add up to one, at the cost of a few choices for each.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Positions of a window, and how many of them only give context to the next ones.
WINDOW, OVERLAP = 32, 8
WIDTH = 16
#: Windows that are computed at once; their arrays fit into a processor's cache.
BATCH = 32
LEARNING_RATE = 0.01
#: Windows of one step of training.
STEP_WINDOWS = 64

_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


class Tree:
    """The paths from the root to each symbol; the more frequent a symbol, the shorter its path."""

    def __init__(self, counts: np.ndarray):
        """`counts`: a positive number for each of two or more symbols."""
        n = len(counts)
        parents, sides, odds = np.zeros(2 * n - 1, np.int32), np.zeros(2 * n - 1, np.float32), np.zeros(n - 1, np.float32)
        heap = [(float(count), i) for i, count in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parents[[left, right]], sides[[left, right]] = node, (-1, 1)
            odds[node - n] = np.log(b / a)
            heapq.heappush(heap, (a + b, node))
        at, symbols, steps = np.arange(n), np.arange(n), []
        while len(at):
            steps.append((symbols, parents[at] - n, sides[at]))
            at = parents[at]
            symbols, at = symbols[at < 2 * n - 2], at[at < 2 * n - 2]
        symbols, nodes, sides = map(np.concatenate, zip(*steps))
        order = np.argsort(symbols, kind="stable")
        self.nodes, self.sides, self.lengths = nodes[order], sides[order], np.bincount(symbols)
        self.first = np.cumsum(self.lengths) - self.lengths
        #: Logarithm of the odds of each node's second side, from the counts.
        self.odds = odds

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes and sides of the symbols' paths, one after the other, with their lengths and beginnings."""
        lengths = self.lengths[symbols]
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.first[symbols] - starts, lengths)
        return self.nodes[at], self.sides[at], lengths, starts


def new_model(tree: Tree, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights for the symbols of `tree`; one more input symbol stands for the start of a text. Without
    training, probabilities are close to the shares of the counts."""
    rng, symbols = np.random.default_rng(seed), len(tree.lengths)
    shapes = {"symbol": (symbols + 1, WIDTH), "position": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "mixed": (WIDTH, WIDTH)}
    model = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}
    return model | {"out": np.zeros((symbols - 1, WIDTH), np.float32), "bias": tree.odds.copy()}


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(x), for which x is overwritten, and its sums over the last axis. The bound keeps the sums
    finite; a product with ones is much faster than a sum over short rows."""
    np.minimum(x, 60, out=x)
    np.exp(x, out=x)
    return x, x @ np.ones((x.shape[-1], 1), x.dtype)


def _softmax(x: np.ndarray) -> np.ndarray:
    x, total = _exponentials(x)
    x /= total
    return x


def _forward(m: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """All intermediate results, up to the vectors that the choices depend on."""
    h = m["symbol"][inputs] + m["position"]
    q, k, v = h @ m["query"], h @ m["key"], h @ m["value"]
    attention = _softmax(q @ k.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5) + _MASK)
    seen = attention @ v
    z = h + seen @ m["mixed"]
    return h, q, k, v, attention, seen, z


def _losses(x: np.ndarray) -> np.ndarray:
    """Negative logarithm of the probability of choices with the log odds `x`."""
    return np.log1p(np.exp(-np.maximum(x, -60)))


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    return rows[first], np.add.reduceat(values[order], first)


def gradients(m: dict[str, np.ndarray], tree: Tree, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict]:
    """Mean loss (natural logarithm) over the targets that aren't negative, of which there is one at least,
    and its gradients: for each name the rows that have one, and their values."""
    h, q, k, v, attention, seen, z = _forward(m, inputs)
    real = targets >= 0
    n = int(real.sum())
    nodes, sides, lengths, starts = tree.paths(targets[real])
    ends, out = np.repeat(z[real], lengths, axis=0), m["out"][nodes]
    x = sides * (np.einsum("ij,ij->i", ends, out) + m["bias"][nodes])
    loss = float(_losses(x).sum()) / n
    d = (-sides / (1 + np.exp(np.minimum(x, 60))) / n)[:, None]
    at, sums = _summed(nodes, np.concatenate((d * ends, d), axis=1))
    rows, g = {"out": at, "bias": at}, {"out": sums[:, :-1], "bias": sums[:, -1]}
    dz = np.zeros_like(z)
    dz[real] = np.add.reduceat(d * out, starts)
    flat = lambda x: x.reshape(-1, x.shape[-1])
    g["mixed"] = flat(seen).T @ flat(dz)
    dseen = dz @ m["mixed"].T
    dv = attention.transpose(0, 2, 1) @ dseen
    da = dseen @ v.transpose(0, 2, 1)
    ds = attention * (da - (da * attention).sum(axis=-1, keepdims=True)) * np.float32(WIDTH ** -0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    g |= {"query": flat(h).T @ flat(dq), "key": flat(h).T @ flat(dk), "value": flat(h).T @ flat(dv)}
    dh = dz + dq @ m["query"].T + dk @ m["key"].T + dv @ m["value"].T
    g["position"] = dh.sum(axis=0)
    rows["symbol"], g["symbol"] = _summed(inputs.ravel(), flat(dh))
    return loss, {name: (rows.get(name, slice(None)), values) for name, values in g.items()}


def windows_of(symbols: np.ndarray) -> np.ndarray:
    """Consecutive windows of WINDOW + 1 symbols, in which each symbol but the first is a target once;
    negative ones follow the end."""
    n = -(-(len(symbols) - 1) // WINDOW)
    padded = np.full(n * WINDOW + 1, -1, symbols.dtype)
    padded[:len(symbols)] = symbols
    return padded[np.arange(n)[:, None] * WINDOW + np.arange(WINDOW + 1)]


class Training:
    """Adam on one window batch after another. Rows of the weights that a batch doesn't touch stay as they are, and each
    row has its own number of steps, so that seldom seen symbols don't start with too large ones."""

    def __init__(self, m: dict[str, np.ndarray], tree: Tree, rate: float):
        self.m, self.tree, self.rate, self.steps = {k: v.copy() for k, v in m.items()}, tree, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
        self.turns = {k: np.zeros((len(v), *[1] * (v.ndim - 1)), np.float32) for k, v in m.items()}

    def learn(self, windows: np.ndarray) -> None:
        """One pass over the windows, in random order."""
        order = np.random.default_rng(self.steps).permutation(len(windows))
        for first in range(0, len(order), STEP_WINDOWS):
            batch = windows[order[first:first + STEP_WINDOWS]].astype(np.int64)
            self.steps += 1
            for k, (at, values) in gradients(self.m, self.tree, np.maximum(batch[:, :-1], 0), batch[:, 1:])[1].items():
                turns = self.turns[k][at] + 1
                mean = self.mean[k][at] * 0.9 + 0.1 * values
                square = self.square[k][at] * 0.999 + 0.001 * values ** 2
                self.turns[k][at], self.mean[k][at], self.square[k][at] = turns, mean, square
                self.m[k][at] -= self.rate * (mean / (1 - 0.9 ** turns)) / (np.sqrt(square / (1 - 0.999 ** turns)) + 1e-8)


def symbol_scores(m: dict[str, np.ndarray], tree: Tree, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of every symbol of the texts, one text after the other. Windows overlap, and every symbol is
    scored in one."""
    start = m["symbol"].shape[0] - 1
    lengths = np.array([len(t) for t in texts])
    stream = np.concatenate([x for t in texts for x in ([start], t)]).astype(np.int64)
    offsets = np.cumsum(lengths + 1) - lengths - 1
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // (WINDOW - OVERLAP)))
    text = np.repeat(np.arange(len(texts)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * (WINDOW - OVERLAP)
    scores = np.zeros(lengths.sum())
    for i in range(0, len(text), BATCH):
        own, begin = text[i:i + BATCH], first[i:i + BATCH, None] + np.arange(WINDOW)
        real = begin < lengths[own][:, None]
        at = offsets[own][:, None] + np.minimum(begin, lengths[own][:, None] - 1)
        real[:, :OVERLAP] &= first[i:i + BATCH, None] == 0
        nodes, sides, steps, starts = tree.paths(stream[at + 1][real])
        ends = np.repeat(_forward(m, stream[at])[-1][real], steps, axis=0)
        losses = _losses(sides * (np.einsum("ij,ij->i", ends, m["out"][nodes]) + m["bias"][nodes]))
        scores[(at - own[:, None])[real]] = np.add.reduceat(losses, starts) / -np.log(10)
    return scores


def text_scores(m: dict[str, np.ndarray], tree: Tree, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text's symbols."""
    lengths = [len(t) for t in texts]
    return np.bincount(np.repeat(np.arange(len(texts)), lengths), symbol_scores(m, tree, texts), len(texts))
