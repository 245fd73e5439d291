"""Character tagger: a bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with a class of their own; letters, digits and all others share classes.
MARKS = "@.-+() _:/,\n%"
_CLASSES = 5 + len(MARKS)


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(codes, 128)]


def _class_table() -> np.ndarray:
    table = np.full(129, 1)  # other ASCII
    table[128] = 2  # beyond ASCII
    table[ord("0"):ord("9") + 1] = 3
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = 4
    for i, mark in enumerate(MARKS):
        table[ord(mark)] = 5 + i
    return table


_TABLE = _class_table()  # class 0 is padding


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class CharTagger:
    """Weights by name, and the number of tags. Tag 0 means no span."""

    weights: dict[str, np.ndarray]
    tags: int

    @classmethod
    def new(cls, tags: int, hidden: int = 12, seed: int = 0) -> CharTagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        weights = {"out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32),
                   "moves": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(_CLASSES, 4 * hidden), f"{way}_state": draw(hidden, 4 * hidden)}
        return cls(weights, tags)

    def _lstm(self, way: str, chars: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of windows (rows) of characters, from the first on or from the last."""
        inputs, recurrent = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        n, length = chars.shape
        h = c = np.zeros((n, len(recurrent)), np.float32)
        size = h.shape[1]
        out = np.empty((length, n, size), np.float32)
        kept = []
        for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
            gates = inputs[chars[:, t]] + h @ recurrent
            open_ = _sigmoid(gates[:, :3 * size])
            i, f, o = open_[:, :size], open_[:, size:2 * size], open_[:, 2 * size:]
            new = np.tanh(gates[:, 3 * size:])
            before, before_h = c, h
            c = f * before + i * new
            held = np.tanh(c)
            h = o * held
            out[t] = h
            if keep:
                kept.append((t, i, f, o, new, before, before_h, held))
        return out, kept

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Score of every tag at every character of the windows: [window, character, tag]."""
        both = np.concatenate([self._lstm("ahead", chars)[0], self._lstm("back", chars)[0]], 2)
        return (both @ self.weights["out"] + self.weights["out_bias"]).transpose(1, 0, 2)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Best tags under the transitions, for rows of emissions: [row, character]."""
        moves = self.weights["moves"]
        best, came = emissions[:, 0].astype(float), []  # totals grow too long for 32 bits
        for t in range(1, emissions.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(1))
            best = ways.max(1) + emissions[:, t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def decode_long(self, emissions: np.ndarray, part: int = 1024) -> np.ndarray:
        """As `decode` for one long row, [character, tag]. Its parts are decoded side by side, each for every tag that the
        part before may end with; then the best of these are chained."""
        whole = len(emissions) // part * part
        groups = [g for g in (emissions[:whole].reshape(-1, part, self.tags), emissions[None, whole:]) if g.size]
        runs = [self._from_each_tag(g) for g in groups]
        totals = np.concatenate([best for best, _ in runs])  # [part, tag before, last tag]
        score, before = totals[0, 0], []
        for total in totals[1:]:
            ways = score[:, None] + total
            before.append(ways.argmax(0))
            score = ways.max(0)
        ends = [int(score.argmax())]
        for step in reversed(before):
            ends.append(int(step[ends[-1]]))
        ends = np.array(ends[::-1])
        entries, tags, first = np.append(0, ends[:-1]), [], 0
        for best, came in runs:
            some = np.arange(len(best))
            own = [ends[first:first + len(best)]]
            for step in reversed(came):
                own.append(step[some, entries[first:first + len(best)], own[-1]])
            tags.append(np.stack(own[::-1], 1).ravel())
            first += len(best)
        return np.concatenate(tags)

    def _from_each_tag(self, emissions: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Best totals of rows of emissions for each tag before them and each last tag, and the tags they came by."""
        moves = self.weights["moves"]
        best, came = moves.astype(float) + emissions[:, 0, None], []
        for t in range(1, emissions.shape[1]):
            ways = best[..., None] + moves
            came.append(ways.argmax(2).astype(np.int8))
            best = ways.max(2) + emissions[:, t, None]
        return best, came

    def _crf_gradient(self, emissions: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true counts of tags and of transitions, by the forward-backward method."""
        moves = self.weights["moves"]
        total = lambda x, axis: (top := x.max(axis)) + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))
        length = emissions.shape[1]
        ahead, back = [emissions[:, 0]], [np.zeros_like(emissions[:, 0])]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + moves, 1) + emissions[:, t])
            back.append(total(moves + (emissions[:, length - t] + back[-1])[:, None, :], 2))
        back.reverse()
        norm = total(ahead[-1], 1)[:, None]
        tags = np.stack([np.exp(a + b - norm) for a, b in zip(ahead, back)], 1)
        steps = np.zeros_like(moves)
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + moves + (emissions[:, t] + back[t])[:, None, :] - norm[:, :, None]
            steps += np.exp(pair).sum(0)
        np.subtract.at(steps, (gold[:, :-1], gold[:, 1:]), 1)
        return tags - np.eye(self.tags, dtype=np.float32)[gold], steps

    def gradient(self, chars: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of true tags."""
        weights, found = self.weights, {}
        runs = {way: self._lstm(way, chars, keep=True) for way in ("ahead", "back")}
        both = np.concatenate([runs["ahead"][0], runs["back"][0]], 2)
        emissions = (both @ weights["out"] + weights["out_bias"]).transpose(1, 0, 2)
        wrong, found["moves"] = self._crf_gradient(emissions, gold)
        wrong = wrong.transpose(1, 0, 2)
        found["out"] = np.einsum("tnh,tnk->hk", both, wrong)
        found["out_bias"] = wrong.sum((0, 1))
        size = both.shape[2] // 2
        for way, part in (("ahead", slice(0, size)), ("back", slice(size, None))):
            inputs, recurrent = np.zeros_like(weights[f"{way}_in"]), np.zeros_like(weights[f"{way}_state"])
            outside = wrong @ weights["out"][part].T
            dh = dc = np.zeros_like(outside[0])
            for t, i, f, o, new, before, before_h, held in reversed(runs[way][1]):
                dh = dh + outside[t]
                dc = dc + dh * o * (1 - held * held)
                gates = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                                        dh * held * o * (1 - o), dc * i * (1 - new * new)], 1)
                np.add.at(inputs, chars[:, t], gates)
                recurrent += before_h.T @ gates
                dh, dc = gates @ weights[f"{way}_state"].T, dc * f
            found |= {f"{way}_in": inputs, f"{way}_state": recurrent}
        return {k: v / len(chars) for k, v in found.items()}

    def train(self, chars: np.ndarray, gold: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.02,
              seed: int = 0) -> CharTagger:
        """Fit to windows of character classes and their tags, with Adam."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            pace = rate * (1 - 0.9 * step / steps)
            for k, g in self.gradient(chars[rows], gold[rows]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                ahead = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[k] = (self.weights[k] - pace * ahead).astype(np.float32)
        return self
