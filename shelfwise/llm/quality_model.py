"""Quality scores by attention over the passages of a text.

A text is a bag of passages of which perhaps only some show its quality.  Every passage of the whole text is encoded from
counts that do not depend on language: which kinds of characters follow each other, and how words repeat.
A gated attention layer learns from document labels alone which passages matter; the score comes from the
attention-weighted sum of the passages' representations.

Learning uses at most ``PER_CLASS`` labelled documents of each class, chosen by a hash of their id.  Learning and
scoring read whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import id_type, map_batches, runs, sample_by_class, sigmoid, text_bytes, texts_of, word_codes

PER_CLASS = 1_500
PASSAGE_WORDS = 100
CHUNK_CHARS = 2_000_000
HIDDEN, GATE = 24, 12

#: kinds of bytes: 0 other symbols, 1 a-z, 2 A-Z, 3 digits, 4 space, 5 line break, 6 stop or comma, 7 ! or ?, 8 bar, 9 beyond ASCII
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)), (4, b" \t"), (5, b"\n\r\x0b\x0c"), (6, b".,"), (7, b"!?"), (8, b"|"), (9, range(128, 256))):
    KINDS[list(_bytes)] = _kind
PAIRS = 100
FEATURES = PAIRS + 3


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, its text's number); a text without a word is one passage of zeros."""
    texts = len(bounds) - 1
    starts, owner, code = word_codes(data, bounds)
    first = np.searchsorted(starts, bounds[:-1])  # each text's first word
    within = np.arange(len(starts)) - first[owner]
    opens = within % PASSAGE_WORDS == 0
    number = np.cumsum(opens) - 1  # passage of each word
    of_passage = owner[opens]
    n = int(opens.sum())

    out = np.zeros((n, FEATURES), np.float32)
    if n:
        cuts = np.append(starts[opens], len(data))
        leads = np.append(True, of_passage[1:] != of_passage[:-1])
        cuts[:-1][leads] = bounds[of_passage[leads]]
        spans = np.diff(cuts)
        kind = KINDS[data[cuts[0] :]]
        pair = kind[:-1] * 10 + kind[1:] + np.repeat(np.arange(n) * PAIRS, spans)[:-1]
        out[:, :PAIRS] = np.sqrt(np.bincount(pair, minlength=n * PAIRS).reshape(n, PAIRS) / np.maximum(spans, 1)[:, None])
        words = np.bincount(number, minlength=n)
        same = np.append(False, (code[1:] == code[:-1]) & (number[1:] == number[:-1]))
        both = code ^ (number.astype(np.uint64) << np.uint64(40))
        order = np.argsort(both, kind="stable")  # equal words of one passage side by side
        repeated = np.append(False, both[order[1:]] == both[order[:-1]])
        out[:, PAIRS] = np.bincount(number, same, n) / words
        out[:, PAIRS + 1] = np.bincount(number[order], repeated, n) / words
        out[:, PAIRS + 2] = np.minimum(spans / words / 20.0, 3.0)
    missing = np.setdiff1d(np.arange(texts), of_passage)
    if len(missing):
        out = np.vstack([out, np.zeros((len(missing), FEATURES), np.float32)])
        of_passage = np.append(of_passage, missing)
        order = np.argsort(of_passage, kind="stable")
        out, of_passage = out[order], of_passage[order]
    return out, of_passage


class AttentionModel:
    """Encoder, gated attention and classifier; the parameters are small matrices."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "value": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE, 1), "judge": (HIDDEN + 1, 1)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.shift = 0.0

    def forward(self, x: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for passages grouped by text; ``owner`` is sorted and every text has a passage."""
        p = self.p
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        x1 = np.hstack([x, np.ones((len(x), 1))])
        h = np.tanh(x1 @ p["encode"])
        v, g = np.tanh(h @ p["value"]), sigmoid(h @ p["gate"])
        e = np.exp(np.clip((v * g) @ p["attend"], -30, 30))
        group = np.cumsum(np.append(0, owner[1:] != owner[:-1]))
        a = e / np.add.reduceat(e, starts)[group]
        z = np.add.reduceat(a * h, starts)
        z1 = np.hstack([z, np.ones((len(z), 1))])
        return {"x1": x1, "h": h, "v": v, "g": g, "a": a, "z": z, "z1": z1, "out": z1 @ p["judge"], "starts": starts, "group": group}

    def slopes(self, f: dict[str, np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        p = self.p
        d_out = (sigmoid(f["out"]) - y) / len(y)
        d_z = (d_out @ p["judge"][:-1].T)[f["group"]]
        d_a = (d_z * f["h"]).sum(1, keepdims=True)
        d_e = f["a"] * (d_a - np.add.reduceat(f["a"] * d_a, f["starts"])[f["group"]])
        d_v = d_e @ p["attend"].T * f["g"] * (1 - f["v"] ** 2)
        d_g = d_e @ p["attend"].T * f["v"] * f["g"] * (1 - f["g"])
        d_h = f["a"] * d_z + d_v @ p["value"].T + d_g @ p["gate"].T
        return {
            "judge": f["z1"].T @ d_out, "attend": (f["v"] * f["g"]).T @ d_e, "value": f["h"].T @ d_v, "gate": f["h"].T @ d_g,
            "encode": f["x1"].T @ (d_h * (1 - f["h"] ** 2)),
        }

    def fit(self, x: np.ndarray, owner: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.01) -> None:
        """Full-batch Adam."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for t in range(1, rounds + 1):
            for k, slope in self.slopes(self.forward(x, owner), y[:, None]).items():
                slope = slope + 1e-4 * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.p[k] = self.p[k] - rate * first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)

    def score(self, x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(x, owner)["out"][:, 0] + self.shift)


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionModel | float:
    """Fit the model to the documents that ``labels`` (id, 0 or 1) marks.

    With one class only, or none, that constant score (0.5 for none) is returned.  The sample is drawn from the
    labels, so that its few rows travel to the texts and no text is shuffled.
    """
    rows = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).filter(F.col("_label").isin(0, 1))
    rows = rows.join(documents.select(F.col(id_col).alias("_id")), "_id", "left_semi")
    shares = {r[0]: r[1] for r in rows.groupBy("_label").count().collect()}
    if len(shares) < 2:
        return float(next(iter(shares), 0.5))

    def start():
        def step(batch):
            x, owner = passages(*text_bytes(batch.column(1)))
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            bags = [x[a:b].astype(np.float16).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return [batch.column(2).cast(pa.int32()), pa.array(bags, pa.binary())]

        return step

    chosen = F.broadcast(sample_by_class(rows, "_id", "_label", PER_CLASS))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id").select("_id", "_text", "_label")
    sample = sorted(map(tuple, map_batches(texts, "label int, bag binary", start).collect()))
    y = np.array([r[0] for r in sample], float)
    if not len(y) or y.all() or not y.any():
        return float(y.mean()) if len(y) else 0.5
    bags = [np.frombuffer(r[1], np.float16).reshape(-1, FEATURES) for r in sample]
    model = AttentionModel()
    model.fit(np.vstack(bags).astype(float), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), y)
    # the sample holds the classes in other shares than the labels do
    model.shift = float(np.log(shares[1] / shares[0]) - np.log(y.mean() / (1 - y.mean())))
    return model


def score_quality(documents: DataFrame, model: AttentionModel | float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, read as a whole; NULL counts as an empty text, whose score the model gives too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(batch):
            score = np.full(batch.num_rows, model if isinstance(model, float) else 0.0)
            if not isinstance(model, float):
                for a, b in runs([len(t or "") for t in batch.column(1).to_pylist()], CHUNK_CHARS):
                    score[a:b] = model.score(*passages(*text_bytes(batch.column(1)[a:b])))
            return [batch.column(0), score]

        return step

    return map_batches(texts_of(documents, id_col, text_col), f"{id_col} {id_type(documents, id_col)}, score double", start)
