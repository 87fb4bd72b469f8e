"""Language identification with error-correcting output codes.

Every language has a codeword of bits that differs from all others in many places.  One binary classifier
over hashed byte n-grams predicts each bit; a text gets the language whose codeword costs the least logistic
loss, so single wrong bits are outvoted in proportion to how sure they are.  Texts whose two best codewords
cost nearly the same are flagged as ambiguous.

Learning uses at most ``PER_LANGUAGE`` documents of each language, chosen by a hash of their id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.linear import fit_logistic, gram_shares, margins
from shelfwise.llm.texts import id_type, map_batches, runs, sample_by_class, text_bytes, texts_of

PER_LANGUAGE = 800
GRAM, WIDTH = 3, 1024
#: texts are turned into n-gram rows in runs of about so many characters, and so many texts at most
CHUNK_CHARS, CHUNK_ROWS = 4_000_000, 1_000
UNKNOWN = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of bits per language: every split of the languages in two if they are few, else well-spread random codes."""
    if languages <= 5:
        splits = range(1, max(2, 2 ** (languages - 1)))
        return np.array([[s >> k & 1 for s in splits] for k in range(languages)], np.int8)
    bits, draw = int(np.ceil(12 * np.log2(languages))), np.random.default_rng(seed)
    codes = [draw.integers(0, 2, (languages, bits), np.int8) for _ in range(50)]
    codes = [c[:, (c.min(0) == 0) & (c.max(0) == 1)] for c in codes]
    return max(codes, key=lambda c: min(int((a != b).sum()) for a, b in combinations(c, 2)))


class CodeModel:
    """Languages, their codewords and the classifiers' weights."""

    def __init__(self, languages: list[str], code: np.ndarray, weights: np.ndarray):
        self.languages, self.code, self.weights = languages, code, weights

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the language, its share of the belief, whether the second is close) of each row."""
        z = margins(x, self.weights)
        signs = 2.0 * self.code - 1.0
        loss = np.logaddexp(0.0, -z[:, None, :] * signs[None]).sum(2)
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        belief /= belief.sum(1, keepdims=True)
        ranked = np.sort(belief, 1)
        close = ranked[:, -1] < 2 * ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(x), bool)
        return belief.argmax(1), ranked[:, -1], close


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> CodeModel | None:
    """Fit the code model; None when no row has a language."""
    sample = sample_by_class(texts_of(labelled, id_col, text_col, lang_col), id_col, lang_col, PER_LANGUAGE)

    def start():
        def step(batch):
            data, bounds = text_bytes(batch.column(1))
            rows = [gram_shares(data[bounds[i] : bounds[i + 1]], np.array([0, bounds[i + 1] - bounds[i]]), GRAM, WIDTH)[0].tobytes() for i in range(batch.num_rows)]
            return [batch.column(2), pa.array(rows, pa.binary())]

        return step

    rows = sorted(map(tuple, map_batches(sample, f"{lang_col} string, grams binary", start).collect()))
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    x = np.stack([np.frombuffer(r[1], np.float32) for r in rows])
    code = codewords(len(languages))
    y = code[[languages.index(r[0]) for r in rows]]
    return CodeModel(languages, code, fit_logistic(x, y))


def identify_languages(documents: DataFrame, model: CodeModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) of every row, read as a whole.

    A text that is NULL or has no letter, and every text when nothing was learned, gets ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def step(batch):
            texts = batch.column(1).to_pylist()
            lettered = np.array([model is not None and bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
            names = np.full(len(texts), UNKNOWN, object)
            score, close = np.zeros(len(texts)), np.zeros(len(texts), bool)
            for begin, stop in runs([max(len(t or ""), CHUNK_CHARS // CHUNK_ROWS) for t in texts], CHUNK_CHARS):
                if model is None:
                    break
                best, score[begin:stop], close[begin:stop] = model.predict(gram_shares(*text_bytes(batch.column(1)[begin:stop]), GRAM, WIDTH))
                names[begin:stop] = np.array(model.languages, object)[best]
            names[~lettered] = UNKNOWN
            return [batch.column(0), pa.array(names, pa.string()), np.where(lettered, score, 0.0), close & lettered]

        return step

    return map_batches(texts_of(documents, id_col, text_col), f"{id_col} {id_type(documents, id_col)}, lang_pred string, score double, ambiguous boolean", start)
