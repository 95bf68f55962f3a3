"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers are run one after the other over the words of a clause. The first writes a
symbol for each word: an insult, a threat, a target, a negation or a verb of reported speech.
The next ones mark insults that are negated, reported or aimed at someone, and threats that
have a target. What counts is the matched clause, not the single word. Insult stems and the
weight of each kind of match are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common words of each class in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash dumm trottel arschloch crétin connard imbécile estúpido imbécil basura"
THREATS = "kill hurt destroy burn shoot töten umbringen verletzen tuer frapper détruire matar golpear destruir"
TARGETS = "you your yourself he she they du dich dein ihr euch tu toi vous ton tú usted ustedes vosotros"
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca"
REPORTS = "said says told called wrote quoted claims sagte schrieb nannte dit écrit appelé dijo escribió llamó"

#: Labelled rows used for learning, at most; taken by a hash of doc_id.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
#: Documents with the label a stem must stand in, and the log odds it must reach.
LEAST_DOCS, LEAST_ODDS = 4, 3.0
STEM_LENGTHS = range(4, 9)
FEATURES = ("insult", "several", "aimed", "negated", "reported", "threat")

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")
_SYMBOLS = {
    w: symbol
    for symbol, line in (("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
    for w in line.split()
}


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and writes symbols. ``arcs[state, symbol]`` is (next state, output);
    other symbols are copied and lead to ``default[state]``."""

    arcs: dict
    default: dict

    def run(self, symbols: list[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.arcs.get((state, symbol), (self.default[state], symbol))
            out.append(written)
        return out


#: An insult up to three words after a negation is negated.
NEGATION = Transducer(
    {(s, "N"): (1, "N") for s in range(4)} | {(s, "I"): (0, "n") for s in (1, 2, 3)}, {0: 0, 1: 2, 2: 3, 3: 0}
)
#: An insult after a verb of reported speech is reported.
REPORT = Transducer({(0, "R"): (1, "R"), (1, "I"): (1, "r")}, {0: 0, 1: 1})
#: An insult after a target is aimed at it.
TARGET = Transducer({(0, "Y"): (1, "Y"), (1, "I"): (1, "a")}, {0: 0, 1: 1})
#: A threat with a target at most three words later.
THREAT = Transducer(
    {(s, "T"): (1, "T") for s in range(4)} | {(s, "Y"): (0, "t") for s in (1, 2, 3)}, {0: 0, 1: 2, 2: 3, 3: 0}
)
GRAMMAR = (NEGATION, REPORT, TARGET, THREAT)


@dataclass
class Model:
    """Log odds of insult stems and whole words (``word$``), and the weight of each feature."""

    stems: dict[str, float]
    weights: np.ndarray

    def odds(self, word: str) -> float:
        found = [self.stems.get(word + "$", 0.0)]
        found += [self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)]
        return max(found)

    def features(self, text: str, known: dict[str, float]) -> np.ndarray:
        """What the grammar matches in a text; ``known`` remembers the odds of words."""
        out = np.zeros(len(FEATURES))
        lower = text.lower()
        words = set(_WORD.findall(lower))
        for w in words:
            if w not in known:
                known[w] = self.odds(w)
        if not any(known[w] > 0 or _SYMBOLS.get(w) == "T" for w in words):
            return out
        for clause in _CLAUSE.split(lower):
            words = _WORD.findall(clause)
            odds = [known.get(w, 0.0) for w in words]
            symbols = ["I" if o > 0 else _SYMBOLS.get(w, "O") for w, o in zip(words, odds)]
            if "I" not in symbols and "T" not in symbols:
                continue
            for step in GRAMMAR:
                symbols = step.run(symbols)
            for symbol, o in zip(symbols, odds):
                if symbol in "Ianr":
                    out[0] = max(out[0], o)
                    out[1] = min(out[1] + o / 10, 3.0)
                    if symbol != "I":
                        out["anr".index(symbol) + 2] = 1.0
                elif symbol == "t":
                    out[5] = 1.0
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each half and label that hold a stem or a whole word."""
    for batch in batches:
        for half, rows in batch.groupby("half"):
            counts = Counter(), Counter()
            for text, toxic in zip(rows["text"], rows["toxic"]):
                words = set(_WORD.findall((text or "").lower()))
                stems = {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}
                counts[toxic].update({w + "$" for w in words} | stems)
            stems = list(counts[0].keys() | counts[1].keys())
            clean, toxic = ([c[s] for s in stems] for c in counts)
            yield pd.DataFrame({"stem": stems, "half": half, "clean": clean, "toxic": toxic})


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn insult stems, and the weights from documents that had no part in their stems.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out). At most
    ``sample_rows`` of them are used, so what reaches the driver is bounded. Without both
    labels in a half, the listed insults and fixed weights are used.
    """
    listed = {w + "$": 6.0 for w in INSULTS.split()}
    default = np.array([-4.0, 0.8, 0.5, 0.5, -1.0, -1.0, 3.0])
    sample = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("half", half).select("text", "toxic", "half")

    size = np.zeros((2, 2))
    for r in texts.groupBy("half", "toxic").agg(F.count("*").alias("n")).collect():
        size[r.half, r.toxic] = r.n
    if not size.all():
        return Model(listed, default)
    counted = (
        texts.mapInPandas(_count_stems, "stem string, half int, clean long, toxic long")
        .groupBy("stem")
        .agg(*[F.sum(F.when(F.col("half") == h, F.col(c))).alias(f"{c}_{h}") for h in (0, 1) for c in ("clean", "toxic")])
        .where(F.coalesce("toxic_0", F.lit(0)) + F.coalesce("toxic_1", F.lit(0)) >= LEAST_DOCS)
        .toPandas()
        .fillna(0)
    )

    def learned(halves: list[int]) -> dict[str, float]:
        clean, toxic = (sum(counted[f"{c}_{h}"] for h in halves) for c in ("clean", "toxic"))
        n = size[halves].sum(axis=0)
        odds = np.log((toxic + 0.5) / (n[1] + 1)) - np.log((clean + 0.5) / (n[0] + 1))
        good = (toxic >= LEAST_DOCS) & (odds >= LEAST_ODDS)
        return listed | dict(zip(counted["stem"][good], odds[good]))

    model = Model(learned([0]), default)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            x = [model.features(t or "", known).tolist() for t in batch["text"]]
            yield pd.DataFrame({"x": x, "toxic": batch["toxic"]})

    rows = texts.where("half = 1").select("text", "toxic").mapInPandas(match, "x array<double>, toxic int").collect()
    y = np.array([r.toxic for r in rows], dtype=float)
    if 0 < y.sum() < len(y):
        model.weights = _fit_weights(np.array([r.x for r in rows]), y)
    model.stems = learned([0, 1])
    return model


def toxicity(model: Model) -> Callable[[Column], Column]:
    """A function that gives the score of a text column, between 0 and 1, from whole texts.

    Null and empty texts get the score of a text without matches.
    """

    @F.pandas_udf("double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in texts:
            if len(known) > 1_000_000:
                known.clear()
            x = np.array([model.features(t or "", known) for t in batch]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x))

    return rate


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never used for learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_on_folder(docs: DataFrame, data_dir: str) -> Model:
    """Learn from the ``labels`` table of the folder, without the held-out documents."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity(fit_on_folder(docs, data_dir))(F.col("text")).alias("score"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
