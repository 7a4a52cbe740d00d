"""Toxicity scores from a weighted pattern grammar over clauses.

Insulting words and word beginnings, with their weights, are learned from
labelled documents.  Small transducers rewrite a clause's words one after
another: insults and threats give weight, an addressed target raises it,
negation and reported speech lower it.  Their composition gives one weight per
clause, and a document's score comes from its heaviest clause and their sum,
never from isolated words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import bounded_sample, map_batches, whole_text

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

# Words of the grammar in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "töten", "vernichten", "tuer", "frapper", "matar", "destruir"}
TARGETS = {"you", "your", "they", "them", "du", "dich", "ihr", "euch", "tu", "toi", "vous", "usted", "ustedes", "vosotros"}
NEGATIONS = {"not", "never", "isn", "aren", "kein", "keine", "niemals", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "quoted", "sagte", "schrieb", "zitierte", "disait", "écrivait", "dijo", "escribió"}

THREAT_WEIGHT = 1.0    # of a threat aimed at a target; a threat without one has no weight
TARGET_FACTOR = 1.25   # an insult in a clause that addresses someone
NEGATION_FACTOR = 0.6  # the next NEGATION_REACH words after a negation
REPORT_FACTOR = 0.8    # everything after a verb of reported speech
NEGATION_REACH = 3

PREFIXES = range(4, 7)  # characters of the word beginnings that are tried beside whole words
TRAINING_ROWS = 30_000  # labelled documents to learn from
CUES = 2_000            # most significant words and beginnings looked at
CUE_WEIGHT = 2.5        # log ratio of the shares of toxic and clean documents from which a cue counts
SIGNIFICANT = 25.0      # log-likelihood ratio from which a cue counts


@dataclass
class ToxicityModel:
    """Weights of cues (a beginning ends in ``*``), and the final logistic layer."""

    cues: dict[str, float]
    layer: tuple[float, float, float]


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def _one_of_copies(labelled: DataFrame) -> DataFrame:
    """Near copies thinned out: a copied text would turn all its rare words into cues.

    Texts with the same smallest hash of three-word shingles count as copies.
    """
    def least(text: str) -> int:
        words = text.lower().encode().split()
        return min(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))), default=zlib.crc32(b" ".join(words)))

    def make():
        return lambda b: [b.column(0), b.column(1), [least(t.as_py()) for t in b.column(1)]]

    return (map_batches(labelled.select(F.col("toxic").cast("int"), whole_text()), "toxic int, text string, hash bigint", make)
            .dropDuplicates(["toxic", "hash"]).drop("hash"))


def _needed(cues: dict[str, float]) -> dict[str, float]:
    """``cues`` without those that a shorter beginning of about the same weight stands for."""
    kept: dict[str, float] = {}
    for cue in sorted(cues, key=lambda c: (len(c.rstrip("*")), not c.endswith("*"), c)):
        stem = cue.rstrip("*")
        if not any(kept.get(stem[:n] + "*", -9.0) > cues[cue] - 1.0 for n in range(1, len(stem) + 1)):
            kept[cue] = cues[cue]
    return kept


def _cue_counts(labelled: DataFrame) -> DataFrame:
    def make():
        def count(batch):
            toxic, clean = Counter(), Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = set(WORD.findall(text.as_py().lower()))
                (toxic if label else clean).update({f for w in words for f in _features(w)})
            cues = list(toxic | clean)
            return [cues, [toxic[c] for c in cues], [clean[c] for c in cues]]
        return count

    return (map_batches(labelled.select("toxic", whole_text()), "cue string, toxic bigint, clean bigint", make)
            .groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def emit(words: list[str], cues: dict[str, float]) -> list[tuple[str, float]]:
    """The first transducer: words to (symbol, weight) pairs."""
    out = []
    for word in words:
        weight = max((cues.get(f, 0.0) for f in _features(word)), default=0.0)
        kind = ("insult" if weight else "threat" if word in THREATS else "target" if word in TARGETS
                else "negation" if word in NEGATIONS else "report" if word in REPORTS else "")
        out.append((kind, weight))
    return out


def aim(symbols: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Threats count, and insults count more, where the clause addresses someone."""
    if not any(kind == "target" for kind, _ in symbols):
        return symbols
    return [(k, w * TARGET_FACTOR if k == "insult" else THREAT_WEIGHT if k == "threat" else w) for k, w in symbols]


def negate(symbols: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Lower the weight of the few words after a negation."""
    out, left = [], 0
    for kind, weight in symbols:
        out.append((kind, weight * NEGATION_FACTOR if left else weight))
        left = NEGATION_REACH if kind == "negation" else max(0, left - 1)
    return out


def report(symbols: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """Lower the weight of what someone else is said to have said."""
    out, factor = [], 1.0
    for kind, weight in symbols:
        out.append((kind, weight * factor))
        factor = REPORT_FACTOR if kind == "report" else factor
    return out


def clause_weight(words: list[str], cues: dict[str, float]) -> float:
    """Weight of one clause: the transducers composed, their output summed."""
    return sum(weight for _, weight in report(negate(aim(emit(words, cues)))))


def _finder(cues: dict[str, float]) -> re.Pattern | None:
    """Matches every word that may carry weight, so that other clauses can be passed over.

    Words end where those of ``WORD`` do: at digits and underscores too.
    """
    begin, end = r"(?<![^\W\d_])(?=[^\W\d_])", r"(?![^\W\d_])"
    marks = [re.escape(c[:-1]) if c.endswith("*") else re.escape(c) + end for c in sorted(cues)]
    return re.compile(begin + "(?:" + "|".join([*marks, *(t + end for t in sorted(THREATS))]) + ")")


def _evidence(text: str, cues: dict[str, float], finder: re.Pattern) -> tuple[float, float]:
    """Weight of the heaviest clause, and of all together."""
    low, weights, at = text.lower(), [], 0
    while found := finder.search(low, at):
        begin = max((low.rfind(mark, at, found.start()) for mark in ".!?;:\n"), default=-1) + 1
        end = stop.start() if (stop := CLAUSE.search(low, found.end())) else len(low)
        weights.append(clause_weight(WORD.findall(low[max(begin, at):end]), cues))
        at = end
    return (max(weights), sum(weights)) if weights else (0.0, 0.0)


def _with_evidence(docs: DataFrame, cues: dict[str, float], keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(cues)
    kinds = dict(docs.dtypes)

    def make():
        finder = _finder(shared.value)

        def run(batch):
            found = [_evidence(t.as_py(), shared.value, finder) for t in batch.column(len(keep))]
            return [*batch.columns[:len(keep)], [f[0] for f in found], [f[1] for f in found]]

        return run

    schema = "".join(f"`{c}` {kinds[c]}, " for c in keep) + "heaviest double, total double"
    return map_batches(docs.select(*keep, whole_text().alias("_text")), schema, make)


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly regularised."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), slope)
    return tuple(float(v) for v in w)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn cues and their weights from at most about ``rows`` documents with a ``toxic`` label."""
    known = bounded_sample(labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
                           .dropDuplicates(["doc_id"]), "doc_id", rows)
    labelled = _one_of_copies(docs.select("doc_id", "text").join(known, "doc_id")).persist()
    n = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sum(v for k, v in n.items() if k), n.get(0, 0)
    a, b = F.col("toxic"), F.col("clean")
    share = n_toxic / max(1, n_toxic + n_clean)
    weight = F.log((a + 0.5) / (n_toxic + 1)) - F.log((b + 0.5) / (n_clean + 1))
    ratio = 2 * (a * F.log((a + 1e-9) / ((a + b) * share + 1e-9)) + b * F.log((b + 1e-9) / ((a + b) * (1 - share) + 1e-9)))
    cues = _needed({r[0]: r[1] for r in (
        _cue_counts(labelled).select("cue", weight.alias("w"), ratio.alias("r"))
        .where((F.col("w") > CUE_WEIGHT) & (F.col("r") > SIGNIFICANT))
        .orderBy(F.desc("r"), "cue").limit(CUES).collect())})
    seen = _with_evidence(labelled, cues, ["toxic"]).collect()  # three numbers for each sampled row
    labelled.unpersist()
    x = np.array([[r[1], np.log1p(r[2])] for r in seen]).reshape(-1, 2)
    y = np.array([float(r[0] != 0) for r in seen])
    return ToxicityModel(cues, _fit(x, y) if len(seen) else (-4.0, 0.0, 0.0))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1, higher: more likely toxic) for every document.

    A missing or empty text has no clause and gets the score of a text without
    any cue.  Repeated rows are scored alike, extra columns are ignored.
    """
    base, heaviest, total = model.layer
    z = base + heaviest * F.col("heaviest") + total * F.log1p("total")
    return _with_evidence(docs, model.cues, keep).select(*keep, (1 / (1 + F.exp(-z))).alias("score"))
