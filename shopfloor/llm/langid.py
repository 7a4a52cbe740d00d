"""Language identification by words first, character n-grams for the rest.

A word known from the training documents adds its log frequency in each
language.  An unseen word backs off: the longest character n-grams of it that
are known in training stand in for it, from ``LONGEST`` characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import bounded_sample, map_batches, whole_text

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4            # characters of the longest n-gram; a blank marks either end of a word
TRAINING_ROWS = 20_000  # labelled documents to learn from
MODEL_WORDS = 200_000  # words kept, as many of each language; others count as unseen
MODEL_GRAMS = 50_000   # n-grams kept, likewise
REMEMBERED = 100_000   # unseen words whose scores a task keeps


@dataclass
class LanguageModel:
    """Log frequencies of words and of n-grams, one number per language."""

    languages: list[str]
    words: dict[str, int]    # rows of the table below
    word_table: np.ndarray
    grams: dict[str, int]
    gram_table: np.ndarray


def _word_counts(labelled: DataFrame) -> DataFrame:
    def make():
        def count(batch):
            counts = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.update((lang, w) for w in WORD.findall(text.as_py().lower()))
            return [[k[0] for k in counts], [k[1] for k in counts], list(counts.values())]
        return count

    return (map_batches(labelled.select("lang", whole_text()), "lang string, word string, n bigint", make)
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _most_frequent(counts: DataFrame, key: str, each: int) -> list:
    """Each language's ``each`` most frequent keys, so that a rare language keeps its own."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
    return counts.withColumn("place", place).where(F.col("place") <= each).select("lang", key, "n").collect()


def _log_frequencies(rows: list, languages: list[str], totals: dict[str, int],
                     kinds: int) -> tuple[dict[str, int], np.ndarray]:
    """Rows and table of log frequencies, each of the ``kinds`` keys of all languages counted half a time more.

    So a language's frequencies add up to one, and an unseen key doesn't speak for the language with the least text.
    """
    place = {lang: i for i, lang in enumerate(languages)}
    index: dict[str, int] = {}
    for row in rows:
        index.setdefault(row[1], len(index))
    counts = np.zeros((len(index), len(languages)))
    for lang, key, n in rows:
        counts[index[key], place[lang]] = n
    total = np.array([totals.get(lang, 0) for lang in languages])
    return index, (np.log(counts + 0.5) - np.log(total + 0.5 * kinds)).astype(np.float32)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``rows`` documents with a language."""
    sample = bounded_sample(labelled.where("lang is not null"), "doc_id", rows)
    words = _word_counts(sample).persist()
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = (
        words.select("lang", padded.alias("p"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size"))
        .where(F.length("p") >= F.col("size"))
        .select("lang", F.explode(F.transform(F.sequence(F.lit(1), F.length("p") - F.col("size") + 1),
                                              lambda i: F.substring("p", i, F.col("size")))).alias("gram"))
        .where("gram <> ' '").groupBy("lang", "gram").agg(F.count("*").alias("n")).persist()
    )
    word_total = {r[0]: r[1] for r in words.groupBy("lang").agg(F.sum("n")).collect()}
    gram_total = {r[0]: r[1] for r in grams.groupBy("lang").agg(F.sum("n")).collect()}
    languages = sorted(word_total)
    n_words, n_grams = (t.select(c).distinct().count() for t, c in ((words, "word"), (grams, "gram")))
    top_words = _most_frequent(words, "word", MODEL_WORDS // max(1, len(languages)))
    top_grams = _most_frequent(grams, "gram", MODEL_GRAMS // max(1, len(languages)))
    words.unpersist()
    grams.unpersist()
    return LanguageModel(languages, *_log_frequencies(top_words, languages, word_total, n_words),
                         *_log_frequencies(top_grams, languages, gram_total, n_grams))


class _Rows(dict):
    """Word to its row of ``table``; an unseen word gets a row when first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.grams, self.gram_table = model.grams, model.gram_table
        self.none = np.zeros((1, len(model.languages)), np.float32)
        self.table = np.vstack([model.word_table, self.none])
        self.used = self.known = len(model.words)

    def back_off(self, word: str) -> np.ndarray:
        padded = f" {word} "
        for size in range(min(LONGEST, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - size + 1)
                     if (g := self.grams.get(padded[i:i + size])) is not None]
            if found:
                return self.gram_table[found].mean(axis=0)
        return self.none[0]

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = self.back_off(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def forget(self) -> None:
        if self.used - self.known > REMEMBERED:
            for word in [w for w, i in self.items() if i >= self.known]:
                del self[word]
            self.used = self.known


def predict(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) for every document.

    ``und`` with score 0 where the text is missing or has no letter, or nothing
    was learned.  The score is the share of the best language in the likelihood
    of the whole text.  Repeated rows come out repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = dict(docs.dtypes)

    def make():
        rows, languages = _Rows(shared.value), shared.value.languages

        def identify(text: str) -> tuple[str, float]:
            if not languages or not any(map(str.isalpha, text)):  # a numeral such as one half is no letter
                return "und", 0.0
            words = WORD.findall(text.lower())
            at = [rows[w] for w in words]
            total = rows.table[at].sum(axis=0, dtype=float)
            rows.forget()
            best = int(total.argmax())
            return languages[best], float(1 / np.exp(total - total[best]).sum())

        def run(batch):
            found = [identify(t.as_py()) for t in batch.column(len(keep))]
            return [*batch.columns[:len(keep)], [f[0] for f in found], [f[1] for f in found]]

        return run

    schema = "".join(f"`{c}` {kinds[c]}, " for c in keep) + "lang_pred string, score double"
    return map_batches(docs.select(*keep, whole_text().alias("_text")), schema, make)
