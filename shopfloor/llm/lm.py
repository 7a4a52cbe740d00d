"""Document scores from a log-bilinear neural language model.

The model predicts the next token's class from the two tokens before: their
vectors, weighted per position, add up to a predicted vector, and its products
with all classes' vectors give the scores.  It is trained in numpy by
noise-contrastive estimation, on every partition of the corpus at once from a
common start, and the partitions' models are averaged by their token counts.
The most frequent words are classes of their own; all other words share classes
by their endings, and a word's share of its class comes from corpus counts.  So
every token, seen or not, has a normalised probability.

With two positions the score is a sum of two tables, and the normaliser of all
contexts at once is one matrix product.

Counts of the most frequent words are broadcast; those of all others are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import bounded_sample, map_batches, text_bytes
from shopfloor.sources.sinks import materialize

END = b""              # the token after a text's last word
OWN_CLASS = 1_536      # most frequent tokens, each a class of its own
ENDING_CLASSES = 512   # classes shared by all other words
SENT_WORDS = 100_000   # most frequent tokens, at most, whose counts every task gets
SIZE = 16              # numbers in a class's vector
NOISE = 32             # noise samples for a batch of tokens
BATCH = 1_024          # tokens in a training step
FAR = np.float32(0.7)  # weight of the second token before, against that just before
RATE = 0.05
START_ROWS = 2_000     # documents for the common start
CHUNK_TOKENS = 1 << 18  # tokens encoded together


def _ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_CLASSES


@dataclass
class Vocabulary:
    """Classes and counts of the most frequent tokens, and totals of all."""

    index: dict[bytes, int]  # position in the arrays below
    classes: np.ndarray      # class per known token; ending classes come first
    log_count: np.ndarray    # log10(count + 0.5)
    share_of: np.ndarray     # per class log10 of what a member's count is divided by; 0 for own classes
    noise: np.ndarray        # share of the classes among training tokens
    tokens: int
    distinct: int


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` and ``n`` over whole texts, ends included."""
    def make():
        def count(batch):
            counts = Counter({END: batch.num_rows})
            for text in batch.column(0):
                counts.update(text.as_py().lower().split())
            return [list(counts), list(counts.values())]
        return count

    return map_batches(texts, "token binary, n bigint", make).groupBy("token").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``n``, ``limit`` at most, cut at a step of about 4 percent in ``n``.

    A sort with a limit would send that many rows from every partition.
    """
    level = F.floor(F.log2("n") * 16)
    left, least = limit, None
    for step, rows in sorted(counts.groupBy(level.alias("s")).count().collect(), reverse=True):
        if rows > left:
            break
        left, least = left - rows, step
    return counts.where(F.lit(False) if least is None else level >= least)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    ending = F.crc32(F.expr("substring(token, greatest(octet_length(token) - 1, 1), 2)")) % ENDING_CLASSES
    by_ending = {r[0]: (r[1], r[2]) for r in counts.where(F.octet_length("token") > 0).groupBy(ending.alias("c"))
                 .agg(F.sum("n"), F.count("*")).collect()}
    ends = counts.where(F.octet_length("token") == 0).select("n").collect()
    top = [(bytes(r[0]), r[1]) for r in _most_frequent(counts.where(F.octet_length("token") > 0), SENT_WORDS).collect()]
    top.sort(key=lambda w: (-w[1], w[0]))
    known = [(END, ends[0][0] if ends else 0), *top]
    total = np.array([by_ending.get(c, (0, 0)) for c in range(ENDING_CLASSES)], dtype=float)
    tokens, distinct = int(total[:, 0].sum()) + known[0][1], int(total[:, 1].sum()) + len(ends)
    classes = np.array([ENDING_CLASSES + i if i <= OWN_CLASS else _ending_class(w) for i, (w, _) in enumerate(known)])
    for word, n in top[:OWN_CLASS]:
        total[_ending_class(word)] -= n, 1
    own = np.array([n for _, n in known[:OWN_CLASS + 1]], dtype=float)
    mass = np.concatenate([total[:, 0], own]) + 0.5
    return Vocabulary(
        {w: i for i, (w, _) in enumerate(known)}, classes, np.log10(np.array([n for _, n in known]) + 0.5),
        np.concatenate([np.log10(total[:, 0] + 0.5 * (total[:, 1] + 1)), np.zeros(len(own))]),
        mass / mass.sum(), tokens, distinct)


@dataclass
class Encoded:
    """Some documents' tokens in one row: words and ends."""

    known: np.ndarray     # position in the vocabulary, -1 for others
    classes: np.ndarray
    starts: np.ndarray    # first token of each document
    others: list[list[int]]  # per document the hashes of tokens outside the vocabulary


def encode(texts: Iterator[bytes], vocabulary: Vocabulary) -> Iterator[Encoded]:
    get = vocabulary.index.get
    known, starts, endings, others = [], [], [], []

    def done() -> Encoded:
        at = np.array(known)
        classes = vocabulary.classes[at]
        classes[at < 0] = endings
        return Encoded(at, classes, np.array(starts), list(others))

    for text in texts:
        words = text.lower().split()
        starts.append(len(known))
        at = [get(w, -1) for w in words]
        rest = [w for w, i in zip(words, at) if i < 0] if -1 in at else []
        known += at
        known.append(0)
        endings += map(_ending_class, rest)
        others.append([xxhash.xxh64_intdigest(w, 42) for w in rest])
        if len(known) >= CHUNK_TOKENS:
            yield done()
            known, starts, endings, others = [], [], [], []
    if known:
        yield done()


def _contexts(part: Encoded, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the token before each token, and of the one before that; ends before a text."""
    first = np.concatenate([[end], part.classes[:-1]])
    second = np.concatenate([[end], first[:-1]])
    second[part.starts] = end
    return first, second


class Model:
    """Vectors of classes as context and as target.

    A target's last number is its bias, and a predicted vector's last number is 1.
    Untrained, the model gives each class its share of the training tokens.
    """

    def __init__(self, noise: np.ndarray):
        draw = np.random.default_rng(7)
        n = len(noise)
        self.context = draw.normal(0, 0.3, (n, SIZE)).astype(np.float32)
        self.target = np.column_stack([np.zeros((n, SIZE)), np.log(noise)]).astype(np.float32)
        self.seen = np.full((2, n), 1e-2, np.float32)  # squared slopes so far, which slow a class's steps down

    def rows(self) -> np.ndarray:
        """All parameters, one row per class."""
        return np.hstack([self.context, self.target, self.seen.T])

    def load(self, rows: np.ndarray) -> Model:
        self.context, self.target, self.seen = (
            np.array(x, np.float32, order="C") for x in (rows[:, :SIZE], rows[:, SIZE:-2], rows[:, -2:].T))
        return self

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by either position's class and the target's, and the log normaliser of each context."""
        near = self.context @ self.target[:, :-1].T + self.target[:, -1]
        far = (self.context * FAR) @ self.target[:, :-1].T
        top_near, top_far = near.max(axis=1), far.max(axis=1)
        total = np.exp(near - top_near[:, None]) @ np.exp(far - top_far[:, None]).T
        return near, far, np.log(total) + top_near[:, None] + top_far


class Trainer:
    """Noise-contrastive steps with a learning rate per class."""

    def __init__(self, model: Model, noise: np.ndarray):
        self.m, self.edges, self.draw = model, np.cumsum(noise), np.random.default_rng(11)
        self.log_noise = np.log(NOISE * noise).astype(np.float32)

    def _move(self, numbers: np.ndarray, seen: np.ndarray, index: np.ndarray, slope: np.ndarray) -> None:
        order = np.argsort(index, kind="stable")
        index = index[order]
        first = np.flatnonzero(np.diff(index, prepend=-1))
        slope, index = np.add.reduceat(slope[order], first, axis=0), index[first]
        seen[index] += np.einsum("ij,ij->i", slope, slope) / SIZE
        numbers[index] += slope * (RATE / np.sqrt(seen[index]))[:, None]

    def step(self, near: np.ndarray, far: np.ndarray, target: np.ndarray) -> None:
        m, n = self.m, len(target)
        predicted = np.ones((n, SIZE + 1), np.float32)
        predicted[:, :-1] = m.context[near] + FAR * m.context[far]
        noise = np.minimum(np.searchsorted(self.edges, self.draw.random(NOISE)), len(self.edges) - 1)
        wanted, others = m.target[target], m.target[noise]
        good = np.einsum("ij,ij->i", predicted, wanted) - self.log_noise[target]
        bad = predicted @ others.T - self.log_noise[noise]
        pull = 1 / (1 + np.exp(np.clip(good, -30, 30)))
        push = -1 / (1 + np.exp(-np.clip(bad, -30, 30)))
        back = (pull[:, None] * wanted + push @ others)[:, :-1]
        self._move(m.target, m.seen[0], np.concatenate([target, noise]).astype(np.int16),
                   np.vstack([pull[:, None] * predicted, push.T @ predicted]))
        self._move(m.context, m.seen[1], np.concatenate([near, far]).astype(np.int16), np.vstack([back, FAR * back]))


def _train_everywhere(texts: DataFrame, vocabulary, start: np.ndarray | None) -> np.ndarray | None:
    """One pass over all texts; the average of the partitions' models, weighted by tokens."""
    width = 2 * SIZE + 3
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        model = Model(v.noise) if shared.value is None else Model(v.noise).load(shared.value)
        trainer, tokens, end = Trainer(model, v.noise), 0, ENDING_CLASSES
        for part in encode((t.as_py() for b in batches for t in b.column(0)), v):
            near, far = _contexts(part, end)
            tokens += len(near)
            for i in range(0, len(near), BATCH):
                trainer.step(near[i:i + BATCH], far[i:i + BATCH], part.classes[i:i + BATCH])
        if tokens:
            rows = model.rows()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int32()), pa.array([tokens] * len(rows), pa.int64()),
                 pa.array(list(rows.astype(float)), pa.list_(pa.float64()))], names=["row", "tokens", "numbers"])

    trained = texts.mapInArrow(run, "row int, tokens bigint, numbers array<double>")
    mean = trained.groupBy("row").agg(*[
        (F.sum(F.col("numbers")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"n{i}") for i in range(width)])
    rows = sorted(tuple(r) for r in mean.collect())  # a row per class
    return np.array([r[1:] for r in rows]) if rows else start


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document after learning from those where ``training`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by token
    frequencies alone) and ``score`` (that by the model).  A missing text is
    empty and consists of its end.  Repeated rows come out repeated, extra
    columns are ignored.  Without training documents every token is unseen.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(~training, F.lit(True)).alias("held_out"), text_bytes())
    texts = rows.where("not held_out").select("text")
    counts = materialize(token_counts(texts))
    v = build_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(v)
    first = bounded_sample(rows.where("not held_out"), "doc_id", START_ROWS).select("text").coalesce(1)
    numbers = _train_everywhere(texts, vocabulary, _train_everywhere(first, vocabulary, None))
    model = spark.sparkContext.broadcast(numbers)

    def make():
        v = vocabulary.value
        m = Model(v.noise) if model.value is None else Model(v.noise).load(model.value)
        near, far, normal = m.tables()

        def run(batch):
            out = [[] for _ in range(5)]
            for part in encode((t.as_py() for t in batch.column(3)), v):
                a, b = _contexts(part, ENDING_CLASSES)
                c, seen = part.classes, part.known >= 0
                chance = (near[a, c] + far[b, c] - normal[a, b]) / np.log(10)
                count = np.where(seen, v.log_count[part.known], 0.0)
                shared = np.where(c < ENDING_CLASSES, count - v.share_of[c], 0.0)
                sums = [np.add.reduceat(x, part.starts) for x in (np.ones(len(c)), seen, count, chance + shared)]
                for column, values in zip(out, (sums[0].astype(int), sums[1].astype(int), *sums[2:])):
                    column += values.tolist()
                out[4] += [np.array(o, np.uint64).view(np.int64) for o in part.others]
            return [*batch.columns[:3], *out]
        return run

    kind = dict(docs.dtypes)["doc_id"]
    local = materialize(map_batches(
        rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text"),
        f"doc_id {kind}, held_out boolean, row bigint, n_tokens bigint, n_near bigint, counted double, modelled double, "
        "others array<bigint>", make))
    looked_up = (
        local.select("row", F.explode("others").alias("hash"))
        .join(counts.select(F.xxhash64("token").alias("token_hash"), "n"), F.col("hash") == F.col("token_hash"), "left")
        .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare")))
    base = float(np.log10(v.tokens + 0.5 * (v.distinct + 1)))
    rare, ends_known = F.coalesce("rare", F.lit(0.0)), int(v.tokens == 0)
    return local.drop("others").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_near") - ends_known + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("counted") + rare - F.col("n_tokens") * base).alias("base_score"),
        (F.col("modelled") + rare).alias("score"))
