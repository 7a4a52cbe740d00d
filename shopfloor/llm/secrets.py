"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The field tags each token as beginning, inside or outside a secret from its
shape, the words beside it and what the text as a whole looks like, and the
best tag sequence is found by Viterbi.  It is trained on a bounded sample of
documents whose tags come from the patterns, with the neighbours hidden from it
half of the time, so that it also learns secrets by their looks.  As the patterns
know few forms, each of these documents also gives two lines with an invented
assignment, one of a random value and one of something harmless.

The chain is decoded around every token that holds a digit, is long or holds a
telling word such as ``pwd``, ``key`` or ``bearer``.  Between them are only short
words without any sign of a secret.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import TEXTS_AT_ONCE, bounded_sample, map_batches, sample_limit, whole_text

KINDS = ("assign", "access", "hex")
KEYWORD = r"(password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")  # one is in every assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

TOKEN = re.compile(r"[A-Za-z0-9+/_.=~-]+|[^\sA-Za-z0-9+/_.=~-]")
TELLING = r"(?i:pass|pwd|secret|token|key|auth|credential|bearer|private)"
# Tokens worth decoding around: with a digit, of 16 or more characters, or with a telling word.
UNUSUAL = re.compile(r"(?<![A-Za-z0-9+/_.=~-])(?:[A-Za-z+/_.=~-]*+[0-9]|[A-Za-z+/_.=~-]{16}"
                     rf"|[A-Za-z+/_.=~-]*?{TELLING})[A-Za-z0-9+/_.=~-]*")
CAUTION = 1.0           # how much likelier a secret has to be, as a logarithm; masking plain text does harm
REACH = 4               # tokens decoded on either side of an unusual one
OUTSIDE, BEGIN, INSIDE = range(3)
CONTEXT = 80            # characters searched for the tokens before an unusual one
TRAINING_ROWS = 10_000  # documents to learn from
TRAINING_WINDOWS = 40   # windows of one of these documents, at most
BORROWED = 2_000        # characters of it whose words invented lines borrow

WORDS = re.compile(TELLING)
# Names in code: words joined by separators or capitals, perhaps with a number at the end.
NAME = re.compile(r"[+/_.=~-]*(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|[a-zA-Z])(?:[+/_.=~-]+|(?=[A-Z])|(?=[0-9]|\Z)))+[0-9]*[+/_.=~-]*")
SHAPES = (
    lambda t: len(t) == 1 and not t.isalnum(),
    lambda t: t in ":=",
    lambda t: t in "\"'",
    lambda t: bool(WORDS.search(t)),
    lambda t: len(t) >= 16,
    lambda t: len(t) >= 24,
    lambda t: any(c.isdigit() for c in t),
    lambda t: t.isalpha(),
    lambda t: len(t) >= 16 and _mixed(t) >= 4,
    lambda t: len(t) >= 16 and _mixed(t) >= 8,
    lambda t: any(c.isdigit() for c in t) and any(c.isupper() for c in t) and any(c.islower() for c in t)
    and not NAME.fullmatch(t),
    lambda t: any(c.isdigit() for c in t) and any(c.isalpha() for c in t),
    lambda t: _case_changes(t) >= 4 and _case_changes(t) * 4 >= len(t) and not NAME.fullmatch(t),
    lambda t: "=" in t[1:-1],
    lambda t: bool(NAME.fullmatch(t)),
    lambda t: _mixed(t) >= 2,
    lambda t: t.count(".") >= 2 or t.replace(".", "").replace("-", "").isdigit(),
)


def _mixed(token: str) -> int:
    """How often letters and digits take turns."""
    kinds = [c.isdigit() for c in token if c.isalnum()]
    return sum(a != b for a, b in zip(kinds, kinds[1:]))


def _case_changes(token: str) -> int:
    """How often small and capital letters take turns."""
    kinds = [c.isupper() for c in token if c.isalpha()]
    return sum(a != b for a, b in zip(kinds, kinds[1:]))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed patterns, by start and then kind."""
    spans = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    low = text.lower()
    if any(h in low for h in HINTS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def features(tokens: list[str], in_code: bool, hide: bool = False) -> np.ndarray:
    """One row per token: a constant, the text's kind, a telling word shortly before, and its and its neighbours' shapes.

    ``hide`` blanks telling words and neighbours, as training does half of the time.
    """
    own = np.array([[float(f(t)) for f in SHAPES] for t in tokens])
    none = np.zeros((2, len(SHAPES)))
    padded = np.vstack([none, own * (not hide), none])
    told = [not hide and any(WORDS.search(t) for t in tokens[max(0, i - REACH):i]) for i in range(len(tokens))]
    rest = np.column_stack([np.ones(len(tokens)), np.full(len(tokens), float(in_code)), told])
    return np.hstack([rest, own, padded[1:-3], padded[:-4], padded[3:-1]])


def is_code(text: str) -> bool:
    """Whether the text looks like source code or settings rather than prose."""
    return sum(map(text.count, "{}=;")) * 100 > len(text)


@dataclass
class TagModel:
    """Weights of the field: per feature and tag, and per pair of neighbouring tags."""

    emission: np.ndarray
    transition: np.ndarray


def viterbi(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The best tag sequence for one row of tag scores per token."""
    best, back = scores[0] + transition[OUTSIDE], []
    for row in scores[1:]:
        step = best[:, None] + transition
        back.append(step.argmax(axis=0))
        best = step.max(axis=0) + row
    tags = [int(best.argmax())]
    for pointers in reversed(back):
        tags.append(int(pointers[tags[-1]]))
    return np.array(tags[::-1])


def _windows(text: str, marks: list[int]) -> list[list[re.Match]]:
    """The tokens around each mark (a character position); windows that touch are joined."""
    windows: list[list[re.Match]] = []
    for mark in marks:
        if windows and mark < windows[-1][-1].end():
            continue
        before = list(TOKEN.finditer(text, text.rfind("\n", max(0, mark - CONTEXT), mark) + 1 or max(0, mark - CONTEXT), mark))
        after = []
        left = REACH
        for token in TOKEN.finditer(text, mark):
            after.append(token)
            left = REACH if UNUSUAL.match(text, token.start()) else left - 1
            if not left:
                break
        floor = windows[-1][-1].end() if windows else 0
        windows.append([t for t in before[-REACH:] if t.start() >= floor] + after)
    return windows


def learned_spans(text: str, model: TagModel) -> list[tuple[int, int]]:
    """Spans that the field tags as secrets."""
    marks = [m.start() for m in UNUSUAL.finditer(text)]
    found, code = [], bool(marks) and is_code(text)
    for window in _windows(text, marks):
        scores = features([t[0] for t in window], code) @ model.emission
        scores[:, BEGIN] -= CAUTION
        start = None
        for token, tag in zip(window, viterbi(scores, model.transition)):
            if tag == BEGIN or (tag == INSIDE and start is None):
                if start is not None:
                    found.append((start, end))
                start = token.start()
            elif tag == OUTSIDE and start is not None:
                found.append((start, end))
                start = None
            end = token.end()
        if start is not None:
            found.append((start, end))
    return found

NAMED = ("pwd", "key", "client_key", "auth", "bearer", "Bearer", "passphrase", "privateKey", "credential")


def _harmless(draw: random.Random, words: list[str]) -> str:
    """A value as settings and code have them: a word, a name, a number, an address, a date or a call."""
    first, *rest = draw.choices(words, k=draw.randint(2, 4))
    if draw.random() < 0.3:  # code that handles secrets names them all the time
        rest[0] = draw.choice(NAMED)
    number = str(draw.randint(0, 10 ** draw.randint(1, 10)))
    return draw.choice((
        first, first + ".", first + ",", draw.choice(("true", "True", "false", "None", "null", "0", "1")), number,
        first.lower() + "".join(w.capitalize() for w in rest), "".join(w.capitalize() for w in [first, *rest]),
        "_".join([first, *rest]), "_".join([first, *rest]).upper(), "-".join([first, *rest]), ".".join([first, *rest]),
        first + number[:4], ".".join([first, *rest, number]), "https://" + "/".join([first, *rest]) + number[:1],
        f"20{number[:2]}-0{number[:1]}-11", first.lower() + rest[0].capitalize() + "(" + first + ")",
        f"{first}=={rest[0]}", f"{first}.{number[:2]}"))


def _invented(text: str, secret: bool) -> tuple[str, list[tuple[int, int]]]:
    """A line with an assignment among words of ``text``, and where the secret is in it, if one was asked for."""
    draw = random.Random(2 * zlib.crc32(text.encode()) + secret)
    words = re.findall(r"[^\W\d_]+", text[:BORROWED]) or ["none"]
    some = lambda n: draw.choices(words, k=n)
    if secret:
        letters = draw.choice((string.ascii_letters, string.ascii_letters + string.digits, string.ascii_lowercase + string.digits))
        value = "".join(draw.choices(letters, k=draw.randint(9, 32)))
    else:
        value = _harmless(draw, words)
    name = draw.choice(NAMED)
    head = " ".join([*some(3), name]) + draw.choice((": ", ":", " = ", "=", " ", '": "', "='"))
    return " ".join([head + value + draw.choice(("", "", '"', ";", ",")), *some(4)]), [(len(head), len(head + value))] * secret


def _examples(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training windows of one text: features and tags, secrets' values tagged by the patterns."""
    values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    values += [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(text)]
    marks = sorted({a for a, _ in values} | {m.start() for m in UNUSUAL.finditer(text)} | {len(text) // 2})
    out, code = [], is_code(text)
    windows = [(w, values, (i + len(text)) % 2) for i, w in enumerate(w for w in _windows(text, marks)[:TRAINING_WINDOWS] if w)]
    for line, invented in (_invented(text, secret) for secret in (True, False)):
        windows += [(w, invented, False) for w in _windows(line, [m.start() for m in UNUSUAL.finditer(line)])]
    for window, spans, hide in windows:
        tags, last = [], None
        for token in window:
            hit = next((v for v in spans if v[0] < token.end() and token.start() < v[1]), None)
            tags.append(OUTSIDE if hit is None else INSIDE if hit == last else BEGIN)
            last = hit
        out.append((features([t[0] for t in window], code, hide=bool(hide)), np.array(tags)))
    return out


def fit(examples: list[tuple[np.ndarray, np.ndarray]], steps: int = 100, rate: float = 0.1) -> TagModel:
    """Maximum likelihood by forward-backward, all windows side by side, with Adam steps."""
    longest = 4 * REACH
    examples = [(x[i:i + longest], y[i:i + longest]) for x, y in examples for i in range(0, len(y), longest)]
    n, width = len(examples), examples[0][0].shape[1]
    x, y, real = np.zeros((n, longest, width)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (features_, tags) in enumerate(examples):
        x[i, :len(tags)], y[i, :len(tags)], real[i, :len(tags)] = features_, tags, True
    sizes = np.array([width * 3, 9])
    w, m, v = np.zeros(sizes.sum()), 0.0, 0.0
    hot = np.eye(3)[y] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", hot[:, :-1], hot[:, 1:]) + np.outer(np.eye(3)[OUTSIDE], hot[:, 0].sum(axis=0))
    for step in range(1, steps + 1):
        emission, transition = w[:sizes[0]].reshape(width, 3), w[sizes[0]:].reshape(3, 3)
        local = (x @ emission) * real[..., None]
        ahead, behind = np.zeros((n, longest, 3)), np.zeros((n, longest, 3))
        ahead[:, 0] = local[:, 0] + transition[OUTSIDE]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transition, axis=1) + local[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        expected = np.zeros((3, 3))
        for t in range(longest - 1, 0, -1):
            onward = local[:, t] + behind[:, t]
            joint = np.exp(ahead[:, t - 1, :, None] + transition + onward[:, None] - total[:, None, None])
            expected += (joint * real[:, t, None, None]).sum(axis=0)
            moved = np.logaddexp.reduce(transition + onward[:, None], axis=2)
            behind[:, t - 1] = np.where(real[:, t, None], moved, 0.0)
        p = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        expected[OUTSIDE] += p[:, 0].sum(axis=0)
        slope = np.concatenate([np.einsum("ntf,nta->fa", x, hot - p).ravel(), (pairs - expected).ravel()]) / n - 1e-4 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w = w + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return TagModel(w[:sizes[0]].reshape(width, 3), w[sizes[0]:].reshape(3, 3))


def train(docs: DataFrame, rows: int = TRAINING_ROWS, windows: int = 4_000) -> TagModel | None:
    """Train on at most about ``rows`` documents and ``windows`` windows, a third with secrets; ``None`` without any secret."""
    def make():
        def run(batch):
            found = [e for t in batch.column(0) for e in _examples(t.as_py())]
            return [[x.astype(np.float32).tobytes() for x, _ in found], [y.tolist() for _, y in found],
                    [bool(y.any()) for _, y in found]]
        return run

    # Windows are picked by a hash of what they hold, so that only those picked are sent to the driver.
    seen = map_batches(bounded_sample(docs, "doc_id", rows).select(whole_text()), "x binary, y array<int>, secret boolean", make) \
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64("x", "y"), 2)).persist()
    found = dict(map(tuple, seen.groupBy("secret").agg(F.count_distinct("hash")).collect()))
    with_secret = windows // 3
    kept = [seen.where((F.col("secret") == has) & (F.col("hash") < sample_limit(found.get(has, 0), most)))
            .dropDuplicates(["hash"]).select("x", "y").collect()
            for has, most in ((True, with_secret), (False, windows - with_secret))]
    seen.unpersist()
    if not kept[0]:
        return None
    return fit([(np.frombuffer(r[0], np.float32).reshape(len(r[1]), -1).astype(float), np.array(r[1])) for r in kept[0] + kept[1]])


def find_secrets(text: str, model: TagModel | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The pattern spans, and those with the field's further spans (kind ``tagged``) added."""
    base = pattern_spans(text)
    more = [(a, b, "tagged") for a, b in (learned_spans(text, model) if model else [])
            if not any(s < b and a < e for s, e, _ in base)]
    order = [*KINDS, "tagged"]
    return base, sorted(base + more, key=lambda s: (s[0], order.index(s[2])))


def listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """Per document its spans: counts by pattern, a digest of the pattern spans, and all spans.

    Positions count code points, ends are exclusive.  A missing text is empty
    and has no spans; repeated rows come out repeated, extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def run(batch):
            found = [find_secrets(t.as_py(), shared.value) for t in batch.column(1)]
            counts = [[sum(s[2] == kind for s in base) for base, _ in found] for kind in KINDS]
            return [batch.column(0), *counts, [hashlib.sha256(listed(b).encode()).hexdigest() for b, _ in found],
                    [listed(s) for _, s in found]]
        return run

    return map_batches(docs.select("doc_id", whole_text()), f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign bigint, "
                       "n_access bigint, n_hex bigint, base_sha256 string, spans string", make)


def mask_text(text: str, model: TagModel | None, mask: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mask``; overlapping spans are replaced as one."""
    out, at = [], 0
    for start, end, _ in find_secrets(text, model)[1]:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_secrets(docs: DataFrame, model: TagModel | None) -> DataFrame:
    """``docs`` with secrets masked in ``text``; no row goes, other columns stay as they are.

    ``n_chars``, where there is one, follows the new text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def make():
        def run(batch):
            texts = [t if t is None else mask_text(t, shared.value) for t in batch.column(place).to_pylist()]
            return [texts if i == place else c for i, c in enumerate(batch.columns)]
        return run

    masked = map_batches(docs, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes), make, TEXTS_AT_ONCE)
    if "n_chars" not in docs.columns:
        return masked
    kind = dict(docs.dtypes)["n_chars"]
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(kind)).select(docs.columns)
