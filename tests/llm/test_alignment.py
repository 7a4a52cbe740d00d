"""Aligned tokens against a merge token by token, on made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopfloor.llm import alignment, jobs

TEXTS = [
    "A river runs under the old bridge.", "A river runs under the old bridge.", "", None, " ", "\n\n  tabs\tand  blanks ",
    "naïve café, 中文 и кириллица 🙂", "<|endoftext|> <s> <0x41> stay plain text", "a▁b is not given back", "é" * 50,
    "void f(int x) { return x+1; }\r\n" * 40, "x" + " " * 30_000 + "y", "\0nul", "under the bridge " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 6 else None, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, pairs string, block int").repartition(3)


def _tokens(text):
    """Ids and bytes of both tokenizers, each token's bytes taken from its own decoder."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    return (a, [bytes(byte[c] for c in first.id_to_token(i)) for i in a], b,
            [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b])


def _merged(text):
    a, bytes_a, b, bytes_b = _tokens(text or "")
    whole = (" " + (text or "")).encode()
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return 0, 0, [], []
    owner_a = [i for i, token in enumerate(bytes_a) for _ in token]
    owner_b = [i for i, token in enumerate(bytes_b) for _ in token]
    links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
    groups, start = [], 0
    for at in range(1, len(whole) + 1):
        if at == len(whole) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]:
            groups.append([",".join(str(ids[i]) for i in dict.fromkeys(owner[start:at]))
                           for ids, owner in ((a, owner_a), (b, owner_b))])
            start = at
    return len(a), len(b), links, groups


def test_equals_a_merge_byte_by_byte(docs):
    merged = [_merged(text) for text in TEXTS]
    held = Counter(pair for _, _, links, _ in merged for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = [(i if i != 6 else None, n_a, n_b, len(groups), len(links), ";".join(map("|".join, groups)),
             sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
            for i, (n_a, n_b, links, groups) in enumerate(merged)]
    got = [tuple(r) for r in alignment.with_pair_counts(alignment.align(docs)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(row[1] == 0 for row in want) == 3  # missing, empty, and not given back byte for byte


def test_pieces_of_any_size_give_the_same_overlaps():
    draw = np.random.default_rng(6)
    a, b = (np.unique(np.r_[draw.integers(1, 3000, 900), 3000]) for _ in range(2))
    whole = set(zip(*map(np.ndarray.tolist, alignment.overlaps(a, b, piece=1 << 20))))
    assert len(whole) == len(np.union1d(a, b))
    for piece in (1, 2, 7, 100):
        at = alignment.overlaps(a, b, piece)
        assert len(at[0]) == len(whole) and set(zip(*map(np.ndarray.tolist, at))) == whole


def test_no_documents(spark, docs):
    none = spark.createDataFrame([], docs.schema)
    assert alignment.with_pair_counts(alignment.align(none)).count() == 0


def test_job_hashes_the_groups(spark, data_root):
    rows = jobs.token_alignment(spark, f"{data_root}/sf0.001").collect()
    texts = dict(map(tuple, spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()))
    assert len(rows) == len(texts)
    for row in sorted(rows)[:10]:
        groups = ";".join(map("|".join, _merged(texts[row.doc_id])[3]))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
