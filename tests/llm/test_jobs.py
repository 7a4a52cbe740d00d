"""The text jobs and the stages of the corpus pipeline on small made-up tables with nulls, copies and empty texts."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from shopfloor.llm import jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string"
WORDS = {"aa": ["the", "stone", "river", "walks", "under", "green", "light", "keeps"],
         "bb": ["det", "sten", "flod", "unter", "grön", "ljus", "vandrar", "och"]}


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(12)
    made = [(i, " ".join(draw.choice(WORDS[lang], 60)) + f" n{i}.", lang, f"s{i % 4}")
            for i, lang in ((i, "aa" if i % 3 else "bb") for i in range(90))]
    exam = " ".join(draw.choice(WORDS["aa"], 14))
    made += [(200, made[1][1], "aa", "s1"), (201, None, None, None), (202, "", "aa", "s1"), (203, "12 ½ ...", None, "s1"),
             (204, f"Before it {exam.upper()} and after it", "aa", "s2"), (2, made[2][1], "aa", "s2"),
             (205, "under the light password: x9Yz8Qk7 keeps the river " * 3, "aa", "s3")]  # a made-up credential
    return made, exam


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    made, exam = rows
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame([(*r, len(r[1] or ""), "clash") for r in made], DOCUMENTS)
    table.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", exam), ("q2", None), ("q3", "N7!"), ("q4", "")], "item_id string, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 9 == 0), 1) for i in range(80)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _held_out(doc_id: int, modulus: int, rest: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % modulus == rest


def test_benchmark_overlap(spark, folder, rows):
    made, exam = rows
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    for doc_id, text, *_ in made:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        windows = [("q1", exam.split()[i:i + 10]) for i in range(5)] + [("q3", ["n7"])]
        hit, items = set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    items.add(item)
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def _fingerprint(text: str | None) -> str:
    words = (text or "").lower().encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicate_groups(spark, folder, rows):
    got = jobs.near_duplicate_groups(spark, folder).collect()
    want = [(doc_id, _fingerprint(text)) for doc_id, text, *_ in rows[0]]
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted(want)
    group = {r.doc_id: r.component_id for r in got}
    assert group[200] == group[1] and group[202] == group[201] == min(d for d, f in want if int(f, 16).bit_count() <= 4)


def test_held_out_rows_and_ranges(spark, folder, rows):
    ids = sorted(r[0] for r in rows[0])
    for job, modulus, rest in ((jobs.document_languages, 5, 0), (jobs.toxicity_scores, 4, 2), (jobs.language_model_scores, 5, 1)):
        got = job(spark, folder).collect()
        assert sorted(r.doc_id for r in got) == ids
        assert all(r.held_out == _held_out(r.doc_id, modulus, rest) for r in got)
        if job is jobs.toxicity_scores:
            assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
        if job is jobs.document_languages:
            assert {r.doc_id for r in got if r.lang_pred == "und"} == {201, 202, 203}


def test_secret_spans(spark, folder, rows):
    texts = {r[0]: r[1] or "" for r in rows[0]}
    for r in jobs.secret_spans(spark, folder).collect():
        spans = [m.span() for m in re.finditer(r"password: \w+", texts[r.doc_id])]
        assert (r.n_assign, r.n_access, r.n_hex) == (len(spans), 0, 0)
        assert r.base_sha256 == hashlib.sha256(",".join(f"assign:{a}:{b}" for a, b in spans).encode()).hexdigest()


def test_document_shards(spark, folder, rows):
    got = jobs.document_shards(spark, folder).collect()
    want = sorted((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows[0])
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert {r.law for r in got} == {"bytes"} and {r.shard for r in got} <= set(range(24))


def test_pipeline_stages(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        seen[name] = sorted((r.doc_id, r.text) for r in kept.collect())
    known, single, clean, masked = ([d for d, _ in rows_] for rows_ in seen.values())
    assert set(r[0] for r in rows[0]) - set(known) == {201, 202, 203}
    assert len(single) == len(set(single)) and 200 not in single and {1, 2, 204} <= set(single)
    assert set(single) - set(clean) == {7, 204} and masked == clean
    assert "x9Yz8Qk7" not in dict(seen["secret masking"])[205]
    assert corpus_pipeline.identify_languages(spark, docs.limit(0), folder).count() == 0


def test_pipeline_goes_on_where_it_stopped(spark, folder, tmp_path, monkeypatch):
    ran, stages = [], corpus_pipeline.STAGES

    def step(name, fails=False):
        def run(spark, docs, sf_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("made up")
            return docs.where("doc_id <> 1")
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b")])
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).count() > 0
    assert ran == ["a", "b", "b"] and len(stages) == 5
