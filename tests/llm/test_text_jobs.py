"""The text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import (
    decontaminate, extract, langid, lm, nearest, packing, secrets, sharding, simhash, toxicity,
)
from shopfloor.llm.common import bounded_sample, sample_limit
from shopfloor.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string, row string"


def _made_up(n: int = 60) -> list[tuple]:
    """Random word salad in two invented languages, with copies, near copies, nulls and a long text."""
    draw = np.random.default_rng(3)
    words = {"aa": ["the", "stone", "river", "walks", "under", "green", "light"],
             "bb": ["det", "sten", "flod", "går", "unter", "grön", "ljus"]}
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        rows.append((i, " ".join(draw.choice(words[lang], 40)) + f" n{i}.", lang, "hot" if i % 2 else f"s{i % 5}"))
    rows += [(100, rows[1][1], "aa", "hot"), (101, rows[1][1] + " end", "aa", None), (102, None, None, None),
             (103, "", "aa", "s1"), (104, " \n ... ", None, "s1"), (None, "no id here", "aa", "s2"),
             (105, "river light " * 3000, "aa", "hot"), (7, rows[7][1], "aa", "hot")]
    return [(*r, None, "clash", "clash") for r in rows]  # extra columns named like inner ones


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_made_up(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprint_groups_equal_brute_force(docs, none):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    group = {r.fp: {r.fp} for r in got}
    for a in group:
        for b in group:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for fp in group[b]:
                    group[fp] = group[a]
    for r in got:
        ids = [o.doc_id for o in got if o.fp in group[r.fp] and o.doc_id is not None]
        assert r.component_id == min(ids, default=None)
    assert simhash.one_per_group(docs.withColumn("_key", F.lit("clash"))).count() == len({id(g) for g in group.values()})
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(none).count() == 0


def test_trees_find_every_link():
    draw = np.random.default_rng(5)
    centres = draw.integers(-2 ** 63, 2 ** 63 - 1, 6)
    fp = np.unique(np.concatenate([c ^ (1 << draw.integers(0, 12, 40)) ^ (1 << draw.integers(0, 62, 40)) for c in centres]))
    shard = np.sort(draw.integers(0, 3, len(fp)))
    label = simhash.link_shards(shard, fp, 3)
    want = np.arange(len(fp))
    for _ in fp:  # labels spread along links until they settle
        near = (np.bitwise_count((fp[:, None] ^ fp).view(np.uint64)) <= 3) & (shard[:, None] == shard)
        want = np.where(near, want, len(fp)).min(axis=1)
    assert np.array_equal(label, want)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 90)] + [(7, 7), (99, 98)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(1, 21)} | {i: 50 for i in range(60, 90)} | {99: 98}


def test_benchmark_hits_equal_brute_force(spark, docs, none):
    texts = [r[1] for r in _made_up()]
    items = [(1, texts[3][10:90]), (1, "River, LIGHT"), (2, texts[9].upper()), (3, None), (4, "?!"), (None, "sten det"), (5, "n12")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile("[0-9a-z\x80-\U0010ffff]+")
    lower = str.maketrans(decontaminate.UPPER, decontaminate.LOWER)
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(lower))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])] |= {str(item)} if item else set()
    want = []
    for r in docs.collect():
        w, hit, ids = word.findall((r.text or "").translate(lower)), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    ids |= windows[k]
        want.append((str(r.doc_id), len(w), len(hit), sorted(ids)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in decontaminate.benchmark_hits(docs, bench).collect()]
    assert sorted(got) == sorted(want)
    assert decontaminate.remove_contaminated(docs, bench).count() == sum(not w[2] for w in want)
    assert decontaminate.benchmark_hits(none, bench).count() == 0


def test_language_and_its_limits(docs, none):
    model = langid.train(docs.where("doc_id % 4 <> 0"))
    got = langid.predict(docs, model, ["doc_id", "lang", "text"]).collect()
    assert all(r.lang_pred == r.lang for r in got if r.lang and r.text and len(r.text) > 20)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in got if not re.search("[a-z]", r.text or ""))
    assert langid.predict(docs, langid.train(none), ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_a_rare_language_does_not_take_texts_of_a_frequent_one(spark):
    # Made-up languages; one has 200 times the documents of the other.
    draw = np.random.default_rng(4)
    words = {lang: ["".join(draw.choice(list("abcdefghijklmnop"), 7)) for _ in range(300)] for lang in ("aa", "bb")}
    text = lambda lang: " ".join(draw.choice(words[lang], 30))
    rows = [(i, lang, text(lang)) for i, lang in enumerate(["aa"] * 400 + ["bb"] * 2)]
    model = langid.train(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    new = spark.createDataFrame([(i, text("aa")) for i in range(50)] + [(50, rows[-1][2])], "doc_id bigint, text string")
    got = {r.doc_id: r.lang_pred for r in langid.predict(new, model, ["doc_id"]).collect()}
    assert got == dict.fromkeys(range(50), "aa") | {50: "bb"}


def test_a_rare_language_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(langid, "MODEL_WORDS", 400)
    draw = np.random.default_rng(4)
    words = {lang: ["".join(draw.choice(list("abcdefghijklmnop"), 7)) for _ in range(150)] for lang in ("aa", "bb")}
    rows = [(i, lang, " ".join(draw.choice(words[lang], 60))) for i, lang in enumerate(["aa"] * 300 + ["bb"] * 6)]
    model = langid.train(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    assert set(words["bb"]) & set(model.words) == {w for r in rows[300:] for w in r[2].split()}


def test_numerals_are_no_letters(docs, spark):
    model = langid.train(docs)
    odd = spark.createDataFrame([(1, "½ ² ³"), (2, "_ 12 ..."), (3, "½ river")], "doc_id bigint, text string")
    assert [r.lang_pred for r in langid.predict(odd, model, ["doc_id"]).orderBy("doc_id").collect()] == ["und", "und", "aa"]


def test_samples_of_any_table_have_rows(docs):
    for rows in (1, 10, 10 ** 6, 10 ** 11, 10 ** 15):
        share = sample_limit(rows, 1000) / 2 ** 62
        assert abs(share * rows - min(rows, 1000)) < 1
    assert bounded_sample(docs, "doc_id", 1000).count() == docs.count()
    assert 0 < bounded_sample(docs, "doc_id", 20).count() < 40


def test_clause_grammar_weighs_context():
    cues = {"fool": 4.0, "grum*": 3.0}
    weigh = lambda text: toxicity.clause_weight(text.split(), cues)
    assert weigh("what a fool") == 4.0 and weigh("grumbol there") == 3.0 and weigh("nothing here") == 0
    assert weigh("you fool") > weigh("a fool") > weigh("he said a fool") > weigh("said not a fool")
    assert weigh("kill") == 0 and weigh("kill them") > 0


def test_insults_are_found_beside_digits_and_underscores():
    cues = {"zorgle": 4.0, "grum*": 3.0}  # made-up insults
    weigh = lambda text: toxicity._evidence(text, cues, toxicity._finder(cues))[0]
    assert weigh("a _zorgle_ here") == weigh("a zorgle2") == weigh("a 4zorgle") == weigh("a zorgle") == 4.0
    assert weigh("so _grumbol_") == 3.0 and weigh("_you_ I _kill_") > 0
    assert weigh("azorgle zorgles agrum") == 0


def test_toxicity_is_learned(spark):
    # Made-up insult "zorgle" in every fifth text.
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(draw.choice(list("abcdefghij"), 30)) + (" you zorgle." if i % 5 == 0 else ".")) for i in range(400)]
    texts = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(texts, toxicity.train(texts, labels), ["doc_id"]).collect()}
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(400)) and max(got[900], got[901]) < 0.3


def test_secret_patterns_and_masking(spark):
    # Made-up credentials.
    text = 'é password: "abcdef1" token=ab AKIA' + "Q7" * 9 + " and " + "0af1" * 7 + " API_KEY = zzzzzz"
    spans = secrets.pattern_spans(text)
    assert [s[2] for s in spans] == ["assign", "access", "hex", "assign"]
    assert text[slice(*spans[0][:2])] == 'password: "abcdef1' and secrets.pattern_spans("") == []
    assert secrets.mask_text(text, None) == 'é [secret]" token=ab [secret] and [secret] [secret]'
    rows = spark.createDataFrame([(1, text, 9), (2, None, None)], "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: r for r in secrets.scan(rows, secrets.train(rows)).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (2, 1, 1)
    assert found[1].base_sha256 == hashlib.sha256(secrets.listed(spans).encode()).hexdigest()
    assert found[2].spans == ""
    assert secrets.mask_secrets(rows, None).where("doc_id = 2 and text is null").count() == 1


def test_secrets_of_other_forms_are_found(spark):
    # Made-up credentials.
    draw = np.random.default_rng(6)
    prose = ["the", "stone", "river", "walks", "under", "green", "light", "keeps", "going", "along"]
    rows = [(i, " ".join(draw.choice(prose, 40)) + (f" password: x{i}Yz9Qk" if i % 20 == 0 else f" in {i}.")) for i in range(600)]
    model = secrets.train(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert secrets.mask_text("use pwd: Tr0ub4dor3x for it", model) == "use pwd: [secret] for it"
    assert secrets.mask_text("client_key: QwErTyUiOpAsDfGhJkLzXcVb", model) == "client_key: [secret]"
    for clean in ("the key to the river is green", "call 555-6291 in 2019", "The key: always walk along", rows[1][1]):
        assert secrets.mask_text(clean, model) == clean


def test_code_and_settings_keep_their_values(spark, data_root):
    # Made-up lines that name keys and tokens without giving any away, and made-up credentials.
    model = secrets.train(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    lines = (Path(__file__).parent / "harmless_lines.txt").read_text().splitlines()
    assert len(lines) == 50 and [line for line in lines if secrets.mask_text(line, model) != line] == []
    for line in ("pwd: {}", "Authorization: Bearer {}", "the private key is {}", "passphrase = '{}'", "credential {}"):
        for value in ("Tr0ub4dor3x", "x8Kd02mVq71LpZ", "9f8g7h6j5k4l"):
            assert secrets.mask_text(line.format(value), model) == line.format("[secret]")


def test_packing_places_everything_without_conflict(docs, none):
    got = packing.pack(docs, capacity=100, with_text=True).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    bins = defaultdict(list)
    for r in got:
        bins[r.shard, r.bin].append(r)
    for held in bins.values():
        held.sort(key=lambda r: r.start)
        assert [r.start for r in held] == [sum(h.n_tokens for h in held[:i]) for i in range(len(held))]
        assert sum(r.n_tokens for r in held) <= 100
        named = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert len(named) == len(set(named))
    want = Counter(w for r in docs.collect() for w in (r.text or "").split())
    assert Counter(w for r in got for w in r.piece_text.split()) == want
    assert packing.pack(none).count() == 0


def test_pieces_joined_are_the_text(spark):
    texts = ["def f(x):\n    return  x\n\n\tä\r\n", " \n ", "", "one two three", "\n one two three four\n", "a\u00a0b  c d e f g "]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = sorted(packing.pack(docs, capacity=3, with_text=True).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(texts):
        own = [r for r in got if r.doc_id == i]
        assert "".join(r.piece_text for r in own) == text
        words = [len(r.piece_text.encode().split()) for r in own]
        assert [r.n_tokens for r in own] == [*words[:-1], words[-1] + 1]


def test_shards_are_even_and_numbered(docs, none):
    rows = sharding.with_slots(sharding.assign_shards(docs.where("doc_id <> 105"), 4)).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    sizes = [sum(r["size"] for r in v) for v in by.values()]
    assert set(by) == {0, 1, 2, 3} and max(sizes) - min(sizes) < 4 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    assert sharding.with_slots(sharding.assign_shards(none, 4)).count() == 0


def test_nearest_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 8)).round(1)
    x[100:200] = x[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (910, [None] * 8), (920, [float("nan")] * 8)]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 10 == 0, k=5)
    whole = np.floor(x.astype(np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_nearest_with_repeated_ids_and_uneven_lengths(spark):
    rows = [(10, [1.0, 0.0]), (10, [0.0, 1.0]), (10, [0.0, 1.0]), (3, [1.0]), (4, [0.5, 0.5, 9.0]), (5, None), (None, [1.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, embedding array<float>, row int, v string")
    got = sorted(map(tuple, nearest.nearest(table, F.col("vec_id") == 10, k=3).collect()))
    best = {1: [(3, 1 << 20), (4, 1 << 19), (10, 0)], 2: [(10, 1 << 20), (4, 1 << 19), (3, 0)]}
    assert got == sorted((10, rank, *hit) for row in (1, 2, 2) for rank, hit in enumerate(best[row], 1))
    assert nearest.nearest(table.limit(0), F.col("vec_id") == 10).count() == 0


def test_model_probabilities_add_up_and_base_score_is_exact(docs):
    noise = np.array([0.5, 0.3, 0.2])
    near, far, normal = lm.Model(noise).tables()
    assert np.allclose(np.exp(near[:, None] + far[None] - normal[..., None]).sum(axis=-1), 1, atol=1e-4)
    got = lm.score(docs, F.col("doc_id") % 5 != 1).collect()
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for r in docs.collect() if r.doc_id is not None and r.doc_id % 5 != 1 for w in split(r.text))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted((len(split(r.text)), sum(counts[w] > 0 for w in split(r.text)),
                   sum(np.log10((counts[w] + 0.5) / total) for w in split(r.text))) for r in docs.collect())
    assert np.allclose(sorted((r.n_tokens, r.n_known, r.base_score) for r in got), want)


def test_article_without_its_surroundings():
    page = ("<head><title>x</title></head><nav><a>Home</a></nav><div class='ad'>Buy the best of the year</div><article>"
            "<h1>A &amp; B</h1><p>One\n <b>two</b><br>three<p>Short.<div id=comments>I like it</div></article><footer>&copy;</footer>")
    assert extract.main_text(page) == "A & B\nOne two three\nShort."
    assert extract.main_text("") == ""


def test_articles_in_any_language_and_without_an_ended_head():
    # Made-up news in Italian, Russian, Chinese, Finnish and English.
    articles = [
        "La città ha deciso di ampliare la rete ciclabile nel corso del prossimo anno, secondo quanto riferito dal sindaco.",
        "Город решил расширить сеть велосипедных дорожек в течение следующего года, сообщил мэр на заседании совета.",
        "市政府决定在明年扩建自行车道网络，市长在会议上表示，这将改善市民的出行条件，并减少城市中心的交通拥堵和空气污染，同时也将为游客提供更好的服务和体验。",
        "Kaupunki on päättänyt laajentaa pyöräteiden verkostoa ensi vuoden aikana, kertoi pormestari valtuuston kokouksessa.",
        "The city has decided to extend its network of cycle paths over the course of the next year, as the mayor said."]
    for text in articles:
        for start in ("<html><head><title>x</title><meta charset=utf-8><body>", "<head><style>p {}</style></head>", "<head><title>x</title>"):
            page = f"{start}<div><a href=x>Home</a> <a href=y>All the news of the day</a></div><div><p>{text}</p><p>{text}</p></div>"
            assert extract.main_text(page) == f"{text}\n{text}"


def test_rules_decide_within_an_article():
    text = "This is the text of the article, and it is long enough to be one of the good blocks of the page."
    links = "<ul>" + "<li><a href=x>Another of the many articles that you may want to read</a>" * 3 + "</ul>"
    assert extract.main_text(f"<article><h1><a href=y>Title</a></h1><p>{text}</p>{links}</article>") == f"Title\n{text}"


def test_pages_with_nulls_copies_and_other_columns(spark):
    rows = [(1, "u", "<p>Short.</p>", "x"), (1, "u", "<p>Short.</p>", "x"), (None, None, None, None), (2, "v", "", None),
            (3, "w", "<article>" + "<p>It is one of the many words of the text.</p>" * 20_000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(map(tuple, extract.extract(pages).collect()), key=str)
    long = "\n".join(["It is one of the many words of the text."] * 20_000)
    assert got == sorted([(1, "u", "", 0)] * 2 + [(None, None, "", 0), (2, "v", "", 0), (3, "w", long, len(long))], key=str)
    assert extract.extract(pages.limit(0)).count() == 0


def test_article_in_a_wrapper_named_like_boilerplate():
    article = "<article><h1>Title</h1><p>" + "This is the text of the article. " * 5 + "</p></article>"
    want = "Title\n" + ("This is the text of the article. " * 5).strip()
    comments = "<div id='comments'>" + "<article><p>I like it, and so do you.</p></article>" * 9 + "</div>"
    for page in ("<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'>More of it</div></div>",
                 "<div class='has-sidebar'>{}</div><p>Imprint</p>", "<main><div id='with-menu'>{}</div></main>"):
        assert extract.main_text(page.format(article)) == want
        assert extract.main_text(page.format(article + comments)) == want
    plain = "<div><p>" + "This is the text of a post. " * 5 + "</p></div>"
    assert extract.main_text(plain + comments) == ("This is the text of a post. " * 5).strip()
    assert extract.main_text("<div class='sidebar'><main></main></div>") == ""
