"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from vigil.llm import common, curriculum, host_rules, jobs, language, nearest, ngram_join, packing, page_text, repeats, site_quality, toxicity
from vigil.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, target string"


def rows_of(texts, **more):
    """Documents with extra columns whose names clash with result columns."""
    return [(k, t, more.get("lang", "en"), f"s{k % 3}", len(t or ""), "x", "y") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, repeated rows, null columns, a very long text, near copies and shared passages."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 4)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    near = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (3, 40, 90)]
    texts = [None, "", " \n\t", "one", " ".join(base), *near, " ".join(base).upper(), " ".join(word() for _ in range(60_000)), passage, f"a b {passage} c", "x " * 200, "Ünï cödé <|endoftext|> it's"]
    rows = rows_of(texts)
    rows += [rows[4], rows[4], (None, "no key here", None, None, None, None, None), (77, " ".join(base), None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tag_weights(spark):
    return page_text.fit_tag_weights(spark.read.parquet(os.path.join(data_dir("sf0.001"), "pages.parquet")))


def words(text):
    return (text or "").encode().split()


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(x, x) == root(x) for x in parent)


def similar_by_brute_force(rows):
    sets = []
    for key, text in rows:
        w = [x.lower() for x in words(text)]
        sets.append((key, {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for (key, _), g in zip(sets, group):
        if key is not None:
            least[g].append(key)
    return Counter((key, len(s), min(least[g], default=None)) for (key, s), g in zip(sets, group))


def test_similar_documents_match_brute_force(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, ngram_join.join_similar(odd_docs).collect())) == similar_by_brute_force(rows)
    assert ngram_join.join_similar(no_docs).count() == 0
    kept = [r["doc_id"] for r in ngram_join.keep_first(odd_docs).collect()]
    assert kept.count(4) == 1 and 77 not in kept and 5 not in kept and None in kept


def test_pipeline_drops_longer_and_edited_copies(spark):
    text = [f"w{k}" for k in range(100)]
    edited = [f"new{k}" if k in (30, 70) else w for k, w in enumerate(text)]
    other = [f"v{k}" for k in range(100)]
    texts = [text, text + [f"more{k}" for k in range(20)], edited, other]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {0, 3}


def test_similar_sets_across_parts_and_large_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 150, np.uint64)
    sets = [np.unique(np.where(rng.random(150) < 0.05, rng.integers(0, 1 << 60, 150, np.uint64), base)) for _ in range(60)]
    linked = {(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}

    def groups(links, n=60):
        group = list(range(n))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return len(set(group)), [group[a] == group[b] for a, b in sorted(linked)]

    assert groups(ngram_join.similar_sets(sets, 85)) == groups(linked)
    side = np.arange(60) % 2 == 0
    across = {(a, b) for a, b in linked if side[a] != side[b]}
    assert groups(ngram_join.similar_sets(sets, 85, side))[0] == groups(across)[0]

    monkeypatch.setattr(ngram_join, "PART_SHINGLES", 2_000)
    text = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(k, " ".join(text[:k] + [f"n{k}"] + text[k + 1 :])) for k in range(40)], "doc_id long, text string")
    assert {r["component_id"] for r in ngram_join.join_similar(docs).collect()} == {0}


def test_repeated_passages_match_brute_force(odd_docs, no_docs):
    rows = [(r["doc_id"], words(r["text"])) for r in odd_docs.select("doc_id", "text").collect()]
    seen = Counter(tuple(w[k : k + 35]) for _, w in rows for k in range(len(w) - 34))
    expected = Counter()
    for key, w in rows:
        gone = {i for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for i in range(k, k + 35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[key, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.measure_repeats(odd_docs).collect())) == expected
    assert repeats.measure_repeats(no_docs).count() == 0
    texts = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(odd_docs).collect()}
    assert texts[11] == "a b c" and texts[3] == "one" and texts[0] is None and 10 not in texts


def test_mix_meets_targets(odd_docs, no_docs):
    mixed = curriculum.mix_sources(odd_docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"] and (r["position"] is None) == (r["taken"] == 0)
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert len(mixed) == odd_docs.count() and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    positions = [r["position"] for r in mixed if r["position"] is not None]
    assert positions == sorted(positions) and max(positions) <= 1
    assert mixed == curriculum.mix_sources(odd_docs.repartition(5)).collect()
    assert curriculum.mix_sources(no_docs).count() == 0
    assert curriculum.training_order(odd_docs).columns == odd_docs.columns


def test_source_targets_share_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 0, 10, 5.0), ("b", 1, 100, 2.0), ("c", 2, 100, 1.0)], "s string, _rank int, source_size long, weight double")
    targets = {r["s"]: r["target"] for r in curriculum.source_targets(sources, 1.5, 2.0).collect()}
    assert targets == pytest.approx({"a": 20.0, "b": 2 * 295 / 3, "c": 295 / 3})


def test_host_rules_match_plain_counts(odd_docs, no_docs):
    texts = [r["text"] for r in odd_docs.select("text").collect()]
    expected = Counter()
    for text in texts:
        w = words(text)
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {i for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for i in range(k, k + 3)}
        expected[len(w), sum(len(x.decode()) for x in w), len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w)] += 1
    judged = host_rules.judge_documents(odd_docs).collect()
    assert Counter((r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"]) for r in judged) == expected
    assert not any(r["kept"] and r["base_failed"] for r in judged)
    assert host_rules.judge_documents(no_docs).count() == 0


def test_flawed_documents_of_a_bad_host_go(spark):
    clean = " ".join(f"w{k}" for k in range(60))
    rows = [(k, clean if k % 10 == 0 else clean.replace(" ", "## "), "bad" if k < 50 else "good") for k in range(50)] + [(k, clean if k != 60 else clean.replace(" ", "## "), "good") for k in range(50, 100)]
    kept = {r["doc_id"] for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {0, 10, 20, 30, 40, *range(50, 100)}


def test_languages_of_unseen_documents(spark, odd_docs, no_docs):
    found = jobs.document_languages(spark, data_dir("sf0.01")).join(spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 0
    model = language.fit_languages(odd_docs)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] == "en"
    assert language.identify_languages(odd_docs, language.fit_languages(no_docs)).where("lang_pred <> 'und' OR score <> 0").count() == 0


def test_rare_languages_stay_in_a_bounded_sample(spark):
    rows = [(k, "the sea and the hills", "en") for k in range(2_000)] + [(k, "η θάλασσα και η γη", "el") for k in range(2_000, 2_003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(docs, most_docs=40).languages == ["el", "en"]
    assert 10 < language.sample_languages(docs, "lang", "doc_id", 40).count() < 80


def test_words_of_a_sample_all_count_and_number_signs_are_no_letters(spark):
    """60,000 made-up words, of which the last alone tells the language."""
    common_words = " ".join(f"{a}{b}{c}{d}" for a in "bcdfghjklm" for b in "aeiouy" for c in "bcdfghjklmnpqrstvwxz" for d in "abcdefghijklmnopqrstuvwxyzäöüßéèêàáâçñóòôíìîúùûøåæœðþ"[:50])
    rows = [(1, "xx", f"{common_words} {common_words} zzzuq zzzuq"), (2, "yy", f"{common_words} {common_words} zzzuk zzzuk")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    scorer = language.Scorer(model)
    assert len(model.words) == 60_002
    assert [scorer.predict(text)[0] for text in ("zzzuq", "zzzuk", "½ ² 5", "٣", "", None)] == ["xx", "yy", "und", "und", "und", "und"]


@pytest.mark.parametrize("tag", ["div", "section", "li", "td", "blockquote", "p"])
@pytest.mark.parametrize("frame", [("<article>", "</article>"), ("<main>", "</main>"), ('<div id="story">', "</div>")])
def test_main_text_keeps_short_paragraphs_of_any_tag(spark, tag_weights, tag, frame):
    """Pages made up for the test: one article in tags that the pages table uses only around articles."""
    blocks = [" ".join(f"w{k}" for k in range(n)) for n in (5, 31, 3, 12, 4)]
    page = "<html><body><div class='menu'>Home About</div>" + frame[0] + "".join(f"<{tag}>{b}</{tag}>" for b in blocks) + frame[1] + "<footer>Imprint</footer></body></html>"
    assert page_text.main_text(page, tag_weights) == "\n\n".join(blocks)


def test_main_text_leaves_page_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
    <article><h1>Salt &amp; sea</h1><p>One  two<br>three <b>fo</b>ur<p>Five<script>var x="</p>";</script> six<div id="comments"><p>First!</p></div>
    <form><label>Mail</label></form></article><aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert page_text.main_text(page) == "Salt & sea\n\nOne two three four\n\nFive six"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p>") == ""
    assert page_text.main_text("plain words < 3 only") == "plain words < 3 only"
    assert page_text.main_text("<p>cut off <b") == "cut off"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content no-sidebar"><p>{}</p></div>',
        '<main class="with-sidebar"><p>{}</p></main>',
        '<main class="sidebar"><p>{}</p></main>',
        '<article class="post has-comments"><p>{}</p></article>',
        '<div class="widget"><article class="promo"><p>{}</p></article></div>',
        '<form action="/"><div><p>{}</p></div></form>',
        '<form><main><p>{}</p></main></form>',
        '<article><p>{}</p></article><div id="comments"><article class="comment"><p>First of all, thanks for this!</p></article></div>',
        '<main><p>{}</p><div id="comments"><article><p>First of all, thanks for this!</p></article></div></main>',
    ],
)
def test_main_text_keeps_articles_in_parts_named_like_furniture(page):
    text = "Salt comes from the sea and from old mines under the hills"
    furniture = '<nav>Home</nav><div class="site-sidebar">Latest posts</div>'
    assert page_text.main_text(f"<body>{furniture}{page.format(text)}<form>Get our letter</form></body>") == text


def test_pages_table(spark):
    found = jobs.page_texts(spark, data_dir("sf0.001")).collect()
    assert len(found) == 50 and all(r["n_chars"] == len(r["text"]) > 0 for r in found)


def test_one_edit_automaton_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(2)
    make = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(4, 7)))
    terms = {make() for _ in range(20)}
    trie = toxicity.build_trie(terms, [])
    for word in (make() for _ in range(500)):
        assert toxicity.within_one_edit(trie, word) == any(distance(word, t) <= 1 for t in terms)


def test_toxicity_finds_misspellings_and_spares_quotes(spark, odd_docs):
    model = toxicity.ToxicityModel(frozenset({"stupid"}), frozenset({"idio"}))
    matcher = toxicity.Matcher(model)
    assert matcher.worth("stupid") == matcher.worth("idiotic") == 1 and matcher.worth("stupd") == toxicity.MISSPELLED and matcher.worth("study") == 0
    assert all(matcher.hits(f"so {word}!")[0] == toxicity.MISSPELLED for word in ("st0pid", "St*pid", "stu-pid")) and matcher.hits("st0ry st*ff")[0] == 0
    assert matcher.hits('they said "you are stupid" to us')[0] < matcher.hits("you are stupid they said to us")[0]
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in scores)
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    held = jobs.document_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    count = {(r["toxic"], r["predicted"]): r["count"] for r in held}
    assert count[1, 1] >= 0.9 * (count[1, 1] + count.get((1, 0), 0)) and count.get((0, 1), 0) <= 0.03 * count[0, 0]


def test_packing_round_trip(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(common.store(packing.cut_documents(odd_docs, path, with_ids=True))).collect()
    joined = defaultdict(list)
    for r in rows:
        assert 0 < r["length"] <= 2048 and zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        joined[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for r in odd_docs.dropDuplicates(["doc_id"]).where("doc_id <> 4").collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert b"".join(x for _, x in sorted(joined[r["doc_id"]])) == np.array(ids, "<u4").tobytes()
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(common.store(packing.cut_documents(no_docs, path))).count() == 0


@pytest.mark.parametrize("with_ids", [False, True])
def test_texts_are_tokenised_once(spark, odd_docs, capsys, with_ids):
    packing.cut_documents(odd_docs, jobs.tokenizer_path(), with_ids=with_ids).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_compressed_ids_are_smaller_and_come_back_whole(spark):
    docs = spark.createDataFrame([(1, "a few plain words again and again " * 500), (2, ""), (3, None)], "doc_id long, text string")
    plain, small = (packing.cut_documents(docs, jobs.tokenizer_path(), with_ids=True, compress=c) for c in (False, True))
    size = lambda pieces: pieces.agg(F.sum(F.length("ids"))).first()[0]
    assert size(small) < size(plain) / 2
    assert sorted(small.withColumn("ids", packing.expand_ids("ids", "length")).collect()) == sorted(plain.collect())


def test_pipeline_returns_the_ids_of_every_piece(spark, odd_docs):
    rows = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    assert len(rows) >= odd_docs.count() and all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)


def test_early_documents_land_in_early_sequences(spark, out_dir):
    """A stored table in training order, over several files; its texts are made up for the test."""
    rows = [(k, "word " * (1 + 37 * k % 900)) for k in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(out_dir + "/docs")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(out_dir + "/docs"), "").collect()
    held = defaultdict(list)
    for r in packed:
        held[r["sequence_id"]].append((r["offset"], r["length"], r["doc_id"]))
    assert len(packed) == len(rows) and sorted(held) == list(range(len(held)))
    last = -1
    for _, pieces in sorted(held.items()):
        ends = np.cumsum([length for _, length, _ in sorted(pieces)])
        assert [at for at, _, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
        parts = {doc_id * 16 // len(rows) for _, _, doc_id in pieces}
        assert len(parts) == 1 and min(parts) >= last
        last = min(parts)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(4)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 200))]
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [k for k, free in enumerate(room) if free >= length]
            if fits:
                room[min(fits, key=lambda k: room[k])] -= length
            else:
                room.append(50 - length)
        used = {first + k for _, _, first, each, _, n in packing.plan_slots(Counter(lengths), 50) for k in range(-(-n // each))}
        assert len(used) == len(room)


def test_quality_of_unseen_documents(spark, odd_docs):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    held = jobs.document_quality(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    assert held.where("kept = (quality = 1)").count() >= 0.97 * held.count()
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.classify_quality(odd_docs, none).where("kept AND score = 0.5").count() == odd_docs.count()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(k, rng.normal(size=12).astype("float32").tolist()) for k in range(600)]
    rows += [(k, rows[5][1]) for k in range(600, 700)] + [rows[7], (900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (None, [1.0] * 12), (904, [1.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=10).collect()
    vectors = np.array([v for _, v in rows[:700]], float)
    hits = 0
    for query in range(0, 700, 10):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(700), away))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(m[2] == pytest.approx(away[m[1]], rel=1e-12) for m in mine)
        hits += len(set(best) & {m[1] for m in mine})
    assert len(found) == 700 and hits >= 0.95 * 700
    assert nearest.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("n", [9, 12])
def test_small_tables_give_every_query_its_neighbours(spark, n):
    rng = np.random.default_rng(8)
    rows = [(k, (rng.normal(size=4) + 50 * np.eye(4)[k % 3]).tolist()) for k in range(n)]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=1)
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == dict.fromkeys(range(n), min(10, n - 1))


def test_texts_stay_in_place_when_their_stretch_is_found(spark, tmp_path):
    docs = spark.range(90).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    found = packing.in_stretches(spark.read.parquet(str(tmp_path / "docs")), 3)
    assert "strategy=broadcast" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r["count"] for r in found.groupBy("stretch").count().collect()] == [30, 30, 30]
