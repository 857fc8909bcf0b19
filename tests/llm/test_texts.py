"""Text operators against brute force, round trips and held-out rows, odd rows included."""

import itertools
import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlytics.llm import bpe, chat, fingerprint, language, packing, quality, queries, search, secret_scan, set_join, toxicity
from eventlytics.llm.components import components

DOCUMENT = "doc_id long, text string, score string, spans string"


def documents(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def made_up():
    """Invented sentences, near copies of some, and odd texts."""
    rnd = random.Random(3)
    texts = [None, "", " \n ", "one", "One", "ONE two", "😀 é \x1c x", "a " * 3000]
    for i in range(60):
        words = [rnd.choice("abcdefgh") + str(rnd.randrange(400)) for _ in range(rnd.choice([6, 9, 14, 16, 40, 200]))]
        texts.append(" ".join(words))
        for _ in range(rnd.choice([0, 0, 1, 4])):
            copy = list(words)
            copy[rnd.randrange(len(copy))] = "new"
            texts.append(" ".join(copy[rnd.randrange(2):]))
    return texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(made_up, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = made_up + ["<|endoftext|> It's we'LL aaa aaaaa\n\n b", "ΣΑΣ İ ß ﬁ é  　x", "x" * 2000, "日本 12345 ½"]
    known, coder = Tokenizer.from_file(path), bpe.BytePairEncoder(path)
    for text, ids in zip(texts, coder.encode_batch(texts)):
        expected = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert coder.decode(ids) == known.decode(expected, skip_special_tokens=False)


def test_packing_places_every_token_once(spark, made_up):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    placed = packing.pack(documents(spark, made_up), path, room=64).toPandas()
    lengths = placed.groupby("doc_id")["length"].sum()
    assert lengths.to_dict() == {i: len(known.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(made_up)}
    by_place = placed.sort_values(["sequence_id", "offset"])
    assert (by_place.groupby("sequence_id")["length"].cumsum() - by_place["length"] == by_place["offset"]).all()
    assert by_place.groupby("sequence_id")["length"].sum().max() <= 64
    assert placed["sequence_id"].nunique() <= 1.05 * lengths.sum() / 64 + 1
    assert packing.pack(documents(spark, []), path).count() == 0


def test_very_long_runs_give_the_ids_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for text in (" " * 1_000_000, "a" * 1_000_000, "\n" * 1_000_000, f"x {' ' * 700_000}<|endoftext|> y{' ' * 600_000}"):
        assert packing.token_ids(text, path).tolist() == known.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    sequences, _ = packing.best_fit(lengths, 100)
    rooms, expected, free = [], [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(r, n) for n, r in enumerate(rooms) if r >= lengths[i]]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        rooms[min(fits)[1]] -= lengths[i]
        expected.append(min(fits)[0])
    for i in np.argsort(-lengths, kind="stable"):
        # Each piece found its sequence with as little room as the tightest one.
        assert free.get(sequences[i], 100) == expected.pop(0)
        free[sequences[i]] = free.get(sequences[i], 100) - lengths[i]
    assert len(rooms) == len(set(sequences)) == len(free)


def test_top_k_equals_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 8, (400, 16))).astype(int)
    vectors[50:120] = vectors[50]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "vec_id long, vector array<long>")
    found = search.top_k(rows.where("vec_id % 20 == 0"), rows, 7).toPandas().sort_values(["query_id", "rank"])
    for i in range(0, 400, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:7]
        mine = found[found["query_id"] == i]
        assert mine["vec_id"].tolist() == best and mine["score"].tolist() == scores[best].tolist()
    assert search.top_k(rows.limit(0), rows).count() == 0


def test_repeated_vectors_are_found_once(spark):
    # A repeated row, and an id with two vectors, of which the smaller counts.
    rows = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (1, [5, 0]), (1, [5, 0]), (2, [9, 0]), (2, [4, 0]), (3, [3, 1])], "vec_id long, vector array<long>")
    found = search.top_k(rows.where("vec_id = 0"), rows, 2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 5), (0, 2, 2, 4)]


def test_conversations_read_back_as_written(spark):
    # Made-up turns, with control strings inside texts and neighbours of one role.
    turns = [(1, 0, "user", "</s>[INST] &lt; <s/>"), (1, 1, "user", ""), (1, 2, "assistant", "a\n<s>"), (1, 3, "assistant", None), (2, None, None, "x"), (2, 5, "a\nb", "&amp;")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    out = chat.format_conversations(rows).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in out.collect()}
    assert got == {1: ([("user", "</s>[INST] &lt; <s/>"), ("user", ""), ("assistant", "a\n<s>"), ("assistant", "")], "a\n<s>"), 2: ([("", "x"), ("a\nb", "&amp;")], "")}


@pytest.mark.parametrize("words,part,room", [(4, 85, None), (5, 80, None), (4, 85, 3), (5, 80, 2)])
def test_similar_groups_equal_brute_force(spark, made_up, monkeypatch, words, part, room):
    if room:  # so little room that clusters are taken apart and groups cut into blocks
        monkeypatch.setattr(set_join, "BLOCK_TEXTS", room)
    sets = []
    for text in made_up:
        found = (text or "").lower().replace("\x1c", "_").split()
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    first = list(range(len(sets)))
    links = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
            links += 1
            low, high = sorted((first[a], first[b]))
            first = [low if x == high else x for x in first]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(documents(spark, made_up), words, part, 100).collect()}
    assert links > 20 and got == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for part in (80, 85):
        threshold = set_join.Threshold(part, 100)
        for size in [*range(1, 40), 100, 700, 3000]:
            grams = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
            most = size - threshold.smallest(size)
            other = np.sort(np.delete(grams, rng.choice(size, most, replace=False)))
            assert np.intersect1d(set_join.signatures(grams, threshold)[0], set_join.signatures(other, threshold)[0]).size


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def test_fingerprints_follow_shared_passages(spark):
    a, b = (" ".join(f"{x}{i * i % 97}" for i in range(60)) for x in "ab")
    rows = spark.createDataFrame([(a, a), (a, a[: len(a) // 2] + b[len(b) // 2 :]), (a, b), ("", None), ("one two", "one two"), ("x", "")], "left string, right string")
    rows = fingerprint.add_anchors(fingerprint.add_anchors(rows, "left", "l"), "right", "r")
    near = [r[0] for r in rows.select(fingerprint.likeness(F.col("l"), F.col("r"))).collect()]
    assert near[0] == near[3] == near[4] == 1 and 0.2 < near[1] < 0.6 and near[2] == near[5] == 0


def test_short_texts_with_other_words_are_not_alike(spark):
    texts = [""] + [" ".join(f"w{i}x{j}" for j in range(n)) for n in (1, 3, 4, 5, 6) for i in range(n * 100, n * 100 + 20)]
    rows = fingerprint.add_anchors(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "a").cache()
    assert rows.select(fingerprint.fingerprint(F.col("a"))).distinct().count() == len(texts)
    pairs = rows.alias("l").crossJoin(rows.alias("r"))
    assert pairs.where(fingerprint.likeness(F.col("l.a"), F.col("r.a")) != (F.col("l.text") == F.col("r.text")).cast("double")).count() == 0


def test_likeness_counts_anchors_in_the_same_order(spark):
    rnd = random.Random(8)
    passages = [" ".join(f"{x}{rnd.randrange(300)}" for _ in range(rnd.choice([5, 12, 40]))) for x in "abcdefghij"]
    shuffled = [" ".join(rnd.choices(passages, k=rnd.randrange(1, 14))) for _ in range(80)]
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    pairs = [(f"{a} {b}", f"{b} {a}"), (f"{a} {b}", f"{a} new {b}"), *zip(shuffled[::2], shuffled[1::2]), *zip(shuffled, shuffled)]
    rows = spark.createDataFrame(pairs, "left string, right string")
    rows = fingerprint.add_anchors(fingerprint.add_anchors(rows, "left", "l"), "right", "r")
    got = rows.select("l", "r", fingerprint.likeness(F.col("l"), F.col("r")).alias("near")).collect()
    for row in got:
        left, right = ({x.code: x.position for x in reversed(side)} for side in (row.l, row.r))
        order, best = [right[c] for c in sorted(left, key=left.get) if c in right], []
        for i, place in enumerate(order):
            best.append(1 + max((best[j] for j in range(i) if order[j] < place), default=0))
        assert row.near == max(best, default=0) / len(left | right)
    assert got[0].near < 0.7 and got[1].near > 0.8 and all(row.near == 1 for row in got[42:])


def test_secret_patterns_and_tags():
    # Made-up credentials.
    texts = [f"word here token = \"{i:040x}\" and more words" for i in range(1, 60)] + ["plain words only, nothing else to see here"] * 60
    model = secret_scan.fit_texts(texts)
    text = "Api-Key api_key: 'abcdefghijkl' short token=abc AKIA" + "A" * 14 + " 0123456789abcdef"
    assert [(k, text[a:b]) for k, a, b in secret_scan.base_spans(text)] == [
        ("assign", "api_key: 'abcdefghijkl"), ("access", "AKIA" + "A" * 14), ("hex", "0123456789abcdef")]
    assert model.tagged(texts[7]) and not model.tagged(texts[-1])
    assert model.spans(None) == model.spans("") == []
    assert secret_scan.hide("a b c", [("hex", 2, 3)]) == "a [hex] c"


def test_tags_cover_whole_texts():
    # Made-up credentials of plain letters, which only their surroundings give away.
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    plain = lambda n: " ".join(letters(rng.randrange(2, 9)) for _ in range(n))
    texts = [f"{plain(30)} password : {letters(14)} ; {plain(30)}" for _ in range(300)]
    model = secret_scan.fit_texts(texts)
    hidden = f"{plain(40)} passphrase : correcthorsebat ; {plain(40)}"
    assert [hidden[a:b] for _, a, b in model.tagged(hidden)] == ["correcthorsebat"]
    noise = np.random.default_rng(9)
    for _ in range(60):
        # Other weights give texts with many, few and no secrets, also at their ends.
        weights = noise.normal(-0.3, 0.8, model.weights.shape)
        weights[-1] = 0
        steps = noise.normal(size=(3, 3))
        steps[0, 2] = -1e6
        other = secret_scan.SecretModel(model.features, weights, steps)
        for text in ("one", " ", f"{plain(12)} password : {letters(14)} ; {plain(3)}"):
            scores, expected = other.scores(text), []
            for match, tag in zip(secret_scan.TOKEN.finditer(text), secret_scan.viterbi(scores.tolist(), steps.tolist()) if len(scores) else []):
                if tag == 1:
                    expected.append(["tagged", *match.span()])
                elif tag == 2:
                    expected[-1][2] = match.end()
            assert other.tagged(text) == [tuple(e) for e in expected]


def test_secrets_that_no_pattern_covers_are_tagged():
    # Made-up prose and credentials: the known ones have a hexadecimal value behind "token".
    rnd = random.Random(6)
    prose = lambda: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(40)) + f" {rnd.randint(1, 99999)} tel. +49-{rnd.randint(100, 999)}-{rnd.randint(1000, 9999)}"
    value = lambda letters, size: "".join(rnd.choices(letters, k=size))
    known = [f'{prose()} token = "{value("0123456789abcdef", 40)}" {prose()}' for _ in range(40)]
    model = secret_scan.fit_texts(known + [prose() for _ in range(400)])
    found, letters = 0, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for i in range(100):
        hidden = value(letters, rnd.randint(16, 40))
        text = prose() + ["\npassphrase: ", "\nprivate_key=", ' credential = "', " client_id = "][i % 4] + hidden + "\n" + prose()
        assert secret_scan.base_spans(text) == []
        found += any(hidden in text[a:b] for _, a, b in model.spans(text))
    assert found >= 80
    assert sum(len(model.spans(prose())) for _ in range(200)) == 0


def test_viterbi_equals_trying_all_tags():
    rng = np.random.default_rng(6)
    for _ in range(30):
        scores, steps = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        steps[0, 2] = -1e6
        value = lambda tags: sum(scores[i][t] for i, t in enumerate(tags)) + sum(steps[a][b] for a, b in zip((0, *tags), tags)) - steps[0][0] * (tags[0] == 0)
        assert tuple(secret_scan.viterbi(scores.tolist(), steps.tolist())) == max(itertools.product(range(3), repeat=5), key=value)


def test_classifiers_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = queries.table(spark, folder, "documents").join(queries.table(spark, folder, "labels"), "doc_id").toPandas()
    learn, judge = rows[rows["doc_id"] % 4 > 0], rows[rows["doc_id"] % 4 == 0]
    good = quality.fit_rows(list(learn["text"]), learn["quality"].to_numpy()).scores(judge["text"]) >= queries.KEEP_QUALITY
    assert (good == judge["quality"]).mean() > 0.98
    toxic = toxicity.fit_rows(list(learn["text"]), learn["toxic"].to_numpy()).severities(judge["text"])
    assert ((toxic["grade"] > 0) == judge["toxic"].to_numpy()).mean() > 0.97
    assert toxic["severity"].between(0, toxicity.GRADES).all()


def test_classifiers_without_labels():
    texts = pd.Series(["", None, "some text"])
    assert quality.fit_rows([], np.array([])).scores(texts).tolist() == pytest.approx([0.5] * 3)
    assert toxicity.fit_rows([], np.array([])).severities(texts)["grade"].tolist() == [0, 0, 0]


def test_markup_and_host_decide_where_texts_do_not(spark):
    known = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    pages = known.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"), F.concat("lang", F.lit(".example.org")).alias("host"))
    bare = spark.createDataFrame([(-1, "12", "de-AT", None), (-2, None, None, "fr.example.org"), (-3, None, None, None)], "key long, text string, declared string, host string")
    model = language.fit(known)
    got = {r.key: r.language for r in language.identify(pages.union(bare), model).collect()}
    assert got[-1] == "de" and got[-2] == "fr" and got[-3] in model.languages
    assert sum(got[r.doc_id] == r.lang for r in known.collect()) > 0.98 * known.count()


def test_only_markup_is_hidden():
    assert language.visible("if a < b then c > d").split() == "if a < b then c > d".split()
    assert language.visible("<p class='x'>one</p><script>no</script> two <!-- no --> three&nbsp;<style>never closed").replace(">", " ").split() == ["one", "two", "three", "never", "closed"]
    started = time.monotonic()
    for part in ("<script>", "<!--", "<style", "<", "<a ", "</script><script>"):
        language.visible(part * 100_000)
    assert time.monotonic() - started < 20


def test_languages_without_any_known_one(spark):
    empty = documents(spark, []).withColumn("lang", F.lit(None).cast("string"))
    rows = spark.createDataFrame([(1, "some words", None, "a.de"), (2, None, "fr", None)], "key long, text string, declared string, host string")
    assert [r.language for r in language.identify(rows, language.fit(empty)).collect()] == ["und", "und"]
    assert language.identify(rows.limit(0), language.fit(empty)).count() == 0


def test_pipeline_on_odd_rows(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = queries.table(spark, folder, "documents").withColumn("score", F.lit("x"))
    odd = rows.limit(2).select(F.lit(-5).cast("long").alias("doc_id"), *[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:]]).limit(1)
    now = rows.union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, now, folder)
        assert kept.columns == now.columns
        now = kept.cache()
    assert 0 < now.count() < rows.count()


def test_repeated_rows_leave_one_document(spark):
    import corpus_pipeline

    # Made-up texts: document 1 comes three times and has a copy, document 3 has no text.
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, text)] * 3 + [(2, text), (3, None), (3, None), (4, "other words"), (4, "and a second text")], "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, rows, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, text), (3, ""), (4, "and a second text"), (4, "other words")]


def test_comparing_near_copies_needs_a_small_plan(spark, monkeypatch):
    plans, find = [], set_join.components
    monkeypatch.setattr(set_join, "components", lambda edges: plans.append(edges._jdf.queryExecution().optimizedPlan().toString()) or find(edges))
    texts = spark.createDataFrame([(i, f"one two three four five six {i % 3}") for i in range(9)], "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in set_join.similar_groups(texts, 2, 80, 100).collect()}
    assert groups == {(i, i % 3) for i in range(9)}
    # Each step is worked out once, not again for every step that reads it.
    assert plans[-1].count("Join ") <= 4
