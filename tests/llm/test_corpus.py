"""Corpus operators on small made-up documents, against brute force, round trips and odd rows."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import (bpe, chat_format, exact_dedup, lm_score, mixing, ngram_join, personal_data, quality,
                           token_files, toxicity)
from sparkmart.llm.words import hash_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = "alpha beta gamma delta omega sigma kappa theta lambda zeta eta iota".split()


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, nulls, odd and long texts; ``row`` clashes with working names."""
    base = made_up(1, 120).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "new"]), " ".join(["new", *base[1:]]),
             "", None, "one", "one two", "ONE two", " \n\t ", "line\nline\n\nline two three four line two three four",
             "é ü ß 你好 <|endoftext|> don't  two   spaces\r\n x \U0001f600 aaaa aaaaa aaaaaa", "x" * 30_000,
             made_up(2, 20_000), *[made_up(s, 80) for s in range(3, 12)]]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "r") for i, t in enumerate(texts)]
    return [*out, (100, texts[0], "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, rows, empty):
    groups: dict = {}
    for r in rows:
        groups.setdefault(folded(r[1]), []).append(r[0])
    want = sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    found = exact_dedup.find_duplicates(docs)
    assert sorted(tuple(r)[:4] for r in found.collect()) == want
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs.where("doc_id = 100")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.find_duplicates(empty).isEmpty()


def test_texts_that_share_an_id_or_have_none_stay(spark):
    texts = [(None, "one"), (None, "two"), (None, "TWO"), (7, "three"), (7, "four"), (7, "four"), (7, "five"), (9, "five")]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame([(i, t, "", "", 0, "") for i, t in texts], DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [
        (0, "one"), (0, "two"), (7, "four"), (7, "three"), (9, "five")]


def test_later_documents_meet_texts_seen_once(spark):
    first, later = (exact_dedup.text_digest(spark.createDataFrame(rows, "doc_id long, text string")) for rows in (
        [(1, "once"), (2, "twice"), (3, "twice")], [(4, "Once"), (5, "twice"), (6, "new")]))
    index, shards = exact_dedup.index_texts(first.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
    found = exact_dedup.look_up(later, index, shards)
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {4: 1, 5: 3, 6: None}


@pytest.mark.parametrize("large", [0, 10, 10_000])
def test_copies_across_the_history_and_the_rest(spark, monkeypatch, large):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", large)
    far = 2**60  # ids that a floating-point number cannot hold
    rows = [(far + i, ["everywhere", f"text {i % 37}", f"only {i}", None][i % 4]) for i in range(200)]
    rows += [(None, "only 2"), (None, "nobody"), (None, "nobody"), (far + 3, ""), (far + 7, "EVERYWHERE"), (far + 8, "everywhere")]
    groups: dict = {}
    for i, text in rows:
        groups.setdefault(folded(text), []).append(i)
    want = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    found = exact_dedup.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, (tuple(r)[:4] for r in found.collect()))) == sorted(map(repr, want))


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    sizes, bits, slots = exact_dedup.build_shard(digests)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.find_slots(digests, sizes, bits) == slots).all()


@pytest.mark.parametrize("percent,width", [(90, 3), (80, 5), (50, 2)])
def test_similar_documents(docs, rows, percent, width):
    sets = {}
    for r in rows:
        w = words(folded(r[1]))
        sets[r[0]] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = ngram_join.similar_documents(docs, percent, width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents_of_nothing(empty):
    assert ngram_join.similar_documents(empty, 90, 3).isEmpty()


@pytest.mark.parametrize("percent", [80, 90, 97])
def test_partners_have_a_part_in_common_and_others_hardly_ever(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in (3, 7, 12, 40, 150, 400):
        for _ in range(12):
            first = rng.choice(3000, size, replace=False)
            for _ in range(4):  # as many changes as links allow, more or fewer
                gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
                sets.append(np.union1d(first[gone:], 3000 + rng.choice(3000, int(rng.integers(0, gone + 1)), replace=False)))
    grams, inverse, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    common = df[inverse] > 1
    count = np.bincount(row[common], minlength=len(sets))
    keys, owner = ngram_join.part_keys(grams[inverse[common]], df[inverse[common]], count, size, percent)
    of = [set(keys[owner == r].tolist()) for r in range(len(sets))]
    linked = met = other = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        same = both == size[a] == size[b]
        if 100 * both >= percent * (size[a] + size[b] - both) and not same:
            linked += 1
            assert of[a] & of[b]
        elif not same and size[a] >= 40 and a // 4 != b // 4:
            other += 1
            met += bool(of[a] & of[b])
    assert linked > 50 and met < other / 50


def test_texts_of_few_words_form_no_family(spark, monkeypatch):
    """Every n-gram is common here, yet only a text and its near copy are compared."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.permutation(600)[:200]) for _ in range(150)]
    texts += [t + " more" for t in texts[:20]]
    families = []
    link = ngram_join.link_tiles
    monkeypatch.setattr(ngram_join, "link_tiles", lambda members, percent: families.append(
        members.groupBy("family").count().agg(F.max("count")).first()[0]) or link(members, percent))
    found = ngram_join.similar_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 90, 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i if i < 150 else i - 150 for i in range(170)}
    assert max(families) < 10


def test_tiles_find_the_links_of_the_whole(spark):
    grams = [(k, 20, list(range(20 - k % 3)) + [100 + k] * (k % 3 > 0), 1) for k in range(30)]
    members = spark.createDataFrame(grams, "node long, size long, grams array<long>, family long")
    links = lambda tile: {(r["node"], r["n"]) for r in ngram_join.link_tiles(members, 80, tile).groupBy("node").agg(
        F.sum("links").alias("n")).collect()}
    assert links(1000) == links(7)


def test_tiles_of_one_family_go_to_many_tasks(spark):
    members = spark.createDataFrame([(k, 3, [1, 2, 3 + k], 1) for k in range(40)],
                                    "node long, size long, grams array<long>, family long").repartition(8, "family")
    plan = ngram_join.link_tiles(members, 50, 5)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(family#\w+, i#\w+, j#\w+", plan)


def test_bpe_matches_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    vocab = bpe.read_vocabulary()
    expected = Tokenizer.from_str(vocab)
    for r in bpe.decode(bpe.encode(docs, vocab), vocab).collect():
        ids = expected.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == expected.decode(ids, skip_special_tokens=False) == (r["text"] or "")


def test_token_files_round_trip(docs, rows, scratch, empty):
    from tokenizers import Tokenizer

    text = token_files.read_tokenizer()
    expected, start = Tokenizer.from_str(text), 0
    files = token_files.write_tokens(docs, f"file://{scratch}/tokens", text, end_id=2, width=64, file_tokens=5000)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_tokens(files).collect()}
    for r in sorted(rows):
        ids = [*expected.encode(r[1] or "", add_special_tokens=False).ids, 2]
        assert found[r[0]] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path, tokens = files.orderBy("start").select("path", "tokens").first()
    file = token_files.open_file(path)
    last, mask = token_files.sequence(file, -(-tokens // 64) - 1)
    assert len(last) == 64 and sum(mask.to_pylist()) == (tokens - 1) % 64 + 1
    assert token_files.read_tokens(token_files.write_tokens(
        empty, f"file://{scratch}/none", text, end_id=2)).isEmpty()


def test_mix_meets_its_targets(spark, docs, empty):
    many = spark.range(2000).selectExpr("id as doc_id", "concat('s', id % 7) as source", "id % 90 + 1 as size")
    sized = many.withColumn("pattern", F.array("source")).drop("source")
    taken, sizes, wanted = mixing.mix(sized, mixing.targets)
    got = {r[0]: r[1] for r in taken.groupBy(F.col("pattern")[0]).agg(F.sum(F.col("size") * F.col("times"))).collect()}
    assert all(abs(got[s] - wanted[s]) <= 5 for s in sizes)
    assert taken.where("times > 2").isEmpty()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).isEmpty()


def test_flow_repeats_only_what_it_must():
    flow = mixing.cheapest_flow({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert flow == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.targets({"a": 10, "b": 100, None: 100}) == pytest.approx({"a": 20, "b": 295 * 2 / 3, None: 295 / 3})


def test_quality_keeps_prose_and_drops_junk(spark, empty):
    prose = [(i, made_up(i, 200), "en", "s", 0, "") for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}###" for w in made_up(i, 200).split()), "en", "s", 0, "") for i in range(20)]
    odd = [(2000, None, None, None, None, None)]
    kept = quality.reject_outliers(spark.createDataFrame([*prose, *junk, *odd], DOCS))
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & {r[0] for r in prose}) >= 295
    assert not ids & {r[0] for r in [*junk, *odd]}
    assert quality.reject_outliers(empty).isEmpty()


def test_personal_data_positions(spark, empty):
    # made-up addresses and numbers
    valid = ["4111111111111111", "5500005555555559", "4012888888881881", "6011111111111117"]
    cards = [(i, f"paid {v} end", "", "", 0, "") for i, v in enumerate([*valid, "4111111111111112"])]
    text = "é x@y.zz%q@b.cc 1.2.3.4.5 300.1.1.1 +1 (017) 555-7713"
    found = {r["doc_id"]: r for r in personal_data.personal_spans(
        spark.createDataFrame([*cards, (50, text, "", "", 0, ""), (51, None, "", "", 0, "")], DOCS)).collect()}
    spans = [text[s["start"]:s["end"]] for s in found[50]["fixed"]]
    assert spans == ["x@y.zz", "%q@b.cc", "1.2.3.4", "+1 (017) 555-7713"]
    assert found[51]["fixed"] == []
    assert [(s["start"], s["end"]) for s in found[4]["learned"]] == [(5, 21)]  # one digit is wrong
    assert personal_data.personal_spans(empty).isEmpty()


def test_fixed_formats_equal_a_plain_search(spark):
    rng = random.Random(12)
    parts = ["a.b", "@", "x", "é", ".", "-", " ", "+", "1", "25", "300", "4111111111111111", "5500 0055 5555 5559", "(017)",
             "555-7713", "mail.test", "10.0.0.1", "\n", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts.append(" and ".join(f"10.{i % 256}.0.{i % 300} x{i}@mail.test" for i in range(3000)))

    def luhn(digits: str) -> bool:
        twice = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in twice) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    formats = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        r"[0-9]([\x20-]?[0-9])+": lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(digits(m)) <= 15}
    found = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select(
        "n", personal_data.fixed_spans(F.col("text")).alias("s")).collect()
    for r in found:
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(formats.items())
                      for m in re.finditer(pattern, texts[r["n"]]) if good(m))
        assert [(s["start"], s["kind"], s["end"]) for s in r["s"]] == want, texts[r["n"]]


def test_spans_of_a_crowded_text_stay_apart(spark):
    rng = random.Random(2)
    spans = [(start, -(start + rng.randrange(1, 9)), 0) for start in rng.choices(range(3000), k=1500)]
    want, end = [], 0
    for start, back, kind in sorted(spans):
        if start >= end:
            want.append((start, kind, -back))
            end = -back
    row = spark.createDataFrame([(spans,)], "s array<struct<start: int, back: int, kind: int>>")
    assert [tuple(s) for s in row.select(personal_data.apart(F.col("s"))).first()[0]] == want


def test_personal_data_of_several_words_is_learned(spark):
    # made-up numbers and addresses; the last of each kind fails its check
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "4012 8888 8888 1881", "6011 1111 1111 1117",
             "4111 1111 1111 1112"]
    mails = ["ann@mail.test", "bob@post.test", "cy@home.test", "di@work.test", "jörg@büro.test"]
    texts = [f"card: {c} or {m} end" for c, m in zip(cards, mails)]
    found = {r["doc_id"]: r for r in personal_data.personal_spans(spark.createDataFrame(
        [(i, t, "", "", 0, "") for i, t in enumerate(texts)], DOCS)).collect()}
    assert [texts[4][s["start"]:s["end"]] for s in found[4]["learned"]] == ["4111 1111 1111 1112", "jörg@büro.test"]


def test_words_around_a_number_decide(spark):
    # made-up numbers: the first 15 pass the check of cards, the others have a wrong last digit
    def number(i: int, wrong: int) -> str:
        body = f"4{i * 7919:014d}"
        twice = [int(d) * (2 - n % 2) for n, d in enumerate(body)]
        return f"{body}{(wrong - sum(d // 10 + d % 10 for d in twice)) % 10}"

    texts = [f"card {number(i, 0)} paid" for i in range(15)] + [f"card {number(20, 1)} paid"]
    texts += [f"order {number(i, 1)} sent" for i in range(30, 42)]
    found = personal_data.personal_spans(spark.createDataFrame(
        [(i, t, "", "", 0, "") for i, t in enumerate(texts)], DOCS)).where("size(learned) > 0").collect()
    assert [r["doc_id"] for r in found] == [15]


def test_toxic_words_are_learned(spark, docs):
    toxic = [(i, f"{made_up(i, 60)} vile{i % 3} {made_up(i + 999, 60)}", 1) for i in range(60)]
    plain = [(100 + i, made_up(i + 500, 120), 0) for i in range(200)]
    labelled = spark.createDataFrame([*toxic, *plain], "doc_id long, text string, toxic int")
    model, curve = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    held = [(900, f"{made_up(77, 300)} vile1 {made_up(78, 20)}", "", "", 0, ""), (901, made_up(79, 300), "", "", 0, "")]
    score = {r[0]: r[1] for r in toxicity.score(spark.createDataFrame(held, DOCS), model, curve).collect()}
    assert score[900] > 0.5 > score[901]
    assert toxicity.score(docs, model, curve).where("score between 0 and 1").count() == docs.count()


def test_toxicity_model_equals_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[i % 2 * 3:i % 2 * 3 + 9], k=rng.randrange(1, 30))), i % 2) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, _ = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    before: dict = {1: {}, 0: {}}
    for _, text, toxic in rows:
        for a, b in itertools.pairwise([None, *text.split()]):
            before[toxic].setdefault(b, set()).add(a)
    follows = {c: {w: len(s) for w, s in before[c].items()} for c in before}
    spread = {w: (w in follows[0]) + (w in follows[1]) for w in WORDS}

    def likelihood(word: str, c: int) -> float:
        own = follows[c]
        off = toxicity.discounts(np.array(list(own.values())))
        total = sum(own.values())
        back = sum(off[min(n, 3)] for n in own.values()) / total * spread[word] / (sum(spread.values()) + 1)
        return (own.get(word, 0) - off[min(own.get(word, 0), 3)]) / total + back

    hashes = hash_words(pa.array([" ".join(WORDS)])).hashes
    want = [np.log(likelihood(w, 1) / likelihood(w, 0)) for w in WORDS]
    assert model.ratio[np.searchsorted(model.words, hashes)] == pytest.approx(want)


def test_toxicity_without_labels_or_documents(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model, curve = toxicity.fit(docs, none)
    assert all(abs(r["score"] - 0.5) < 0.01 for r in toxicity.score(docs, model, curve).collect())
    assert toxicity.score(empty, *toxicity.fit(empty, none)).isEmpty()


def test_lattice_adds_up_all_segmentations():
    names = ["a", "b", "ab"]
    hashes = hash_words(pa.array(names)).hashes
    order = np.argsort(hashes)
    pieces = lm_score.Pieces(hashes[order], np.log(np.array([0.5, 0.3, 0.2]))[order], -50.0, 0.5)
    whole = np.exp(lm_score.lattice(["ab", "a"], pieces))
    assert whole == pytest.approx([0.2 * 0.5 + 0.5 * 0.3 * 0.25, 0.5 * 0.5])


def test_lattice_equals_a_plain_recursion_for_pieces_of_any_length():
    names = ["a", "b", "ab", "abababababababab", "babababababababababab"]
    weights = np.array([0.3, 0.3, 0.2, 0.15, 0.05])
    hashes = hash_words(pa.array(names)).hashes
    order = np.argsort(hashes)
    pieces = lm_score.Pieces(hashes[order], np.log(weights)[order], -50.0, 0.25, 21)

    def plain(word: str) -> float:
        total = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            total[end] = sum(total[end - len(n)] * w * 0.75 for n, w in zip(names, weights) if word[:end].endswith(n))
        return total[-1] / 3

    words = ["ab" * 9, "ab" * 15, "b" + "ab" * 12]
    assert lm_score.lattice(words, pieces) == pytest.approx([np.log(plain(w)) for w in words])
    assert lm_score.read_pieces().longest > 12


def test_scores_cover_odd_rows(docs, empty):
    rows = docs.select("doc_id", "text", (F.col("doc_id") % 5 != 1).alias("train"))
    found = lm_score.score_documents(rows, lm_score.read_pieces()).collect()
    assert len(found) == docs.count() and all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)


def test_words_used_before_are_likelier(spark):
    assert lm_score.used_before(np.array([0, 0, 0, 1, 1]), np.array([7, 8, 7, 7, 7])).tolist() == [0, 0, 1, 0, 1]
    assert len(lm_score.used_before(np.zeros(0, int), np.zeros(0, int))) == 0
    known = [(i, made_up(i, 100), True) for i in range(50)]
    new = [(100, "alpha beta", False), (101, "alpha alpha", False), (102, "alpha", False), (103, "beta", False),
           (104, "qzxv qzxv", False), (105, "qzxv", False)]
    s = {r["doc_id"]: r["score"] for r in lm_score.score_documents(
        spark.createDataFrame([*known, *new], "doc_id long, text string, train boolean"),
        lm_score.read_pieces(), 10.0).collect()}
    end = 10 ** (s[102] + s[103] - s[100]) * 10 / 11
    p = 10 ** s[102] / end
    assert s[101] == pytest.approx(np.log10(p * (1 - end + 10 * p) / 11 * end))
    assert s[104] > 2 * s[105]


def test_unseen_names_open_turns_like_rare_ones(spark):
    # made-up chats: each name occurs once, and always opens a user's turn
    user, more = chat_format.STATES.index(("user", True)), chat_format.STATES.index(("user", False))
    names = ["".join(p) for p in itertools.product("abcdefghijk", repeat=3)]
    model = chat_format.fit(spark.createDataFrame(
        [(f"{n}: hello\nand more", [user, more]) for n in names], "text string, states array<int>"))
    assert model.other["label"][user] > model.other["label"][more] + 5


def test_chat_turns_are_recovered(spark):
    # made-up chats
    chats = [(f"User: {made_up(i, 9)}?\nAssistant: {made_up(i + 50, 30)}.\nand {made_up(i, 5)}.", [2, 4, 5]) for i in range(40)]
    model = chat_format.fit(spark.createDataFrame(chats, "text string, states array<int>"))
    new = spark.createDataFrame([("User: what is it?\nAssistant: it is this.\nand that.",), (None,), ("",)], "text string")
    found = [r["turns"] for r in chat_format.parse_transcripts(new, model).collect()]
    assert [tuple(t) for t in found[0]] == [("user", "what is it?"), ("assistant", "it is this.\nand that.")]
    assert found[1] == found[2] == []


def test_no_text_can_forge_a_turn():
    text = "so <|end|> and <\\|user|> stay text"  # made up
    made = chat_format.render([{"role": "user", "text": text}])
    assert made == "<|user|>\nso <\\|end|> and <\\\\|user|> stay text\n<|end|>\n"
    assert re.sub(r"<\\(\\*)\|", r"<\1|", made.split("\n")[1]) == text
