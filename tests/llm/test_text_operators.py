"""Text operators against plain versions, on small rows that the tests make up."""

import random
import re
import zlib
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tradeweave.llm import contamination, language, personal_data, pieces, simhash, substrings, token_files, toxicity

ODD = [None, "", " \n\t ", "a", "a b c", "A b \U0001f600", "x " * 3000, "word" * 900]


def frame(spark, texts, extra="score double, row string"):
    """Rows with a key, a text and columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1.0, "r") for i, t in enumerate(texts)], f"doc_id long, text string, {extra}").repartition(3)


def passages(seed, n=60):
    """Made-up texts that share passages and near copies."""
    rng = random.Random(seed)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(30)] for _ in range(4)]
    out = []
    for _ in range(n):
        words = [rng.choice("klmnopqrstuvw") * rng.randint(1, 4) for _ in range(rng.randint(0, 60))]
        at = rng.randint(0, len(words))
        part = rng.choice(shared)
        a = rng.randint(0, 15)
        out.append(" ".join(words[:at] + part[a : a + rng.randint(5, 30)] + words[at:]))
    return out + [out[3], out[3], out[5] + " tail"] + ODD


def plain_repeats(rows):
    """What each (key, text) row loses to texts with smaller keys."""
    first, want = {}, []
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), key)
    for key, text in rows:
        words = (text or "").encode().split()
        cover = [False] * len(words)
        for k in range(len(words) - 12):
            if key is not None and first[tuple(words[k : k + 13])] < key:
                cover[k : k + 13] = [True] * 13
        want.append((key, len(words), sum(cover), b" ".join(w for w, c in zip(words, cover) if not c).decode()))
    return sorted(want, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_substrings_match_brute_force(spark, seed):
    """Made-up texts with copies, also under one key, of too few words, and without a key."""
    texts = passages(seed)
    long = " ".join(f"w{i}" for i in range(40))
    rows = list(enumerate(texts)) + [(200 + i, t) for i, t in enumerate(texts[:20] + ["only a few words"] * 3 + [long] * 5)]
    rows += [(None, long), (None, None), (7, texts[9]), (7, texts[7]), (220, texts[1] + " " + long), (-1, texts[11])]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, digest string, copy int").repartition(3)
    got = sorted((tuple(r) for r in substrings.remove_repeats(table, "doc_id", "text").collect()), key=repr)
    assert got == plain_repeats(rows)
    assert sum(r[2] > 0 for r in got) > 20


def test_repeats_of_an_empty_table(spark):
    assert substrings.remove_repeats(frame(spark, []), "doc_id", "text").collect() == []


def test_documents_that_share_a_passage_are_split_over_tasks(spark):
    """A made-up licence in every document must not bring them all to one task."""
    line = " ".join(f"licence{i}" for i in range(200))
    rows = frame(spark, [f"{line} own{i}" for i in range(4000)]).select(F.col("doc_id").alias("key"), F.lit(0).cast("long").alias("text_id"), "text").repartition(12)
    settings = {"autoBroadcastJoinThreshold": "-1", "files.maxPartitionBytes": "4KB", "adaptive.advisoryPartitionSizeInBytes": "1KB", "adaptive.coalescePartitions.enabled": "false", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {name: spark.conf.get(f"spark.sql.{name}") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
        found = substrings.repeated_stretches(rows)
        assert len(found.collect()) == 3999
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(f"spark.sql.{name}", value)


def test_every_shift_meets_on_the_cover():
    p = substrings.PERIOD
    for a in range(p):
        for b in range(p):
            assert any((a + d) % p in substrings.COVER and (b + d) % p in substrings.COVER for d in range(p))


def test_near_duplicates_match_brute_force(spark):
    texts = passages(2)

    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))

    prints, group = [plain(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_duplicates(frame(spark, texts), "doc_id", "text").collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}


def test_each_near_duplicate_group_keeps_one_row(spark):
    a, b, c, d = (" ".join(f"{k}{i * i}" for i in range(80)) for k in "abcd")
    rows = [(1, a), (5, a), (5, b), (7, b), (8, b), (9, c), (9, c), (9, d), (None, a), (None, a)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (5, b), (9, c), (9, d), (None, a), (None, a)], key=str)


def test_links_connect_a_dense_group():
    rng = np.random.default_rng(3)
    values = np.unique(np.int64(12345) ^ (np.int64(1) << rng.integers(0, 60, 300)) ^ (np.int64(1) << rng.integers(0, 60, 300)))
    links = simhash.link_group(values, 4)
    assert sum(len(a) for a, _ in links) == len(values) - 1


def test_passages_match_brute_force(spark):
    texts, items = passages(4), [*passages(4)[:3], "aa b", "", None]
    keyed = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = contamination.words_of
    windows = {}
    for k, item in enumerate(items):
        own = words((item or "").encode())
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(k))
    want = {}
    for d, text in enumerate(texts):
        own, hit, names = words((text or "").encode()), set(), set()
        for window, found in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= found
        want[d] = (len(own), len(hit), sorted(names))
    found = contamination.find_passages(frame(spark, texts), "text", keyed, "item_id", "text", clean=True)
    got = {r[0]: tuple(r[1:]) for r in found.select("row.doc_id", "found.n_words", contamination.hit_words(F.col("found.spans")), "found.items").collect()}
    assert got == want
    for r in found.select("found.n_words", contamination.hit_words(F.col("found.spans")).alias("hit"), "found.cleaned").collect():
        assert len(words(r.cleaned.encode())) == r.n_words - r.hit


def test_benchmark_in_several_blocks_gives_the_same(spark):
    keyed = spark.createDataFrame(list(enumerate(passages(5)[:20])), "item_id long, text string")
    text = passages(5)[2].encode()
    one, *rest = contamination.benchmark_blocks(keyed, "item_id", "text")
    many = list(contamination.benchmark_blocks(keyed, "item_id", "text", block_words=50))
    assert not rest and len(many) > 3
    found = [b.scan(contamination.words_of(text)) for b in many]
    spans, names = one.scan(contamination.words_of(text))
    assert contamination.merged(s for f, _ in found for s in f) == contamination.merged(spans)
    assert set().union(*(n for _, n in found)) == names


def test_automata_are_built_in_tasks(spark, monkeypatch):
    # In this process only, not in Spark's workers.
    monkeypatch.delattr(contamination.Passages, "_extend")
    item = " ".join(f"w{i}" for i in range(60))
    keyed = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = contamination.find_passages(frame(spark, [f"a {item} b"]), "text", keyed, "item_id", "text")
    assert found.select(contamination.hit_words(F.col("found.spans")), "found.items").collect() == [(60, ["1"])]
    cut = contamination.benchmark_blocks(keyed, "item_id", "text", block_words=20)
    assert len(cut.paths) > 2


def test_personal_data_patterns_match_the_plain_ones():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@@+ 2(-_)0") for _ in range(rng.randint(0, 40)))
        want = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert list(personal_data.emails(text)) == want
    assert personal_data.pattern_spans("4111 1111 1111 1111 at 192.0.2.7, 1.2.3.999") == [(0, 19, "card"), (23, 32, "ip")]


def test_personal_data_field_adds_forms_and_keeps_the_rest(spark):
    # Made-up contact lines.
    texts = ["Please phone (303) 555-0155 now", "\U0001f600 a.b@example.com", "in 1999 we sold 300", *ODD]
    found = personal_data.find_personal_data(frame(spark, texts), "text", personal_data.learn(), mask=True)
    got = {r[0]: tuple(r[1:]) for r in found.select("row.doc_id", "found.*").collect()}
    assert got[0] == ("", "phone:13:27", "Please phone [PHONE] now")
    assert got[1] == ("email:2:17", "email:2:17", "\U0001f600 [EMAIL]")
    assert all(got[i] == ("", "", texts[i] or "") for i in range(2, len(texts)))


def test_neighbouring_numbers_stay_apart():
    model = personal_data.learn()
    for gap in (", ", " "):
        # Made-up numbers, so many that they are labelled in several pieces.
        numbers = [f"({200 + i}) 555-{1000 + i}" for i in range(700)]
        for some in (numbers[:2], numbers[:3], numbers):
            text = f"Odd {gap.join(some)}"
            _, (found,) = personal_data.find([text], model)
            assert [(text[a:b], kind) for a, b, kind in found] == [(n, "phone") for n in some]


def test_toxic_words_are_found_in_unseen_texts(spark):
    rng = random.Random(7)  # "zug..." stands for an insult in these made-up texts
    clean = [" ".join(rng.choice("bcdfgh") + rng.choice(["ata", "olo", "imi"]) + rng.choice("bcdfgh") for _ in range(40)) for _ in range(300)]
    toxic = [" ".join(f"zugra{rng.choice('abcdef')}" if i % 13 == 5 else w for i, w in enumerate(t.split())) for t in clean[:80]]
    model, needed = toxicity.learn(clean[80:] + toxic[:60], [False] * 220 + [True] * 60)
    texts = [toxic[70], clean[70], *ODD]
    found = toxicity.score(frame(spark, texts), "text", model, needed).select("row.doc_id", "found.*").collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[0] >= 0.7 and all(scores[i] < 0.7 for i in range(1, len(texts)))
    spans = next(r.spans for r in found if r.doc_id == 0)
    assert spans and all(texts[0][s.start : s.stop].startswith("zugra") for s in spans)


def test_language_of_unseen_texts(spark):
    rng = random.Random(8)
    parts = {"xx": ["the", "ing", "wh", "ou"], "yy": ["sch", "ein", "ung", "ü"]}
    made = [(k, " ".join("".join(rng.choices(p, k=3)) for _ in range(60))) for k, p in parts.items() for _ in range(60)]
    labelled = spark.createDataFrame([(t, k) for k, t in made[:50] + made[60:110]] + [(None, "xx"), ("a", None)], "text string, lang string")
    net = language.fit(labelled, "text", "lang")
    texts = [made[55][1], made[115][1], None, "", "12 !"]
    got = {r[0]: tuple(r[1:]) for r in language.identify(frame(spark, texts), "text", net).select("row.doc_id", "found.*").collect()}
    assert (got[0][0], got[1][0]) == ("xx", "yy") and got[0][1] > 0.5
    assert all(got[i] == ("und", 0.0) for i in (2, 3, 4))
    assert language.predict(language.fit(labelled.limit(0), "text", "lang"), ["abc"]) == (["und"], [0.0])


def test_copies_of_a_text_take_no_language_out_of_training(spark):
    # Made-up texts; the copied one has a low hash, so every sample by hash holds it.
    copied = next(t for t in map("copy {}".format, range(10**6)) if xxhash.xxh64_intdigest(t.encode(), 42) % 2**30 < 2**30 // 5000)
    rows = [(copied, "many")] * 3000 + [(f"text {i}", "many") for i in range(20)] + [(f"rare {i}", f"r{i:03}") for i in range(220)]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert language.fit(labelled, "text", "lang", 5).languages == ["many", *(f"r{i:03}" for i in range(220))]
    drawn = [r.text for r in language.draw(labelled, "text", "lang", 5).collect() if r.language == "many"]
    assert len(drawn) == len(set(drawn)) == 5 and copied in drawn


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library_and_decode(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    texts = [*passages(9)[:20], "  a\n b  漢字 \U0001f600", *ODD]
    model = pieces.model_file()
    want = SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])
    got = {r[0]: (r[1], r[2]) for r in pieces.encode_texts(frame(spark, texts), "text", model).select("row.doc_id", "found.*").collect()}
    assert got == {i: (w, t or "") for i, (w, t) in enumerate(zip(want, texts))}


def test_token_files_hold_the_library_ids_in_order(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = [*passages(10)[:20], "It's 12.5%, <|endoftext|> <|ENDOFTEXT|> ÉtÉ.", *ODD]
    at, want = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    files = token_files.write_token_files(frame(spark, texts), "doc_id", "text", path)
    assert sorted(map(tuple, token_files.read_token_files(files, "long").collect())) == want


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 5000, dtype=np.uint32)
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    assert not substrings.remove_repeats(none, "doc_id", "text").count()
    assert not simhash.near_duplicates(none, "doc_id", "text").count()
    assert not contamination.find_passages(none, "text", none, "doc_id", "text").count()


def test_workers_forget_long_words():
    """Made-up text without spaces is one word a sentence; none of it stays in memory."""
    from tradeweave.llm.texts import LONGEST_REMEMBERED, forget_long

    known = {"a" * n: n for n in (1, LONGEST_REMEMBERED, LONGEST_REMEMBERED + 1, 5000)}
    forget_long(known, [*known, "b" * 100])
    assert list(known.values()) == [1, LONGEST_REMEMBERED]
