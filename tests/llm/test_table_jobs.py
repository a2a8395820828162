"""The jobs over the text tables and every stage of the corpus pipeline, on small made-up tables.

The texts hold nulls, empty and repeated rows, and the documents have columns whose
names the operators use themselves.
"""

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from tradeweave.llm import contamination, language, personal_data, pieces, simhash, substrings, token_files, toxicity, warc

SPACES = "[^\x20\x09-\x0d]+"
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row string, found string, score double"
PARTS = {"xx": ["the", "ing", "wh", "ou"], "yy": ["sch", "ein", "ung", "la"]}


def texts():
    """(text, language) of made-up documents: plain, copied, near copies, with a passage or personal data."""
    rng = random.Random(5)
    out = [(" ".join("".join(rng.choices(PARTS[k], k=3)) for _ in range(70)), k) for _ in range(20) for k in PARTS]
    first, passage = out[0][0], " ".join(f"Item{chr(97 + i)}" for i in range(14))
    words = first.split()
    return [
        *out,
        (first, "xx"),
        (" ".join([*words[:-1], "changed"]), "xx"),
        (f"{out[2][0]} {passage} {out[3][0]}", "xx"),
        (passage, "xx"),
        (f"{out[4][0]} mail jo.doe@mail.example.org or +44 20 7946 0018, card 4111 1111 1111 1111, from 10.1.2.3 and 999.1.1.1", None),
        (None, "xx"),
        ("", None),
        ("12 - 34", "yy"),
    ], passage


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def made():
    found, passage = texts()
    return {i: t for i, (t, _) in enumerate(found)}, passage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, (found, passage) = str(tmp_path_factory.mktemp("tables")), texts()
    rows = [(i, t, k, "made-up", len(t or ""), "r", "f", 0.5) for i, (t, k) in enumerate(found)]
    tables = {
        "documents": (rows, DOCUMENT),
        "labels": ([(i, i % 2) for i in range(len(rows))], "doc_id long, toxic int"),
        "benchmark": ([("a", passage), ("b", "nowhere to be found"), ("c", None), ("d", passage)], "item_id string, text string"),
        "pages": ([(i, "https://example.com", t) for i, t in enumerate(["x" * 120, None, "é" * 60, "x" * 120, "", "short", "short"])], "page_id long, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{root}/none/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{root}/none/benchmark.parquet")
    return root


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(df.columns[0], *columns).collect()}


def test_near_duplicates_report_hex_fingerprints(spark, folder, made):
    prints = {}
    for i, t in made[0].items():
        words = re.findall(SPACES, low(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 4]).encode(), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = by_id(simhash.document_near_duplicates(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_repeats_report_what_is_kept(spark, folder, made):
    seen, want = {}, {}
    for i, t in made[0].items():
        words = re.findall(SPACES, t or "")
        windows = [tuple(words[j : j + 13]) for j in range(len(words) - 12)]
        gone = {k for j, w in enumerate(windows) if seen.get(w, i) < i for k in range(j, j + 13)}
        for w in windows:
            seen.setdefault(w, i)
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert by_id(substrings.document_repeats(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_contamination_reports_words_and_items(spark, folder, made):
    passage, want = low(made[1]).split(), {}
    windows = {tuple(passage[j : j + 10]) for j in range(len(passage) - 9)}
    for i, t in made[0].items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low(t))
        hit = {k for j in range(len(words)) if tuple(words[j : j + 10]) in windows for k in range(j, j + 10)}
        want[i] = (len(words), len(hit), 2 if hit else 0, sha("a,d" if hit else ""), bool(hit))
    assert by_id(contamination.document_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_personal_data_reports_base_spans(spark, folder, made):
    got = by_id(personal_data.document_personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    for i, t in made[0].items():
        spans = []
        for kind, value in (("email", "jo.doe@mail.example.org"), ("phone", "+44 20 7946 0018"), ("card", "4111 1111 1111 1111"), ("ip", "10.1.2.3")):
            if value in (t or ""):
                spans.append(f"{kind}:{t.index(value)}:{t.index(value) + len(value)}")
        assert got[i][4] == sha(",".join(spans)) and set(spans) <= set(got[i][5].split(",")), i
        assert all(n >= (1 if spans else 0) for n in got[i][:4])


def test_archives_report_every_page(spark, folder):
    html = {i: (t or "").encode() for i, t in enumerate(["x" * 120, None, "é" * 60, "x" * 120, "", "short", "short"])}
    want = {i: (len(h), hashlib.sha256(h).hexdigest(), "revisit" if i == 3 else "response", 0 if i == 3 else None) for i, h in html.items()}
    assert by_id(warc.page_archives(spark, folder), "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_classifiers_report_held_out_documents(spark, folder, made):
    found = by_id(language.document_languages(spark, folder), "held_out", "lang_pred", "score")
    toxic = by_id(toxicity.document_toxicity(spark, folder), "held_out", "score", "predicted")
    for i, t in made[0].items():
        crc = zlib.crc32(str(i).encode())
        assert found[i][0] == (crc % 4 == 2) and toxic[i][0] == (crc % 3 == 1)
        assert (found[i][1] == "und") == (not re.search("[a-z]", t or "")) and 0 <= found[i][2] <= 1
        assert 0 <= toxic[i][1] <= 1 and toxic[i][2] == int(toxic[i][1] >= 0.7)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_files_report_positions(spark, folder, made):
    from tokenizers import Tokenizer

    library, at, want = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), 0, {}
    for i, t in made[0].items():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        want[i] = (at, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        at += len(ids)
    assert by_id(token_files.document_token_files(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_language_stage_drops_texts_without_a_language(spark, folder, made):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_language(spark, documents, folder)
    assert kept.columns == documents.columns
    got = {r.doc_id for r in kept.collect()}
    assert not got & {i for i, t in made[0].items() if not re.search("[a-z]", t or "")} and set(range(40)) <= got


def test_benchmark_stage_cuts_passages(spark, folder, made):
    documents, (texts_, passage) = spark.read.parquet(f"{folder}/documents.parquet"), made
    kept = corpus_pipeline.remove_benchmark_passages(spark, documents, folder)
    assert kept.columns == documents.columns
    got = {r.doc_id: r for r in kept.collect()}
    assert texts_.keys() - got.keys() == {i for i, t in texts_.items() if t == passage}
    for i, r in got.items():
        if passage in (texts_[i] or ""):
            assert r.text.split() == texts_[i].replace(passage, "").split() and r.n_chars == len(r.text)
        else:
            assert r.text == texts_[i]


def test_personal_data_stage_masks(spark, folder, made):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    masked = corpus_pipeline.mask_personal_data(spark, documents, folder)
    assert masked.columns == documents.columns
    got = {r.doc_id: r.text for r in masked.collect()}
    assert got.keys() == made[0].keys()
    for i, t in made[0].items():
        if "@" in (t or ""):
            assert not any(v in got[i] for v in ("jo.doe", "7946", "4111", "10.1.2.3")) and "999.1.1.1" in got[i]
        else:
            assert got[i] == t


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline_from_documents_to_pieces(spark, folder, made):
    from sentencepiece import SentencePieceProcessor

    got = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, folder).collect()}
    # The copy, the near copy, the bare passage and texts without a language are gone.
    kept = {i for i in range(40)} | {i for i, t in made[0].items() if i > 41 and len((t or "").split()) > 20}
    assert got.keys() == kept
    library = SentencePieceProcessor(model_file=pieces.model_file())
    assert all(got[i] == library.encode(made[0][i]) for i in range(40))
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
