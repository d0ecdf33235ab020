"""Questions asked of a folder of tables, with odd rows that the test makes up."""

from __future__ import annotations

import os
import random

import pytest

from shopstar.llm import personal_data, queries, secret_scan, vector_search
from shopstar.llm.tokenize import WordTokenizer
from tests.llm import brute_force

PROSE = "the cat and the dog saw that her hat was not with him but for you all"


def folder(spark, tmp_path, texts) -> str:
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_added_secrets_are_listed_where_they_stand(spark, tmp_path):
    rng = random.Random(4)
    key = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    texts = [f"{PROSE} token={key(24)} {PROSE} {i}" for i in range(60)] + [f"{PROSE} {key(28)} {PROSE} token={key(20)}", None]
    rows = {r.doc_id: r for r in queries.secret_spans(spark, folder(spark, tmp_path, texts)).collect()}
    assert [s.split(":")[0] for s in rows[60].spans.split(",")] == ["random", "assign"]
    assert rows[60].base_sha256 == brute_force.sha(brute_force.listed(brute_force.credentials(texts[60])))
    assert (rows[61].n_assign, rows[61].spans) == (0, "")


def test_added_terms_are_listed_by_kind(spark, tmp_path):
    texts = [f"{PROSE} Zorbulax Quorvane {i} jane.roe@mail.example.com {PROSE}" for i in range(5)]
    texts += [f"{PROSE} Quorvane {i}" for i in range(2)] + [f"{PROSE} {i}" for i in range(100, 300)]
    rows = queries.personal_data_spans(spark, folder(spark, tmp_path, texts)).collect()
    listed = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in rows}
    for found in listed.values():
        assert [(k, int(a)) for k, a, _ in found[1:]] == sorted((k, int(a)) for k, a, _ in found[1:])
    assert listed[0][0][0] == "email" and len(listed[0]) > 1 and not listed[7]


def test_rare_plain_words_beside_a_value_stay(spark):
    rng = random.Random(6)
    rare = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(n)]
    texts = [" ".join([*rare(30), f"u{i}@mail.example.com", "Zorbulax" + "xyz"[i % 3] * (i + 1)]) for i in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [PROSE] * 9)], "doc_id long, text string")
    for row in personal_data.sanitise(docs).filter("doc_id < 20").collect():
        words = texts[row.doc_id].split()
        assert row.text.split()[:30] == words[:30] and words[-1] not in row.text and "@" not in row.text


def test_a_text_with_many_values(spark):
    text = " ".join(f"User{i} u{i}@mail.example.com" for i in range(3_000))
    docs = spark.createDataFrame([(1, text), (2, PROSE)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[1].count("[email]") == 3_000 and clean[2] == PROSE


def test_a_very_long_run_of_key_characters(spark):
    run = "iVBORw0KGgo" * 90_000
    docs = spark.createDataFrame([(1, f"{PROSE} token=Zq9Zq9Zq9Zq9 {run}"), (2, PROSE)], "doc_id long, text string")
    assert {r.doc_id: len(r.base) for r in secret_scan.find_secrets(docs).collect()} == {1: 1, 2: 0}


def test_empty_vectors_score_nothing(spark):
    frame = spark.createDataFrame([(50, []), (7, []), (100, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, vector_search.top_k(frame, "vec_id % 50 = 0").collect()))
    assert found == [(50, 1, 7, 0), (100, 1, 3, 131072)]


@pytest.mark.parametrize("code", [*range(32), 127])
def test_control_characters_keep_their_tokens(code):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = f"one{chr(code)}two {chr(code)} three{chr(code)}, 5{chr(code)}"
    width = tokenizer.width
    raw = tokenizer.encode(text)
    ids = [int.from_bytes(raw[i : i + width], "little") for i in range(0, len(raw), width)]
    assert ids == tokenizer._whole.encode(text, add_special_tokens=False).ids
