"""Secrets and personal data in unusual notations, many languages and very long words.

All credentials, numbers and addresses are invented.
"""

from __future__ import annotations

import os
import time

import numpy as np

from spokes.llm import secrets
from spokes.llm.language import best_path
from spokes.llm.pseudonyms import pseudonymize
from spokes.llm.scoring import either
from spokes.llm.spelling import FIRST, spelling
from spokes.llm.subwords import Subwords


def test_encrypted_key_is_covered_whole(spark, scratch):
    head, end = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----"
    encrypted = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nMIIBmade+up/key"
    texts = [f"a {head}{encrypted}{end} b", f"a {head}{encrypted}", f"a {head}MIIB{end} - {head}MIIC{end} b"]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id int, text string, _blob string, _spans string")
    clean = secrets.redact(secrets.scan_versions(docs, scratch + "/ledger")).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["a [secret] b", "a [secret]", "a [secret] - [secret] b"]
    assert {(r["_blob"], r["_spans"]) for r in clean} == {("x", "y")}
    assert secrets.scan_versions(docs.limit(0), scratch + "/empty").count() == 0


def test_web_tokens_take_linear_time():
    token = "eyJhbGci.eyJzdWIi.c2ln-_"
    assert secrets.find_spans(f"eyJx {token}, x{token}", ["web_token"]) == [
        {"kind": "web_token", "start": 5, "end": 5 + len(token)}, {"kind": "web_token", "start": 8 + len(token), "end": 8 + 2 * len(token)}]
    start = time.process_time()
    assert secrets.find_spans("eyJ" * 300_000, ["web_token"]) == []
    assert time.process_time() - start < 2


def test_one_number_has_one_pseudonym_in_every_notation(spark):
    def changed(*texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        return [(r.text, r.n_replaced) for r in pseudonymize(docs.withColumn("n_replaced", docs.doc_id), "key").orderBy("doc_id").collect()]

    phones = ["+12345550100", "+1 234 555 0100", "+1 (234) 555-0100", "(234) 555-0100"]
    digits = ["".join(filter(str.isdigit, text)) for text, _ in changed(*phones)]
    assert digits[0] == digits[1] == digits[2] == "1" + digits[3] and digits[0] != "12345550100"
    (spaced, n), (joined, _) = changed("+33 1 23 45 67 89", "+33123456789")
    assert n == 1 and spaced.startswith("+33 ") and spaced.replace(" ", "") == joined != "+33123456789"
    (card, n), (plain, _) = changed("3782 822463 10005", "378282246310005")
    assert n == 1 and card.replace(" ", "") == plain != "378282246310005" and card[4] == card[11] == " "
    (mail, n), = changed("an jürgen@mail.example")
    assert n == 1 and mail.startswith("an ") and "j" not in mail[:15] and mail.endswith("@mail.example")
    assert changed() == []


def test_more_languages_than_a_byte_holds():
    scores = np.full((4, 301), -5, np.float32)
    scores[:2, 280], scores[2:, 299] = 0, 0
    assert best_path(scores, np.array([0, 4]), 1.0).tolist() == [280, 280, 299, 299]


def test_very_unlikely_words_keep_their_probability():
    got = either(np.array([0.0, 0.5, 1e-3]), np.array([-5000.0, -5000.0, -3.0]))
    assert np.allclose(got, [-5000, np.log10(0.5), np.log10(2e-3)])


def test_frequent_words_have_one_id_and_others_those_of_their_subwords():
    folder = os.environ["TOKENIZER_DIR"]
    cuts, end = Subwords(folder).cuts, Subwords(folder).cuts.fast.n_vocab - 1
    how = spelling(folder, [b"the", b"unforeseeable", b"zyzzyva"], np.array([900, 500, 2]))
    # Made-up texts, one with white space that only some rules take for a space.
    texts = ["the Unforeseeable  zyzzyva", "", "a   b <|endoftext|> the", "中文 unforeseeable"]
    codes, lengths, places, words, others = how.encode(x.encode() for x in texts)
    ids = np.split(codes & ~FIRST, np.cumsum(lengths)[:-1])
    for text, got, other in zip(texts, ids, others):
        spelt = [w.encode() for w in text.lower().split(" ") if w]
        want = [np.array([end + 1], "<u4").tobytes() if w == b"unforeseeable" else cuts.ids(" " + w.decode()) for w in spelt]
        assert got.astype("<u4").tobytes() == b"".join(want) + np.array([end], "<u4").tobytes()
        assert other == [w for w in spelt if w not in how.place]
    assert np.count_nonzero(codes & FIRST) == words.sum() == len(places) and words.tolist() == [4, 1, 5, 3]
