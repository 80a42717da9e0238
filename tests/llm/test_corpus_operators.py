"""The corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.llm import fitting, near, packing, secrets
from spokes.llm.attention import CLASSES, first_weights
from spokes.llm.decontaminate import find_passages
from spokes.llm.fixity import archive_records, audit
from spokes.llm.language import fit_language_model, in_known_languages, label_languages
from spokes.llm.pseudonyms import pseudonymize
from spokes.llm.quality import judge, rule_statistics
from spokes.llm.repeats import remove_repeats
from spokes.llm.scoring import score_texts
from spokes.llm.subwords import Subwords

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())])
SYLLABLES = {"aa": "ka lo mi ru ta".split(), "bb": "sch ung ein ver zig".split()}
# Null, empty, blank, one word, a non-Latin text, a very long word; one repeated row.
ODD = [None, "", " \n\t", "x", "Привет мир", "z" * 300_000, "x"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = [(i, made_up(rng, "ab"[i % 2] * 2, rng.randint(20, 150)), "ab"[i % 2] * 2) for i in range(60)]
    copies = []
    for i in range(60, 90):  # near and exact copies, some of the copies of others
        text = rng.choice(out + copies)[1].split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = "changed"
        copies.append((i, " ".join(text), None))
    odd = [(90 + i, text, None) for i, text in enumerate(ODD)]
    return out + copies + odd + [odd[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    sets = {}
    for i, text, _ in rows:
        w = words((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near.near_duplicates(none).count() == 0


def test_similar_pairs_are_rarely_dropped():
    rng = np.random.default_rng(0)
    limits = near.match_limits(80)
    matches = (rng.random((100_000, near.BANDS * near.BAND_ROWS)) < 0.8).cumsum(1)[:, near.BATCH - 1::near.BATCH]
    assert (matches < np.array(limits)).any(1).mean() < 0.001


def test_repeated_passages_equal_all_windows(docs, rows, none):
    first, want = {}, {}
    texts = defaultdict(list)
    for i, text, _ in rows:
        texts[i].append(words(text))
    for i in sorted(texts):
        for w in texts[i]:
            for k in range(len(w) - 49):
                first.setdefault(tuple(w[k:k + 50]), i)
    for i, copies in texts.items():
        w, gone = copies[0], set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    assert remove_repeats(none).count() == 0


def test_benchmark_passages_with_edits(spark, docs, none):
    rng = random.Random(1)
    items = [(i, made_up(rng, "aa", 20 + i)) for i in range(8)] + [(8, None), (9, "too short")]
    planted = []
    for i, text in items[:8]:
        edited = text.upper().split()
        for k in range(i % 4):
            edited[3 + 5 * k] = "other"
        planted.append((1000 + i, " ".join(["before", *edited, "after"]), None))
    items = spark.createDataFrame(items, "item_id int, text string")
    found = find_passages(docs.union(spark.createDataFrame(planted, DOCS)), items)
    got = {(r.doc_id, r.item, r.edits) for r in found.select("doc_id", F.inline("passages")).collect()}
    assert got == {(1000 + i, str(i), i % 4) for i in range(8)}
    assert find_passages(none, items).count() == 0
    assert find_passages(docs, items.limit(0)).where("size(passages) > 0").count() == 0


def test_benchmark_passages_with_edits_at_the_start(spark):
    rng = random.Random(5)
    texts = [made_up(rng, "aa", 40).split() for _ in range(12)]
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "item_id int, text string")
    edited = {0: lambda w: ["other"] * 8 + w[8:], 100: lambda w: w[8:],  # the first fifth replaced, removed
              200: lambda w: ["other" if k in range(1, 16, 2) else x for k, x in enumerate(w)]}
    rows = [(kind + i, " ".join(["before"] * 9 + edit(w) + ["after"] * 9), None) for kind, edit in edited.items() for i, w in enumerate(texts)]
    found = find_passages(spark.createDataFrame(rows, DOCS), items).select("doc_id", F.inline("passages")).collect()
    assert {(r.doc_id, r.item, r.edits) for r in found} == {(kind + i, str(i), 8) for kind in edited for i in range(12)}
    assert {r.first_word for r in found if r.doc_id < 100 or r.doc_id >= 200} == {9}


def test_languages_of_texts_and_spans(spark, docs, rows, none):
    model = fit_language_model(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert all(got[i].language == lang for i, _, lang in rows[:60])
    assert [got[90 + i].language for i in range(3)] == ["und"] * 3
    assert got[94].language_share == 0 and got[94].language_spans[0].language == "und"
    rng = random.Random(2)
    mixed = spark.createDataFrame([(1, made_up(rng, "aa", 60) + " " + made_up(rng, "bb", 40), None)], DOCS)
    spans = label_languages(mixed, model).first().language_spans
    assert [s.language for s in spans] == ["aa", "bb"] and abs(spans[0].words - 60) <= 1
    assert label_languages(none, fit_language_model(none)).count() == 0
    assert {r.language for r in label_languages(docs, fit_language_model(none)).collect()} <= {"und"}


def test_known_languages_by_share_of_words(spark, docs):
    foreign = [(700, "Привет мир " * 50 + "kalomi", None), (701, "kalomi ruta " * 50 + "Привет", None), (702, "12 34", None), (703, None, None)]
    rows = spark.createDataFrame(foreign, DOCS)
    kept = {r.doc_id for r in in_known_languages(docs.where("doc_id < 60").union(rows)).collect()}
    assert kept == {*range(60), 701}
    assert {r.doc_id for r in in_known_languages(rows).collect()} == {700, 701}  # no labels


def test_rule_statistics_and_verdicts(spark, docs, rows, none):
    junk = [(500 + i, " ".join(w + "###" for w in made_up(random.Random(i), "aa", 60).split()), None) for i in range(20)]
    stats = rule_statistics(docs.union(spark.createDataFrame(junk, DOCS)))
    for r in stats.collect():
        text = dict((i, t) for i, t, _ in rows + junk)[r.doc_id]
        w = words(text)
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)] + [(500 + i, 0) for i in range(10)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge(stats, labels).collect()}
    assert not any(kept[510 + i] for i in range(10)) and sum(kept[i] for i in range(60)) >= 55
    assert judge(rule_statistics(none), labels).count() == 0


def test_secrets_and_ledger(spark, scratch):
    # The credentials are invented.
    text = 'ünder token = "abcdef123" AKIA' + "Q" * 16 + " " + "0f" * 12 + " password: x"
    rows = [(1, text), (2, text), (3, None), (4, "")]
    docs, ledger = spark.createDataFrame(rows, "doc_id int, text string"), scratch + "/ledger"
    for _ in range(2):  # the second run finds everything in the ledger
        scanned = secrets.scan_versions(docs, ledger)
        got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secret_spans] for r in scanned.collect()}
        assert got[1] == got[2] == [("assign", 'token = "abcdef123'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
        assert got[3] == got[4] == [] and spark.read.parquet(ledger).count() == 2
    clean = {r.doc_id: r.text for r in secrets.redact(scanned).collect()}
    assert clean[1] == 'ünder [secret]" [secret] [secret] password: x' and clean[3] is None


def test_findings_of_a_changed_rule_are_dropped(spark, scratch):
    # The credential is invented, and so is the earlier rule that found something else in it.
    text, ledger = "see " + "0f" * 12, scratch + "/ledger"
    rules = [secrets.rule_version(kind) for kind in secrets.RULES if kind != "hex"] + ["hex-earlier"]
    blob = hashlib.sha256(text.encode()).hexdigest()
    spark.createDataFrame([(blob, rules, [("hex", 0, 3)])], secrets.LEDGER).write.parquet(ledger)
    found = secrets.scan_versions(spark.createDataFrame([(1, text)], "doc_id int, text string"), ledger).first().secret_spans
    assert [(s.kind, s.start, s.end) for s in found] == [("hex", 4, 28)]


def test_packing_places_every_token(docs, rows, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(packing.pack(docs).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text, _ in rows[:94]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for r in (r for r in pieces if r.doc_id == i):
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    filled = defaultdict(list)
    for r in pieces:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert len(filled) <= 1.02 * sum(r.length for r in pieces) / packing.SEQUENCE_TOKENS + 1
    assert packing.pack(none).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers and addresses are invented.
    rows = [(1, "card 4111111111111111, +1 (234) 555-0000 on 2024-02-29"), (2, "4111111111111111 a.b@mail.example 10.1.2.3"), (3, None)]
    got = {r.doc_id: r.text for r in pseudonymize(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    card = re.fullmatch(r"card (\d{16}), \+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d", got[1])[1]
    assert card != "4111111111111111" and got[2].startswith(card) and got[3] is None
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    assert re.fullmatch(r"\d+ [0-9a-f]{12}@mail\.example \d+\.\d+\.\d+\.\d+", got[2])
    numbers = spark.range(1000).select("id", F.lpad(F.col("id").cast("string"), 13, "0").alias("text"))
    moved = pseudonymize(numbers, "key")
    assert moved.select("text").distinct().count() == 1000 and moved.where("n_replaced = 1").count() == 100


def test_only_valid_numbers_and_dates_are_personal(spark):
    # Numbers are invented.
    clean = ["order 4111111111111112 of 2023-02-31", "version 1.2.3.4.5, 12345-678", "", "sum 1234 5678"]
    personal = ["call (555) 010-9999 now", "555-010-9999", "4111 1111 1111 1111"]
    rows = spark.createDataFrame(list(enumerate(clean + personal)), "doc_id int, text string")
    got = [(r.text, r.n_replaced) for r in pseudonymize(rows, "key").orderBy("doc_id").collect()]
    assert got[:4] == [(text, 0) for text in clean]
    for text, (new, n) in zip(personal, got[4:]):
        assert n == 1 and new != text and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", text)


def test_fixity_audit_finds_only_damage(spark):
    pages = spark.createDataFrame([(i, f"http://example.test/{i}", f"<p>{i}</p>" * 9) for i in range(3000)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = archive_records(pages).cache()
    damaged = records.withColumn("record", F.when(F.col("page_id").isin(7, 1234), F.encode(F.lit("broken"), "utf-8")).otherwise(F.col("record")))
    found = audit(records, damaged).join(records, ["archive", "offset"]).collect()
    assert {r.page_id for r in found} == {7, 1234} and {r.state for r in found} == {"changed"}
    assert audit(records, records).count() == 0
    assert [r.state for r in audit(records, records.where("page_id is null or page_id <> 2999 or archive < 0")).collect()].count("missing") == 1


def test_text_scores(docs, rows, none):
    learn = F.col("doc_id") % 7 != 2
    counts = Counter()
    for i, text, _ in rows:
        if i % 7 != 2:
            counts.update([*words((text or "").lower()), None])
    total = sum(counts.values())
    for r in score_texts(docs, learn).collect():
        tokens = [*words((dict((i, t) for i, t, _ in rows)[r.doc_id] or "").lower()), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0
    assert score_texts(none, learn).count() == 0


@pytest.mark.parametrize("task_windows", [100_000, 500])  # one task, several tasks and rounds
def test_every_text_teaches_the_model(spark, monkeypatch, task_windows):
    monkeypatch.setattr(fitting, "TASK_WINDOWS", task_windows)
    fast = Subwords(os.environ["TOKENIZER_DIR"]).cuts.fast
    plain = [i for i in range(fast.n_vocab - 1) if re.fullmatch(b" [a-z]{4,}", fast.decode_single_token_bytes(i))][:2000]
    rng = random.Random(6)  # what follows a word cannot be foreseen, so each text has something to teach
    texts = spark.createDataFrame([(fast.decode([i]) + rng.choice(["", " 7", " a", "!", "?"]),) for i in plain], "text string").repartition(4)
    model = fitting.fit_attention(texts, os.environ["TOKENIZER_DIR"])
    moved = (model.weights["subword"] != first_weights(fast.n_vocab)["subword"]).any(1)
    assert len(plain) == 2000 and moved[plain].all() and np.isfinite(model.weights["out"]).all()
    assert (model.kind[plain] < CLASSES // 2).all()  # they all begin words
