"""Text operators against plain per-row versions of what they compute."""

import collections
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgelytics.llm import edits, language, repeated_text, repetition, similar_documents, token_files, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, odd white space, symbols, nulls and very long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, base = prose(60), prose(120)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", " \n\t ", "one", "one", "Two words", "a b c", base, base, " ".join(near), base.upper()]
    texts += [prose(30) + " " + passage + " " + prose(30), passage + "\n" + prose(20), prose(5) + "\n" + passage]
    texts += ["same line here\n" * 9 + "end", "# * $ % & | < >" * 3, "x" * 900, prose(9000), "a\x1cb <|endoftext|> İ Σς"]
    return texts + [prose(rng.randint(1, 80)) for _ in range(20)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3 % 101, t, "xx", "s", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_equals_a_plain_count(documents, empty):
    found = collections.Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in repetition.repetition_measures(documents).collect()
    )
    expected = collections.Counter()
    for row in documents.collect():
        text = row.text or ""
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[row.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)] += 1
    assert found == expected
    assert repetition.judge_repetition(repetition.repetition_measures(empty)).count() == 0


def test_repeated_characters_equal_a_plain_count(documents):
    """Characters of words in runs, and in lines, that the text had before."""
    texts = documents.dropDuplicates(["doc_id"])
    for row in repetition.repetition_measures(texts).join(texts, "doc_id").collect():
        words = WORD.findall(row.text or "")
        for n in repetition.RUN_LIMITS:
            seen, inside = set(), set()
            for i in range(len(words) - n + 1):
                run = tuple(words[i : i + n])
                inside |= set(range(i, i + n)) if run in seen else set()
                seen.add(run)
            assert row[f"run_{n}"] == sum(len(words[i]) for i in inside)
        seen, repeated = set(), 0
        for line in (row.text or "").split("\n"):
            repeated += sum(map(len, WORD.findall(line))) if line in seen else 0
            seen.add(line)
        assert row.line_chars == repeated


def test_repetitive_text_is_not_kept(spark):
    prose = " ".join(f"word{i}" for i in range(200))
    rows = spark.createDataFrame([(1, prose), (2, "again and again we say it " * 20), (3, "short")], "doc_id long, text string")
    judged = repetition.judge_repetition(repetition.repetition_measures(rows)).collect()
    assert {r.doc_id: r.kept for r in judged} == {1: True, 2: False, 3: False}


def test_token_file_round_trip(spark, documents, empty, tmp_root):
    path = tokens.default_tokenizer()
    token_files.write_token_file(documents, f"{tmp_root}/ids", path, end_id=2)
    found = token_files.read_documents(spark, f"{tmp_root}/ids").orderBy("start").collect()
    encoder = tokens.word_encoder(path).tokenizer
    ids = {r.doc_id: [*encoder.encode(r.text or "", add_special_tokens=False).ids, 2] for r in documents.collect()}
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in documents.collect())
    start = 0
    for row in found:
        raw = np.array(ids[row.doc_id], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(raw) // 4, zlib.crc32(raw))
        start += row.n_tokens
    some = token_files.document_ids(spark, f"{tmp_root}/ids", [21, 51])
    assert {k: v.tolist() for k, v in some.items()} == {k: ids[k] for k in (21, 51)}
    token_files.write_token_file(empty, f"{tmp_root}/none", path, end_id=2)
    assert token_files.read_documents(spark, f"{tmp_root}/none").count() == 0


def test_encoder_equals_the_tokenizer_on_odd_letters():
    """Only where a text holds a sigma, a special token's start or uncomposed characters does case matter."""
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    odd = [a + b + c for a in ("Σ ", "<| ", "e\u0301 ") for b in ("İ", "Iİ", "ǅ", "ß", "Ω", "x") for c in (",", ".", "")]
    ids, counts = encoder.encode(odd)
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_marks_and_words_are_encoded_once():
    """"tree", "tree," and "tree!!" need the word only once, and every text keeps the tokenizer's ids."""
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    encoder.encode(["Tree tree, tree!! tree?"])
    assert set(encoder.numbers) == {"tree", ",", "!!", "?"}
    parts = ["it's", "'s!", "x5,6.", "_.", ").!", "é,è", "ß;", "²:", "ªb", "a豈", "日本,", "don't?!", "$$$", "a.b", "ŉ", "<|", "İ."]
    texts = [f"{a}{between}{b}" for a in parts for b in parts for between in ("", " ")] + ["", None]
    ids, counts = encoder.encode(texts)
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_training_texts_count_once(spark):
    rows = [("copied text", "xx")] * 500 + [(f"text {i}", "xx") for i in range(30)] + [("text", f"l{i}") for i in range(40)]
    chosen = language.training_sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect()
    assert len(chosen) == len(set(chosen)) == 71 and len({r.lang for r in chosen}) == 41


@pytest.mark.parametrize("width", [1, 5, 8, 13, 16, 17, 31])
def test_packed_ids_can_be_read_from_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack(packed, width, 37, 900) == ids[37:937]).all()


def test_edited_counts_equal_full_counts(documents):
    path, rng = tokens.default_tokenizer(), random.Random(3)

    def some_edits(text):
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 8)))
        pairs = zip(cuts[::2], cuts[1::2], strict=False)
        return [{"start": a, "stop": b, "replacement": rng.choice([None, "", " ", "new words, here", "x"])} for a, b in pairs]

    counted = edits.with_count_trees(documents.select("doc_id", "text"), path).collect()
    encoder = tokens.word_encoder(path)
    for row in counted:
        tree = np.array(row.count_tree)
        whole = len(encoder.tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        assert tree[1] == whole
        text, ends = row.text or "", row.segment_ends
        for _ in range(4 if text else 0):
            changes = some_edits(text)
            expected, at = "", 0
            for e in changes:
                expected, at = expected + text[at : e["start"]] + (e["replacement"] or ""), e["stop"]
            expected += text[at:]
            text, ends, _ = edits.apply_edits(encoder, text, ends, tree, changes)
            assert text == expected
            assert tree[1] == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("most", [5000, 6, 1])
def test_repeated_text_equals_a_plain_search(documents, empty, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", most)
    found = repeated_text.remove_repeated_text(documents.select("doc_id", "text")).collect()
    texts = {(r.doc_id, i): (r.text or "").encode() for i, r in enumerate(documents.collect())}
    seen = collections.Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    expected = collections.Counter()
    for (doc, _), text in texts.items():
        gone = set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        runs = sum(i - 1 not in gone for i in gone)
        expected[doc, len(text), len(gone), runs, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    assert sum(k[2] for k in expected) > 0
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert repeated_text.remove_repeated_text(empty, as_text=True).count() == 0


def test_no_suffix_array_grows_with_a_shared_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", 20, raising=False)
    rng = random.Random(11)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    around = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(200)]
    docs = spark.createDataFrame([(i, a[:150] + passage + a[150:]) for i, a in enumerate(around)], "doc_id long, text string")
    largest = []
    search = repeated_text.find_repeats

    def watched(candidates, length):
        largest.append(candidates.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0)
        return search(candidates, length)

    monkeypatch.setattr(repeated_text, "find_repeats", watched)
    found = repeated_text.remove_repeated_text(docs).collect()
    assert max(largest) <= 20
    assert all(r.n_spans == 1 and 300 <= r.n_removed < 310 for r in found)


def test_maximal_repeats_list_all_places():
    text = "xabcyabczabq"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    prefixes = [next(k for k in range(99) if text[a : a + k + 1] != text[b : b + k + 1]) for a, b in zip(order, order[1:])]
    before = [ord(text[i - 1]) if i else -1 for i in order]
    groups = {text[order[a] :][:n]: sorted(order[a : b + 1]) for n, a, b in repeated_text.maximal_repeats(prefixes, before, 2)}
    assert groups == {"abc": [1, 5], "ab": [1, 5, 9]}


def classes_by_all_pairs(texts, n, percent):
    """Set size and smallest reachable id per document, from every pair."""
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall((text or "").encode().translate(lower).decode())
        whole = {tuple(words)} if words else set()
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or whole
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similarity_classes_equal_all_pairs(documents, empty, n, percent):
    found = similar_documents.similarity_classes(documents, n, percent)
    assert found.count() == documents.count()
    expected = classes_by_all_pairs([(r.doc_id, r.text) for r in documents.collect()], n, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert similar_documents.similarity_classes(empty, n, percent).count() == 0


def test_crowds_of_near_copies_keep_their_links(spark):
    """Made-up copies with more and more changed words lie on both sides of the limit, as do short texts with a common line."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(260):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", f"own{i}"])
        texts.append(" ".join(words))
    line = " ".join(f"line{i}" for i in range(30))
    texts += [f"{line} " + " ".join(f"t{rng.randrange(40)}" for _ in range(rng.randint(0, 9))) for _ in range(200)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = similar_documents.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    expected = classes_by_all_pairs(rows, 4, 85)
    assert len({c for _, c in expected.values()}) > 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "and", "tion", "er"], "bb": ["ung", "sch", "ein", "für", "ich"]}
    rows = []
    for i in range(240):
        lang = rng.choice(list(parts))
        text = " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(rng.randint(5, 60)))
        rows.append((i, text, lang, "s", None))
    rows += [(900, None, "aa", "s", None), (901, "123 !?", None, None, None), (902, "", "bb", "s", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_on_documents(documents)
    held_out = language.predict_languages(documents, model).where(language.is_held_out(F.col("doc_id"))).collect()
    known = [r for r in held_out if r.doc_id < 900]
    assert len(known) > 30 and all(r.lang == r.lang_pred for r in known)
    odd = language.predict_languages(documents.where("doc_id >= 900"), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language.fit_on_documents(empty) is None
    assert language.predict_languages(documents, None).where("lang_pred != 'und'").count() == 0


def test_texts_reach_python_a_few_megabytes_at_a_time(spark):
    from edgelytics.session import BATCH_CONF

    before = spark.conf.get(BATCH_CONF, None)
    spark.conf.unset(BATCH_CONF)
    try:
        docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text").coalesce(1)
        similar_documents.similarity_classes(docs.limit(2))

        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

        assert docs.mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0] < 4_000_000
        # A size that the session has chosen stays.
        spark.conf.set(BATCH_CONF, "8m")
        similar_documents.similarity_classes(docs.limit(2))
        assert spark.conf.get(BATCH_CONF) == "8m"
    finally:
        spark.conf.unset(BATCH_CONF) if before is None else spark.conf.set(BATCH_CONF, before)
