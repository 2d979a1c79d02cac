"""Corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import time
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit.llm import (byte_repeats, contamination, fingerprints, infill, line_templates, mixing, near_duplicates,
                           passages, personal_data, quality, source_audit, token_files, url_rules)
from engagekit.llm.components import components
from oracle import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


def _texts() -> list[str | None]:
    """Made-up prose with copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [prose(rng.randint(30, 300)) for _ in range(25)]
    edited = [" ".join("x" if rng.random() < 0.02 else w for w in t.split(" ")) for t in base[:10]]
    shared = prose(60)
    return [*base, *base[:6], *edited, *[prose(20) + "\n" + shared + " " + prose(15) for _ in range(5)],
            None, "", " \n\t", "one", "One", "É é x  y", shared + " " + shared, prose(20_000)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "-", "-") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def _repeated(texts, split, size):
    """Units of each text, and whether a string of ``size`` units that also starts earlier covers them."""
    seen, out = set(), []
    for text in texts:
        units = split((text or "").encode())
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            window = tuple(units[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out.append((units, gone))
    return out


@pytest.mark.parametrize("most", [1, 4096])
def test_passages_equal_brute_force(docs, texts, monkeypatch, most):
    monkeypatch.setattr("engagekit.llm.repeats.MOST_PIECES", most)
    got = _rows(passages.remove_repeated_passages(docs))
    assert len(got) == len(texts)
    for i, (words, gone) in enumerate(_repeated(texts, bytes.split, 20)):
        row = got[i * 3]
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(gone))
        assert row["kept"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("most", [1, 4096])
def test_byte_strings_equal_brute_force(docs, texts, monkeypatch, most):
    monkeypatch.setattr("engagekit.llm.repeats.MOST_PIECES", most)
    got = _rows(byte_repeats.remove_repeated_strings(docs))
    for i, (data, gone) in enumerate(_repeated(texts, list, 100)):
        row = got[i * 3]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(gone))
        assert row["n_spans"] == sum(g and not b for g, b in zip(gone, [False, *gone]))
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone) if not g)


def test_suffix_automaton_finds_the_longest_known_ends():
    known, text = [b"a", b"b", b"a", b"c"], [b"b", b"a", b"c", b"a", b"b", b"x"]
    automaton = passages.SuffixAutomaton()
    automaton.add(known)
    assert list(automaton.matches(text)) == [1, 2, 3, 1, 2, 0]


def _shingles(text, n):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").encode().decode().replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, words):
    sets = [_shingles(t, words) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = _rows(near_duplicates.group_near_duplicates(docs, words))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i * 3: (len(s), group[i] * 3, group[i] == i) for i, s in enumerate(sets)}


def test_partners_among_many_pages_of_one_template(spark):
    # Made-up pages: any two share 78% of their words, each and its partner 82%.
    rng = random.Random(3)
    template = [f"t{i}" for i in range(1000)]
    rows = []
    for page in range(400):
        own = [f"p{page}w{i}" for i in range(141)]
        for copy in range(2):
            changed = [f"c{page}v{copy}w{i}" for i in range(112)]
            words = template + (own[:29] + changed)
            rng.shuffle(words)
            rows.append((2 * page + copy, " ".join(words)))
    got = _rows(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), words=1))
    assert {i: r["component_id"] for i, r in got.items()} == {i: i - i % 2 for i in got}


def test_rows_without_an_id_leave_near_duplicates_together(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text), (3, text), (4, text), (5, text + " more"), (None, text), (None, None)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in got if r["doc_id"]) == [(3, 3, True), (4, 3, False), (5, 3, False)]
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)] * 3


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(chain).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_leaks_are_found_despite_edits(spark):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a large jug of liquid"
    other = "nothing in this sentence resembles the passage that the benchmark asks about in any useful way at all"
    edited = passage.replace("quick", "quack").replace("lazy", "lzy").upper()
    rows = [(1, f"before {passage} after"), (2, f"before, {edited}! after"), (3, other), (4, None), (5, ""), (6, passage[:60])]
    got = _rows(contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(9, passage), (10, None), (11, "x")], "item_id long, text string")))
    assert {i: [tuple(x) for x in r["leaks"]] for i, r in got.items()} == {1: [(9, 0)], 2: [(9, 2)], 3: [], 4: [], 5: [], 6: []}


def test_leaks_are_found_in_any_case_and_accent_encoding(spark):
    passage = "L'élève préféré a répété : « où êtes-vous allés cet été, à l'école ou à la forêt ? » Straße, señor, año…"
    texts = [passage, passage.upper(), unicodedata.normalize("NFD", passage), passage.replace(" ", "\u00a0").replace("'", "’").replace("-", "–")]
    got = _rows(contamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame([(9, passage)], "item_id long, text string")))
    assert [[tuple(x) for x in got[i]["leaks"]] for i in range(4)] == [[(9, 0)]] * 4


def test_a_large_benchmark_is_searched_one_index_at_a_time(spark, monkeypatch):
    items = [(i, " ".join(f"{'abcdefgh'[i]}{k}{'xyz'[k % 3]}" for k in range(30))) for i in range(8)]
    rows = [(1, items[0][1] + " and " + items[5][1]), (2, items[3][1]), (2, "nothing"), (None, items[3][1]), (4, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, contamination.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    searched = contamination.find_leaks(docs, benchmark)
    assert sorted(map(str, searched.collect())) == whole
    assert "EvalPython" not in searched._jdf.queryExecution().toString()


def test_recurring_templates_keep_their_first_line(spark):
    line = "Page {} of the printed edition"
    rows = [(i, f"own line number {chr(97 + i) * 5} here\n" + line.format(i)) for i in range(6)] + [(7, None), (8, ""), (9, line.format(3))]
    got = _rows(line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0]["text"] == rows[0][1] and got[1]["text"] == "own line number bbbbb here"
    assert got[7]["text"] is None and got[8]["text"] == "" and got[9]["text"] == "" and got[9]["n_dropped"] == 1


def test_short_lines_go_by_documents_and_long_ones_from_the_second(spark):
    short, unspaced, long = "All rights reserved.", "版权所有未经许可不得转载本网站的任何内容", "this sentence was copied from one page to another"
    rows = [(i, "\n".join([f"{'abcdefg'[i] * 9}", short, "", "Yes." if i < 4 else "No.", str(i)] + [unspaced, long] * (i < 2))) for i in range(7)]
    got = _rows(line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0]["text"] == rows[0][1]
    assert got[1]["text"] == "bbbbbbbbb\n\nYes.\n1" and got[6]["text"] == "ggggggggg\n\nNo.\n6"


def test_fields_of_lines_with_very_long_words_are_masked_in_one_pass(spark):
    # Made-up lines: one word has a million letters.
    rows = [(i, f"{'ab' * 500_000} has {i} of x{i}y parts") for i in range(2)]
    begun = time.monotonic()
    got = _rows(line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0]["text"] == rows[0][1] and (got[1]["text"], got[1]["n_dropped"]) == ("", 1)
    assert time.monotonic() - begun < 60


def test_lines_that_differ_in_some_words_are_one_template(spark):
    # Made-up names and prose.
    names = ["".join(c) for c in zip("ABCDEFGHIJKL", "aeiouaeiouae", "lmnrstlmnrst")]
    prose = lambda i: " ".join(["We", "saw"] + [f"{names[i]}{'xyzvw'[k]}" for k in range(5)])
    rows = [(i, f"Posted by {name} in {name[::-1]}\n{prose(i)}") for i, name in enumerate(names)]
    got = _rows(line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["text"] for i in range(12)] == [rows[0][1]] + [prose(i) for i in range(1, 12)]


def test_mix_comes_near_its_targets(docs, texts):
    got = mixing.mix_sources(docs)
    assert got.count() == len(texts) and {"text", "score"} <= set(got.columns)
    assert got.where("taken > 2 * size OR taken != copies * size").count() == 0
    sources = got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
                                        F.max("size").alias("longest")).collect()
    assert sum(s["target"] for s in sources) == pytest.approx(1.5 * sum(s["size"] for s in sources))
    assert all(abs(s["taken"] - s["target"]) <= s["longest"] and s["target"] <= 2 * s["size"] for s in sources)
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(2)).collect()))


def test_longest_rule_decides(spark):
    urls = ["http://a.example.com/en/1", "https://WWW.Example.com/en/", "http://x.net/fr/?q", "http://x.net/frog", "http://com", "no address", None, "http://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_pages(pages, rules).collect()}
    assert got == {0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: ("net/fr/", "block"), 3: (None, "allow"),
                   4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("com/", "allow")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_verdicts_equal_a_comparison_with_every_rule(spark, folder):
    assert_same(url_rules.page_verdicts(spark, sf_dir(folder)), sf_dir(folder), url_rules.PAGE_VERDICTS_SQL)


def test_reliabilities_of_labelers_are_learned_from_their_votes():
    # Made-up votes: 30% of spans are true; labelers are right in 95%, 90%, 80% and 60% of cases.
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    votes = np.stack([np.where(rng.random(len(truth)) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.8, 0.6)], 1)
    patterns, which, count = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share = np.bincount(which.ravel(), weights=truth) / count
    learned = personal_data.reliabilities(patterns, count.astype(float))
    assert np.average(abs(learned - share), weights=count) < 0.03
    weights = personal_data.span_classifier(patterns, count.astype(float), learned)
    assert list(np.argsort(-weights[:4])) == [0, 1, 2, 3]


def test_personal_data_by_strict_patterns(spark):
    # Invented contact data.
    text = "é mail a.b@mail.example.com, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    got = _rows(personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")))
    spans = [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25,"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    places = [(kind, text.index(span), text.index(span) + len(span.rstrip(","))) for kind, span in spans]
    assert got[1]["strict"] == ",".join(f"{kind}:{start}:{end}" for kind, start, end in places)
    assert [got[1][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 1, 1]
    assert got[2]["spans"] == got[3]["spans"] == ""


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(80)) + "."
    rows = [(i, good() if i % 3 else good().replace(" ", "!! ").upper()) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(999, 1), (5, None)], "doc_id long, quality int")
    got = [r for r in quality.score_quality(docs, labels).collect()]
    assert len(got) == 302 and all(0 <= r["score"] <= 1 for r in got)
    held = [r["predicted"] == (r["doc_id"] % 3 > 0) for r in got if r["held_out"] and r["doc_id"] < 300]
    assert sum(held) >= 0.95 * len(held) > 0


def test_fingerprints_of_edited_copies(docs, texts):
    got = _rows(fingerprints.compare_with_edits(docs).withColumn("near", fingerprints.likeness(F.col("anchors"), F.col("edited_anchors"))))
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        half = len(text) // 2
        edited = text[:len(text) - half] + plain[(i + 1) % len(plain)][:half]
        assert hashlib.sha256(got[i * 3]["edited"].encode()).digest() == hashlib.sha256(edited.encode()).digest()
        assert got[i * 3]["near"] == 1 or edited != text
    assert 0.3 < sum(got[i * 3]["near"] for i in range(24)) / 24 < 0.7
    assert got[0]["anchors"] == got[25 * 3]["anchors"]


def test_short_and_often_edited_texts_have_telling_fingerprints(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    short = [text(f"t{k}l{n}w", n) for n in range(1, 30) for k in range(5)]
    long = text("w", 300)
    edited = " ".join("x" if i % 15 == 7 else w for i, w in enumerate(long.split(" ")))
    rows = spark.createDataFrame([(t, t) for t in short] + [(long, edited)], "text string, other string")
    got = rows.select("text", fingerprints.fingerprint(F.col("text")).alias("a"), fingerprints.fingerprint(F.col("other")).alias("b"))
    got = got.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert all(r["a"] for r in got) and len({tuple(r["a"]) for r in got}) == len(got)
    assert 0.4 < next(r["near"] for r in got if r["text"] == long) < 0.9


def _infill(doc_id, text):
    """The rearranged text, its form, number of lines and part lengths, by plain string work."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    one, two = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:one]), "".join(lines[one:two]), "".join(lines[two:])
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    if draws[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_infill_equals_plain_string_work_and_restores(spark, texts):
    rng = random.Random(5)
    odd = ["\n", "\n\n\n", "a\n", "a\nb", "<P> is a mark", "<P\nS>", "é\n漢字\n😀", "x<\nP>\n<", "\x00\n\x8a\n\u010a\n"]
    odd += ["".join(rng.choices("ab\né漢😀<", k=rng.randint(0, 60))) for _ in range(200)]
    rows = list(enumerate([*texts, *odd])) + [(None, "a\nb\nc"), (3, "the same id again\n")]
    docs = spark.createDataFrame([(i, t, "kept", "kept", 1) for i, t in rows], "doc_id long, text string, doc string, form string, n int").repartition(4)
    made = infill.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "doc", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert Counter((r["doc_id"], r["output"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) for r in got) == Counter(
        (i, *_infill(i, t or "")) for i, t in rows)
    assert all(r["restored"] == (r["text"] or "") for r in got)


def test_infill_leaves_the_asked_share_plain(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    forms = {r["form"]: r["count"] for r in infill.fill_in_middle(docs, percent=30, suffix_first_percent=100).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 500 < forms["spm"] < 700


def _audit(docs, min_docs=3, top=200):
    """Pair and term rows from whole counters, with Python's exact integers."""
    docs = [((lang or ""), (source or ""), [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for lang, source, text in docs]
    out = []
    for lang in {d[0] for d in docs}:
        spread = Counter(w for d in docs if d[0] == lang for w in set(d[2]))
        kept = [w for w, n in spread.items() if n >= min_docs]
        uses = {s: Counter(w for d in docs if d[:2] == (lang, s) for w in d[2]) for s in {d[1] for d in docs if d[0] == lang}}
        share = lambda count: [1 + 10**9 * (count[w] + 1) // (sum(count[k] for k in kept) + len(kept)) for w in kept] if kept else []
        shares, whole = {s: share(c) for s, c in uses.items()}, share(sum(uses.values(), Counter()))
        for s in uses:
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(shares[s], shares[o])), o) for o in uses if o != s]
            terms = [((p - q) ** 2 // q, w) for w, p, q in zip(kept, shares[s], whole) if uses[s][w] and p > q]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [5, 400_000])
def test_source_audit_equals_exact_counts(spark, texts, monkeypatch, block):
    # A small block writes many runs; workers see it through the function's own module.
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)
    rows = [("en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, t) for i, t in enumerate(texts[:-1])]
    rows += [("de", "alone", "ein Wort"), ("fr", "a", "Été été ÉTÉ x_y1z"), ("fr", "b", "Été y"), ("fr", "b", "Été z"), ("fr", "c", None), ("fr", "a", "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, uses int").repartition(5)
    runs = list(source_audit.sorted_runs(iter(docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).toArrow().to_batches())))
    assert (len(runs) > 10) == (block == 5)
    assert sorted(map(tuple, source_audit.audit_sources(docs).collect())) == _audit(rows)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encoded_apart_give_the_ids_of_whole_texts(tokenizer, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)
    rng = random.Random(6)
    odd = ["".join(rng.choices([" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "a", "B7", "'s", "é", "漢", "<|endoftext|>", "!"], k=rng.randint(0, 30)))
           for _ in range(3000)]
    plain = [t or "" for t in texts] + odd
    with open(tokenizer, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    got = [ids for start in range(0, len(plain), 100) for ids in encoder.ids(plain[start:start + 100])]
    want = Tokenizer.from_file(tokenizer).encode_batch(plain, add_special_tokens=False)
    assert encoder.by_word and got == [struct.pack(f"<{len(e.ids)}i", *e.ids) for e in want]


def test_words_are_encoded_once_whatever_marks_follow_them(tokenizer):
    from tokenizers import Tokenizer

    class Counting:
        """A tokenizer that counts the texts it is given."""

        def __init__(self):
            self.inner, self.given = Tokenizer.from_file(tokenizer), 0

        def encode_batch_fast(self, texts, **options):
            self.given += len(texts)
            return self.inner.encode_batch_fast(texts, **options)

    with open(tokenizer, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    encoder.tokenizer = Counting()
    stems = ["".join(random.Random(i).choices("abcdefgh", k=8)) for i in range(50)]
    texts = [" ".join([""] + [stem + mark for stem in stems]) for mark in ("", ".", ",", "!", "?", "***", "\nNext")]
    got = encoder.ids(texts[:4]) + encoder.ids(texts[4:])
    want = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert got == [struct.pack(f"<{len(e.ids)}i", *e.ids) for e in want]
    assert encoder.tokenizer.given <= len(stems) + 7


def test_token_files_hold_every_document_in_order(spark, docs, texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_tokens(docs, str(tmp_path / "run"), tokenizer)
    stored = token_files.read_tokens(spark, str(tmp_path / "run"))
    got = _rows(stored.withColumn("crc", token_files.ids_crc32("ids")))
    start, encode = 0, Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 2]
        row = got[i * 3]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["crc"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert [r["doc_id"] for r in stored.where("doc_id = 6").collect()] == [6]


def test_token_files_of_repeated_and_missing_ids(spark, tokenizer, tmp_path):
    rows = [(None, "b"), (5, "x y"), (5, "x y"), (5, None), (-1, "")]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / "run"), tokenizer, end_id=9)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "run")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, -1, 5, 5, 5] and all(r["ids"][-1] == 9 for r in got)
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(5)]
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_white_space_does_not_tell_lines_apart(spark):
    line = "this sentence was copied from one page to another"
    rows = [(1, line), (2, line + "\r"), (3, line.replace(" ", "  ", 2)), (4, "\t" + line.replace(" was ", "\twas "))]
    got = _rows(line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["text"] for i in range(1, 5)] == [line, "", "", ""]


def test_added_columns_take_the_place_of_columns_so_named(spark, tmp_path):
    line = "this sentence was copied from one page to another"
    docs = spark.createDataFrame([(1, line, "x", "x", "x"), (2, line, "x", "x", "x")], "doc_id long, text string, n_lines string, n_dropped string, leaks string")
    line_templates.drop_repeated_lines(docs).write.parquet(str(tmp_path / "lines"))
    benchmark = spark.createDataFrame([(7, line)], "item_id long, text string")
    assert [[tuple(x) for x in r["leaks"]] for r in contamination.find_leaks(docs, benchmark).collect()] == [[(7, 0)]] * 2


def test_pipeline_stages_keep_own_columns(spark, tmp_path):
    import corpus_pipeline

    line = "this sentence was copied from one page to another"
    spark.createDataFrame([(7, "another passage that the benchmark asks about")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"the first page\n{line}"), (2, f"the other page\n{line}"), (3, line), (4, "see another passage that the benchmark asks about here")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), f"own {i}", "own") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, n_lines string, leaks string")
    lines = corpus_pipeline.without_boilerplate(spark, docs, str(tmp_path))
    got = _rows(lines)
    assert lines.columns == docs.columns and set(got) == {1, 2, 4} and got[2]["text"] == "the other page"
    assert (got[2]["n_chars"], got[2]["n_lines"], got[2]["leaks"]) == (14, "own 2", "own")
    unseen = _rows(corpus_pipeline.unseen_benchmarks(spark, docs, str(tmp_path)))
    assert set(unseen) == {1, 2, 3} and unseen[1]["leaks"] == "own"
    once = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 10))
    assert set(_rows(corpus_pipeline.one_of_each(spark, once, str(tmp_path)))) == {1, 2, 3, 4}


def test_memory_of_the_passage_search_follows_the_hits():
    import tracemalloc

    import pyarrow as pa

    # Made-up passages that all share a few q-grams with every text.
    index = contamination.PassageIndex([(i, f"passage number {i * 7919} of the benchmark {i * 104729}") for i in range(5000)])
    texts = pa.array([f"text {i}: nothing in common" for i in range(20_000)] + ["passage number 7919 of the benchmark 104729"])
    tracemalloc.start()
    assert (20_000, 1, 0) in list(index.leaks(texts))
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


@pytest.mark.parametrize("job", [
    passages.remove_repeated_passages, byte_repeats.remove_repeated_strings, near_duplicates.group_near_duplicates, mixing.mix_sources,
    line_templates.drop_repeated_lines, personal_data.find_personal_data, fingerprints.compare_with_edits,
    infill.fill_in_middle, source_audit.audit_sources])
def test_an_empty_table_gives_no_rows(docs, job):
    assert job(docs.where("false")).count() == 0
