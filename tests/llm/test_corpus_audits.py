"""Source audit, benchmark passages and collocations against brute force.

All texts are made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import collocations, leak_index, repeated_spans, source_audit
from seatwise.llm.textscan import scan_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, term string, words string"  # names that clash with results


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["The", "of", "café", "naïve-ish", "(word)", "word,", "end.", "x2y", "日本", "a\x0bb", "No;", "mill", "stone", "wheel"]
    weight = np.arange(len(words), 0, -1.0)
    made = []
    for i in range(90):
        chosen = rng.choice(words, 80, p=weight / weight.sum()).tolist()
        for at in rng.integers(0, 80, 6):
            chosen[at:at + 1] = ["mill", "stone", "wheel"]
        made.append((i, " ".join(chosen), ["en", "de", None][i % 3], f"s{i % 7 % 4}"))
    made += [(100, None, "en", "s0"), (101, "", "fr", None), (102, " \t\n", "fr", "s1"), (103, "y" * 70000 + " word", "en", "s1"), made[0], made[1]]
    return made


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "t", "w") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sources_are_compared_on_all_kept_terms(documents, empty, rows):
    used, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded(text)))
        used[lang or "", source or ""] += terms
        having[lang or ""].update(terms.keys())
    expected = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= 10]
        sources = [s for g, s in used if g == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(used[lang, s]) for s in sources}
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(far(share[s][t], share[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(-far(share[s][t], whole[t]), t.encode()) for t in kept if used[lang, s][t] and share[s][t] > whole[t]]
            expected |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)}
            expected |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(marks)[:10], 1)}
    assert {tuple(r) for r in source_audit.compare_sources(documents).collect()} == expected
    assert source_audit.compare_sources(empty).count() == 0


def test_windows_of_one_frequent_word_are_dealt_to_all_segments():
    words = scan_words(pa.array([" ".join(f"w{i}" for i in range(200))])).hashes
    windows = np.array([[1, a, b, 0, 0] for a in range(2, 200) for b in (0, 5, 9)])
    sizes = np.bincount(collocations._dealt(words, windows, 8), minlength=8)
    assert sizes.sum() == len(windows) and sizes.max() < 2 * len(windows) / 8
    assert len(collocations._dealt(words, windows[:0], 8)) == 0


def test_collocations_match_plain_counting(documents, empty, rows):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= 100 and len(p) > 1}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored), 1)}
    assert any(" ".join(p) == "mill stone wheel" for f in counts.values() for p in f)
    assert expected and {tuple(r) for r in collocations.find_collocations(documents).collect()} == expected
    assert collocations.find_collocations(empty).count() == 0


def test_benchmark_windows_are_found_word_by_word(spark, documents, empty, rows):
    texts = {i: text for i, text, _, _ in rows}
    long = " ".join(re.findall(r"\S+", texts[5])[10:30])
    items = [("long", long.upper()), ("short", "mill STONE"), ("absent", "nothing like it in any of the texts here at all"), ("none", "..."),
             ("null", None), (None, long), ("short", "mill stone"),
             ("edited", " ".join(["changed" if i == 9 else w for i, w in enumerate(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(texts[8]))[:10])]))]
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, folded(text))
        for i in range(max(1, len(words) - 9)):
            if words and item:
                windows[tuple(words[i:i + 10])].add(item)
    found = leak_index.find_passages(documents, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        words, hit, expected = re.findall(pattern, folded(texts[r.row.doc_id])), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    expected |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(expected)), r.row.doc_id
        assert set(r["items"]) <= set(r.near_items)
    assert leak_index.find_passages(empty, spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert leak_index.find_passages(documents, spark.createDataFrame([], "item_id string, text string")).where("n_hit > 0").count() == 0


def test_what_grows_with_documents_is_not_broadcast(spark, documents, capsys):
    items = spark.createDataFrame([("short", "mill stone")], "item_id string, text string")
    leak_index.find_passages(documents, items).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "found_in" in line]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]


def test_repeated_runs_of_sentences_go_however_short(spark):
    rng = np.random.default_rng(8)
    sentences = [" ".join("".join(rng.choice(list("abcdeiou"), 6)) for _ in range(6)) + "." for _ in range(25)]
    texts = [[int(x) for x in rng.integers(0, 25, 12)] for _ in range(40)]
    texts += texts[:2]
    first, expected = set(), {}
    for i, text in enumerate(texts):
        runs = [tuple(text[k:k + 3]) for k in range(len(text) - 2)]
        gone = set()
        for k, run in enumerate(runs):
            if run in first:
                gone |= {k, k + 1, k + 2}
            first.add(run)
        expected[i] = " ".join(sentences[s] for k, s in enumerate(text) if k not in gone)
    made = spark.createDataFrame([(i, " ".join(sentences[s] for s in text)) for i, text in enumerate(texts)], "doc_id bigint, text string").repartition(5)
    # Runs of words are looked up as well, and can only add to what whole texts repeat.
    left = {r.row.doc_id: r.text.strip() for r in repeated_spans.drop_repeated_spans(made, shortest=0).collect()}
    assert left == expected
