"""Text operators against brute force, exact round trips and odd rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import (
    bloom_lm, licences, merge_pieces, minmax_dedup, packing, quality_model, quality_rules, repeated_spans, textscan,
    token_files,
)
from seatwise.llm.mixing_coder import decode_block, encode_block

SCHEMA = "doc_id bigint, text string, kept string, n_words int"  # two columns whose names clash with results
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(seed, words=120):
    """Invented text; every line has its own words."""
    rng = np.random.default_rng(seed)
    said = ["".join(rng.choice(list("abcdeiou"), 5)) + "." * (i % 9 == 8) for i in range(words)]
    return "\n".join(" ".join(said[i:i + 40]) for i in range(0, words, 40))


@pytest.fixture(scope="module")
def texts():
    a = prose(1)
    near = a.split()
    near[60] = "changed"
    return {
        1: a, 2: a, 3: " ".join(near).upper(), 4: prose(2), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "ONE two",
        10: "x" * 9000 + " é 日本語 🙂 don't <|endoftext|>  a\x0bb", 11: "the of and " * 700, 12: prose(3, 9000),
        13: prose(4) + "\n" + prose(2), None: "no id here",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "mine", 7) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def folded_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}


def test_packing_places_every_id_once(documents, empty, ids):
    pieces = packing.pack_documents(documents, TOKENIZER).collect()
    places, found = {}, Counter()
    for p in pieces:
        assert bytes(p.ids) == ids[p.doc_id][p.start:p.start + p.length].tobytes() and p.doc_tokens == len(ids[p.doc_id])
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
        found[p.doc_id] += p.length
    assert found == {i: len(x) for i, x in ids.items()}
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 2048
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_windows_come_closest_to_capacity():
    available = np.bincount([60, 50, 45, 40, 35, 30, 20, 10, 10], minlength=101)
    windows = list(packing.fill_windows(available, 100))
    assert [sum(n * k for n, k in used.items()) for used, _ in windows] == [100, 100, 100]
    assert sum(k * times for used, times in windows for k in used.values()) == 9


def test_token_files_round_trip(spark, documents, empty, ids, tmp_path):
    token_files.write_token_files(documents, TOKENIZER, str(tmp_path / "a"))
    start = 0
    rows = by_id(token_files.read_token_files(spark, str(tmp_path / "a")))
    for i in sorted(ids, key=lambda i: (i is not None, i)):
        assert (rows[i].start, bytes(rows[i].ids)) == (start, ids[i].tobytes())
        start += len(ids[i])
    token_files.write_token_files(empty, TOKENIZER, str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_damaged_blocks_are_noticed():
    values = np.random.default_rng(0).integers(0, 900, 5000)
    block = encode_block(values)
    assert (decode_block(block) == values).all()
    with pytest.raises(ValueError):
        decode_block(block[:-40] + bytes(40))


def test_rules_match_plain_counting(documents, empty, texts):
    rows = by_id(quality_rules.judge(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert rows[i][1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), repeated, len(words) < 50 or 2 * repeated > len(words)), i
    assert quality_rules.keep_good(documents).columns == documents.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_prose_in_other_scripts_passes(spark):
    # Invented words of each alphabet between real frequent ones.
    def text(letters, frequent):
        rng = np.random.default_rng(4)
        return " ".join("".join(rng.choice(list(letters), 6)) if i % 5 else frequent[i // 5 % 2] for i in range(80)) + "."

    rows = [(1, text("абвгдежз", ("и", "что"))), (2, text("αβγδεζηθ", ("και", "που"))), (3, text("абвгдежз", ("ааа", "ббб")))]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_near_duplicates_match_brute_force(documents, empty, texts):
    sets = {}
    for i, text in texts.items():
        w = folded_words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    rows = by_id(minmax_dedup.near_duplicates(documents))
    assert all(rows[i].n_shingles == len(s) for i, s in sets.items())
    for i in set(texts) - {None}:
        linked = [j for j in sorted(set(texts) - {None})
                  if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
        assert rows[i].component_id == min(linked, default=i) and rows[i].kept == (rows[i].component_id == i)
    assert minmax_dedup.near_duplicates(empty).count() == 0


def test_repeated_passages_stay_only_once(documents, empty, texts):
    rows = {r.row.doc_id: r for r in repeated_spans.drop_repeated_spans(documents).collect()}
    assert rows[1].text == texts[1] and rows[2].text == "" and rows[2].removed_words == 120
    assert rows[13].text.strip() == prose(4) and rows[4].text == texts[4]
    assert all(rows[i].text == texts[i] for i in (5, 6, 7, 8, 10, None))
    assert repeated_spans.drop_repeated_spans(empty).count() == 0


def test_passages_are_found_behind_any_lead_in(spark):
    plain = [prose(20 + i, 51).replace(".", "").split() for i in range(40)]  # no full stops
    leads = [prose(90 + i, i + 1).replace(".", "").split() for i in range(40)]
    rows = [(i, " ".join(words)) for i, words in enumerate(plain)]
    rows += [(100 + i, " ".join(leads[i] + words + ["after", "it"])) for i, words in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.row.doc_id: r for r in repeated_spans.drop_repeated_spans(table).collect()}
    for i, lead in enumerate(leads):
        left = found[100 + i].text.split()
        assert found[i].text == rows[i][1]
        assert 30 <= found[100 + i].removed_words <= 51 and left[:i + 1] == lead and left[-2:] == ["after", "it"]


def test_pieces_match_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    encoded = documents.select("doc_id", merge_pieces.encode_pieces(F.col("text"), PIECES).alias("ids"))
    rows = by_id(encoded.withColumn("decoded", merge_pieces.decode_pieces(F.col("ids"), PIECES)))
    both = documents.select("doc_id", merge_pieces.round_trip(F.col("text"), PIECES).alias("pieces")).select("doc_id", "pieces.*")
    assert by_id(both) == rows
    for i, text in texts.items():
        want = library.encode(text or "", add_eos=True)
        assert rows[i].ids == want and rows[i].decoded == library.decode(want)


def test_agenda_alone_matches_the_library():
    vocabulary = merge_pieces.MergeVocabulary(PIECES)
    for word in (" the", "  spaced", " Donaudampfschiff", " 🙂x", " aaaaaaaaaaaa", "▁▁a"):
        assert vocabulary.encode_word(word) == vocabulary.library.encode("\n" + word)[2:]


def test_language_model_base_and_pairs(documents, empty, texts):
    training = F.col("doc_id") != 2
    words = {i: folded_words(t) + [None] for i, t in texts.items()}
    counts = Counter(w for i, x in words.items() if i != 2 for w in x)
    n, v = sum(counts.values()), len(counts)
    rows = by_id(bloom_lm.score_texts(documents, training))
    for i, x in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in x)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            i == 2, len(x), sum(counts[w] > 0 for w in x), n)
        assert rows[i].base_score == pytest.approx(base)
    assert rows[2].score > rows[2].base_score  # its word pairs were seen in another document
    assert bloom_lm.score_texts(empty, training).count() == 0


@pytest.mark.parametrize("limit", [bloom_lm.FILTER_BYTES, 256])
def test_probabilities_of_all_short_texts_add_up_to_one_at_most(spark, monkeypatch, limit):
    monkeypatch.setattr(bloom_lm, "FILTER_BYTES", limit)
    sent, broadcast = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: sent.append(value.bits.nbytes) or broadcast(value))
    learned = ["a b", "a b", "a c", "a c", "b", "b", "c", "c a", "c a", "c a", "", "b b b"] * 200
    words = ["a", "b", "c", "never"]
    asked = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    rows = list(enumerate([*asked, *learned]))
    scored = bloom_lm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= len(asked))
    found = scored.collect()
    assert sum(10 ** r.score for r in found if r.held_out) <= 1
    usual = [r for r in found if not r.held_out]
    assert sum(r.score for r in usual) > sum(r.base_score for r in usual)
    assert max(sent) <= limit and (len(sent) > 1) == (limit == 256)


def test_short_texts_take_little_memory(monkeypatch):
    """Every Python worker keeps its own tables, so they follow the texts it reads."""
    monkeypatch.setattr(textscan, "_powers", {})
    textscan.scan_words(pa.array(["a few words"]))
    assert sum(table.nbytes for table in textscan._powers.values()) <= 4 << 20


def test_quality_model_learns_from_held_in_rows(spark, documents):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace(" ", " *** "), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality_model.fit(table, table.where("doc_id < 300").select("doc_id", "label"))
    scored = table.where("doc_id >= 300").select("label", quality_model.quality(model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 98
    odd = documents.select(quality_model.quality(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    untaught = quality_model.fit(table, table.where("false").select("doc_id", "label"))
    assert table.limit(1).select(quality_model.quality(untaught, F.col("text"))).first()[0] == pytest.approx(0.5, abs=0.1)


def test_licences_are_found_and_inherited(spark):
    notice = dict(licences.NOTICES)
    rows = [
        (1, "LICENSE", notice["MIT"]), (2, "a/x.txt", prose(1)), (3, "a/b/COPYING", prose(5) + "\n" + notice["GPL-3.0"]),
        (4, "a/b/c/y.txt", None), (5, "a/b/z.txt", prose(2) + "\n" + notice["CC-BY-NC-4.0"]), (6, None, prose(3)),
    ]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, path string, text string")))
    assert {i: (r.licence, r.inherited_from) for i, r in found.items()} == {
        1: ("MIT", None), 2: ("MIT", ""), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/b"), 5: ("CC-BY-NC-4.0", None), 6: (None, None)}


def test_real_licence_wording_is_found(spark):
    full = dict(licences.full_texts())
    holder = "Copyright (c) 2019 Some Holder and others\n\n"  # made up for the test
    apache = dict(licences.HEADERS)["Apache-2.0"].split()
    header = "\n".join(" * " + " ".join(apache[i:i + 9]) for i in range(0, len(apache), 9))
    rows = [(i, f"{name}/LICENSE", holder + text) for i, (name, text) in enumerate(full.items())]
    rows += [(100 + i, f"{name}/src/a.c", "int a;") for i, name in enumerate(full)]
    rows += [(200, "x/b.c", f"/*\n * {holder}{header}\n */\nint b;"), (201, "x/c.py", "# SPDX-License-Identifier: MIT\nc = 1"),
             (202, "x/d.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n"), (203, "x/LICENSE", prose(6))]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, path string, text string")))
    for i, name in enumerate(full):
        assert found[i].licence == name and found[100 + i].licence == name and found[100 + i].inherited_from == name
    assert [found[i].licence for i in range(200, 204)] == ["Apache-2.0", "MIT", "MIT OR Apache-2.0", None]


def test_unknown_terms_end_the_search_and_quoted_tags_do_not_count(spark):
    notice = dict(licences.NOTICES)["MIT"]
    closed = "All use needs a signed contract with the owner."  # made up for the test
    rows = [
        (1, "LICENSE", notice), (2, "vendor/LICENSE", closed), (3, "vendor/src/a.c", "int a;"), (4, "b/c.c", "int b;"),
        (5, "b/NOTICE", "Made by many hands."), (6, "vendor/COPYING.ok", None), (6, "vendor/COPYING.ok", None),
        (7, "guide.md", "# Guide\n\nWrite SPDX-License-Identifier: GPL-3.0-only at the top."),
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, path string, text string").withColumn("own", F.lit(1)).withColumn("dir", F.lit(2))
    found = licences.scan_licences(table).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.licence, r.inherited_from) for r in found} == {
        1: ("MIT", None), 2: (None, "vendor"), 3: (None, "vendor"), 4: ("MIT", ""), 5: ("MIT", ""), 6: (None, "vendor"), 7: ("MIT", "")}
    assert licences.scan_licences(table.where("false")).count() == 0


def test_repeated_notice_among_other_words_is_found(spark):
    line = " ".join(["Released under the MIT License."] * 5 + prose(8, 40).replace(".", "").split())
    found = licences.scan_licences(spark.createDataFrame([(1, "a.txt", line)], "doc_id bigint, path string, text string"))
    assert found.first().licence == "MIT"
