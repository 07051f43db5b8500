"""The text and vector operators against brute force, exact round trips and
held-out accuracy. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from array import array
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import grouping, jaccard_join, mixing
from podium.llm.exact_dedup import mark_copies
from podium.llm.jaccard_join import near_duplicates
from podium.llm.jobs import keep_one_copy, keep_one_near_copy, keep_quality
from podium.llm.mixing import mix, rake
from podium.llm.packing import fill_sequences, pack, token_pieces
from podium.llm.passages import repeated_passages, window_texts
from podium.llm.quality import score_quality
from podium.llm.sequence_files import open_sequences, read_documents, write_sequences
from podium.llm.shingles import shingle_sets
from podium.llm.surrogates import distinct_surrogates, replace_personal_data, surrogate
from podium.llm.token_counts import TokenCounter, count_tokens
from podium.llm.tokens import WordEncoder
from podium.llm.vector_links import link_vectors

WORDS = "the of and river stone wind over under bright cold walk turn seven lamp Ärger école niño don't it's 42 — αβΣ".split()
ODD = [
    None, "", " ", "\n\t ", "a", "  two  spaces ", "x<|endoftext|> y <|startoftext|>", "\x1c\x1f\x00 control",
    "don't 'tis we'll--'s ''", "é É ΣΑΣ ΟΔΟΣ İ ß ﬁ", "日本語 テキスト 12345 ½", "🙂🙂 ok", "word" * 3000, "a b " * 9000,
]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".", "\n"]) + str(r.randrange(400)) for _ in range(n))


def docs_of(spark, texts, first=0):
    """doc_id and text, with columns whose names clash with the operators' own."""
    rows = [(first + k, t, "x", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, kept int, n_tokens int")


def components_of(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_equal_the_library(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [*ODD, *(prose(300, s) for s in range(30)), prose(60, 1)]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in count_tokens(docs_of(spark, texts), path).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == want
    assert [got[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert count_tokens(docs_of(spark, []), path).count() == 0


def test_chunk_maps_compose_in_any_grouping(tokenizer_dir):
    counter = TokenCounter(f"{tokenizer_dir}/word_bpe_49k.json")
    a, b, c = map(counter.chunk_map, ("one tw", "othr", "ee four fi"))
    assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


def test_sequence_files_round_trip(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = [*ODD, *(prose(200, s) for s in range(20))]
    docs = docs_of(spark, texts).repartition(5)
    files = write_sequences(docs, path, end_id=1, width=16)
    got = read_documents(files).orderBy("doc_id").collect()
    ids = [[*e.ids, 1] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n_tokens for r in got] == [len(i) for i in ids]
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.ids_crc32 for r in got] == [zlib.crc32(array("I", i).tobytes()) for i in ids]
    batch = next(open_sequences(files.orderBy("file_no").first().path))
    assert batch["ids"].type.list_size == 16 and batch["ids"][0].as_py()[0] == ids[0][0]
    assert read_documents(write_sequences(docs_of(spark, []), path, end_id=1)).count() == 0


def test_words_parted_by_line_ends_are_learned_once(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    encoder, library = WordEncoder(path), Tokenizer.from_file(path)
    encoder.encode(["one two, three. four"])
    learned = len(encoder._known)
    encoder.encode(["one\ntwo,\nthree.\nfour"])
    assert len(encoder._known) == learned
    texts = ["\n", "\n\none \n two,\r\nthree.\t\n", "don\n't 's\n<|endoftext|>\nx", "e\n\u0301 \n\x1c\n\u00a0a", "one\n \n\n"]
    assert encoder.encode(texts) == [array("I", e.ids).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_keeps_every_token_in_gapless_sequences(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [*ODD, *(prose(n, n) for n in range(1, 200, 4))]
    rows = pack(token_pieces(docs_of(spark, texts), path, end_id=2, limit=64), 64).collect()
    ids = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, own in enumerate(ids):
        at = 0
        for piece, r in enumerate(sorted(by_doc[k], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (piece, at) and (piece == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(array("I", own[at : at + r.length]).tobytes())
            at += r.length
        assert at == len(own)
    for sequence in by_sequence.values():
        at = 0
        for r in sorted(sequence, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(by_sequence) <= -(-sum(map(len, ids)) // 64) + 1
    assert pack(token_pieces(docs_of(spark, []), path, end_id=2, limit=64), 64).count() == 0


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    # best fit leaves a 2 over: 6+4, 5+4, 4+3+2, 2
    length = np.array([6, 5, 4, 4, 4, 3, 2, 2])
    where = fill_sequences(length, 10)
    fill = np.bincount(where, length)
    assert len(set(where)) == 3 and fill.max() <= 10


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    texts = [None, "", "!!!", "one two", "one two", "ONE, two.", prose(4, 0), prose(4, 0) + "!"]
    for s in range(12):
        base = prose(120, s).split(" ")
        texts.append(" ".join(base))
        for _ in range(12):
            copy = base[:]
            for _ in range(r.randrange(6)):
                copy[r.randrange(len(copy))] = "changed" + str(r.randrange(99))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))})
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    label, n = components_of(range(len(sets)), links), np.bincount(np.ravel(links), minlength=len(sets))
    got = {r.doc_id: r for r in near_duplicates(docs_of(spark, texts)).collect()}
    assert {k: (r.class_id, r.n_links, r.kept) for k, r in got.items()} == {k: (label[k], n[k], label[k] == k) for k in label}
    assert near_duplicates(docs_of(spark, [])).count() == 0


def test_long_near_copies_are_compared_in_smaller_blocks(spark, monkeypatch):
    base = prose(900, 8).split(" ")
    texts = [" ".join([*base, f"end{k}"]) for k in range(60)] + [prose(900, 9)]
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 10_000)  # about 11 of these texts
    rows = near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 59), (60, 0)}


def test_slices_hold_a_bounded_number_of_characters(monkeypatch):
    monkeypatch.setattr(grouping, "SLICE_CHARS", 100)
    sizes = np.array([0, 60, 40, 1, 500, 0, 0, 0, 100, 100])
    cut = [(s.start, s.stop) for s in grouping.bounded_slices(sizes, 3)]
    assert cut == [(0, 3), (3, 4), (4, 5), (5, 8), (8, 9), (9, 10)]
    assert [*grouping.bounded_slices(np.array([], int), 3)] == []
    texts = [None, "", prose(70, 1), prose(3, 2), "one", prose(90, 3)]
    monkeypatch.undo()
    whole = shingle_sets(texts, 5)
    monkeypatch.setattr(grouping, "SLICE_CHARS", 100)
    assert [*map(list, shingle_sets(texts, 5))] == [*map(list, whole)]


def test_a_very_long_text_takes_little_memory_to_window():
    text = prose(200_000, 4)
    tracemalloc.start()
    window_texts([text], 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(text.encode())


def test_large_group_of_near_copies_is_compared_in_blocks(spark):
    base = prose(60, 5).split(" ")
    texts = [" ".join([*base, f"end{k}"]) for k in range(900)]
    rows = near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, 899)}


def test_exact_copies_equal_brute_force(spark):
    texts = [None, "", " \n", "a b", "ab", "a  b", "a b", "ba", *["x" * 300 + str(k % 3) for k in range(30)]]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), min(g)[1] == k) for g in groups.values() for _, k in g}
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    got = mark_copies(docs_of(spark, texts).withColumn("digest", digest), carry=["digest"]).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    assert all(r.digest == sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in got)
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert mark_copies(twice).where("kept").count() == 4
    assert mark_copies(docs_of(spark, [])).count() == 0


def test_stages_decide_by_row_where_ids_repeat_or_lack(spark, tmp_path):
    base = prose(80, 1)
    rows = [(1, base), (1, base), (2, base), (2, prose(80, 2)), (None, base), (None, prose(80, 3)), (None, prose(80, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(1, base), (2, prose(80, 2)), (None, prose(80, 3))], key=str)
    for stage in (keep_one_copy, keep_one_near_copy):
        assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == want

    good, bad = [prose(80, s) for s in range(150)], [prose(80, s).upper().replace(" ", "!! | ") for s in range(150)]
    known = docs_of(spark, [t for p in zip(good, bad) for t in p]).select("doc_id", "text")
    known.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    more = spark.createDataFrame([(900, good[0]), (900, bad[0]), (None, good[1]), (None, bad[1])], "doc_id long, text string")
    kept = keep_quality(spark, known.union(more), str(tmp_path)).where("doc_id is null or doc_id = 900").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(900, good[0]), (None, good[1])], key=str)


def test_raking_meets_all_marginals():
    r = np.random.RandomState(1)
    members = [np.repeat(np.arange(4), 3), np.tile(np.arange(3), 4)]
    tokens, targets = r.uniform(5, 10, 12), [np.array([0.2, 0.3, 0.25, 0.25]), np.array([0.3, 0.3, 0.4])]
    share = rake(tokens, members, targets, 0.4 * tokens.sum())
    for m, t in zip(members, targets):
        assert np.allclose(np.bincount(m, share * tokens), t * 0.4 * tokens.sum(), rtol=1e-6)
    assert share.max() <= 1


def test_mix_draws_by_probability(spark):
    texts = [f"w{k} b c d" for k in range(4000)] + [None, ""]
    docs = docs_of(spark, texts).withColumn("source", F.when(F.col("doc_id") % 10 > 0, "big"))
    out = mix(docs, {"source": F.col("source")}, {"source": {"big": 0.8, "": 0.2}}, volume=0.3)
    assert out.count() == len(texts)
    drawn = {r.source: r.n for r in out.where("mix_drawn").groupBy("source").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert abs(drawn["big"] / sum(drawn.values()) - 0.8) < 0.03
    assert abs(sum(drawn.values()) / 16000 - 0.3) < 0.03
    assert mix(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_quality_on_held_out_rows(spark):
    good, bad = [prose(80, s) for s in range(240)], [prose(80, s).upper().replace(" ", "!! | ") for s in range(240)]
    docs = docs_of(spark, [t for p in zip(good, bad) for t in p] + [None, "", "x" * 100_000])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    fold = F.col("doc_id") % 5
    rows = score_quality(docs, labels, learn=fold < 2, calibrate=fold == 2).where("doc_id % 5 > 2 and doc_id < 480").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows]) > 0.97
    every = score_quality(docs, labels, learn=fold < 2, calibrate=fold == 2).collect()
    assert len(every) == 483 and all(0 <= r.score <= 1 for r in every)
    assert {r.score for r in score_quality(docs, labels.limit(0), fold < 2, fold == 2).collect()} == {0.5}


def test_repeated_passages_are_found_despite_shifts(spark):
    shared = [" ".join(prose(60, 1000 + s).split()) for s in range(20)]
    texts = [prose(50, s) + " " * (s % 3) + shared[s % 20] + "é" * s + prose(50, 90 + s) for s in range(40)]
    texts += [prose(100, 500 + s) for s in range(20)] + [None, "", "short"]
    rows = repeated_passages(docs_of(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(range(40))
    for r in rows:
        assert texts[r.doc_id][r.start : r.start + r.length] in texts[r.first_id]
        assert r.first == (r.doc_id < 20)
    assert repeated_passages(docs_of(spark, [])).count() == 0


def test_a_common_phrase_does_not_take_the_passage_to_keep(spark):
    shared = " ".join(prose(80, 7).split())
    middle = len(shared) // 2
    phrase = shared[middle - 40 : middle + 40]  # long enough for a chunk, too short for a passage
    texts = [prose(40, 1) + phrase + prose(40, 2), prose(40, 3) + shared + prose(40, 4), prose(40, 5) + shared + prose(40, 6)]
    rows = repeated_passages(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_id, r.first) for r in rows) == [(1, 1, True), (2, 1, False)]
    assert all(r.length > len(shared) - 120 for r in rows)


def test_passages_to_keep_hold_every_shared_text(spark):
    a, b = (" ".join(prose(60, s).split()) for s in (21, 22))
    texts = [prose(30, 1) + a + prose(30, 2), prose(30, 3) + a + b + prose(30, 4), prose(30, 5) + a + b + prose(30, 6)]
    rows = repeated_passages(docs_of(spark, texts)).collect()
    left = [list(t) for t in texts]
    for r in rows:
        if not r.first:
            left[r.doc_id][r.start : r.start + r.length] = [""] * r.length
    left = ["".join(t) for t in left]
    assert a in left[0] and b in left[1] and b[100:-100] not in left[2] and a[100:-100] not in left[1] + left[2]


def test_surrogates_hide_values_and_keep_their_format(spark):
    # invented persons, addresses and keys
    secrets = ["ann.lee@mail.example.com", "203.0.113.77", "+1 (555) 555-0199", "4999 1234 5678 9012", "078-05-1120", "0123456789abcdef" * 2]
    texts = [f"Write to {s}, or {s}! ok 12.5" for s in secrets] + ["Frau Anna Muster und Mr. Smith", None, "", "nothing here 2024", secrets[0].upper()]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, texts), "key").collect()}
    assert len(rows) == len(texts)
    for k, s in enumerate(secrets):
        new = re.fullmatch(r"Write to (.*), or \1! ok 12\.5", rows[k].text)[1]
        assert rows[k].n_replaced == 2 and new != s
        if k != 1:
            assert re.sub(r"\d", "9", re.sub("[a-z]", "a", new)) == re.sub(r"\d", "9", re.sub("[a-z]", "a", s)) or k == 5
    assert re.fullmatch(r"Frau [A-Z][a-z]+ [A-Z][a-z]+ und Mr\. [A-Z][a-z]+", rows[6].text) and "Muster" not in rows[6].text
    assert [rows[k].text for k in (7, 8, 9)] == texts[7:10]
    assert rows[10].text.lower() in rows[0].text
    assert replace_personal_data(docs_of(spark, []), "key").count() == 0


def test_phones_and_assigned_secrets_of_each_language_are_replaced(spark):
    # invented numbers, passwords and keys
    values = {
        "Rufen Sie {} an": ["+49 30 5550199", "+49 (0)30 5550199", "030 5550199", "030/5550199", "+49305550199"],
        "Llame al {} hoy": ["+34 612 555 678", "612 555 678", "612 55 56 78"],
        "Appelez le {} demain": ["06 12 55 56 78", "06.12.55.56.78", "+33 6 12 55 56 78"],
        "Звоните {} завтра": ["+7 912 555-01-99", "8 (912) 555-01-99"],
        'password = "{}" ok': ["correct horse", "x@y.Secret99"],
        "Passwort: {} ok": ["geheim42x"],
        "contraseña: '{}' ok": ["abrete sesamo"],
        "mot de passe : {} ok": ["ouvre7moi"],
        "api_key={} ok": ["Zx81Qwerty"],
        "see {} ok": ["aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF"],
    }
    cases = [(form, v) for form, own in values.items() for v in own]
    plain = ["on 05-12-2024 10:30 the token: is a word", "password: please ask", "in 2024 about 12 500 people"]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, [f.format(v) for f, v in cases] + plain), "key").collect()}
    for k, (form, v) in enumerate(cases):
        new = re.fullmatch(re.escape(form).replace(r"\{\}", "(.*)"), rows[k].text)
        assert new and rows[k].n_replaced == 1 and new[1] != v and len(new[1]) == len(v), (v, rows[k])
    assert [rows[len(cases) + k].text for k in range(3)] == plain


def test_colliding_surrogates_are_drawn_again(spark):
    values = spark.range(6000).select(F.concat(F.lit("Name"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value"))
    first = values.select(surrogate(F.col("value"), "key", F.lit(0)))
    assert first.distinct().count() < 6000
    assert distinct_surrogates(values, "key").select("surrogate").distinct().count() == 6000


def test_amounts_tables_and_book_numbers_stay(spark):
    # invented figures
    plain = [
        "Umsatz 750 000 000 Euro", "650 000 000 francs", "900 100 200 | 700 300 400", "ISBN 978 316 148", "unos 612 555 678 euros",
        "about 700 000 000 people", "at 12:30:45 or 10:15", "A1 and DE12 roads", "Dr. No",
    ]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, plain), "key").collect()}
    assert [rows[k].text for k in range(len(plain) - 1)] == plain[:-1]


def test_all_forms_of_a_name_share_a_surrogate(spark):
    # invented persons, accounts and addresses
    texts = ["Mr. Smith met Mr Smith, Mr. John Smith and Mrs Smith", "Dr. Anna Weber", "Frau Weber", "Госпожа Иванова и Господин Иванова",
             "IBAN DE89 3704 0044 0532 0130 00 ok", "host 2001:db8::8a2e:370:7334 ok"]
    rows = {r.doc_id: r for r in replace_personal_data(docs_of(spark, texts), "key").collect()}
    [family] = {m for m in re.findall(r"(\w+)(?= met|,| and|$)", rows[0].text)}
    assert family != "Smith" and re.fullmatch(rf"Mr\. {family} met Mr {family}, Mr\. [A-Z][a-z]+ {family} and Mrs {family}", rows[0].text)
    assert rows[1].text.split()[-1] == rows[2].text.split()[-1] != "Weber" and rows[1].text.startswith("Dr. ")
    assert rows[3].text.split()[1] == rows[3].text.split()[-1] != "Иванова"
    assert re.fullmatch(r"IBAN DE\d\d( \d{4}){4} \d\d ok", rows[4].text) and rows[4].text != texts[4]
    assert re.fullmatch(r"host [0-9a-f]{4}:[a-f0-9]{3}::[0-9a-f]{4}:\d{3}:\d{4} ok", rows[5].text) and rows[5].text != texts[5]


def test_a_format_with_too_few_texts_still_gives_every_value_its_own(spark):
    values = spark.range(100, 1000).select(F.col("id").cast("string").alias("value"))  # made-up codes, most of all there are
    found = distinct_surrogates(values, "key").collect()
    assert len({r.surrogate for r in found}) == 900 and not {r.surrogate for r in found} & {r.value for r in found}


def test_more_cells_than_fit_in_memory_get_the_same_probabilities(spark, monkeypatch):
    r = random.Random(8)
    rows = [(k, "word " * r.randrange(1, 40), r.choice("abc"), r.choice(["x", "y", None])) for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    options = {"dimensions": {"source": F.col("source"), "lang": F.col("lang")}, "targets": {"source": {"a": 0.6, "b": 0.4}}}
    probabilities = lambda: {r.doc_id: (r.mix_probability, r.mix_drawn) for r in mix(df, **options).collect()}
    small = probabilities()
    monkeypatch.setattr(mixing, "MAX_CELLS", 2)
    large = probabilities()
    assert {k: v for k, (_, v) in large.items()} == {k: v for k, (_, v) in small.items()}
    assert all(large[k][0] == pytest.approx(small[k][0], abs=1e-6) for k in small)


def test_vector_links_equal_brute_force(spark):
    r = np.random.RandomState(2)
    rows, base = [], r.normal(size=(40, 16))
    for k in range(600):
        v = base[k % 40] + r.normal(size=16) * r.choice([0.0, 0.1, 0.25, 0.4])
        rows.append((k, [float(x) for x in v], int(k % 40 % 3)))
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [None] * 16, 1), (604, rows[0][1], None), (605, [], 0), (606, [1.0, 2.0], 0), (607, [2.0, 4.0], 0)]
    x = np.array([v for _, v, _ in rows[:600]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([c for *_, c in rows[:600]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    got = {g.vec_id: g for g in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    n = np.array([got[k].n_links for k in range(600)])
    assert (n <= near.sum(1)).all() and n.sum() >= 0.97 * near.sum()
    full = components_of(range(600), np.argwhere(near).tolist())
    assert np.mean([got[k].component_id == full[k] for k in range(600)]) > 0.97
    assert [(got[k].n_links, got[k].component_id, got[k].kept) for k in range(600, 608)] == [(0, k, True) for k in range(600, 606)] + [(1, 606, True), (1, 606, False)]
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_links_count_for_both_ends(spark):
    r = np.random.RandomState(9)
    base = r.normal(size=(500, 12))
    vectors = np.concatenate([base + r.normal(size=base.shape) * spread for spread in (0.0, 0.2, 0.25, 0.3, 0.3, 0.35)])
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), recall=0.6).toPandas().set_index("vec_id")
    x = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & ~np.eye(len(x), dtype=bool)
    n = got["n_links"].loc[range(len(x))].to_numpy()
    assert (n <= near.sum(1)).all() and n.sum() % 2 == 0 and 0.7 * near.sum() < n.sum()
    size = got.groupby("component_id")["n_links"].transform("size")
    assert ((got["n_links"] > 0) == (size > 1)).all()
