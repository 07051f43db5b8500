"""Token alignment against a token-by-token walk. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from podium.llm import token_alignment
from podium.llm.token_alignment import Aligner, align_tokens, byte_alphabet

from .test_operators import ODD, docs_of, prose

TEXTS = [
    *ODD, *(prose(200, s) for s in range(12)), prose(40, 1), "ein ▁ Zeichen", " lead and  gap\n next", "tail\t", "<s> </s> <0x41> <unk>",
    "𝔘𝔫𝔦 龘龘 ｆｕｌｌ  éé", "a\nb\n\nc d\n e", "x " * 500 + "x",
]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def walked(texts):
    """(n_a, n_b, n_groups, n_links, groups, n_best, count_sum) per text, and the count of every linked id pair."""
    a_file, b_file = files()
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    entries, alphabet = {i: t for t, i in a.get_vocab().items()}, byte_alphabet()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        want = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(want.decode(), add_special_tokens=False).ids, b.encode(text or "")
        owner_a = [k for k, i in enumerate(ids_a) for _ in entries[i]]
        owner_b = [k for k, i in enumerate(ids_b) for _ in piece(i)]
        same = bytes(alphabet[c] for i in ids_a for c in entries[i]) == b"".join(map(piece, ids_b)) == want
        if not text or not same:
            found.append(None)
            continue
        links = list(dict.fromkeys(zip(owner_a, owner_b)))
        groups, last = [], (-1, -1)
        for place in range(len(want)):
            here = owner_a[place], owner_b[place]
            if place == 0 or (here[0] != last[0] and here[1] != last[1]):
                groups.append(([], []))
            for side in (0, 1):
                if here[side] != last[side]:
                    groups[-1][side].append(str((ids_a, ids_b)[side][here[side]]))
            last = here
        text_form = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        linked = [(ids_a[i], ids_b[j]) for i, j in links]
        counts.update(linked)
        found.append((len(ids_a), len(ids_b), len(groups), linked, sha256(text_form.encode()).hexdigest()))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    rows = [
        (f[0], f[1], f[2], len(f[3]), f[4], sum(counts[p] == most[p[1]] for p in f[3]), sum(counts[p] for p in f[3]))
        if f else (0, 0, 0, 0, "", 0, 0)
        for f in found
    ]
    return rows, counts, most


def test_alignment_equals_a_walk_over_the_bytes(spark):
    aligned, pairs = align_tokens(docs_of(spark, TEXTS), *files())
    rows, counts, most = walked(TEXTS)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert [tuple(r)[1:] for r in aligned.orderBy("doc_id").collect()] == rows
    assert rows[TEXTS.index("ein ▁ Zeichen")][0] == 0 < rows[-1][0]
    assert {(r.id_a, r.id_b): (r.n_links, r.is_best) for r in pairs.collect()} == {
        p: (n, n == most[p[1]]) for p, n in counts.items()
    }


def test_rare_pairs_are_joined_and_forgotten_words_learnt_again(spark, monkeypatch):
    want, _, _ = walked(TEXTS)
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 20)
    aligned, _ = align_tokens(docs_of(spark, TEXTS), *files())
    assert [tuple(r)[1:] for r in aligned.orderBy("doc_id").collect()] == want
    monkeypatch.setattr(token_alignment, "MEMORY_WORDS", 3)
    aligner = Aligner(*files())
    once = [aligner.align([t])[0] for t in TEXTS]
    assert once == Aligner(*files()).align(TEXTS)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(None, "one two"), (1, "one two"), (1, "one two"), (1, None)]
    aligned, _ = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files())
    got = sorted((r.doc_id or 0, r.n_a) for r in aligned.collect())
    assert got == [(0, 2), (1, 0), (1, 2), (1, 2)]
    aligned, pairs = align_tokens(docs_of(spark, []), *files())
    assert aligned.count() == pairs.count() == 0


def test_a_very_long_text(spark):
    text = " ".join(f"word{k % 997}," for k in range(400_000))
    aligned, _ = align_tokens(docs_of(spark, [text, "word1,"]), *files())
    long, short = aligned.orderBy("doc_id").collect()
    assert long.n_groups >= 400_000 and short.n_links > 0
