"""Collocations and token alignment against direct versions, toxicity by held-out texts."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm import alignment, collocations, toxicity


def direct_collocations(rows, least, top):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in candidates.items():
            around = [b for q, b in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * b < 80 * a for b in around):
                score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, at + 1, r[2].decode(), -r[1], r[3], r[4], sizes[lang], -r[0]) for at, r in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("ranked", [collocations.RANKED, 6])
def test_collocations_equal_a_direct_count(spark, monkeypatch, ranked):
    # made-up texts with few words, so that phrases repeat, overlap and tie
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 300)
    monkeypatch.setattr(collocations, "DENSE", 50)
    rng = random.Random(4)
    words = ["a", "B", "été", "new york", "x", "y", "z", "New York City", "\x0c", "a a a", "q"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t", ", ", ".\n", "  "])
             for _ in range(rng.randrange(60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, None), ("de", " .,"), ("en", "long tail " * 2000)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, key long")
    got = sorted(tuple(r) for r in collocations.collocations(table, least=5, top=40, ranked=ranked).collect())
    assert got == direct_collocations(rows, 5, 40)


def test_no_collocations_in_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def direct_alignment(text, first, second, codes):
    """Tokens of the whole text at once: ids of both, groups and links."""
    names = {i: t for t, i in first.get_vocab().items()}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes = [bytes(codes[c] for c in names[i]) for i in a]
    b_bytes = [alignment.piece_bytes(second.id_to_piece(i)) for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = ({int(e): k + 1 for k, e in enumerate(np.cumsum([len(t) for t in x]))} for x in (a_bytes, b_bytes))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        x, y = a_ends[end], b_ends[end]
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        links.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return a, b, groups, links


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 30])
def test_alignment_equals_whole_texts_tokenized_at_once(spark, common):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # made-up texts from awkward parts: blanks of all kinds, marks, special tokens, U+2581
    rng = random.Random(3)
    parts = ["a", "word", " ", "  ", "\n", "\t", " ", "é", "中文", "👍🏽", "'s", "12", "3.5", "<|endoftext|>", "<s>", "\x00", "\x1c",
             "!!", "　", "é", " the", "\r\n", " ", "ing", " " * 9]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "a▁b"), (503, " "), (504, rows[3][1]), (504, rows[3][1]), (None, "x" * 5000),
             (505, "a" + " " * 12000 + "b" + "\n" * 11000), (506, " " * 30_000)]
    codes = alignment.byte_characters()
    found = [direct_alignment(text, first, second, codes) if text else None for _, text in rows]
    counts = Counter(link for f in found if f for link in f[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(i, len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(counts[x] == most[x[1]] for x in f[3]),
                 sum(counts[x] for x in f[3]), sha256(";".join(f[2]).encode()).hexdigest()) if f else (i, 0, 0, 0, 0, 0, 0, "")
                for (i, _), f in zip(rows, found)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, key long, copies long")
    got = [tuple(r) for r in alignment.alignment_measures(table, common_pairs=common).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert alignment.alignment_measures(table.limit(0)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    # made-up texts; "grumblefish" stands for an insult. Only some toxic texts are confirmed
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        if i % 6 == 0:
            words[rng.randrange(60)] = words[rng.randrange(60)] = "grumblefish"
        rows.append((i, " ".join(words)))
    labels = [(i, int(i % 6 == 0)) for i in range(900) if i % 4 != 1] + [(6, 1), (7, None)]
    extra = [(1000, None), (1001, ""), (1002, "w1 " * 400_000 + "tail")]
    docs = spark.createDataFrame([(*r, 0.5, 1) for r in rows + extra], "doc_id long, text string, score double, toxic int")
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("id") % 5 != 0).collect()}
    assert all((scores[i] >= 0.7) == (i % 6 == 0) for i in range(0, 900, 5))
    assert all(0 <= scores[i] < 0.7 for i in (1000, 1001, 1002))


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_toxicity(docs, none, F.col("id") > 0).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), none, F.col("id") > 0).count() == 0
