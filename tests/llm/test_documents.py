"""Training-data operators against brute-force versions on small made-up tables."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docweave.llm import (decontamination, language, language_model, licenses, line_dedup, near_dedup, packing, quality)

# all texts below are made up for these tests
BASE = " ".join(f"w{i % 97}x{i % 13}" for i in range(300))
PASSAGE = "\n".join(" ".join(f"shared{k}v{i}" for i in range(20)) for k in range(4))
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"
ROWS = [
    (1, BASE, "en", "a", "x"), (2, BASE, "en", "a", None), (3, BASE.replace("w5x", "v5x", 1), "en", "a", "x"),
    (4, None, None, None, None), (5, "", "en", "b", "x"), (6, "one", "en", "b", "x"), (6, "one", "en", "b", "x"),
    (7, "First own line here\n" + PASSAGE + "\nlast own line", "en", None, "x"),
    (8, "Another begin\n" + PASSAGE + "\nanother end", "en", "b", "x"),
    (9, "Début à côté " * 40, "fr", "b", "x"), (10, "12345 !!! ??? 678", "en", "b", "x"),
    (11, "long " * 9000 + "tail", "en", "b", "x"),
    (None, "A row without an id", "en", "b", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_brute_force(spark, docs):
    def shingles(text, n=3):
        w = words(text)
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    sets = {r[0]: shingles(r[1]) for r in ROWS}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = near_dedup.duplicate_groups(docs, width=3, percent=85).collect()
    assert len(got) == len(ROWS)
    assert {r["id"]: r["component_id"] for r in got} == root
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {1, 4, 5} <= {r["doc_id"] for r in kept.collect()}
    assert not {2, 3} & {r["doc_id"] for r in kept.collect()}


def test_one_row_of_each_group_stays(spark):
    # made-up rows with null and repeated ids
    rows = [(None, "first text without an id"), (None, "second text without an id at all"), (None, "first text without an id"),
            (None, BASE), (1, BASE), (1, "another text under the same id"), (2, "a row that repeats"), (2, "a row that repeats"),
            (3, None), (None, None), (None, " \n"), (None, " \n")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [*rows[:2], *rows[4:7], *rows[8:]], key=str)


def test_near_duplicates_take_any_further_columns(spark):
    names = ["set_id", "id", "id_key", "text_key", "bands", "n_shingles", "root", "band", "doc", "items"]
    rows = [(1, BASE, *names), (2, BASE, *names), (3, BASE.replace("w5x", "v5x", 1), *names), (4, "other text", *names)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    kept = near_dedup.drop_near_duplicates(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_links_between_edited_copies_are_all_found(spark):
    # made-up copies of one text with random edits: most are near the threshold, some are linked by others only
    rng, width, percent = random.Random(5), 3, 85
    texts = []
    for i in range(90):
        w = list(texts[rng.randrange(i)]) if i % 3 == 2 else BASE.split()
        for _ in range(rng.randrange(14)):
            w[rng.randrange(len(w))] = f"edit{rng.randrange(40)}"
        texts.append(w)
    sets = [{tuple(w[i:i + width]) for i in range(len(w) - width + 1)} for w in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 3 < len(set(root)) < 80
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    got = near_dedup.duplicate_groups(rows, width=width, percent=percent).collect()
    assert {r["id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_decontamination_equals_brute_force(spark, docs):
    w = BASE.split()
    items = [(1, " ".join(w[40:60])), (2, "one"), (3, None), (4, ""), (5, "nowhere to be found " * 5), (1, " ".join(w[40:60]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = []
    for row in ROWS:
        doc, hit, found = words(row[1], pattern), set(), set()
        for item, text in items:
            q = words(text, pattern)
            n = min(13, len(q))
            for s in range(len(q) - n + 1 if n else 0):
                for at in range(len(doc) - n + 1):
                    if doc[at:at + n] == q[s:s + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        expected.append((row[0], len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)))
    got = [(r[0], r["n_words"], r["n_hit"], r["items"], r["contaminated"])
           for r in decontamination.contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)


def test_repeated_passages_go_and_the_rest_stays(docs):
    texts = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(docs).collect()}
    before = {r[0]: r[1] for r in ROWS}
    assert texts[7] == before[7]
    assert texts[8] == "Another begin\nanother end"
    assert texts[1] == BASE and texts[2] == ""
    assert all(texts[i] == before[i] for i in (None, 4, 5, 6, 9, 10, 11))


def test_blank_lines_do_not_divide_a_passage(spark):
    paragraphs = [" ".join(f"part{k}v{i}" for i in range(30)) for k in range(3)]
    rows = [(1, "\n\n".join(["A first own line", *paragraphs, "the end"])),
            (2, "\n\n".join(["Another own line", *paragraphs, "another end"])),
            (3, "\r\n \r\n".join(["A third own line", paragraphs[0], "a third end"])),
            (4, "\r\n \r\n".join(["A fourth own line", paragraphs[0], "a fourth end"]))]
    texts = dict(line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    # a lone paragraph of 30 words is too short to go, whatever blank lines stand around it
    assert texts == dict(rows) | {2: "Another own line\n\n\nanother end"}


def test_passages_go_whatever_stands_around_them(spark):
    # made-up documents: shared passages between lines that are shared, too, or their own
    rng = random.Random(3)
    passages = [[f"passage {p} line {k}" for k in range(rng.randrange(2, 6))] for p in range(12)]
    long_line = " ".join(f"long{i}" for i in range(50))
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 7)):
            lines += rng.choice([rng.choice(passages), [f"menu {rng.randrange(9)}"], [f"own {rng.random()}"], ["", "  "], [long_line]])
        rows.append((i, "\n".join(lines)))
    rows += [rows[5], (200, None), (201, ""), (202, "\n")]
    seen, expected = set(), {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        lines = text.split("\n") if text is not None else []
        full, gone = [k for k, line in enumerate(lines) if line.strip()], set()
        for a, b in zip(full, full[1:] + [None]):
            units = [(a, lines[a])] if len(lines[a].split()) >= 50 else []
            for last, unit in units + ([(b, (lines[a], lines[b]))] if b else []):
                gone |= set(range(a, last + 1)) if unit in seen else set()
                seen.add(unit)
        expected[i] = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows) and dict(map(tuple, got)) == expected
    # every line of a passage stays at its first place alone
    kept = [line for i, text in expected.items() if i != 5 for line in (text or "").split("\n")]
    assert all(kept.count(line) <= 1 for passage in passages for line in passage)


def test_documents_of_repeats_alone_leave_the_corpus(spark, docs):
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    rows = [tuple(r) for r in stage(spark, docs, "").collect()]
    # documents without words before the cut stay
    assert sorted(r[0] or 0 for r in rows) == sorted(r[0] or 0 for r in ROWS if r[0] != 2)


def test_packing_keeps_every_token(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    special = spark.createDataFrame([(20, "It's HERE... <|endoftext|> Été, 3rd!")], "doc_id bigint, text string")
    table = docs.select("doc_id", "text").union(special)
    sequences, ids = {}, {}
    for r in packing.pack(packing.tokenize(table)).collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        ids.setdefault(r["doc_id"], {}).setdefault(r["piece"], r["ids"])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    for r in table.collect():
        expected = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        data = b"".join(ids[r["doc_id"]][k] for k in sorted(ids[r["doc_id"]]))
        assert [int.from_bytes(data[k:k + 4], "little") for k in range(0, len(data), 4)] == expected


def test_plan_is_close_to_the_least_number_of_sequences():
    histogram = {n: 40 + n % 7 for n in range(1, 2049)}
    plan = packing.make_plan(histogram)
    needed = sum(n * c for n, c in histogram.items()) / packing.CAPACITY
    last = {(n, first): after for n, first, after in zip(plan[:, 0], plan[:, 1], np.append(plan[1:, 1], 0))}
    sequences = max(row[2] + (last[row[0], row[1]] or histogram[row[0]]) - row[1] for row in plan.tolist())
    assert needed <= sequences <= 1.01 * needed
    ends = {}
    for n in histogram:  # as many places as pieces
        rows = plan[plan[:, 0] == n]
        ends[n] = rows[:, 1].max()
        assert rows[:, 1].min() == 0 and ends[n] < histogram[n]
    assert packing.make_plan({}).shape == (0, 4)


def test_language_and_license_notices(spark, docs):
    found = {r["doc_id"]: (r["language"], r["accepted"]) for r in language.identify_documents(docs).collect()}
    assert found[9] == ("fr", True) and found[1][0] == "en"
    assert not found[4][1] and not found[10][1]
    notice = spark.createDataFrame([(1, "Text before. Released under the MIT License.\nText after."),
                                    (2, "Nothing is released here"), (3, None)], "doc_id bigint, text string")
    got = licenses.find_notices(notice, licenses.notice_templates(spark)).collect()
    assert [(r["id"], r["license"], r["first_word"], r["last_word"]) for r in got] == [(1, "MIT", 2, 6)]


def test_short_notices_are_found_beside_long_ones(spark):
    # made-up notices of 5 to 1,500 words, in every order, with and without words between them
    rng = random.Random(8)
    notices = {f"license{n}x{k}": " ".join(f"term{rng.randrange(10 ** 6)}" for _ in range(n)) for n in (5, 6, 9, 20, 21, 300, 1500) for k in range(3)}
    templates = spark.createDataFrame(list(notices.items()), "license string, notice string")
    rows, expected = [], set()
    for i in range(60):
        parts, at = [], 0
        for name in rng.sample(sorted(notices), 6):
            gap = ["between"] * rng.choice([0, 0, 1, 7])
            parts += gap + notices[name].split()
            at += len(gap)
            expected.add((i, name, at, len(parts) - 1))
            at = len(parts)
        rows.append((i, " ".join(parts)))
    rows += [(100, None), (101, ""), (102, "four words are few")]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string"), templates).collect()
    assert {(r["id"], r["license"], r["first_word"], r["last_word"]) for r in got if r["contained"] == 1} == expected
    assert len(got) == len(expected)


def test_every_license_notice_is_found(spark):
    rows = [(i, f"Some words. {notice}\nMore words.") for i, (_, notice) in enumerate(licenses.NOTICES)]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.notice_templates(spark)).collect()
    assert {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} <= {(r["id"], r["license"]) for r in got}


def test_language_model_base_score_and_order(docs):
    import math
    from collections import Counter
    rows = {r["id"]: r for r in language_model.score_texts(docs, docs["doc_id"] != 3).collect()}
    train = Counter(w for r in ROWS if r[0] not in (3, None) for w in [*words(r[1]), None])
    total = sum(train.values())
    for i, text in {r[0]: r[1] for r in ROWS}.items():
        tokens = [*words(text), None]
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (len(train) + 1))) for t in tokens)
        assert rows[i]["n_tokens"] == len(tokens) and rows[i]["n_known"] == sum(train[t] > 0 for t in tokens)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == total
        assert rows[i]["score"] < 0
    assert rows[3]["score"] > rows[3]["base_score"]


def tree_scores(training, texts, depth=4):
    """log10 probabilities of texts by context-tree weighting, worked out node by node."""
    import math

    def decisions(text):
        data = "\n" * depth + " ".join(words(text)) + "\n"
        data = data.encode()
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for b in range(8):
                yield [(data[i - d:i], bits[:b]) for d in range(depth + 1)], int(bits[b])

    counts, below, mixed = {}, {}, {}
    for text in training:
        for path, way in decisions(text):
            for node in path:
                counts.setdefault(node, [0, 0])[way] += 1

    def own(node):
        zero, one = counts[node]
        return math.lgamma(zero + 0.5) + math.lgamma(one + 0.5) - math.lgamma(zero + one + 1) - math.log(math.pi)

    for node in sorted(counts, key=lambda node: -len(node[0])):
        mixed[node] = own(node)
        if len(node[0]) < depth:
            a, b = sorted((own(node), below[node]))
            mixed[node] = b + math.log1p(math.exp(a - b)) - math.log(2)
        if node[0]:
            up = (node[0][1:], node[1])
            below[up] = below.get(up, 0) + mixed[node]

    def score(text):
        total = 0
        for path, way in decisions(text):
            path = [node for node in path if node in counts]
            sure, rest = 0 if path else 0.5, 1
            for node in path:
                share = 1 if node == path[-1] else math.exp(own(node) - math.log(2) - mixed[node])
                sure += rest * share * (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                rest *= 1 - share
            total += math.log10(sure if way else 1 - sure)
        return total
    return [score(text) for text in texts]


@pytest.mark.parametrize("room", [4_000_000, 50])
def test_language_model_uses_whole_contexts_however_many_there_are(docs, monkeypatch, room):
    monkeypatch.setattr(language_model, "MAX_CONTEXTS", room)
    few = docs.filter("doc_id not in (7, 8, 11)")
    texts = {r[0]: r[1] for r in ROWS if r[0] not in (7, 8, 11, None)}
    rows = {r["id"]: r["score"] for r in language_model.score_texts(few, few["doc_id"] < 9).collect() if r["id"]}
    expected = tree_scores([r[1] for r in ROWS if r[0] in (1, 2, 3, 4, 5, 6)], texts.values())
    assert rows == pytest.approx(dict(zip(texts, expected)), rel=1e-5)


def test_pieces_part_no_subtree(monkeypatch):
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(language_model, "PIECE", 10)
    subtree = np.repeat([1, 2, 5, 6, 9], [4, 50, 1, 8, 20])
    table = pa.table({"subtree": subtree, "value": (np.arange(83)[::-1] << 24) + (subtree << 8), "n": subtree, "uses": subtree + 1})
    pieces = list(language_model.whole_subtrees(table.to_batches(max_chunksize=7)))
    groups = [set(n.tolist()) for _, n, _ in pieces]
    assert len(pieces) > 2 and sum(map(len, groups)) == 5
    assert sum(len(codes) for codes, _, _ in pieces) == 83
    assert all((np.diff(codes.astype(np.int64)) > 0).all() and (codes >> np.uint64(8) & np.uint64(0xFFFF) == n).all()
               and (uses == n + 1).all() for codes, n, uses in pieces)


def test_quality_of_held_out_texts(spark):
    good = [(i, " ".join(f"word{(i * 7 + k * k) % 50}" for k in range(60)), 1) for i in range(0, 200, 2)]
    bad = [(i, " ".join(f"word{(i + k) % 50}###" for k in range(60)), 0) for i in range(1, 200, 2)]
    table = spark.createDataFrame(good + bad + [(900, None, None), (901, "", None)], "doc_id bigint, text string, quality int")
    scores = {r["id"]: r["score"] for r in quality.score_quality(
        table.select("doc_id", "text"), table.select("doc_id", "quality"), F.col("id") % 5 != 0).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(0, 200, 5))
    assert 0 <= scores[900] <= 1 and 0 <= scores[901] <= 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert near_dedup.drop_near_duplicates(none).count() == 0
    assert decontamination.drop_contaminated(none, benchmark).count() == 0
    assert line_dedup.remove_repeated_passages(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert packing.pack(packing.tokenize(none)).count() == 0
    assert language_model.score_texts(none, none["doc_id"] > 0).count() == 0
    assert licenses.find_notices(none, licenses.notice_templates(spark)).count() == 0
