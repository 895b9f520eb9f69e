"""Near duplicates, packing, search, decontamination and licences against plain versions on made-up rows."""

import math
import os
import random
import re
from importlib.resources import files
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import decontaminate, licences, packing, simhash, topk

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1003, "One"), (None, "a b c d")]


def texts(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")


def test_links_match_all_pairs(spark):
    chance, values = random.Random(1), set()
    while len(values) < 900:
        value = chance.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= 1 << chance.randrange(64)
            value ^= 1 << chance.randrange(64)
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64)
    frame = spark.createDataFrame([(int(v),) for v in signed], "fingerprint long")
    bits = signed.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2
    group = np.arange(len(bits))
    while True:
        lower = np.where(near, group[None, :], len(bits)).min(1)
        if (lower == group).all():
            break
        group = lower
    expected = {int(v): int(signed[g]) for v, g in zip(signed, group) if near[:, g].sum() > 1 or near[g].sum() > 1}
    for piece in (4096, 3):  # small pieces put one tile into many comparisons
        got = dict(map(tuple, simhash.linked_groups(simhash.fingerprint_links(frame, 2, piece)).collect()))
        sets = {}
        for value, label in got.items():
            sets.setdefault(label, set()).add(value)
        wanted = {}
        for value, label in expected.items():
            wanted.setdefault(label, set()).add(value)
        assert sorted(map(sorted, sets.values())) == sorted(sorted(s) for s in wanted.values() if len(s) > 1)


def test_near_duplicates_of_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(3000))
    got = simhash.near_duplicates(texts(spark, [*ODD, (5, words), (4, words + " end")])).toPandas()
    assert len(got) == 8
    of = {d: (f, c) for d, f, c in got.itertuples(index=False) if d == d}
    assert of[1000] == of[1001] == of[1002] == ("0" * 16, 1000)
    assert of[4][1] == of[5][1] == 4
    assert simhash.near_duplicates(texts(spark, ODD).limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    copied, own, other = (" ".join(f"{name}{i}" for i in range(3000)) for name in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, own), (None, other), (None, other + " end"), (3, own), (1, copied)]
    got = simhash.keep_first_of_each(texts(spark, rows))
    assert got.columns == ["doc_id", "text", "fingerprint"]
    kept = [(r["doc_id"], r["text"][:2]) for r in got.collect()]
    assert sorted(kept, key=str) == [(1, "a0"), (2, "b0"), (None, "c0")]
    assert simhash.keep_first_of_each(texts(spark, rows).limit(0)).count() == 0
    own_columns = texts(spark, rows).toDF("doc_id", "text", "Row_").withColumn("fingerprint_", F.lit("own"))
    assert set(simhash.keep_first_of_each(own_columns).select("Row_", "fingerprint_").collect()) == {("x", "own")}


def test_packing_is_a_partition_of_all_ids(spark):
    from tokenizers import Tokenizer

    chance = random.Random(2)
    rows = [*ODD, *((i, " ".join(chance.choice(["Tree,", "été.", "x1!", "İ.", "don't"]) for _ in range(chance.randrange(3000))))
                    for i in range(40))]
    got = packing.pack_documents(texts(spark, rows), TOKENIZER).toPandas()
    encoder, left = Tokenizer.from_file(TOKENIZER), []
    for doc_id, text in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        left.append((doc_id, ids))
    by_doc = {d: ids for d, ids in left}
    for r in got[got["doc_id"].notna()].itertuples():
        ids = by_doc[int(r.doc_id)]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes())
    assert got["length"].sum() == sum(len(ids) for _, ids in left)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048
    assert packing.pack_documents(texts(spark, ODD).limit(0), TOKENIZER).count() == 0


def test_top_matches_are_exact(spark):
    chance = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in chance.integers(-3, 4, 6) / 4]) for i in chance.permutation(230)]
    odd = [(300, None), (350, [float("nan")] * 6), (400, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (None, [1.0] * 6), (450, [0.5, 0.5]), (500, [])]
    frame = spark.createDataFrame([(*r, 1) for r in [*rows, *odd]], "vec_id long, embedding array<double>, score int")
    weights = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    got = topk.top_matches(frame, block_rows=50).toPandas()
    for query in range(0, 230, 50):
        ranked = sorted((-int(weights[query] @ w), i) for i, w in weights.items() if i != query)[:5]
        mine = got[got["query_id"] == query].sort_values("rank")
        assert list(zip(-mine["score"], mine["vec_id"])) == ranked
    assert set(got["query_id"]) == {0, 50, 100, 150, 200}
    assert topk.top_matches(frame.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    chance = random.Random(6)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(4))
    item = lambda n: " ".join(word() for _ in range(n)) + "? " + " ".join(word() for _ in range(4)) + "."
    items = [(i, item(12 + i)) for i in range(30)] + [(30, item(150)), (31, None), (32, "!"), (3, None)]
    rows = [(i, " ".join([*(word() for _ in range(chance.randrange(300))), items[i][1].upper() if i < 31 else "",
                          *(word() for _ in range(50))])) for i in range(60)]
    benchmark = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    documents = texts(spark, [*rows, *ODD])
    for size in (20000, 10):
        found = decontaminate.find_leaks(documents, benchmark, items_per_index=size)
        assert sorted((r[0], r[1]) for r in found.collect()) == [(i, i) for i in range(31)]
    assert decontaminate.remove_leaks(documents, benchmark).count() == len(rows) + len(ODD) - 31
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_scores_of_altered_copies_are_plain_bm25_for_any_number_of_indexes(spark):
    chance = random.Random(7)
    vocabulary = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(300)]
    items = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(12, 40)))) for i in range(60)]
    copies = [(i, " ".join(w for n, w in enumerate(text.split()) if n % 11 != 5)) for i, text in items]
    entries = [text.split() for _, text in items]
    mean = sum(map(len, entries)) / len(entries)

    def score(entry, word):
        holding, times = sum(word in e for e in entries), entry.count(word)
        return (math.log(1 + (len(entries) - holding + 0.5) / (holding + 0.5)) * times * 2.2
                / (times + 1.2 * (0.25 + 0.75 * len(entry) / mean)))

    expected = {}
    for i, text in copies:
        entry = entries[i]
        own, held = sum(score(entry, w) for w in set(entry)), set(text.split())
        expected[i] = sum(score(entry, w) for w in set(entry) & held) / own
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (20000, 20, 5):
        found = decontaminate.find_leaks(texts(spark, copies), benchmark, min_overlap=0.3, items_per_index=size).collect()
        own = {r["doc_id"]: r["score"] for r in found if r["doc_id"] == r["item_id"]}
        assert len(own) > 50 and own == pytest.approx({i: expected[i] for i in own})


def test_licences_are_named(spark):
    plain = [(i, f"the river runs past stone house {i}\nand people walk along its banks") for i in range(60)]
    said = [(100, "a b\nReleased under the MIT License.\nc"), (101, "Licensed under the Apache License, Version 2.0.")]
    got = licences.find_licences(texts(spark, [*plain, *said, *ODD]))
    assert sorted((r[0], r[1], r[2]) for r in got.collect()) == [(100, 1, "mit"), (101, 0, "apache")]


def test_full_licence_texts_and_unknown_licences_are_found(spark):
    plain = [(i, f"the river runs past stone house {i}\nand people walk along its banks") for i in range(60)]
    warranty = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
                "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
    said = [(100, warranty), (101, "Licensed under the Eclipse Public License 2.0"), (102, "Licensed under the Mozilla Public License 2.0"),
            (103, "This tool is released under the Quiet Harbour License."), (104, "She renewed her driving licence in May."),
            (105, "Neither the name of the University nor the names of its contributors may be used to endorse or promote products")]
    got = {r["doc_id"]: r["family"] for r in licences.find_licences(texts(spark, [*plain, *said])).collect()}
    assert got == {100: "mit", 101: licences.UNKNOWN, 102: "mozilla", 103: licences.UNKNOWN, 105: "bsd"}


def test_licence_lines_never_seen_as_such_are_named(spark):
    """Lines of the printed licences, which are cut elsewhere than those the model has learned from."""
    lines = []
    for file in files("casebook.llm").joinpath("licence_texts").iterdir():
        lines += [(file.name.split(".")[0], " ".join(line.split())) for line in file.read_text("utf-8").splitlines()
                  if len(line.split()) > 4 and re.search(licences.TERMS, line)]
    plain = texts(spark, [(i, f"the river runs past stone house {i}\nand people walk along its banks") for i in range(60)])
    model = licences.fit(plain)
    found = licences.find_licences(texts(spark, [(i, line) for i, (_, line) in enumerate(lines)]), model).collect()
    named = {r["doc_id"]: r["family"] for r in found}
    assert sum(named.get(i) == family for i, (family, _) in enumerate(lines)) > 0.9 * len(lines)
    long_text = "people walk along its banks " * 100_000 + "\nReleased under the MIT License.\n" + "\n" * 100_000
    odd = texts(spark, [*ODD, (7, long_text), (7, long_text)])
    assert [(r[0], r[1], r[2]) for r in licences.find_licences(odd, model).collect()] == [(7, 1, "mit")] * 2
    assert licences.find_licences(plain.limit(0), model).count() == 0


def test_licence_lines_without_legal_terms_are_found(spark):
    plain = [(i, f"The {word} stood by the old harbour wall\nand nobody came to see it.") for i, word in enumerate(["boat", "horse", "cart"] * 5)]
    said = (100, "A quiet day.\nto whom the Software is furnished to do so, subject to the following conditions:")
    got = licences.find_licences(texts(spark, [*plain, said]))
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in got.collect()] == [(100, 1, "mit")]


def test_licence_training_sends_the_driver_one_gradient_a_step(spark):
    context = spark.sparkContext
    context.setJobGroup("licence-training", "fit")
    try:
        licences.fit(texts(spark, [(i, f"the river runs past stone house {i}") for i in range(60)]))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("licence-training") for stage in tracker.getJobInfo(job).stageIds]
    steps = [stage.numTasks for stage in stages if stage and "RDDLossFunction" in stage.name]
    assert len(steps) > 10 and set(steps) == {1}
