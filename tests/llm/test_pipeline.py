"""The corpus pipeline on a small made-up corpus, stage by stage."""

import os
import random

import pytest

import corpus_pipeline
from casebook.llm.storage import new_folder, read_corpus, stored
from casebook.sources.storage import list_children

WORDS = "the river runs past old stone houses while people walk along its green banks every quiet evening".split()
LEAK = "Which tall lamp lights the narrow harbour after the winter storm\nthe red one by the pier"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up rows: poor texts hold runs of marks, toxic ones an invented insult; some rows have no id."""
    chance = random.Random(8)

    def text(good=True, toxic=False):
        words = [chance.choice(WORDS) + str(chance.randrange(10 ** 6)) * (i % 3 == 0) for i in range(60)]
        if toxic:
            words[5] = words[9] = words[12] = "grumblewort"
        return " ".join(words if good else [w + "$$$" for w in words])

    kinds = [(i, i % 3 > 0, i % 4 == 0) for i in range(400)]
    rows = [(i, text(good, toxic)) for i, good, toxic in kinds]
    first = rows[1][1]
    rows += [(900, first), (901, first), (902, f"{text()} {LEAK} {text()}"), (903, text()), (903, None), (904, ""),
             (None, text()), (None, text()), (None, text(toxic=True)), (None, text(good=False)), (None, f"{text()} {LEAK} {text()}")]
    rows[rows.index((903, None))] = rows[rows.index((903, None)) - 1]  # a row held twice
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, data, schema in [
            ("documents", [(*r, "en") for r in rows], "doc_id long, text string, score string"),
            ("labels", [(i, int(g), int(t)) for i, g, t in kinds], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, LEAK), (None, None)], "item_id long, text string")]:
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, rows


def test_each_stage_drops_what_it_should_and_no_more(spark, corpus):
    folder, rows = corpus
    docs = read_corpus(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    poor = [r for r in kept["quality"] if "$$$" in r[1]]
    good = [r for r in rows if r[1] and "$$$" not in r[1]]
    assert len(poor) <= 3 and len([r for r in good if r not in kept["quality"]]) <= 3
    assert not [r for r in kept["toxicity"] if "grumblewort" in r[1]]
    assert len([r for r in kept["quality"] if "grumblewort" not in r[1] and r not in kept["toxicity"]]) <= 3
    ids = [r[0] for r in kept["near duplicates"]]
    assert 1 in ids and 900 not in ids and 901 not in ids and ids.count(903) == 1 and ids.count(None) == 3
    assert sorted(set(kept["near duplicates"]) - set(kept["decontamination"]), key=str) == sorted(
        [r for r in kept["near duplicates"] if LEAK in r[1]], key=str)
    assert len([r for r in kept["near duplicates"] if LEAK in r[1]]) == 2


def test_whole_run_packs_what_is_kept(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("needs TOKENIZER_DIR")
    shared = new_folder(spark, "x").rsplit("/", 1)[0]
    before = set(list_children(spark, shared))
    packed = corpus_pipeline.run(spark, corpus[0]).toPandas()
    left = set(list_children(spark, shared)) - before
    assert len(left) == 1 and min(left).startswith("stage-packing-")
    assert packed["length"].sum() > 0 and (packed["offset"] + packed["length"] <= 2048).all()
    assert not {900, 901, 902} & set(packed["doc_id"].dropna())


def test_without_labels_nothing_is_dropped(spark, corpus):
    folder, rows = corpus
    documents, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels").limit(0)
    assert corpus_pipeline.quality.keep_good(documents, labels).count() == len(rows)
    assert corpus_pipeline.toxicity.drop_toxic(documents, labels).count() == len(rows)
