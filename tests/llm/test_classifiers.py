"""The toxicity and quality classifiers: segments against brute force, and held-out accuracy."""

import random

import numpy as np
import pytest

from casebook.llm import quality, toxicity

WORDS = "the river runs past old stone houses while people walk along its green banks every quiet evening".split()


def best_by_brute_force(scores):
    return max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=0)


def test_segments_hold_the_best_one_and_are_disjoint():
    chance = random.Random(3)
    for _ in range(300):
        scores = [chance.choice([-0.5, -0.5, 1.0, 2.5, 0.25]) for _ in range(chance.randint(0, 25))]
        own = [i for i, s in enumerate(scores) if s != -0.5]
        found = toxicity.maximal_segments([scores[i] for i in own], own, -0.5)
        for first, last, score in found:
            assert score == pytest.approx(sum(scores[first:last + 1])) and score > 0
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        if own:
            assert max(s for _, _, s in found) == pytest.approx(best_by_brute_force(scores))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: bad ones hold an invented insult or runs of marks."""
    chance, rows, labels = random.Random(5), [], []
    for doc_id in range(400):
        words = [chance.choice(WORDS) for _ in range(40)]
        toxic, good = int(doc_id % 4 == 0), int(doc_id % 3 > 0)
        if toxic:
            words[5] = words[9] = words[12] = "grumblewort"
        text = " ".join(words if good else [w + "$$$" for w in words])
        rows.append((doc_id, text, "x"))
        labels.append((doc_id, good, toxic))
    rows += [(1000, None, None), (1001, "", "x"), (1002, "word " * 50000, "x"), (None, "river", "x"), (7, rows[7][1], "x")]
    labels += [(1, None, None), (1, 1, 0), (None, 1, 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, label string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score,label", [(toxicity.toxicity_scores, 2), (quality.quality_scores, 1)])
def test_held_out_accuracy_and_odd_rows(labelled, score, label):
    documents, labels = labelled
    got = score(documents, labels).toPandas()
    assert len(got) == 405 and got["score"].between(0, 1).all()
    truth = {r[0]: r[label] for r in labels.collect() if r[label] is not None}
    held = got[got["held_out"] & got["doc_id"].isin(list(range(400)))]
    assert len(held) > 50
    assert np.mean([truth[int(d)] == p for d, p in zip(held["doc_id"], held["predicted"])]) > 0.95


@pytest.mark.parametrize("score", [toxicity.toxicity_scores, quality.quality_scores])
def test_no_rows_and_no_labels(labelled, score):
    documents, labels = labelled
    assert score(documents.limit(0), labels).count() == 0
    assert score(documents.limit(3), labels.limit(0)).count() == 3


@pytest.mark.parametrize("score", [toxicity.toxicity_scores, quality.quality_scores])
def test_labels_of_one_kind(labelled, score):
    documents, labels = labelled
    same = labels.selectExpr("doc_id", "0 as quality", "0 as toxic")
    got = score(documents, same).toPandas()
    assert len(got) == 405 and (got.loc[got["doc_id"] < 400, "predicted"] == 0).all()
