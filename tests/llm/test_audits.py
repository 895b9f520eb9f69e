"""Token counts, filter interactions and source comparison against plain versions on made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece

from casebook.llm import divergence, filter_audit, token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return token_counts.PieceCounter(file.read(), cached_words=500)


def test_token_counts_equal_the_encoder(counter):
    chance = random.Random(2)
    texts = ["", " ", "  ", "a" * 1000, " " * 3000 + "x", "\n\n\t", "<s> </s> <unk> <0x0A>", "x▁y ▁▁ z", "\x00a\x00",
             "日本語テキスト" * 50, "😀😀 é́", "----====" * 40, "    a", "hello  world   foo    "]
    for alphabet, longest in (("abcdeABC  ..--=\n\t12éüß日本😀▁<>", 60), ("ab- =1", 300)):
        texts += ["".join(chance.choices(alphabet, k=chance.randint(0, longest))) for _ in range(1500)]
    expected = [len(ids) for ids in counter.model.encode(texts)]
    assert [n for at in range(0, len(texts), 100) for n in counter.count(texts[at:at + 100])] == expected
    assert counter.count([]) == []


def test_token_counts_of_odd_rows(spark):
    long_text = "many words. " * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (None, "Grüße", "x"), (3, "one", "x"), (3, "one", "x"), (4, long_text, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = Counter(map(tuple, token_counts.count_tokens(frame, MODEL).collect()))
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = Counter()
    for doc_id, text, _ in rows:
        tokens = len(encoder.encode(text or ""))
        expected[doc_id, len((text or "").encode()), tokens, tokens > 4096] += 1
    assert got == expected
    assert token_counts.count_tokens(frame.limit(0), MODEL).count() == 0


def plain_audit(documents, labels, min_words):
    """Each order applied document by document."""
    rows = []
    for doc_id, text, part in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = doc_id is not None and any(
            other is not None and other < doc_id and (other_text or "") == text for other, other_text, _ in documents)
        fails = {"A": len(words) < min_words, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": smaller}
        marks = [mark for mark in labels if doc_id is not None and mark[0] == doc_id]
        rows.append((part or "", {f for f in fails if fails[f]}, any(m[1] == 1 for m in marks),
                     any(m[2] == 1 for m in marks)))
    found, removed_by = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                redundant = sum(name in row[1] for row in gone)
                left = [row for row in left if name not in row[1]]
                gone += removed
                removed_by[part, name] += len(removed)
                found[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(row[0] == part and row[1] == {name} for row in rows),
                    sum(row[2] for row in removed), sum(row[3] for row in removed)]
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_filter_interactions_match_each_order_applied(spark):
    chance = random.Random(4)
    documents = [(1, None, None), (2, "", "a"), (None, "", "a"), (None, "one two", "b"), (7, "one two", "b"),
                 (7, "one two", "b"), (9, "\v\f x y   z", "a")]
    for doc_id in range(10, 250):
        words = chance.choices(["red", "Blue", "GREEN", "r&d", "tea", "über", "x", "sky", "oak"], k=chance.randint(0, 9))
        documents.append((doc_id, " ".join(words), chance.choice(["a", "b", "", None])))
    labels = [(doc_id, chance.choice([0, 1, None]), chance.choice([0, 1])) for doc_id in range(0, 250, 2)]
    labels += [(7, 1, 0), (7, 0, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_filters(frame, marks, min_words=3).collect()}
    assert got == plain_audit(documents, labels, 3)
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0


def test_wide_counters_do_not_overflow():
    n = 2 ** 62
    report = filter_audit.order_report("p", "ABCDE", [(31, n, 1, 0), (1, n - 1, 0, 0), (0, 5, 0, 0)])
    first = report[(report.filter_order == "ABCDE") & (report.step == 1)].iloc[0]
    assert (first.removed, first.kept, first.unique_fails) == (2 * n - 1, 5, n - 1)


def plain_comparison(documents, min_documents, top_terms):
    """Every share of every source and term written out."""
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in documents:
        text, lang, source = text or "", lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    rows = set()
    for lang, sources in groups.items():
        kept = sorted(t for t in held[lang] if held[lang][t] >= min_documents)
        whole = Counter()
        for source in sources:
            whole.update(counts[lang, source])

        def shares(found):
            total = sum(found[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (found[t] + 5) // total for t in kept}

        by_source, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for source, p in by_source.items():
            pairs = [(s, sum(abs(p[t] - other[t]) for t in kept)) for s, other in by_source.items() if s != source]
            terms = [(t, p[t] - q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                items = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                rows |= {(lang, source, part, *item, rank) for rank, item in enumerate(items, 1)}
    return rows


def test_source_comparison_matches_plain_shares(spark):
    chance = random.Random(6)
    words = ["river", "House", "ÉTÉ", "été", "naïve", "o'clock", "x1y", "日本", "a_b", "[tag]", "oak", "elm", "ash", "𝒳"]
    documents = [(None, None, None), ("", "en", "quiet"), ("...", "fr", "s1"), ("...", "fr", "s2")]
    for _ in range(300):
        source = chance.choice(["s1", "s2", "s3", None])
        pool = words[:10] if source == "s1" else words[3:]
        documents.append((" ".join(chance.choices(pool, k=chance.randint(0, 5))), chance.choice(["en", "en", "de"]), source))
    documents += [("river river oak", "en", "s2")] * 40
    frame = spark.createDataFrame([(*row, 1) for row in documents], "text string, lang string, source string, p int")
    got = divergence.compare_sources(frame, min_documents=12, top_terms=4).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_comparison(documents, 12, 4)
    assert divergence.compare_sources(frame.limit(0)).count() == 0
