"""Repeated passages, collocations and spelling variants against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from mercado.llm.collocations import collocations
from mercado.llm.repeated_passages import remove_repeated_passages, rounds_within, symbol_starts
from mercado.llm.spellings import spelling_variants, vocabulary


@pytest.fixture(scope="module")
def texts():
    """Invented texts that share passages of all lengths, with runs of one word."""
    pick = random.Random(31)
    words = [f"w{i}" for i in range(60)] + ["Ça", "the", "a"]
    passages = [pick.choices(words, k=pick.choice([5, 19, 20, 21, 40, 90])) for _ in range(12)] + [["ha"] * 45]
    out = [None, "", " \n\t ", "one two", "ha " * 70]
    for _ in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.4 else pick.choices(words, k=pick.randint(0, 30))
                 for _ in range(pick.randint(1, 6))]
        out.append(pick.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    return out + out[-3:]


@pytest.mark.parametrize("size", [2, 20, 45])
def test_repeated_passages(spark, texts, size):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for at in range(len(words) - size + 1):
            passage = tuple(words[at:at + size])
            if passage in seen:
                covered |= set(range(at, at + size))
            seen.add(passage)
        expected[i] = (" ".join(w for j, w in enumerate(words) if j not in covered), len(words), len(covered))
    rows = spark.createDataFrame([(i, t, t, b"") for i, t in enumerate(texts)],
                                 "doc_id long, text string, starts string, version binary").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(rows, size).collect()}
    assert found == expected


def test_versions_of_a_document_are_not_earlier_than_each_other(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, passage), (1, passage), (1, "x " + passage), (None, passage), (None, None), (2, "y y")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in found) == {
        (1, 25, 25): 2, (1, 26, 25): 1, (None, 25, 0): 1, (None, 0, 0): 1, (2, 2, 0): 1}
    found = remove_repeated_passages(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()
    assert [r.n_removed for r in found] == [0, 0]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_boundary_depends_only_on_its_surroundings():
    import numpy as np

    rounds, reach = rounds_within(20)
    assert (rounds, reach) == (3, 6)
    pick = np.random.default_rng(4)
    passage = pick.integers(0, 2**63, 20, dtype=np.uint64)
    passage[3:6] = passage[3]
    inner = set()
    for _ in range(50):
        before, after = (pick.integers(0, 2**63, pick.integers(0, 9), dtype=np.uint64) for _ in range(2))
        words = np.concatenate([before, passage, after])
        starts = symbol_starts(words, np.zeros(len(words), dtype=int), rounds) - len(before)
        inner.add(tuple(s for s in starts.tolist() if reach <= s <= 20 - reach))
    assert len(inner) == 1 and inner.pop()


def _no_documents(spark):
    return spark.createDataFrame([], "text string, lang string")


def test_collocations(spark, folder):
    """Invented phrases over a small vocabulary, some of them always together."""
    pick = random.Random(5)
    fixed = ["New York", "as well as", "in spite of that", "ha ha"]
    rows = [(None, None), ("", "en"), ("one", "fr"), ("\x1c odd\x0bline", "en")]
    for _ in range(300):
        parts = [pick.choice(fixed) if pick.random() < 0.3 else pick.choice("abcdefgh") for _ in range(30)]
        rows.append((pick.choice(["a  b\t", ""]) + pick.choice([" ", ", ", " \n"]).join(parts), pick.choice(["en", None, "fr"])))
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= 6}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in kept.items():
            if any(inside(p, q) and 100 * b >= 90 * a for q, b in kept.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        expected += [(lang, rank, p, -a, l, r, total[lang], -score)
                     for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:25], 1)]
    documents = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int")
    found = collocations(documents.repartition(3), folder, least=6, longest=4, absorbed=90, most=25)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 30


def test_scores_of_huge_counts_are_exact(spark, folder, monkeypatch):
    from mercado.llm import collocations as module

    n = 10**13
    counts = [("en", "", 0, n), ("en", "a", 1, n // 3), ("en", "b", 1, n // 7), ("en", "a b", 2, n // 11)]
    monkeypatch.setattr(module, "phrase_counts",
                        lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, n long"))
    row = collocations(_no_documents(spark), folder).first()
    assert row.score == 1000 * (n // 11) * n // ((n // 3) * (n // 7))


def test_no_collocations_in_an_empty_table(spark, folder):
    assert collocations(_no_documents(spark), folder).count() == 0


def _variants(words: dict[str, int]) -> dict:
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    close = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(some, key=lambda x: (-words[x], x)) for w, some in close.items() if some}
    form = {w: x for w, x in best.items() if words[x] >= 5 * words[w]}
    out = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(close[word]), words.get(form.get(word)))
    return out


def test_spelling_variants(spark, folder):
    """Invented words and misspellings of them, also of misspellings."""
    pick = random.Random(12)
    words = {}
    for _ in range(150):
        word, n = "".join(pick.choices("abéÿ×", k=pick.choice([1, 2, 5, 9, 70]))), pick.randint(1, 10**7)
        for _ in range(4):
            words[word] = n
            at, n = pick.randrange(len(word)), n // pick.choice([2, 5, 30])
            word = word[:at] + pick.choice(["", "a", "zz"]) + word[at + pick.randint(0, 1):] or "a"
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(rows, folder).collect()}
    assert found == _variants(words)
    assert sum(form is not None and root != form for form, root, *_ in found.values()) > 5


def test_vocabulary_and_its_empty_table(spark, folder):
    rows = [("Élan élans Bécasse, BÉCASSE bÉcasse!",), ("bécasse's straße", ), (None,), ("bec bécasse的bécasse",)]
    found = vocabulary(spark.createDataFrame(rows, "text string"), shortest=6, least=2).collect()
    assert {r.word: r.n for r in found} == {"bÉcasse": 2, "bécasse": 4}
    empty = vocabulary(spark.createDataFrame([], "text string"))
    assert spelling_variants(empty, folder).count() == 0
