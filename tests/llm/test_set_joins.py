"""Near-duplicate documents and repeated lines against brute force."""

import random

import numpy as np
import pytest

from mercado.llm import line_dedup
from mercado.llm.key_filter import KeyFilter, frequent_keys
from mercado.llm.line_dedup import repeated_lines, without_repeated_lines
from mercado.llm.set_join import CELLS
from mercado.llm.shingle_join import near_duplicate_groups
from mercado.llm.texts import mix


def _set(text, width):
    words = (text or "").lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _match(a, b, percent):
    return bool(a & b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.fixture(scope="module")
def copies():
    """Invented texts: copies with a few words changed, exact copies, short ones."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one two", "one  TWO", "one"]
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([30, 80, 200]))
        for _ in range(pick.choice([1, 2, 12])):
            changed = list(base)
            for _ in range(pick.randint(0, 4)):
                changed[pick.randrange(len(base))] = pick.choice(words)
            texts.append(" ".join(changed))
    pick.shuffle(texts)
    return texts


def test_groups_of_near_duplicates(spark, copies, folder):
    sets = [_set(text, 4) for text in copies]
    group = list(range(len(copies)))
    for _ in copies:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and _match(a, b, 85):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(copies)], "doc_id long, text string, size int")
    found = {r.doc_id: r for r in near_duplicate_groups(rows, folder, width=4, percent=85).collect()}
    assert [found[i].component_id for i in range(len(copies))] == group
    assert [found[i].n_shingles for i in range(len(copies))] == [len(s) for s in sets]


@pytest.mark.parametrize("percent", [80, 60])
def test_repeated_lines(spark, copies, percent):
    lines = [t for t in copies if t is None or "\n" not in t]
    # Invented short and middling lines with a word more, less or changed.
    pick = random.Random(21)
    for size in [1, 2, 3, 4, 4, 5, 8, 10, 24, 30, 36] * 3:
        base = [f"s{pick.randrange(9)}" if size < 6 else f"s{pick.randrange(300)}" for _ in range(size)]
        lines += [" ".join(base), " ".join(base[1:]), " ".join([*base[:-1], "x"]), " ".join(reversed(base)).upper()]
    pick.shuffle(lines)
    texts = ["\n".join(filter(None, lines[i:i + 4])) for i in range(0, len(lines), 4)]
    seen, expected = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate(text.split("\n")):
            own = _set(line, 1)
            if any(_match(own, other, percent) for other in seen):
                expected.add((i, n))
            seen.append(own)
    rows = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, line string, _lines string, starts string").repartition(3)
    assert {tuple(r) for r in repeated_lines(rows, percent).collect()} == expected
    left = {r.doc_id: r for r in without_repeated_lines(rows, percent).collect()}
    for i, text in enumerate(texts):
        kept = "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in expected)
        assert (left[i].text if i in left else "").strip() == kept.strip()
    assert {(r.line, r._lines, r.starts) for r in left.values()} == {("x", "y", "z")}


def test_odd_rows_of_lines(spark):
    """Made-up rows: NULLs, repeated ids with equal and other texts, and a million line breaks."""
    line, other = "this line is in several of the documents", "nothing else looks like this one here"
    rows = [(None, line), (None, None), (1, f"{line}\n{other}"), (1, f"{line}\n{other}"), (1, f"first\n{line}"), (2, None),
            (3, "\n" * 1_000_000 + "a last word"), (4, "\n \n"), (5, line)]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text and r.text.strip()) for r in found), key=repr) == sorted([
        (None, line), (None, None), (1, other), (1, other), (1, "first"), (2, None), (3, "a last word"), (4, "")], key=repr)


def test_a_text_is_split_once_and_not_for_every_line(spark):
    """Made-up texts; work on one text must not grow with the square of its lines."""
    rows = spark.createDataFrame([(1, "a b c\nd e f"), (2, "g h i\na b c\nj")], "doc_id long, text string")
    left = without_repeated_lines(rows)
    assert {tuple(r) for r in left.collect()} == {(1, "a b c\nd e f"), (2, "g h i\nj")}
    assert left._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_lines_with_a_changed_word(spark):
    line = "one changed word in the middle must not hide a copied line"
    rows = [(1, line), (2, line.replace("middle", "centre")), (3, "a short line"), (4, "a short text")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(2, 0)]


def test_no_documents(spark, tmp_path, folder):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(rows, folder + "_a").count() == 0
    assert repeated_lines(rows).count() == 0


def test_near_copies_are_sent_to_few_groups(spark):
    """Forty made-up copies of a line of 60 words, each with one word changed, share dozens of pairs."""
    line = [f"w{i}" for i in range(60)]
    texts = [" ".join([*line[:i], f"x{i}", *line[i + 1:]]).encode() for i in range(40)]
    lines = line_dedup._Lines(texts, np.zeros(1 << CELLS, dtype=np.uint8), 80)
    rows = [(i, lines.words[b:b + n].tobytes()) for i, (b, n) in enumerate(zip(lines.begins.tolist(), lines.sizes.tolist()))]
    all_keys = spark.sparkContext.broadcast(KeyFilter(np.full((2, 1), 255, dtype=np.uint8), np.ones(2, dtype=np.int64)))
    sets = spark.createDataFrame(rows, "set_id long, words binary")
    sent = line_dedup._groups(sets, 80, all_keys, 4).collect()
    assert {r.set_id for r in sent} == set(range(40))
    assert len(sent) < 5 * 40


def test_key_filter_holds_frequent_keys_and_few_others(spark):
    keys = mix(np.arange(1, 400_001, dtype=np.uint64))
    rows = spark.range(2, numPartitions=2)
    found = frequent_keys(rows, lambda batch: iter([keys[:200_000]] * batch.num_rows), least=2, bits=22)
    assert found.holds(keys[:200_000]).all()
    assert found.holds(keys[200_000:]).mean() < 0.005


def test_copies_of_long_lines_are_all_found(spark):
    """Three hundred made-up lines and their copies with one word changed."""
    pick = random.Random(5)
    lines = [[f"w{pick.randrange(5000)}" for _ in range(pick.randint(20, 90))] for _ in range(300)]
    texts = [" ".join(line) for line in lines] + [" ".join([*line[1:], f"x{i}"]) for i, line in enumerate(lines)]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(300, 600)}
