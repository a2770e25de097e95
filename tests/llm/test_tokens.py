"""Token files, counts and packing against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercado.llm.packing import binary_lengths, pack, write_buckets
from mercado.llm.token_counts import TokenCounter, count_tokens
from mercado.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from mercado.llm.tokens import PieceEncoder

DOCUMENTS = "doc_id long, text string, ids int"


def _expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_ids(tokenizer_dir, odd_texts, name):
    path = os.path.join(tokenizer_dir, name)
    parts = [*" \n\t\x1c\x85.,'!aZéßΣİ的1", "  ", "'s", "<|endoftext|>", "hello", "World", "́", " "]
    pick = random.Random(3)
    texts = odd_texts + ["".join(pick.choices(parts, k=pick.randint(0, 20))) for _ in range(3000)]
    encoder = PieceEncoder(path, keep=500)
    assert [encoder.encode(text).tolist() for text in texts] == _expected(path, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_give_the_library_ids(tokenizer_dir, odd_texts, name):
    """Made-up texts of words, marks and white space in any order."""
    path = os.path.join(tokenizer_dir, name)
    parts = [*" \n\t\r\v\x1c\x85\xa0\u2028.,'!aZéßΣİK的1", "  ", "\n\n", "'s", "<|endoftext|>", " hello", "\nWorld", " World.", "\u0301"]
    pick = random.Random(4)
    texts = odd_texts + ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(20_000)]
    encoder = PieceEncoder(path, keep=5000)
    found = encoder.encode_all(pa.array(["cut off", *texts])[1:])
    assert [ids.tolist() for ids in found] == _expected(path, texts)
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_words_are_tokenized_once(tokenizer_dir):
    encoder = PieceEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    asked, tokenize = [], encoder.spaced.tokenize
    encoder.spaced.tokenize = lambda word: asked.append(word) or tokenize(word)
    assert len(list(encoder.encode_all(pa.array(["a word, a word. A word", "the word; a\nword"] * 50)))) == 100
    assert sorted(asked) == sorted({*asked}) != []


def test_counter_agrees_with_the_library(tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = odd_texts + ["abab" * 500, "x" * 3001]
    assert TokenCounter(path).count(texts) == list(map(len, _expected(path, texts)))


def test_counts_of_rows(spark, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd_texts)], DOCUMENTS)
    found = {r.doc_id: r for r in count_tokens(rows, path, limit=20).collect()}
    for i, ids in enumerate(_expected(path, odd_texts)):
        assert (found[i].n_tokens, found[i].over_limit) == (len(ids), len(ids) > 20)
        assert found[i].n_bytes == len((odd_texts[i] or "").encode())
    assert count_tokens(rows.limit(0), path).count() == 0


def test_rank_code_round_trip():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 5], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        assert (decode_ranks(*encode_ranks(ranks[:n]), n) == ranks[:n]).all()
    assert len(encode_ranks(ranks[:2])[1]) == 2


def test_token_files_round_trip(spark, tokenizer_dir, odd_texts, folder):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = spark.createDataFrame([(1000 - i, t, 0) for i, t in enumerate(odd_texts)], DOCUMENTS).repartition(3)
    write_token_files(rows, path, folder, end_id=0)
    found = read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(found, _expected(path, odd_texts)[::-1], strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 0]
        start += row.n_tokens


def test_token_files_of_no_documents(spark, tokenizer_dir, folder):
    rows = spark.createDataFrame([], DOCUMENTS)
    write_token_files(rows, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), folder, end_id=0)
    assert read_token_files(spark, folder).count() == 0


def test_packing_covers_every_token_once(spark, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd_texts)], DOCUMENTS)
    pieces = pack(rows, path, end_id=2, longest=64).toPandas()
    assert pieces["sequence_id"].is_unique and (pieces["offset"] == 0).all()
    for i, ids in enumerate(_expected(path, odd_texts)):
        mine = pieces[pieces["doc_id"] == i].sort_values("start")
        assert np.frombuffer(b"".join(mine["ids"]), "<u4").tolist() == [*ids, 2]
        assert (mine["start"] == mine["length"].cumsum() - mine["length"]).all()
        assert all(n <= 64 and n & (n - 1) == 0 for n in mine["length"])


def test_sequences_lie_in_a_folder_for_each_length(spark, tokenizer_dir, odd_texts, folder):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd_texts)], DOCUMENTS)
    packed = pack(rows, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2, longest=64)
    found = write_buckets(packed, folder)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, packed.collect()))
    lengths = {int(name.removeprefix("length=")) for name in os.listdir(folder) if name.startswith("length=")}
    assert lengths == {r.length for r in packed.select("length").distinct().collect()}
    assert {len(r.ids) for r in spark.read.parquet(os.path.join(folder, "length=64")).collect()} == {4 * 64}


def test_letters_of_newer_unicode_tables(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = ["ab\U0001e6c2c 1\U00016eb4 x", "\U00016eb4\U0001e6c2", "的ab的 \u2003 Ωm\u0301", "é \U0001e6c2's"]
    assert TokenCounter(path).count(texts) == [len(ids) for ids in _expected(path, texts)]


def test_binary_lengths():
    assert binary_lengths(4096 * 2 + 5, 4096).tolist() == [4096, 4096, 4, 1]
    assert binary_lengths(1, 4096).tolist() == [1]
    with pytest.raises(ValueError):
        pack(None, "", 0, longest=100)
