import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ratingflow.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_are_those_of_the_library(spark, documents, odd_rows, vocabulary, library, tmp_path):
    r = random.Random(1)
    made = ["".join(r.choice("abcdehinorst  .\n1ёéß日😀'\x1c\x85　") for _ in range(r.randint(1, 300))) for _ in range(200)]
    made += ["".join(r.choice("ab") for _ in range(r.randint(1, 64))) for _ in range(200)] + ["we'll  it's\t\t x \r\n", "a\x00b", "<|endoftext|>"]
    rows = documents([*odd_rows, *enumerate(made, 100)]).withColumn("ids", F.lit("clash"))
    encoded = byte_pairs.encode_texts(rows.withColumn("same", F.col("text")), vocabulary, str(tmp_path / "words"))
    found = encoded.withColumn("bytes", byte_pairs.decoded(F.col("ids"), vocabulary)).collect()
    assert len(found) == len(made) + len(odd_rows)
    for row in found:
        if row.same is None:
            assert row.ids is None and row.bytes is None
        else:
            assert row.ids == library.encode_ordinary(row.same) and bytes(row.bytes) == row.same.encode()


def test_no_rows(spark, documents, vocabulary, tmp_path):
    assert byte_pairs.encode_texts(documents([]), vocabulary, str(tmp_path / "words")).count() == 0


def test_joins_keep_to_their_limit_and_order(vocabulary):
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"abc": 5}
    assert byte_pairs.join_parts(b"abcab", ranks) == [b"abc", b"ab"]
    assert byte_pairs.join_parts(b"abcab", ranks, below=4) == [b"a", b"bc", b"a", b"b"]
    assert byte_pairs.join_parts(b"", ranks) == []
    assert len(vocabulary.joins()) == len(vocabulary.ranks) - 256
