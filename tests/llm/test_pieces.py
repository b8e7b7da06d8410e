import os
import random

import pytest
import sentencepiece

from ratingflow.llm.pieces import SPACE, PieceCoder, encode_texts


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def coder(model_file):
    return PieceCoder(model_file)


def best_path(coder, text):
    """The same search with all places kept to the end."""
    best = [(0.0, 0, -1)] + [None] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - coder.longest), end):
            score, piece = coder.pieces.get(text[start:end], (float("-inf"), -1))
            if piece < 0:
                if end - start > 1:
                    continue
                score = coder.unknown_score
            if best[end] is None or best[start][0] + score > best[end][0]:
                best[end] = best[start][0] + score, start, piece
    parts, end = [], len(text)
    while end:
        _, start, piece = best[end]
        parts.append([piece] if piece >= 0 else [coder.byte_ids[b] for b in text[start:end].encode()])
        end = start
    return [i for part in reversed(parts) for i in part]


def test_streaming_search_finds_the_best_path(coder):
    r = random.Random(1)
    for _ in range(200):
        text = "".join(r.choice("abcdehinorst  .\n1ёéß日😀") for _ in range(r.randint(1, 150)))
        spaced = SPACE + text.replace(" ", SPACE)
        parts = list(coder.search(spaced))
        assert sum(parts, []) == best_path(coder, spaced) == coder.encode(text).tolist()
        assert coder.decode(coder.encode(text)) == text


def test_ids_are_handed_on_before_the_text_ends(coder):
    parts = list(coder.search("the" * 5000))
    assert len(parts) > 100 and max(map(len, parts)) < 100


def test_merge_order_becomes_probabilities(model_file, coder):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["The interpretation of international agreements", "Several people were waiting for the next train home.",
             "Das ist eine schöne Geschichte über einen alten Mann."]
    ours = [coder.encode(text).tolist() for text in texts]
    assert ours[0] == library.encode(texts[0])
    assert sum(map(len, ours)) <= 1.02 * sum(map(len, library.encode(texts)))
    assert PieceCoder._log_probabilities([-2.5, -3.0]) == [-2.5, -3.0]
