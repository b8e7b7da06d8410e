import math
from collections import Counter, defaultdict

import pytest

from ratingflow.llm.kneser_ney import discounts, score_texts, train
from ratingflow.session import fresh_state_path


def tokens(text):
    return [*(text or "").lower().split(), "</s>"]


class PlainModel:
    """The same model over dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t)))
        self.words, self.followed, self.after = Counter(), Counter(), defaultdict(dict)
        for (a, b), n in self.pairs.items():
            self.words[b] += n
            self.followed[b] += 1
            self.after[a][b] = n
        of = lambda counts: discounts([sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)])
        self.d, self.e = of(self.pairs), of(self.followed)

    def p(self, a, b):
        known = self.followed
        low = max(known[b] - self.e[min(known[b], 3)], 0) / len(self.pairs)
        low += sum(self.e[min(n, 3)] for n in known.values()) / len(self.pairs) / (len(known) + 1)
        if a not in self.after:
            return low
        n = self.after[a]
        total = sum(n.values())
        return max(n.get(b, 0) - self.d[min(n.get(b, 0), 3)],
                   0) / total + sum(self.d[min(x, 3)] for x in n.values()) / total * low


TRAINING = ["the cat sat on the mat", "the dog sat on the cat", "A dog and a cat", None, "",
            "on the mat the cat sat", "the the the the the"]


def test_scores_equal_a_plain_model(spark, documents):
    model = train(documents(list(enumerate(TRAINING))), fresh_state_path(spark, "lm"))
    plain = PlainModel(TRAINING)
    rows = [(1, "the cat sat"), (2, "a zebra sat on the dog"), (3, None), (4, ""), (None, "the cat sat"),
            (1, "the cat sat")]
    got = score_texts(documents(rows).withColumnRenamed("source", "score"), model).collect()
    assert len(got) == len(rows)
    texts = {(i, len(t or "")): t for i, t in rows}
    for r in got:
        t = tokens(texts[r.doc_id, r.n_chars])
        assert r.score == pytest.approx(sum(math.log10(plain.p(a, b)) for a, b in zip(["<s>", *t], t)))
        base = sum(math.log10((plain.words[x] + 1) / (plain.words.total() + len(plain.words) + 1)) for x in t)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known) == (len(t), sum(x in plain.words for x in t))
    assert (model.tokens, model.words, model.pairs) == (plain.words.total(), len(plain.words),
                                                        len(plain.pairs))


def test_probabilities_after_a_word_sum_to_one():
    plain = PlainModel(TRAINING)
    for before in ("<s>", "the", "cat", "never seen"):
        assert sum(plain.p(before, w) for w in [*plain.words, "any other word"]) == pytest.approx(1)


def test_held_out_texts_score_better_than_by_single_words(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = train(docs.where("doc_id % 5 <> 0"), fresh_state_path(spark, "lm"))
    total = score_texts(docs.where("doc_id % 5 = 0"),
                        model).agg({"score": "sum", "base_score": "sum"}).first().asDict()
    assert total["sum(score)"] > total["sum(base_score)"]


def test_odd_rows_and_an_empty_table(spark, documents, odd_rows):
    model = train(documents([]), fresh_state_path(spark, "lm"))
    assert (model.tokens, model.pairs) == (0, 0)
    scored = score_texts(documents(odd_rows), model).collect()
    assert len(scored) == len(odd_rows) and all(math.isfinite(r.score) and r.n_known == 0 for r in scored)
    model = train(documents(odd_rows), fresh_state_path(spark, "lm"))
    assert score_texts(documents([]), model).count() == 0
    assert all(r.n_known == r.n_tokens for r in score_texts(documents(odd_rows), model).collect())
