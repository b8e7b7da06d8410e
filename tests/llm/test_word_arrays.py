import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm.word_arrays import PUNCTUATION, WHITE_SPACE, word_blocks

texts = st.lists(st.one_of(st.none(), st.text(alphabet="aAbZ9 .\n\x0bé日", max_size=12)), max_size=8)


@settings(deadline=None, max_examples=200)
@given(texts, st.sampled_from([4, 1000]))
def test_words_match_a_regular_expression(values, block_bytes):
    for table, pattern in ((WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
                           (PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), v or "") for v in values]
        want = [(i, w) for i, v in enumerate(lowered) for w in re.findall(pattern, v)]
        got = [(b.first + int(t), int(h))
               for b in word_blocks(pa.array(values, pa.string()), table, block_bytes)
               for t, h in zip(b.text, b.hashes)]
        assert [i for i, _ in got] == [i for i, _ in want]
        names = {}
        assert all(names.setdefault(h, w) == w for (_, h), (_, w) in zip(got, want))
        assert len(names) == len({w for _, w in want})


def test_slices_of_a_batch_keep_their_own_words():
    whole = pa.array(["one two", "three", None, "two"])
    (part,) = word_blocks(whole[1:])
    (all_of,) = word_blocks(whole)
    assert np.array_equal(part.hashes, all_of.hashes[2:]) and part.text.tolist() == [0, 2]
