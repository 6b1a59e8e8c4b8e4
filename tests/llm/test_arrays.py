import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.arrays import Texts, coverage_mask
from scorelake.llm.words import split_words

FRAGMENTS = [b"a", b"aaaaaaaa", b"bbbbbbbb", b"\0", b" ", b"\x0b", b"\x1c"]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 10))))
def test_coverage_mask_is_union_of_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {i for start, length in spans for i in range(start, start + length)}
    assert set(np.flatnonzero(coverage_mask(40, starts, starts + lengths))) == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join)))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(Texts.of(pa.array([b"cut off", *texts], pa.binary())[1:]))
    expected = [word for text in texts for word in text.split()]
    assert np.diff(actual.offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )
