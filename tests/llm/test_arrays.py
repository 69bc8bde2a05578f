"""The NumPy steps that tasks share, on generated input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm import arrays
from ebbtide.llm.words import WordIndex
from tests.llm.support import words_of

no_deadline = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("ab \n\t\x00\x1fé", max_size=40), max_size=6)
integer_lists = st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1), max_size=5)


@no_deadline
@given(integer_lists)
def test_packed_integers_come_back(lists):
    values = np.array([value for one in lists for value in sorted(one)], np.uint64)
    bounds = arrays.lengths_to_offsets([len(one) for one in lists])
    codecs = (arrays.pack, arrays.unpack), (
        arrays.pack_ascending,
        arrays.unpack_ascending,
    )
    for pack, unpack in codecs:
        found, found_bounds = unpack(pack(values, bounds))
        assert (found.tolist(), found_bounds.tolist()) == (
            values.tolist(),
            bounds.tolist(),
        )


@no_deadline
@given(st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)))
def test_groups_are_ranked_by_key(keys):
    ranks, places = arrays.group(np.array(keys, np.uint64))
    distinct = sorted(set(keys))
    assert [keys[place] for place in places] == distinct
    assert [distinct[rank] for rank in ranks] == keys


@no_deadline
@given(texts, st.integers(1, 3))
def test_hashes_are_equal_exactly_for_equal_word_sequences(batch, size):
    words = WordIndex(pa.array(["cut off", *batch], pa.string())[1:])
    split = [words_of(text) for text in batch]
    grams = [tuple(one[: end + 1][-size:]) for one in split for end in range(len(one))]
    hashes = words.grams(size, np.arange(len(words))).tolist()
    assert words.counts.tolist() == [len(one) for one in split]
    assert (
        len(set(grams)) == len(set(hashes)) == len(set(zip(grams, hashes, strict=True)))
    )


@no_deadline
@given(texts)
def test_portions_cover_every_row_once(batch):
    cells = pa.array(batch, pa.string())
    assert [
        text for rows in arrays.iter_chunk_slices(cells, 16) for text in batch[rows]
    ] == batch
