"""Test the vectorised word splitting and hashing shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm.tasks import iter_text_slices
from shelflife.llm.words import Words

texts = st.lists(
    st.none() | st.text("ab \t\n\0é中😀 ", max_size=40), min_size=1, max_size=6
)


@given(texts)
@settings(deadline=None, database=None)
def test_split_matches_regex_and_hashes_match_only_for_equal_words(input_texts):
    words = Words.split(pa.array(["skipped", *input_texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in input_texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_slices_preserve_all_rows_and_exceed_limit_by_at_most_one_text():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (4, 4, 4, 50, 0, 1, 9, 3)]}
    )
    slices = [
        part["text"].to_pylist() for part in iter_text_slices([batch, batch[:0]], 10)
    ]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(part and sum(map(len, part[:-1])) < 10 for part in slices)
