"""Tests that vectorized text operations match plain string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from restframe.llm.texts import PreTokens, TextBuffer, Words, slice_batches
from restframe.llm.vocabulary import Lexicon
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab.,é日 \n\t\xa0\x00", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.texts.stretches(words.starts, words.ends).to_pylist() == expected
    assert (
        words.hashes.tolist()
        == TextBuffer(pa.array(expected, pa.binary())).hashes().tolist()
    )
    assert len(set(words.hashes.tolist())) == len(set(expected))


@given(TEXTS)
@settings(deadline=None)
def test_pre_tokenization_is_lossless(texts):
    pre_tokens = PreTokens(pa.array(texts, pa.string()))
    parts = pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
    joined = [
        b"".join(parts[start:end]).decode()
        for start, end in zip(pre_tokens.bounds, pre_tokens.bounds[1:])
    ]
    assert joined == [text or "" for text in texts]


def test_slice_batches_limits_bytes_without_splitting_texts():
    texts = ["a" * 900_000] * 7 + ["b" * 5_000_000, None, "c"]
    batches = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert [batch.num_rows for batch in batches] == [3, 2, 2, 1, 2]


def test_lexicon_lookup_requires_exact_match():
    lexicon = Lexicon(
        pa.table({"word": [b"a", b" long word here", b""], "value": np.arange(3)})
    )
    assert lexicon.get(
        pa.array([b"", b"b", b" long word here", b"a\x00"])
    ).to_pylist() == [2, None, 1, None]
