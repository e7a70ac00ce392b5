"""Tests that the vectorised tokenizer matches `bytes.split` and gives distinct words distinct hashes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from frayscan.llm.words import Words

text_lists_strategy = st.lists(
    st.text("aAbé\x00\x08\x0e \t\n\r\v\f", max_size=30) | st.text("ab", max_size=40),
    max_size=5,
)


@settings(deadline=None)
@given(text_lists_strategy)
def test_hashes_match_only_for_words_equal_ignoring_case(strings):
    encoded = [string.encode() for string in strings]
    words = Words(encoded)
    assert list(words.bounds[1:] - words.bounds[:-1]) == [
        len(text.split()) for text in encoded
    ]
    tokens = [word for text in encoded for word in text.lower().split()]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
