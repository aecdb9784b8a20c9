import re

from hypothesis import given, settings
from hypothesis import strategies as st

from docweave.functions.splitter import DOCUMENT_SEPARATORS, PAGE_SEPARATORS, split_text


def test_hand_cases():
    assert split_text("aa bb cc dd ee", 8, 3) == ["aa bb cc", "cc dd", "dd ee"]
    assert split_text("abcdefghij", 4, 1) == ["abcd", "defg", "ghij"]
    assert split_text("one\n== page ==\ntwo", 2000, 200) == ["one\n== page ==\ntwo"]
    assert split_text("one\n== page ==\ntwo", 16, 0) == ["one", "== page ==\ntwo"]
    for blank in [None, "", "   ", "\n\t\x0b　"]:
        assert split_text(blank, 10, 2) == []


def test_long_piece_is_split_again_without_overlap_across():
    text = "short\n\n" + "x" * 25 + "\n\nend"
    got = split_text(text, 10, 2)
    assert got[0] == "short"
    assert got[-1] == "end"
    middle = got[1:-1]
    assert all(set(c) == {"x"} and len(c) <= 10 for c in middle)
    assert sum(len(c) for c in middle) >= 25


def test_page_separators_prefer_paragraphs():
    text = "a b c\n\nd e f"
    assert split_text(text, 6, 0, PAGE_SEPARATORS) == ["a b c", "d e f"]


words = st.lists(st.text(alphabet="ab \n　é", min_size=0, max_size=12), max_size=30)


@settings(max_examples=300, deadline=None)
@given(words, st.integers(min_value=1, max_value=40), st.integers(min_value=0, max_value=20))
def test_properties(parts, size, overlap):
    text = "\n".join(parts)
    chunks = split_text(text, size, overlap, DOCUMENT_SEPARATORS)
    for c in chunks:
        assert c and c == c.strip()
        assert len(c) <= size
        assert c in text
    # without overlap every piece is emitted once, in order: nothing is lost
    if overlap == 0:
        assert re.sub(r"\s+", "", "".join(chunks)) == re.sub(r"\s+", "", text)
