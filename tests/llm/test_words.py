"""Words cut from bytes, against regular expressions."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclescope.llm import words as w

LOWER = {c: c + 32 for c in range(65, 91)}
KINDS = {
    "plain": (w.PLAIN_WORDS, r"[^\x20\x09-\x0D]+", False),
    "folded": (w.FOLDED_WORDS, r"[^\x20\x09-\x0D]+", True),
    "letters": (w.LETTER_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
}


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("span", [3, 1 << 17])
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.none() | st.text("aAbZé1- \n\t\x0b", max_size=30), max_size=6))
def test_words_match_the_pattern(kind, span, texts):
    how, pattern, fold = KINDS[kind]
    before, w._SPAN = w._SPAN, span
    try:
        column = pa.array(["x", *texts], pa.string())[1:]
        found, (data, _) = w.read_words(column, how), w.column_bytes(column)
    finally:
        w._SPAN = before
    read = lambda x: x.translate(LOWER) if fold else x
    names = {}
    for i, text in enumerate(texts):
        own = slice(found.first[i], found.first[i + 1])
        got = [read(bytes(data[a:b]).decode()) for a, b in zip(found.start[own], found.stop[own])]
        assert got == re.findall(pattern, read(text or ""))
        for name, word in zip(found.name[own].tolist(), got):
            assert names.setdefault(name, word) == word
    assert len(set(names.values())) == len(names)


def test_windows_name_runs_wherever_they_stand():
    name = np.random.default_rng(1).integers(0, 2**63, 300, dtype=np.uint64)
    name[200:260] = name[10:70]
    runs = w.windows(name, 50)
    assert (runs[10:21] == runs[200:211]).all() and len(np.unique(runs)) == len(runs) - 11
    assert len(w.windows(name[:49], 50)) == 0
