"""Fingerprints of words do not depend on how a buffer is cut."""

import random

import numpy as np
import pyarrow as pa

from marquee.llm import words


def test_blocks_change_no_fingerprint(monkeypatch):
    rng = random.Random(3)
    texts = ["", None, "one", " ", *("".join(rng.choice("ab \n\té") for _ in range(rng.randrange(300))) for _ in range(40)), "x" * 500, ""]
    prints, first = words.word_prints(pa.array(texts), fold_case=True)
    assert np.diff(first).tolist() == [len((t or "").split()) for t in texts]
    for size in (1, 7, 100):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        again = words.word_prints(pa.array(texts), fold_case=True)
        assert np.array_equal(again[0], prints) and np.array_equal(again[1], first)
    names = [w for t in texts for w in (t or "").split()]
    assert len(set(names)) == len(set(prints.tolist())) == len(set(zip(names, prints.tolist())))


def test_nothing_at_all():
    for texts in (pa.array([], pa.string()), pa.array(["", None])):
        prints, first = words.word_prints(texts)
        assert len(prints) == 0 and first.tolist() == [0] * (len(texts) + 1)
