"""Periodic runs against a search of all periods."""

import numpy as np
from corpora import documents, odd_texts, prose

from fulgur.llm import periodic_runs


def plain_runs(words, least=12):
    """start, length and period of every run, by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        begin = 0
        for k in range(len(words) - q + 1):
            if k == len(words) - q or words[k] != words[k + q]:
                if k - begin >= q and k + q - begin >= least:
                    found.setdefault((begin, k + q - begin), q)
                begin = k + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive_words():
    """Lists of few different words with many runs, of small and large periods."""
    draw, out = np.random.default_rng(7), []
    fibonacci, thue = ["a", "ab"], "a"
    for _ in range(11):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(8):
        thue += thue.translate(str.maketrans("ab", "ba"))
    out += [list(fibonacci[-1][:400]), list(thue), ["x"] * 150, ["x"] * 90 + ["y"] + ["x"] * 90]
    for k in range(60):
        part = [str(x) for x in draw.integers(0, 2 + k % 3, draw.integers(1, 90))]
        turns, rest = int(draw.integers(1, 6)), [str(x) for x in draw.integers(0, 3, 30)]
        out.append(rest[:k % 30] + part * turns + part[:len(part) // 2] + rest)
    return out


def test_runs_match_a_search_of_all_periods(spark, monkeypatch):
    texts = odd_texts()[:4] + [(20 + k, " ".join(w)) for k, w in enumerate(repetitive_words())] + [(900, prose(9, 300)), (None, "b " * 40)]
    texts += [(901, "Hey\tHey\n" * 10), (902, "hey Hey " * 10), (902, "ho " * 13)]
    want = sorted((-1 if k is None else k, plain_runs((t or "").split())) for k, t in texts)
    for long in (periodic_runs.LONG_TEXT, 60):
        monkeypatch.setattr(periodic_runs, "LONG_TEXT", long)
        monkeypatch.setattr(periodic_runs, "SPAN", 128)
        rows = periodic_runs.collapse(documents(spark, texts)).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, [tuple(x) for x in r.runs]) for r in rows) == want
    whole = dict(texts)
    for r in rows:
        words = (whole[r.doc_id] or "").split()
        gone = {k for s, n, q in plain_runs(words) for k in range(s + q, s + n)}
        assert r.doc_id == 902 or r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_documents(spark):
    assert periodic_runs.collapse(documents(spark, [(1, "a")]).filter("doc_id > 1")).count() == 0
