"""Small corpora for the tests; all texts are made up."""

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch mesa nadir oasis pearl quartz ridge".split()
#: Columns that clash with names the operators use inside.
EXTRA = "source string, n_chars int, words string, band string, text_sha256 string, `start` string, other_id string, rank int"


def prose(seed: int, n: int) -> str:
    """``n`` words in lines of about twenty, no two seeds alike."""
    draw = random.Random(seed)
    words = [draw.choice(WORDS) + draw.choice(WORDS)[:draw.randint(0, 3)] for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 20]).capitalize() + "." for k in range(0, n, 20))


def documents(spark, texts, extra=True):
    """Texts, or pairs of doc_id and text, as a table of documents in several partitions."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    if extra:
        rows = [(k, t, f"src{(k or 0) % 3}" if k != 1 else None, len(t or ""), "w", "b", "s", "x", "o", 7) for k, t in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + (f", {EXTRA}" if extra else "")).repartition(3)


def odd_texts():
    """Null, empty, blank, very short, very long, repeated and strange texts, with repeated and missing ids."""
    long = prose(1, 30_000)
    return [(0, None), (1, ""), (2, "   \n \n"), (3, "a"), (4, long), (5, long), (6, "word " * 500), (7, "x" * 5_000),
            (8, "Ünïcödé ☃ ▁ \x00 \x1f 中文\r\n\ttail  "), (9, prose(2, 120)), (9, prose(2, 120)), (10, prose(3, 90)),
            (10, prose(4, 90)), (None, prose(2, 120)), (None, None), (11, "!!! ???"), (12, "!!! ???")]
