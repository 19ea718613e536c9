import random
import re

import numpy as np

from releval.llm import repeats
from releval.llm.repeats import WINDOW, remove_repeated_passages


def plain_removal(docs):
    """Every window of every text, looked up in a dictionary."""
    texts = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - WINDOW + 1):
            first.setdefault(tuple(texts[d][i : i + WINDOW]), d)
    out = {}
    for d, words in texts.items():
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i : i + WINDOW])] < d:
                gone |= set(range(i, i + WINDOW))
        out[d] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_documents():
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 12))) for _ in range(n))

    passages = [prose(n) for n in (49, 50, 51, 120)]
    docs = [(i, f"{prose(rng.randint(0, 90))} {rng.choice(passages)}\n{prose(rng.randint(0, 90))}") for i in range(60)]
    docs += [(100 + i, docs[i][1]) for i in range(0, 60, 7)]
    return docs + [(200, None), (201, ""), (202, "same " * 300), (203, "same " * 120), (204, passages[3] * 2), (205, prose(60_000) + " " + passages[2]), (-1, passages[2])]


def test_same_as_looking_up_every_window(spark, monkeypatch):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    want = plain_removal(docs)
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_passages(frame).collect()} == want
    # Shared minimisers now count as common, so their windows travel singly.
    monkeypatch.setattr(repeats, "MOST_DOCUMENTS", 1)
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_passages(frame).collect()} == want
    # A full bitmap takes every minimiser for common.
    monkeypatch.setattr(repeats, "bitmap_of", lambda rows, columns: np.full(8, (1 << 64) - 1, np.uint64))
    assert {r[0]: tuple(r)[1:] for r in remove_repeated_passages(frame).collect()} == want


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 1), (None, "short", 1)], "doc_id long, text string, own int")
    rows = sorted(tuple(r)[:3] for r in remove_repeated_passages(docs).na.fill(-1).collect())
    assert rows == [(-1, 1, 0), (-1, 60, 60), (1, 60, 0), (1, 60, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
