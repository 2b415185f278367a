"""Periodic runs, repeated passages and phrases against plain-Python versions on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from secweave.llm import blocks
from secweave.llm.periodic_runs import collapse_runs
from secweave.llm.phrases import mine_phrases
from secweave.llm.repeated_passages import COVERS, remove_repeats


@pytest.fixture
def small_blocks(monkeypatch):
    """Many blocks from few texts."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3_000)


def spaced_words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def runs_of(words):
    """All runs (start, length, period), by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            start, end = i, j + period
            if end - start >= max(6, 4 * period):
                if not any(words[start : end - p] == words[start + p : end] for p in range(1, period)):
                    found.add((start, end - start, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trying_everything(spark):
    draw, rows = random.Random(1), [(0, None), (1, ""), (2, " \n "), (3, "a " * 6), (4, "a " * 5), (4, "a " * 5)]
    for i in range(5, 200):
        words = []
        for _ in range(draw.randint(1, 5)):
            unit = [draw.choice("abcé") for _ in range(draw.randint(1, 12))]
            words += (unit * 8)[: draw.randint(1, 8 * len(unit))] + [draw.choice("abcdef") for _ in range(draw.randint(0, 20))]
        rows.append((i, " ".join(words)))
    rows.append((200, " ".join(str(i % 701) for i in range(5_000))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "runs_of")
    got = sorted((r.runs_of, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    want = []
    for i, text in rows:
        words = spaced_words(text)
        runs, keep = runs_of(words), [True] * len(words)
        for start, length, period in runs:
            keep[start + period : start + length] = [False] * (length - period)
        want.append((i, runs, " ".join(w for w, k in zip(words, keep) if k)))
    assert got == sorted(want)


def test_every_difference_is_covered():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 5, 20])
def test_passages_go_but_for_their_first_occurrence(spark, small_blocks, width):
    draw = random.Random(width)
    shared = [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(15, 60))) for _ in range(12)]
    rows = [(-5, None), (1_000, ""), (1 << 62, shared[0])]
    for i in range(250):
        parts = [draw.choice(shared) if draw.random() < 0.5 else draw.choice("XYZ") * draw.randint(1, 9) for _ in range(draw.randint(0, 6))]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(parts)))
    draw.shuffle(rows)
    seen, want = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = spaced_words(text)
        keep = [True] * len(words)
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                keep[start : start + width] = [False] * width
            seen.add(window)
        want[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(6)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, width).collect()} == want


def test_one_of_several_equal_rows_keeps_its_text(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(7, text)] * 3 + [(None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 99, r.n_removed) for r in remove_repeats(docs).collect()) == [(7, 0), (7, 30), (7, 30), (99, 30)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeats(docs).collect() == mine_phrases(docs).collect() == collapse_runs(docs).collect() == []


def test_phrases_equal_a_full_count(spark, small_blocks):
    draw, least = random.Random(5), 20
    fixed = ["new york city", "as well as", "é the ß", "a a a a a a", "Of THE"]
    rows = [(None, "en"), ("", None), (" .;", "de")]
    for _ in range(250):
        words = [draw.choice(fixed) if draw.random() < 0.4 else draw.choice("abcdefg") for _ in range(draw.randint(0, 60))]
        rows.append(("".join(w + draw.choice([" "] * 8 + [". ", ",", "\n", "\t", "\x0b"]) for w in words), draw.choice(["en", "de", None])))
    times, n = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            times.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    inside = {
        (lang, phrase[i : i + k])
        for (lang, phrase), a in frequent.items() for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1)
        if a >= times[lang, phrase[i : i + k]]
    }
    want = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in inside:
            cuts = [(times[lang, phrase[:k]], times[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            want[lang, " ".join(phrase)] = (a, *cuts[k], n[lang], score)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in mine_phrases(docs, 5, least).collect()} == want
