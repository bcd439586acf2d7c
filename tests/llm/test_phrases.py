"""Phrases against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlake.llm import phrases


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {phrase: n for phrase, n in own.items() if n >= least}
        scored = []
        for phrase, a in frequent.items():
            around = (n for longer, n in frequent.items() if len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(4)))
            if len(phrase) < 2 or any(100 * n >= 80 * a for n in around):
                continue
            score, _, l, r = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("sample_share", [0.0, 0.3])
def test_phrases_equal_brute_force(spark, sample_share):
    rng = random.Random(4)
    words = ["New", "york", "é", "É", "the", "of", "a\x00b", "日本", "x-y", "\xa0", "'s", "Z"]
    rows = [(rng.choice(["en", "fr", None, "und", ""]), None), ("en", ""), ("en", " \t. ,"), ("fr", "no no no no " * 50)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "!"]) for _ in range(rng.randint(1, 40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", " new york of the"]) * rng.randint(0, 4)))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(3)
    found = phrases.collocations(docs, least=12, top=60, sample_share=sample_share, map_bits=12)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 12, 60)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
