"""Source divergence against counts made in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from flightops.llm.source_terms import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spread, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        spread[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    rows = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        totals = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 5) // (totals[s] + 5 * len(kept)) for t in kept} for s, c in groups.items()}
        for s in groups:
            if s is not None:
                pairs = [(-sum(abs(p[s][t] - p[r][t]) for t in kept), r.encode(), r) for r in groups if r not in (None, s)]
                own = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
                for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                    rows |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return rows


def test_divergence_equals_plain_counts(spark):
    # Made-up texts: words of several lengths that share beginnings, other scripts, odd rows.
    chance = random.Random(2)
    words = ["a", "Ab", "abcdefgh", "abcdefghi", "ABCDEFGHIJKLMNOPQ", "straße", "über", "x1y", "漢字", "Zz", "_under_score", "É", "É" * 9]
    docs = [(" ".join(chance.choices(words, range(1, 14), k=chance.randint(0, 30))), chance.choice(["de", "fr", None]),
             chance.choice(["s1", "s2", "S3", None])) for _ in range(300)]
    docs += [(None, "xx", "only"), ("", "de", "quiet"), (docs[0][0],) + docs[0][1:]]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, count int").repartition(5)
    found = source_divergence(df, min_documents=20, top=4).select("lang", "source", "part", "item", "value", "rank").collect()
    assert {tuple(r) for r in found} == expected(docs, 20, 4)
    assert len(found) == len(set(found))


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(df).count() == 0
