"""The divergence of sources against sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from razao.llm import source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def plain_audit(rows, least, top):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, in_lang in documents.items():
        kept = sorted(t for t, n in in_lang.items() if n >= least)
        own = {s: c for (other, s), c in groups.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -value, rank)
                        for rank, (value, item) in enumerate(found[:limit], 1)]
    return sorted(out)


@pytest.fixture()
def rows():
    """Made-up texts of uneven sources, with nulls, blanks and odd characters."""
    rng = random.Random(11)
    words = ["casa", "Casa", "rio-mar", "É", "água", "漢字", "x1y", "[a]", "\x7fdel", "🎉ok", "z\0z"]
    words += [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    out = [(None, "pt", "nothing", ""), ("12 34 !", "pt", "marks", ""), (None, None, None, ""),
           ("rare", "xx", "one", ""), ("other", "xx", "two", ""), ("", "xx", "three", ""),
           ("alone " * 3, "yy", "single", ""), ("casa " * 20000, "pt", "long", "")]
    for _ in range(400):
        lang, source = rng.choice(["pt", "pt", "es", None]), rng.choice("aaaaabcde")
        top = 11 + 10 * (ord(source) - 96)
        out.append((" ".join(rng.choice(words[:rng.randrange(5, top)]) for _ in range(
            rng.randrange(40))), lang, None if source == "e" else source, ""))
    return out + out[8:12]


@pytest.mark.parametrize("postings", [1 << 17, 50])
def test_divergence_equals_the_sums_over_all_terms(spark, rows, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)
    docs = spark.createDataFrame(rows, "text string, lang string, source string, item string")
    found = source_divergence.audit_sources(docs.repartition(4), min_documents=3, top_terms=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = plain_audit(rows, 3, 20)
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, found.collect())) == want


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audit_sources(docs).count() == 0
