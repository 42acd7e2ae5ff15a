import random
import re
from collections import Counter

from reelpulse.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(make_docs, spark):
    rng = random.Random(1)
    texts = [None, "", " \x0b\x1c ", "a b c d e", "a b c d e a b c d e", "é#\U0001f600 <b>&\xa0x", "x " * 20_000]
    for _ in range(60):
        words = [rng.choice("abcde") * rng.randint(1, 2) for _ in range(rng.randint(1, 60))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t", " \n"]) for w in words))
    none = spark.createDataFrame([], "doc_id long")
    rows = quality.score_quality(make_docs(texts).withColumnRenamed("source", "ratios"), none).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: brute(t) for i, t in enumerate(texts)}
    assert all(abs(r.score) < 1e-9 for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)


def test_score_tells_trusted_wording_from_other_wording(make_docs, spark):
    rng = random.Random(2)
    good = [" ".join(f"good{rng.randrange(60)}" for _ in range(80)) for _ in range(60)]
    bad = [" ".join(f"junk{rng.randrange(60)}" for _ in range(80)) for _ in range(30)]
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 60, 2), None]], "doc_id long")
    rows = quality.score_quality(make_docs(good + bad), trusted).collect()
    assert all(r.kept == (r.doc_id < 60) for r in rows)
    assert quality.score_quality(make_docs([]), trusted).count() == 0
