import random

import xxhash

from reelpulse.llm import simhash


def brute_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs_over_odd_texts(make_docs):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One two", "É é  x", "a\x0bb\x0cc"]
    for _ in range(25):
        base = rng.choices(words, k=120)
        texts.append(" ".join(base))
        for _ in range(3):
            base = [*base]
            base[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(base))
    texts += [texts[10]] * 5 + ["long " * 50_000]
    rows = simhash.near_duplicate_groups(make_docs(texts), shard_rows=4).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.bits % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(prints, 3)


def test_links_cross_the_sign_bit_and_chains_connect(spark):
    prints = [0, 1 << 63, 1 << 63 | 7, 1 << 63 | 63, (1 << 64) - 1]
    distinct = spark.createDataFrame(
        [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "bits long, node long")
    found = {frozenset(r) for r in simhash.links(distinct, 3, 5, 2).collect()}
    assert frozenset({0, 1}) in found and not any(4 in pair for pair in found)


def test_repeated_rows_null_ids_and_no_rows(make_docs, spark):
    docs = make_docs([(5, "a b c d", "en", "x"), (5, "a b c d", "en", "x"), (None, "a b c d", None, None)])
    out = simhash.near_duplicate_groups(docs.withColumnRenamed("n_chars", "bits")).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in out) == [(-1, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0
