import random
from collections import defaultdict
from itertools import combinations

from reelpulse.llm import packing


def padded(histogram, bounds):
    return sum(n * min(b for b in bounds if b >= size) for size, n in histogram.items())


def test_no_boundaries_need_less_padding():
    rng = random.Random(1)
    for _ in range(40):
        histogram = {rng.randint(1, 60): rng.randint(1, 50) for _ in range(8)}
        found = packing.boundaries(histogram, 3)
        top = max(histogram)
        least = min(padded(histogram, [*c, top]) for k in range(3) for c in combinations(histogram, k))
        assert padded(histogram, found) == least and len(found) <= 3
    assert packing.boundaries({}, 3) == []


def test_every_word_is_packed_once_within_the_budget(make_docs):
    rng = random.Random(2)
    sizes = [0, 1, 95, 10_000, *[rng.randint(1, 60) for _ in range(500)]]
    docs = make_docs([*["w " * n for n in sizes], None, "a b", "a b"]).withColumnRenamed("lang", "part")
    rows = packing.pack(docs, context=50, batch_tokens=300, buckets=4, part_rows=60).collect()
    words, batches = defaultdict(set), defaultdict(set)
    for r in rows:
        words[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_tokens))
        if r.n_tokens:
            assert r.n_tokens <= r.padded_length and r.slot not in batches[r.padded_length, r.batch]
            batches[r.padded_length, r.batch].add(r.slot)
        else:
            assert r.batch is None
    assert all(len(words[i]) == n for i, n in enumerate(sizes)) and len(words) == len(sizes) + 3
    for length in {k[0] for k in batches}:
        fill = [len(batches[k]) for k in sorted(batches) if k[0] == length]
        assert all(n == 300 // length for n in fill[:-1])
    assert packing.pack(make_docs([])).count() == 0
