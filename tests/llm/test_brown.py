import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelpulse.llm import brown


def learn(docs, common_words, **training):
    texts = docs.select(F.col("text").cast("binary"))
    counts = brown.count_words(texts, held=20)
    vocabulary = brown.frequent_words(counts, common_words)
    return counts, vocabulary, brown.train(brown.encode(docs, vocabulary), vocabulary, **training)


def class_of(word, vocabulary, model):
    return int(model.own[vocabulary.encode(brown.hash_words(word.encode())[:1])][0])


def test_every_training_word_gets_the_class_of_its_kind(make_docs):
    rng = random.Random(4)
    kinds = [[f"{kind}{i}" for i in range(200)] for kind in "sv"]
    weights = [50] * 5 + [1] * 195
    texts = [" ".join(rng.choices(kinds[i % 2], weights)[0] for i in range(40)) for _ in range(300)]
    _, vocabulary, model = learn(make_docs(texts), 30, clustered_words=10, classes=2)
    found = {w: class_of(w, vocabulary, model) for t in texts for w in t.split()}
    assert len(found) > 300 and len(vocabulary.words) <= 31
    for kind in "sv":
        own = Counter(c for w, c in found.items() if w[0] == kind)
        assert own.most_common(1)[0][1] > 0.98 * own.total()
    assert found["s0"] != found["v0"]


def test_exchange_finds_alternating_classes():
    rng = random.Random(1)
    pairs = np.zeros((14, 14))
    for _ in range(4000):
        a = rng.randrange(6)
        pairs[2 + a, 8 + rng.randrange(6)] += 1
        pairs[8 + rng.randrange(6), 2 + a] += 1
    own = brown.exchange(pairs, 2, 2)
    assert len(set(own[2:8])) == 1 and len(set(own[8:])) == 1 and own[2] != own[8]


def test_base_scores_match_counting_and_classes_help(make_docs):
    rng = random.Random(2)
    subjects, verbs = [f"s{i}" for i in range(30)], [f"v{i}" for i in range(30)]

    def text():
        return " ".join(f"{rng.choice(subjects)} {rng.choice(verbs)}" for _ in range(rng.randint(1, 40)))

    train = [text() for _ in range(300)]
    test = [None, "", "S1  v2\nunseen", "É é", *[text() for _ in range(50)]]
    counts, vocabulary, model = learn(make_docs(train), 55, clustered_words=50, classes=4)
    rows = {r.doc_id: r for r in brown.score(brown.encode(make_docs(test), vocabulary), counts, vocabulary, model).collect()}
    c = Counter(w for t in train for w in [*t.split(), None])
    total = sum(c.values()) + len(c) + 1
    for i, t in enumerate(test):
        words = [*"".join(x.lower() if x.isascii() else x for x in t or "").split(), None]
        assert rows[i].base_score == pytest.approx(sum(math.log10((c[w] + 1) / total) for w in words))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in c for w in words))
    assert sum(rows[i].score for i in range(4, 54)) > 0.9 * sum(rows[i].base_score for i in range(4, 54))


def test_next_word_chances_sum_to_one(make_docs):
    counts, vocabulary, model = learn(make_docs(["a b a c", "b a d e f"]), 4, clustered_words=3, classes=2)
    words = [*"abcdef", "unseen"]
    texts = brown.encode(make_docs(["", *words]), vocabulary)
    after = {r.doc_id: r.score for r in brown.score(texts, counts, vocabulary, model).collect()}
    end = 10 ** after[0]
    chances = [end] + [10 ** (after[i] - after_end(w, vocabulary, model)) for i, w in enumerate(words, 1)]
    # The other classes, and the end, also leave room for one word that was not seen.
    chances += [10 ** model.transitions[1, c] / (model.sizes[c] + 1) for c in range(1, 4)]
    assert sum(chances) == pytest.approx(1)


def after_end(word, vocabulary, model):
    return model.transitions[class_of(word, vocabulary, model), 1] + math.log10(model.sizes[1] / (model.sizes[1] + 1))


def test_odd_rows(make_docs):
    long = "word " * 300_000
    docs = make_docs([(1, "a b", "en", "x"), (1, "a b", "en", "x"), (2, long, None, None), (3, None, "en", "x"), (None, "b", "en", "x")])
    docs = docs.withColumnsRenamed({"lang": "codes", "source": "rare", "n_chars": "row"})
    rows = brown.score_documents(docs, F.col("text").isNotNull(), common_words=1).collect()
    found = Counter((r.doc_id, r.learns, r.n_tokens, r.n_known) for r in rows)
    assert found == {(1, True, 3, 3): 2, (2, True, 300_001, 300_001): 1, (3, False, 1, 1): 1, (None, True, 2, 2): 1}
    assert {r.train_tokens for r in rows} == {300_009} and len({r.score for r in rows if r.doc_id == 1}) == 1


def test_no_training_text_and_no_rows(make_docs):
    rows = brown.score_documents(make_docs(["a b", None]), F.lit(False)).collect()
    assert len(rows) == 2 and all(math.isfinite(r.score) for r in rows)
    assert brown.score_documents(make_docs([]), F.lit(True)).count() == 0
