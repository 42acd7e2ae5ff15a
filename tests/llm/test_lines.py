import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm import lines

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=1500, deadline=None)
@given(WORDS, WORDS)
def test_word_checks_match_edit_distance(a, b):
    near = edit_distance(a, b) <= 1
    assert lines.within_one_word(a, b) == near
    if near:
        assert set(lines.half_keys(a)) & set(lines.half_keys(b))
    whole_a, *cut_a = lines.variant_hashes(a)
    whole_b, *cut_b = lines.variant_hashes(b)
    same_place = any(x == y for x, y in zip(cut_a, cut_b))
    assert near == (a == b or whole_a in cut_b or whole_b in cut_a or (len(a) == len(b) and same_place))


def test_variants_are_hashes_of_the_shortened_lines():
    words = [b"a", b"b", b"b", b"c"]
    _, *cut = lines.variant_hashes(words)
    assert cut == [next(lines.variant_hashes(words[:i] + words[i + 1:])) for i in range(4)]


def expected(texts, min_words=5):
    seen, whole, out = [], set(), []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            copy = bool(words) and tuple(words) in whole
            whole.add(tuple(words))
            if len(words) >= min_words:
                copy = copy or any(edit_distance(words, s) <= 1 for s in seen)
                seen.append(words)
            if not copy:
                kept.append(line)
        out.append(None if text is None else "\n".join(kept))
    return out


def test_removes_what_comparing_all_lines_removes(make_docs):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    pool = [rng.choices(vocabulary, k=rng.randint(3, 9)) for _ in range(25)]
    texts = [None, "", "\n\n", "short line", "a b c d e " * 3000]
    for _ in range(60):
        body = []
        for _ in range(rng.randint(1, 6)):
            words = [*rng.choice(pool)]
            if rng.random() < 0.6:
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            body.append(" ".join(words))
        texts.append("\n".join(body))
    out = lines.dedup_lines(make_docs(texts).withColumnRenamed("lang", "line")).collect()
    assert [r.text for r in sorted(out, key=lambda r: r.doc_id)] == expected(texts)


def test_short_lines_go_only_if_all_words_repeat(make_docs):
    texts = ["Read more\n\nAll rights reserved here\nend", "read  more\n\nall rights reserved there\nEnd", "read\nmore\nend"]
    out = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.dedup_lines(make_docs(texts)).collect()}
    assert out == {0: (texts[0], 0), 1: ("\nall rights reserved there", 2), 2: ("read\nmore", 1)}


def test_null_ids_repeated_rows_and_no_rows(make_docs):
    line = "one two three four five"
    out = lines.dedup_lines(make_docs([(None, line, None, None), (1, line, "", ""), (1, line, "", "")]))
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, line), (1, ""), (1, "")]
    assert lines.dedup_lines(make_docs([])).count() == 0
