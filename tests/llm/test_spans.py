import random

from hypothesis import given
from hypothesis import strategies as st

from reelpulse.llm import spans


@given(st.text(alphabet="ab .!\n\té", max_size=200))
def test_sentences_cover_the_text(text):
    body = text.encode()
    parts = spans.sentences(body)
    if body.split():
        assert parts[0][0] == 0 and parts[-1][1] == len(body)
        assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
        assert b" ".join(p[2] for p in parts) == b" ".join(body.lower().split())


def prose(rng, n):
    words = ["w%d" % rng.randrange(10_000) for _ in range(n)]
    return " ".join(w + ("." if rng.random() < 0.08 else "") for w in words)


def test_pasted_passages_go_and_clean_texts_stay(make_docs):
    rng = random.Random(2)
    passages = [prose(rng, 60) for _ in range(20)]
    clean = [prose(rng, 200) for _ in range(20)]
    hosts = [f"{prose(rng, 40)} {p} {prose(rng, 40)}" for p in passages * 2]
    texts = clean + hosts + [clean[0], None, "", "x. " * 5000]
    rows = {r.doc_id: r for r in spans.dedup_spans(make_docs(texts)).collect()}
    assert all(rows[i].text == t for i, t in enumerate(texts[:40]))
    for i, passage in enumerate(passages):
        left = rows[40 + i].text
        assert passage not in left
        assert len(left.split()) < 140 - 20
    assert rows[60].text == "" and rows[61].text is None and rows[62].text == ""


def test_null_ids_repeated_rows_and_no_rows(make_docs):
    text = "one two three four five six. " * 1 + "a b c d e f. g h i j k l m."
    out = spans.dedup_spans(make_docs([(None, text, None, None), (1, text, "", ""), (1, text, "", "")]))
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, text), (1, ""), (1, "")]
    assert spans.dedup_spans(make_docs([])).count() == 0


def plain_dedup(texts, run_sentences=3, run_words=12):
    """Sentences that stay, found by comparing the words of every run with those of all earlier texts."""
    seen, kept = set(), []
    for text in texts:
        parts = spans.sentences((text or "").encode())
        n, gone, own = len(parts), set(), []
        for first in range(n):
            for last in range(first + 1, n + 1):
                def enough(a, b, parts=parts):
                    return b - a >= run_sentences and sum(len(w.split()) for _, _, w in parts[a:b]) >= run_words
                shortest = enough(first, last) and not enough(first, last - 1)
                tail = last == n and not enough(first + 1, n) and (enough(first, n) or first == 0)
                if shortest or tail:
                    run = b" ".join(w for _, _, w in parts[first:last])
                    if run in seen or run in own:
                        gone |= set(range(first, last))
                    own.append(run)
        seen |= set(own)
        kept.append("".join((text or "").encode()[a:b].decode() for i, (a, b, _) in enumerate(parts) if i not in gone)
                    if gone else text)
    return kept


def test_equals_comparing_all_runs_of_short_and_long_texts(make_docs):
    rng = random.Random(9)
    pieces = ["One two three four.", "Yes.", "A b c d e f g.", "No!", "Red\ngreen blue.", "Why not?", "é ü."]
    texts = [" ".join(rng.choices(pieces, k=rng.choice([1, 2, 3, 5, 9]))) for _ in range(150)] + [None, "", " ", "x", "x"]
    docs = make_docs(texts).withColumnsRenamed({"lang": "run", "source": "first", "n_chars": "n"})
    rows = {r.doc_id: r.text for r in spans.dedup_spans(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_dedup(texts)


def test_no_later_copy_survives(make_docs):
    texts = ["Hi.", "Two words", "Some ten words are here but no full stop at", "A. B. C. D.", "a b c d e. f g h i j. k l m n o. p."]
    rows = {r.doc_id: r.text for r in spans.dedup_spans(make_docs(texts * 300)).collect()}
    assert [rows[i] for i in range(5)] == texts and {rows[i] for i in range(5, 1500)} == {""}
