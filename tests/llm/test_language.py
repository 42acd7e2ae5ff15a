import random

from pyspark.sql import functions as F

from reelpulse.llm import language

SYLLABLES = {"en": ["th", "ing", "ou", "wh", "er"], "de": ["sch", "ung", "ei", "tz", "er"], "fr": ["eau", "oi", "que", "ai", "er"]}


def prose(rng, code, words):
    return " ".join("".join(rng.choices(SYLLABLES[code], k=3)) for _ in range(words))


def test_text_host_and_declaration_are_weighed(make_docs):
    rng = random.Random(1)
    docs = []
    for i in range(600):
        code = rng.choice(["en", "de", "fr"])
        declared = code if rng.random() < 0.8 else rng.choice(["en", None, "no tag!", "de-AT"])
        docs.append((i, prose(rng, code, 30), declared, f"www.site{i % 5}.{code}"))
    ask = {1000: ("er er", None, "www.site1.fr", "fr"), 1001: ("er er", None, "new.de", "de"),
           1002: (prose(rng, "fr", 20), "en", "www.site1.en", "fr")}
    docs += [(i, text, declared, host) for i, (text, declared, host, _) in ask.items()]
    docs += [(1100, None, None, None), (1101, "", "en", ""), (None, prose(rng, "de", 20), None, None)]
    rows = {r.doc_id: r for r in language.identify(make_docs(docs), F.col("lang"), F.col("source")).collect()}
    right = [rows[i].language == docs[i][3][-2:] for i in range(600)]
    assert sum(right) >= 595
    assert {i: rows[i].language for i in ask} == {i: a[3] for i, a in ask.items()}
    assert not rows[1100].kept and not rows[1101].kept and rows[None].language == "de"


def test_noise_and_unknown_languages_are_rejected(make_docs):
    rng = random.Random(3)
    docs = [(i, prose(rng, code, 40), code, "site") for i, code in enumerate(["en", "de"] * 200)]
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made up for the test: texts in no language, and in one that too few documents declare.
    noise = ["".join(rng.choices(pool, k=300)) for pool in (
        letters + " ", letters + letters.upper() + "0123456789", "!#$%&*+-/<=>?@^_|~", [chr(c) for c in range(0x4E00, 0x5E00)],
        [chr(c) for c in range(0x430, 0x450)])]
    docs += [(1000 + i, text, "en", "site") for i, text in enumerate(noise)]
    docs += [(2000 + i, prose(rng, "fr", 40), "fr", "site") for i in range(4)]
    rows = {r.doc_id: r for r in language.identify(make_docs(docs), F.col("lang"), F.col("source")).collect()}
    assert all(rows[i].kept and rows[i].language == docs[i][2] for i in range(400))
    assert [(i, rows[i].language) for i in rows if i >= 1000 and (rows[i].kept or rows[i].language)] == []


def test_nothing_declared_and_no_rows(make_docs):
    rows = language.identify(make_docs([(1, "text", None, None)]), F.col("lang"), F.col("source")).collect()
    assert [(r.language, r.kept) for r in rows] == [(None, False)]
    assert language.identify(make_docs([]), F.col("lang"), F.col("source")).count() == 0


def test_pages_get_languages_from_all_evidence(spark, tmp_path):
    page = '<html lang="{0}"><script>var x = "<p>";</script><body><p>{1}</p></body></html>'
    words = {"en": "the thing with other words in it ", "de": "das schöne Ding mit anderen Wörtern "}
    rows = [(i, f"http://www.{c}-site{i % 3}.{c}/a", page.format(c if i % 4 else "", words[c] * 5))
            for i, c in enumerate(["en", "de"] * 40)]
    rows += [(100, "http://www.de-site1.de/b", page.format("", "")), (101, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in language.run_page_languages(spark, str(tmp_path)).collect()}
    assert all(found[i].kept and found[i].language == ["en", "de"][i % 2] for i in range(80))
    assert found[100].language == "de" and not found[100].kept and not found[101].kept
