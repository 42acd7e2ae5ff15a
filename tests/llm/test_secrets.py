import random
import re
import string

import numpy as np

from reelpulse.llm import secrets

# All credentials below are made up for the test.
ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_patterns_match_their_plain_form():
    rng = random.Random(1)
    pieces = ["password", "TOKEN", "api_key", "apikey", "toKen", "ſecret", "é", "\U0001f600", "=", ": ", '"', "'",
              " ", "AKIA", "ABCD1234EFGH", "deadbeef" * 4, "abcd1234", "short", "\n", "secret"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert secrets.pattern_spans(text) == plain(text), text


def test_models_separate_held_out_random_strings_from_identifiers(make_docs):
    rng = random.Random(2)
    syllables = ["con", "nec", "tion", "pool", "size", "max", "user", "name", "list", "get", "item", "map", "er"]

    def identifier():
        return "".join(rng.choice(syllables) for _ in range(7))

    def key():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=28))

    train = make_docs([f"{identifier()} {identifier()} password={key()}" for _ in range(300)])
    ratios = secrets.train(secrets.labelled_strings(train))
    keys, names = [key() for _ in range(300)], [identifier() for _ in range(300)]
    assert sum(bool([*secrets.random_spans(k, ratios, 1.0)]) for k in keys) >= 290
    assert sum(bool([*secrets.random_spans(n, ratios, 1.0)]) for n in names) <= 3
    texts = [None, "", f"é {keys[0]} x", "token=abcdefgh12 " * 2]
    rows = {r.doc_id: r for r in secrets.find_secrets(make_docs(texts), ratios).collect()}
    assert [rows[i].spans for i in range(4)] == ["", "", "random:2:30", "assign:0:16,assign:17:33"]
    assert rows[2].patterns == "" and rows[3].n_assign == 2
    assert secrets.find_secrets(make_docs([]), secrets.train(secrets.labelled_strings(make_docs([])))).count() == 0


def test_ordinary_names_pass_and_random_strings_do_not(make_docs):
    # Made up for the test; most of these words are not in the models' samples.
    names = ["getUserAccountDetailsFromDatabase", "customer_id_primary_key_index", "/usr/local/share/applications/readme",
             "2024-01-09T12-30-45-123456", "=" * 20, "calculateMonthlyInterestRate", "org/apache/hadoop/security/",
             "SPARK_WORKER_MEMORY_FRACTION", "internationalization", "WednesdayAfternoonMeeting", "KubernetesPodAutoscaler",
             "tests/fixtures/weekly_snapshot_2023", "20240109123045123", "https-everywhere-extension"]
    ratios = secrets.train(secrets.labelled_strings(make_docs(["The quick brown fox jumps over the lazy dog. " * 50])))
    rng = random.Random(7)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"]
    keys = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (16, 24, 40) for _ in range(200)]
    docs = make_docs([*names, *keys]).withColumnsRenamed({"lang": "spans", "source": "patterns"})
    found = {r.doc_id: r.n_random for r in secrets.find_secrets(docs, ratios).collect()}
    assert [names[i] for i in range(len(names)) if found[i]] == []
    assert sum(found[i] > 0 for i in range(len(names), len(found))) >= 0.95 * len(keys)


def test_repeated_rows_and_long_texts(make_docs):
    text = "word " * 200_000 + "password=abcdefgh1234"
    rows = secrets.find_secrets(make_docs([(1, text, None, None)] * 2), np.zeros((128, 128))).collect()
    assert [r.spans for r in rows] == ["assign:1000000:1000021"] * 2
