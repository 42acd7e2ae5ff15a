import itertools
import math
import random

from reelpulse.llm import urls

PAGES = "page_id long, url string, host string, n long"
WORDS = "garden music river school library paper window market weather travel cooking history".split()


def vocabulary(spark, words=WORDS):
    return spark.createDataFrame([(w, 1000) for w in words], "word string, n long")


def test_split_equals_trying_every_cut():
    rng = random.Random(4)
    costs = {w: rng.uniform(1, 5) for w in ("a", "b", "ab", "ba", "aab", "bab", "abba")}
    for _ in range(200):
        label = "".join(rng.choices("abc", k=rng.randint(1, 9)))

        def price(cuts, label=label):
            ends = [0, *cuts, len(label)]
            return sum(costs.get(label[a:b], 6 + b - a) for a, b in itertools.pairwise(ends))
        least = min(price(c) for k in range(len(label)) for c in itertools.combinations(range(1, len(label)), k))
        split = urls.best_split(label, costs, 6)
        assert "".join(split) == label
        assert math.isclose(sum(costs.get(w, 6 + len(w)) for w in split), least)


def test_names_that_were_never_seen_are_judged_by_their_words(spark):
    # Addresses made up for the test.
    rng = random.Random(1)
    bad, alongside = ["casino", "viagra", "porn"], ["bonus", "jackpotcity", "cheapest"]
    pages, expected = [], {}
    for i in range(600):
        unwanted = i % 6 == 0
        words = [rng.choice(bad), rng.choice(alongside)] if unwanted else rng.sample(WORDS, 2)
        rng.shuffle(words)
        host = f"www.{''.join(words)}{rng.choice(['', '-' + rng.choice(WORDS) if not unwanted else ''])}.org"
        pages.append((i, f"https://{host}/{rng.choice(WORDS)}/{i}", "x", 1))
        expected[i] = "block" if unwanted else "allow"
    pages += [(1000, "http://bonuscheapest.net/a", "x", 1), (1001, "http://gardenlibrary.net", "x", 1)]
    found = {r.page_id: r.verdict for r in urls.filter_urls(
        spark.createDataFrame(pages, PAGES), vocabulary(spark, WORDS + alongside)).collect()}
    assert {i: found[i] for i in expected} == expected
    assert found[1000] == "block" and found[1001] == "allow"  # no word here is in the list of unwanted ones


def test_rules_and_odd_addresses(spark):
    rules = (*urls.PAGE_RULES, urls.Rule("block", "a.b", "/c/"), urls.Rule("allow", "b", "/c/de"))
    asked = {
        "HTTP://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://old.www.example.com/en/": ("old.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "a://x.net/fr/#://y.com/": ("x.net", "/fr/", "net/fr/", "block"),
        "http://a.b/c/de": ("a.b", "/c/de", "a.b/c/", "block"),
        "http://?q": ("", "", None, "allow"), "no address": ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://" + "a" * 100_000 + "\n/" + "b/" * 50_000: ("a" * 100_000 + "\n", "/" + "b/" * 50_000, None, "allow"),
        None: ("", "", None, "allow")}
    rows = [(i, url, "clash", 0) for i, url in enumerate(asked)]
    found = urls.filter_urls(spark.createDataFrame([*rows, rows[0], (None, "http://x.net/fr/", None, None)], PAGES),
                             vocabulary(spark), rules).collect()
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by_id == dict(enumerate(asked.values())) | {None: ("x.net", "/fr/", "net/fr/", "block")}
    assert len(found) == len(asked) + 2


def test_no_pages_and_no_words(spark):
    none = spark.createDataFrame([], PAGES)
    assert urls.filter_urls(none, none.selectExpr("host word", "n")).collect() == []


def test_a_common_host_is_dealt_over_tasks(spark):
    rows = spark.range(4000).selectExpr("id page_id", "concat('http://', if(id % 3 = 0, 'gardenmusic', concat('h', id)), '.org/') url")
    found = urls.filter_urls(rows, vocabulary(spark))
    assert found.count() == 4000 and found.where("verdict = 'block'").count() == 0
