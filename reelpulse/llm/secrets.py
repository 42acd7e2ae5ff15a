"""Secret scan: fixed patterns, and character Markov models for the rest.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings.  Other secrets look like random strings.  Two first-order Markov models
of characters are trained, one on strings known to be secret and one on ordinary
words and identifiers; a long token whose characters follow each other as in the
first model rather than the second is reported too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, map_rows

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Every assignment holds one of these, in either case.
_NAMES = ("passw", "secret", "token", "api")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CHARACTERS = 128


# Words that names in programs, files and addresses are commonly made of.
NAME_WORDS = """access account action active address admin alert apply archive array asset attempt backup base batch block board
body bool browser buffer build button cache call cancel category change channel char check child class client clock close cloud
code color column command config connect content context control convert cookie copy count create current custom dashboard data
date debug default delete detail device direct disk display document domain down drive driver edit email enable engine entry
error event example exchange export extra factory failed feature field file filter final first flag folder font format frame
from full function gateway global graph grid group guest handler hash header height help hidden home hook host icon image
import index info init input insert install item job join json key label language last layout length level library license
limit line link list load local lock login main make manager map margin master match max media member memory menu message
""".split()


def ordinary_names() -> Iterator[str]:
    """Labelled samples of ordinary strings: two words joined in each way that names are
    written, with numbers, times and rulers between them."""
    for i, a in enumerate(NAME_WORDS):
        for step in (1, 17, 53, 101):
            b = NAME_WORDS[(i + step) % len(NAME_WORDS)]
            yield from (f"{a}{b.title()}", f"{a.title()}{b.title()}", f"{a}_{b}", f"{a}-{b}", f"/{a}/{b}/", f"{a}{b}",
                        f"{a}_{b}".upper(), f"{a}{step}", f"{a}-{step}", f"{b}_{i:03}", f"{a}={b}")
        yield f"{2000 + i % 30}-{i % 12 + 1:02}-{i % 28 + 1:02}T{i % 24:02}-{i % 60:02}-{i * 7 % 60:02}-{i * 7919 % 1_000_000:06}"
    yield from (ruler * 40 for ruler in "=-_/+")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of each match, in order."""
    lower = text.lower()
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(found)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Character pairs (secret, pair, n) of labelled strings: values that the fixed
    patterns find are secret, all other words are ordinary.  Covers every row and
    leaves at most two counts for each pair of characters."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        ordinary, secret = np.zeros(_CHARACTERS ** 2, np.int64), Counter()
        for (text,) in read:
            codes = np.frombuffer((text or "").encode(), np.uint8)
            if len(codes) < 2:
                continue
            pairs = codes[:-1].astype(np.int64) * _CHARACTERS + codes[1:]
            plain = (codes[:-1] < _CHARACTERS) & (codes[1:] < _CHARACTERS)
            ordinary += np.bincount(pairs[plain], minlength=_CHARACTERS ** 2)
            for start, kind, end in pattern_spans(text):
                value = _ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                secret.update(ord(a) * _CHARACTERS + ord(b) for a, b in zip(value, value[1:]))
        yield from ((True, pair, n) for pair, n in secret.items())
        for pair in np.flatnonzero(ordinary).tolist():
            n = int(ordinary[pair]) - secret.get(pair, 0)
            if n > 0:
                yield False, pair, n

    counts = map_rows(docs.select(F.col(text_col).cast("string")), rows, "secret boolean, pair int, n long")
    return counts.groupBy("secret", "pair").agg(F.sum("n").alias("n"))


def train(counts: DataFrame, smoothing: float = 5.0, names: float = 0.5) -> np.ndarray:
    """Log ratio of each character's chance to follow another in secrets against
    ordinary strings.  ``smoothing`` counts are added to each row: for secrets
    evenly over the characters that tokens use, so an unseen secret alphabet still
    scores as random, and for ordinary strings in proportion to their characters.

    Running text has few capitals, digits and symbols inside its words, so ``names``
    of the ordinary model comes from ``ordinary_names``."""
    token = np.array([bool(_TOKEN.fullmatch(chr(c) * 16)) for c in range(_CHARACTERS)])
    tables = np.zeros((3, _CHARACTERS, _CHARACTERS))
    for secret, pair, n in counts.collect():
        tables[int(secret)].flat[pair] = n
    for name in ordinary_names():
        codes = np.frombuffer(name.encode(), np.uint8)
        np.add.at(tables[2], (codes[:-1], codes[1:]), 1)
    # Secrets of one alphabet must not rule out the others: evidence is capped
    # at a weight like that of the smoothing.
    tables *= token & token[:, None]
    rows = tables[1].sum(axis=1, keepdims=True)
    tables[1] *= smoothing / np.maximum(rows, smoothing)
    characters = tables.sum(axis=1) + token
    even = characters / characters.sum(axis=1, keepdims=True)
    even[1] = token / token.sum()
    shares = tables + smoothing * even[:, None, :]
    shares /= shares.sum(axis=2, keepdims=True)
    ordinary = (1 - names) * shares[0] + names * shares[2]
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(token & token[:, None], np.log(shares[1] / ordinary), 0.0)


def random_spans(text: str, ratios: np.ndarray, per_character: float) -> Iterator[tuple[int, int, int]]:
    for match in _TOKEN.finditer(text):
        codes = np.frombuffer(match.group().encode(), np.uint8)
        if ratios[codes[:-1], codes[1:]].mean() >= per_character:
            yield match.start(), 3, match.end()


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ratios: np.ndarray, per_character: float = 1.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, counts by pattern, n_random, ``patterns`` and
    ``spans``.

    Both list ``kind:start:end`` in code points, end exclusive, in order of start;
    ``spans`` adds random strings that no pattern covers.  Null texts count as
    empty and have no spans."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in read:
            text = text or ""
            fixed = pattern_spans(text)
            more = [s for s in random_spans(text, ratios, per_character)
                    if not any(a < s[2] and s[0] < b for a, _, b in fixed)]
            kinds = Counter(kind for _, kind, _ in fixed)
            yield (doc_id, kinds[0], kinds[1], kinds[2], len(more), _listed(fixed),
                   _listed(sorted(fixed + more)))

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows,
                    "doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
                    "patterns string, spans string")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with models trained on the same documents."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, train(labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("patterns", 256).alias("base_sha256"), "spans", "n_random")
