"""Operators that read each text by itself, against plain versions; all texts are made up for these tests."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from listpanel.llm import decontaminate, licences, pii, quality, url_filter

LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
WORDS = re.compile("[^\x20\x09-\x0d]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, n_words string"


def random_texts(seed, parts, n=150):
    rnd = random.Random(seed)
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n\t", "x" * 300_000, *texts, texts[0], texts[0]]


def table(spark, texts):
    """Documents with a column whose name some operators also use."""
    return spark.createDataFrame([(i if i % 17 else None, t, "own") for i, t in enumerate(texts)], SCHEMA)


def test_capital_cues_are_found_at_their_place_in_any_script():
    # The secrets are made up for this test.  Some letters change their length in lower case, and a lone surrogate is no text.
    for before in ("", "é ", "İẞΣ ", "\U0001f600 ", "\ud83d ", "\x00 "):
        text = before + "PassWord=Abcdef12 É"
        at = len(before) + len("password=")
        assert pii.find_spans(text)["secret"] == [(at, at + 8)]
    # Only A to Z have a lower case here: the Kelvin sign is no k.
    assert not any(pii.find_spans("TO\u212aEN=Abcdef12").values())
    every = "".join(map(chr, range(0x110000)))
    assert pii._ascii_lower(every) == every.translate({c: c + 32 for c in range(65, 91)})


def test_personal_data_matches_plain_patterns(spark):
    texts = random_texts(1, ["a", "B", "@", ".", "b.c", "+", "1", "23", "45.6", " ", "-", "(", ")", "é", "4111 1111 1111 1111"])
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            return 13 <= len(digits) <= 19 and pii.passes_luhn(digits)
        return {"email": True, "phone": 9 <= len(digits) <= 15, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split("."))}[kind]

    want = [
        ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in (re.finditer(p, t or "") if k != "email" or "@" in (t or "") else ()) if valid(k, m[0])) for t in texts
    ]
    got = pii.personal_data(table(spark, texts)).collect()
    assert collections.Counter(r.base_spans for r in got) == collections.Counter(want)


def test_long_runs_of_digits_and_cues():
    """Texts that would take minutes if each anchor read on to the end."""
    n = 200_000
    assert not any(pii.find_spans("1" * n).values())
    assert pii.find_spans("0" * n + "1.2.3.4 is odd")["ip"] == [(0, n + 7)]
    assert pii.find_spans("password=" * n)["secret"] == [(9, 9 * n)]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 AND more", ["GB82 WEST 1234 5698 7654 32"]),
        ("iban DE89370400440532013000.", ["DE89370400440532013000"]),
        ("iban XX00 1234 5678 9012", []),
        ("iban DE88370400440532013000", []),
        ("iban DE893704004405320130001", []),
        ("account number GB82WEST12345698765432", ["GB82WEST12345698765432"]),
        ("account number: 1234 5678", ["1234 5678"]),
        ("SSN 123-45-6789", ["123-45-6789"]),
        ("ssn 000-45-6789, ssn 123-45 6789, social security since 1935-08-14", []),
        ("password: required for login. Password: Required", []),
        ('token = "04dbebab91ab85687d33" password=correctHorse', ["04dbebab91ab85687d33", "correctHorse"]),
    ],
)
def test_accounts_and_secrets_are_checked(text, found):
    """All numbers and passwords are published examples or made up."""
    spans = pii.find_spans(text)
    assert [text[a:b] for a, b in sorted(spans["account"] + spans["secret"])] == found


def test_luhn_and_masking():
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    assert pii.mask("to a.b@c.de or http://me:word@h.org, password=abcdefgh1") == "to [email] or http://[login], password=[secret]"
    assert pii.mask("nothing here") == "nothing here"


def test_licence_places_match_plain_search(spark):
    texts = random_texts(2, ["MIT", "License", "apache", "general", "public", " ", " ", "-", "\n", "é", "\x85"])

    def places(text):
        words = LETTERS.findall((text or "").translate(LOWER))
        found = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))

    got = licences.licence_notices(table(spark, texts)).collect()
    assert collections.Counter((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == collections.Counter(map(places, texts))


def test_only_the_longer_of_nested_notices_speaks():
    n_words, places, labels, value = licences.read_notices("CC BY-NC, or the GNU Lesser General Public License. " * 20_000)
    assert (n_words, len(places), labels, value) == (200_000, 20_000, {"cc-by-nc", "gpl", "lgpl"}, 0.1)


@pytest.mark.parametrize(
    "expression, value, labels",
    [
        ("MIT", 0.9, {"mit"}),
        ("MIT OR GPL-3.0-only", 0.9, {"mit", "gpl"}),
        ("MIT AND GPL-3.0-only", 0.3, {"mit", "gpl"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.4, {"gpl"}),
        ("MIT AND (Apache-2.0 OR GPL-2.0-only)", 0.9, {"mit", "apache", "gpl"}),
        ("MIT OR", licences.UNKNOWN, set()),
        ("(MIT", licences.UNKNOWN, set()),
        ("MIT)", licences.UNKNOWN, set()),
    ],
)
def test_licence_expressions(expression, value, labels):
    got, named = licences.freedom_of(expression)
    assert (round(got, 9), named) == (value, labels)


@pytest.mark.parametrize(
    "text, value, labels",
    [
        ("<!-- SPDX-License-Identifier: MIT -->", 0.9, {"mit"}),
        ("/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0 */ int x;", 0.6, {"mit", "gpl", "mpl"}),
        ("SPDX-License-Identifier: GPL-3.0-or-later. This file is part of a program.", 0.3, {"gpl"}),
        ("(SPDX-License-Identifier: MIT) OR", 0.9, {"mit"}),
        ("SPDX-License-Identifier: " + "MIT AND " * 200 + "GPL-2.0-only", 0.3, {"mit", "gpl"}),
        ("SPDX-License-Identifier: MIT\nAND GPL-2.0-only", 0.9, {"mit"}),
        ("SPDX-License-Identifier: (MIT --", licences.UNKNOWN, set()),
        ("SPDX-License-Identifier: MIT and the rest of this file", 0.9, {"mit"}),
        ("SPDX-License-Identifier: see LICENSE", licences.UNKNOWN, set()),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR LicenseRef-own", 0.5, {"gpl", "licenseref-own"}),
    ],
)
def test_licence_tags_in_running_text(text, value, labels):
    """Texts made up for this test."""
    _, _, found, score = licences.read_notices(text)
    assert (score, found) == (value, labels)


def test_quality_measures_match_plain_counts(spark):
    texts = random_texts(3, ["the", "of", "word", "w#", "$", " ", " ", "\n", "  ", "é", "\x0b", "\x00"])

    def plain(text):
        text = text or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.with_quality(table(spark, texts)).select(*[f"quality.{n}" for n in names]).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(plain, texts))


def test_good_documents_stay_whole_and_bad_ones_go(spark):
    good = "The first of the lines is here. " + " ".join(f"word{i} of the thing{i}" for i in range(30))
    docs = table(spark, [good, "too short", None, "the same again " * 40, " ".join(f"a{i}## $$" for i in range(60))])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(None, good, "own")]
    assert quality.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_benchmark_words_match_plain_search(spark, max_bytes):
    """The small limit reads the benchmark in several passes, with the same result."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([3, 13, 25])))) for i in range(12)] + [(90, None), (91, "--"), (92, "Solo!")]
    texts = [None, "", "--", "solo", "x " * 50_000]
    for _ in range(60):
        item = rnd.choice(items[:12])[1].split()
        cut = item[rnd.randint(0, 2) :]
        texts.append(" ".join(rnd.choices(words, k=rnd.randint(0, 90)) + cut + rnd.choices(words, k=5)).upper())
    windows = collections.defaultdict(set)
    for i, text in items:
        found = LETTERS.findall((text or "").translate(LOWER))
        n = min(13, len(found))
        for k in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[k : k + n])].add(str(i))

    def plain(text):
        found = LETTERS.findall((text or "").translate(LOWER))
        hit, held = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(found) - n + 1):
                if names := windows.get(tuple(found[k : k + n])):
                    hit |= set(range(k, k + n))
                    held |= names
        return len(found), len(hit), ",".join(sorted(held))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_words(table(spark, texts), benchmark, max_bytes=max_bytes).select("overlap.*").collect()
    assert collections.Counter((r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == collections.Counter(map(plain, texts))


def test_benchmark_text_is_removed_whole_or_in_part(spark):
    passage = " ".join(f"b{i}" for i in range(13))
    long = f"before {passage} after"
    share = " ".join([passage, *[f"c{i}" for i in range(260 - 13)]])  # exactly a twentieth
    below = share + " more"
    docs = table(spark, ["clean", long, share, below, None]).withColumn("n_chars", F.length("text"))
    benchmark = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    assert {r.text for r in decontaminate.remove_benchmark_text(docs, benchmark).collect()} == {"clean", below, None}
    cut = decontaminate.remove_benchmark_text(docs, benchmark, spans=True)
    assert cut.columns == docs.columns
    assert {r.text: r.n_chars for r in cut.collect()}["before  after"] == 13
    assert decontaminate.remove_benchmark_text(docs, benchmark.limit(0)).count() == 5


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    cases = {
        "http://A.Example.org/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "x://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://b.com/de/http://c.org/": ("b.com", "/de/http://c.org/", "com/de/", "block"),
        "http://notcom/de/": ("notcom", "/de/", None, None),
        "http://org": ("org", "", None, None),
        "org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.url: r for r in url_filter.judge_urls(pages).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert {r.verdict for r in url_filter.judge_urls(pages.where("url is null")).collect()} == {"allow"}


def test_url_model_finds_held_out_pages(spark):
    """Blocked pages share a path word; the model must find it on hosts that it hasn't seen."""
    word = {"block": "casino-bonus", "allow": "school-news"}
    seen = [(f"h{i}.com", f"/{word[v]}/{i}", v) for i in range(200) for v in word]
    model = url_filter.fit_url_model(spark.createDataFrame(seen, "host string, path string, verdict string"))
    held = spark.createDataFrame([(f"other{i}.net", f"/{word[v]}/x{i}", v) for i in range(50) for v in word], "host string, path string, verdict string")
    scored = model.transform(held.withColumn("grams", url_filter.character_grams(F.concat("host", "path"))))
    assert scored.where((F.col("prediction") == 1) == (F.col("verdict") == "block")).count() >= 95


def test_character_grams(spark):
    grams = spark.createDataFrame([("abcde",), ("abc",), ("ab",)], "t string").select(url_filter.character_grams(F.col("t"))).collect()
    assert [r[0] for r in grams] == [["abc", "bcd", "cde", "abcd", "bcde"], ["abc"], []]
