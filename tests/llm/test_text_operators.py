"""Operators on whole texts, against plain versions of the same rules on small rows."""

import re
from collections import Counter

import pytest
import xxhash

from wordloom.llm import license_scan, pseudonyms, quality, simhash
from wordloom.llm.components import components

# Texts made up for these tests, notices and symbols included.
TEXTS = [
    None, "", "   \n\t", "one", "CC BY", "cc by cc-by 4.0 CC\nBY", "general public", "All rights reserved. all rights, reserved",
    "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of any charge, to any person obtaining one copy of this software and its associated "
    "documentation files",
    "a b c a b c a b c", "x\nx\n\nx \ny", "### $$$ ||| <>", "wörter über alles \x1f x", "word " * 400, "z" * 30_000,
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, label string")


# ---------------------------------------------------------------- fingerprints

def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints(spark):
    for text in TEXTS:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)
    rows = simhash.near_duplicates(documents(spark)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowded", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    import random

    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(90):  # chains of values a few flipped bits apart
        values.append(rng.choice(values) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 6))}))
    values = sorted(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = simhash.close_links(prints, distance, crowded)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in links.collect())
    found = {r.node % (1 << 64): r.component for r in components(links).collect()}
    expected = plain_groups(values, distance)
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            assert (found.get(a, a) == found.get(b, b)) == (expected[i] == expected[j])


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (100, 100), (7, None), (100, 102)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


# ---------------------------------------------------------------- license notices

def test_phrases_and_notices(spark):
    spans = license_scan.license_spans(documents(spark)).collect()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for i, text in enumerate(TEXTS):
        words = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        mine = [s for s in spans if s.doc_id == i]
        assert {s.n_words for s in mine} == {len(words)}
        expected = [(at, label) for phrase, label in license_scan.PHRASES for at in range(len(words))
                    if words[at:at + len(phrase.split())] == phrase.split()]
        assert sorted((s.first_word, s.label) for s in mine if s.exact) == sorted(expected)
    labels = {i: {s.label for s in spans if s.doc_id == i and s.exact is False} for i in range(len(TEXTS))}
    assert labels[8] == {"apache-2.0"} and labels[9] == {"gpl-3.0"} and labels[10] == {"mit"}
    assert not any(labels[i] for i in (0, 1, 3, 6, 11, 15, 16))


def test_notices_are_told_from_their_kin(spark):
    # Notices as licensed works word them, and the labels they should get.
    expected = {
        "licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "Licensed under the GNU General Public License v2.": {"gpl-2.0"},
        "licensed under the GNU General Public License, version 1": set(),
        "licensed under the GNU General Public License, version 2 or version 3": {"gpl-2.0", "gpl-3.0"},
        "licensed under the GNU Lesser General Public License, version 3": {"lgpl"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"}, "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "Licensed under CC BY-NC-SA 4.0": {"cc-by-nc-sa"}, "Licensed under CC BY 4.0": {"cc-by"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "Licensed under the Apache License, Version 1.1": set(),
        "MIT License MIT License MIT License": set(),
        "licensed under the GNU Affero General Public License, version 3": {"agpl-3.0"},
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\nTERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION": {"apache-2.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"isc"},
        "// SPDX-License-Identifier: MIT": {"mit"}, "# SPDX-License-Identifier: GPL-2.0-only": {"gpl-2.0"},
        "SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"}, "SPDX-License-Identifier: AGPL-3.0-only": {"agpl-3.0"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd"}, "SPDX-License-Identifier: CC-BY-SA-4.0": {"cc-by-sa"},
        "SPDX-License-Identifier: CC-BY-4.0": {"cc-by"}, "SPDX-License-Identifier: Apache-1.1": set(),
        "Released under the MIT license. Licensed under CC BY-NC 4.0. Licensed under CC BY-SA 4.0.": {"mit", "cc-by-nc", "cc-by-sa"},
    }
    spans = license_scan.license_spans(documents(spark, list(expected))).where("not exact").collect()
    assert {t: {s.label for s in spans if s.doc_id == i} for i, t in enumerate(expected)} == expected


# ---------------------------------------------------------------- quality

def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark):
    rows = quality.measured(documents(spark)).collect()
    assert {r.doc_id: tuple(r.text_statistics) for r in rows} == {i: plain_statistics(t) for i, t in enumerate(TEXTS)}


def test_outliers_go_and_ordinary_texts_stay(spark):
    import random

    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    text = lambda end="": " ".join(word() + end for _ in range(rng.randint(60, 300)))
    texts = [text() for _ in range(90)] + [text("***") for _ in range(20)] + ["short"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    stats = quality.measured(docs)
    rows = quality.judged(stats, quality.ordinary_documents(stats)).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(90))
    assert {r.doc_id for r in rows if r.base_failed} == {110}
    none = stats.where("false")
    assert quality.judged(none, quality.ordinary_documents(none)).count() == 0


def test_pages_of_repeated_lines_or_words_go(spark):
    import random

    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]
    texts = [" ".join(words(rng.randint(60, 300))) for _ in range(90)]
    menu = " ".join(words(900)) + "\nhome" * 300
    passage = " ".join(words(45))
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate([*texts, menu, " ".join([passage, *words(110), passage])])],
                                 "doc_id long, text string, lang string, source string")
    stats = quality.measured(docs)
    rows = quality.judged(stats, quality.ordinary_documents(stats)).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(90)) and not any(r.base_failed for r in rows)


# ---------------------------------------------------------------- pseudonyms

# All numbers, addresses and secrets here are made up.
PERSONAL = ("card 4111 1111 1111 1111, 4111111111111111, not 4111111111111112; +1 (555) 010-7713; mail ann.34@mail7.example.com; "
            "host 192.0.2.24; born 1975-02-28 or 28.02.1975, never 1975-02-30; 078-05-1120; GB82 WEST 1234 5698 7654 32; "
            'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"')


def test_permutation_is_one_to_one():
    there, back = pseudonyms.Permutation(b"k"), pseudonyms.Permutation(b"k", undo=True)
    for size in (1, 2, 3, 10, 97, 1000):
        values = [there(i, size, "use") for i in range(size)]
        assert sorted(values) == list(range(size))
        assert [back(v, size, "use") for v in values] == list(range(size))


def test_pseudonyms_keep_format_links_and_can_be_undone(spark):
    docs = documents(spark, [PERSONAL, None, "", "again 4111-1111-1111-1111", "no data: 12 of 34"])
    done = pseudonyms.with_pseudonyms(docs, b"key")
    texts = {r.doc_id: r.text for r in done.collect()}
    assert texts[1] is None and texts[2] == "" and texts[4] == "no data: 12 of 34"
    new = texts[0]
    shape = lambda t: re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"host [\d.]+", "host", t))))
    assert shape(new) == shape(PERSONAL)
    for gone in ("4111 1111 1111 1111", "010-7713", "ann.34", "192.0.2.24", "1975-02-28", "078-05-1120", "5698 7654", "9233a8ec"):
        assert gone not in new
    assert "4111111111111112" in new and "1975-02-30" in new
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert card[-1] == pseudonyms.luhn_digit(card[:-1])
    assert new.count(card) == 1 and texts[3].replace("-", "").endswith(card)
    assert {r.doc_id: r.text for r in pseudonyms.with_pseudonyms(done, b"key", undo=True).collect()}[0] == PERSONAL


def replaced_and_back(text):
    new = pseudonyms.pseudonymised(text, pseudonyms.Permutation(b"key"))
    assert pseudonyms.pseudonymised(new, pseudonyms.Permutation(b"key", undo=True)) == text
    return new


@pytest.mark.parametrize("country, number", [  # made-up numbers
    ("+49", "1701234567"), ("+49", " 170 1234567"), ("+49", " (0)170-1234567"), ("+358", "401234567"), ("+7", "9121234567"),
    ("+44", "2079460958"), ("+33", " 6 12 34 56 78"), ("+1", "5550107713"), ("", "555-123-4567"), ("", "555.123.4567"), ("1-", "555-123-4567")])
def test_phone_numbers_of_all_forms(country, number):
    new = replaced_and_back(f"call {country}{number}, or write")
    assert new.startswith(f"call {country}") and new.endswith(", or write") and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {country}{number}, or write")


def test_secrets_of_any_length_and_alphabet():
    # Made-up secrets: long, base 64 in both alphabets, and in dotted parts.
    for secret in ("a1B2" * 100, "abcd-efgh_ijkl/mnop+qrst", "Zm9v+YmFy/YmF6Zm9vYmFy", "a" * 20 + "." + "b" * 30 + "." + "c-" * 12):
        new = replaced_and_back(f'token = "{secret}" end')
        assert new.endswith('" end') and len(new) == len(secret) + 14
        for part in re.findall("[A-Za-z0-9]{4,}", secret):
            assert part not in new


@pytest.mark.parametrize("iban", [  # example numbers of the standard's registry
    "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61109010140000071219812874",
    "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", " BIC", " 2024", " A", " MAIL ann@mail7.example.com"])
def test_ibans_end_where_their_country_says(iban, after):
    new = replaced_and_back(f"to {iban}{after}")
    assert new[:5] == f"to {iban[:2]}" and new[7:len(iban) + 3] != iban[4:]
    assert pseudonyms._iban_remainder(new[3:len(iban) + 3].replace(" ", "")) == 1
    assert "ann@" not in new and ("ann@" in after or new.endswith(after))
