"""Language, quality, licences and surrogates on made-up texts, some with invented personal data."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from ratehouse.llm import language, licences, quality, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.where(~test))
    found = docs.where(test).select("lang", language.language_of(F.col("text"), model).alias("found"))
    right, n = found.agg(F.count_if(F.col("lang") == F.col("found.lang")), F.count("lang")).first()
    assert right >= 0.96 * n


def test_texts_without_letters_are_undetermined(spark, documents):
    texts = [None, "", " 12 !", "und so weiter", "x"]
    model = language.ByteConvNet(["de", "en"])
    rows = documents(texts).select("doc_id", language.language_of(F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["lang"] == "und" for r in rows] == [True, True, True, False, False]
    assert all(0 <= r["f"]["score"] <= 1 for r in rows)
    assert language.train_language_model(documents(texts, [None] * 5)) is None
    assert documents(["a"]).select(language.language_of(F.col("text"), None).alias("f")).first()["f"]["lang"] == "und"


def test_copies_do_not_crowd_out_a_language(documents):
    """One text that is drawn first and occurs very often leaves the other languages their rows."""
    copied = "the same words again and again 3290"  # its hash is among the smallest
    texts = [copied] * 3000 + [f"und so weiter bis {chr(97 + i)}" for i in range(20)]
    model = language.train_language_model(documents(texts, ["en"] * 3000 + ["de"] * 20), max_rows=10)
    assert model.languages == ["de", "en"]


def _counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    )


def test_quality_counts_equal_brute_force(spark, documents):
    texts = [
        None, "", " \t\n", "f", "a b", "a b c a b c", "x x x x x", "\na\n\n a\na \na", "f#\x1c| c& f", "a b c\r\na b c\r\n",
        "é#ß*日本 日本 日本 日本", "to be or not to be or not " * 2000,
    ]
    rows = quality.with_counts(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in quality.COUNTS) for r in rows] == [_counts(t) for t in texts]
    assert "python" not in quality.with_counts(documents(texts))._jdf.queryExecution().toString().lower()


def test_binomial_test_is_exact(spark):
    cases = [(10, 0, 0.1), (500, 3, 0.02), (2000, 12, 0.01)]
    rows = spark.createDataFrame(cases, "n long, k long, p double").withColumn("tail", quality._binomial_tail()).collect()
    for r in rows:
        exact = sum(comb(r.n, i) * r.p**i * (1 - r.p) ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.tail - exact) < 1e-9 + 1e-6 * exact


def test_cutoffs_spare_good_documents(spark):
    """5,000 plain documents and 200 full of signs: only the latter go, and without labels none goes."""
    rows = [(i, "en", 100, 480, 0 if i < 5000 else 90, 0, 0, False) for i in range(5200)]
    counted = spark.createDataFrame(
        rows,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean",
    )
    labels = spark.createDataFrame([(i, int(i < 5000)) for i in range(5100)], "doc_id long, quality int")
    kept = quality.with_verdict(counted, quality.allowed_cutoffs(counted, labels)).where("kept")
    assert kept.agg(F.count("*"), F.max("doc_id")).first()[:] == (5000, 4999)
    unlabelled = quality.with_verdict(counted, quality.allowed_cutoffs(counted, labels.limit(0)))
    assert unlabelled.where("kept").count() == 5200


def test_few_labels_of_a_language_are_enough(spark):
    """250 good labels in each of four languages reject documents full of signs there; 100 do not."""
    schema = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
    for n_good, n_kept in [(250, 250), (100, 120)]:
        size = n_good + 20
        rows = [(size * k + i, lang, 100, 480, 0 if i < n_good else 90, 0, 0, False) for k, lang in enumerate("abcd") for i in range(size)]
        labels = spark.createDataFrame([(r[0], int(r[4] == 0)) for r in rows], "doc_id long, quality int")
        counted = spark.createDataFrame(rows, schema)
        kept = quality.with_verdict(counted, quality.allowed_cutoffs(counted, labels)).where("kept").groupBy("lang").count()
        assert {r["lang"]: r["count"] for r in kept.collect()} == dict.fromkeys("abcd", n_kept)


def test_licence_notices(spark, documents):
    texts = [
        "Some text.\nLicensed under the Apache License, Version 2.0.", "released under the mit license!", None, "",
        "The licensed driver of the public bus had a version of his own.", "Text. This work is licensed under the GNU\nGeneral "
        "Public License, version 3. More text.",
    ]
    rows = documents(texts).select("text", licences.licences_in(F.col("text")).alias("l")).collect()
    assert [[x["licence"] for x in r["l"]] for r in rows] == [["Apache-2.0"], ["MIT"], [], [], [], ["GPL-3.0"]]
    found = rows[0]["l"][0]
    assert texts[0][found["start"] : found["end"]] == "Licensed under the Apache License, Version 2.0"


def test_surrogates_are_distinct_consistent_and_typed():
    s = surrogates.Surrogates(b"key")
    for size in (2, 5, 37, 1000):
        moved = [s.moved(i, size, "t") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))
    one, spans = s.replace("Mail jo.42@mail.example.com or call +1 (555) 010-9999 from 10.1.2.3; card 4111 1111 1111 1111.")
    assert [k for k, *_ in spans] == ["email", "phone", "ip", "card"]
    assert re.fullmatch(r"Mail [a-z]{2}\.\d\d@[a-z]+\.[a-z]+\.com or call \+1 \(\d{3}\) \d{3}-\d{4} from 10\.[\d.]+; card 4[\d ]+\.", one)
    assert surrogates._luhn(one[spans[3][1] : spans[3][2]]) == 0
    names, _ = s.replace("Anna Meier, Иван Петров and again Anna Meier")
    first, second, third = re.fullmatch(r"(.*), (.*) and again (.*)", names).groups()
    assert first == third != "Anna Meier" and first.split()[0] in surrogates.GIVEN_NAMES[0]
    assert second.split()[0] in surrogates.GIVEN_NAMES[3]
    assert len({s.email(f"user.{i:02}@x1.org") for i in range(100)}) == 100


def test_related_licences_are_told_apart():
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    full = licences.full_texts()
    texts = [
        ("GPL-2.0", header.format("General Public License", "2")), ("GPL-3.0", header.format("General Public License", "3")),
        ("AGPL-3.0", header.format("Affero General Public License", "3")), ("LGPL-3.0", header.format("Lesser General Public License", "3")),
        ("LGPL-2.1", header.format("Lesser General Public License", "2.1")),
        ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"), ("CC-BY-NC-ND-3.0", "Licensed under CC BY-NC-ND 3.0"),
        ("BSD-2-Clause", licences._BSD + licences._BSD_END), ("ISC", licences._ISC), *full,
    ]
    scan = licences.LicenceScan(licences.TEMPLATES + full)
    for name, text in texts:
        assert [n for n, *_ in scan.find(f"Some words before.\n{text}\nAnd some after.")] == [name]
    assert scan.find("Licensed under the Apache License, Version 1.1") == []


def test_every_mention_of_a_name_gets_the_same_surrogate():
    """The people are made up for the test."""
    s = surrogates.Surrogates(b"key")
    texts = {
        "Linda Johnson left. Linda is back, and so is Johnson.": "Linda Johnson",
        "Smith's car: Dr Smith came, SMITH left.": "Smith",
        "Anna Meier kam. Meiers Haus, Annas Auto, Anna, Meier.": "Anna Meier",
        "Ich heiße Xaver Knoll. Knoll, Xaver.": "Xaver Knoll",
        "Jean-Pierre Dupont et M. DUPONT, dit Pierre.": "Jean Pierre Dupont",
        "Maria von der Leyen; Leyen.\nWhen Leyen spoke": "Maria Leyen",
        "Anna\nKowalski wrote. Kowalski": "Anna Kowalski",
        "Иван Петров и Петров": "Иван Петров",
    }
    for text, names in texts.items():
        expected = text
        for name in names.split():
            new = s.person(name)
            expected = expected.replace(name, f"<{new}>").replace(name.upper(), f"<{new.upper()}>")
        new, spans = s.replace(text)
        assert new == re.sub("[<>]", "", expected), text
        assert {k for k, *_ in spans} == {"person"}
    for text in ["The End of Paris. New York Times", "When Dr. no. 5 came"]:
        assert s.replace(text) == (text, [])


def test_phone_layouts_of_each_language():
    """The numbers are made up for the test."""
    numbers = {
        "en": ["555 123 4567", "(555) 123-4567", "1-800-555-1234", "020 7946 0958"],
        "fr": ["+33 6 12 34 56 78", "0033 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678"],
        "de": ["030 1234567", "0171 2345678", "030/123 45 67", "(030) 1234567", "+49 (0)30 1234567", "Tel.: 1234567"],
        "es": ["912 345 678", "912 34 56 78", "91 234 56 78", "+34 612 345 678"],
    }
    s = surrogates.Surrogates(b"key")
    for number in sum(numbers.values(), []):
        new, spans = s.replace(f"a {number}, b")
        assert [k for k, *_ in spans] == ["phone"] and number not in new, number
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"a {number}, b")
    for other in ["05/12/2024", "05-12-2024 14:30", "01.02.2024 14:30", "912 345 678 €", "1 912 345 678", "0.12345678"]:
        assert s.replace(f"a {other}, b") == (f"a {other}, b", [])


def test_surrogates_leave_other_text_alone(spark, documents):
    texts = [None, "", "Version 2.0 of 2024-12-01 has 3,000,000 rows.\nThe End", "password=hunter2hunter2"]  # invented
    new = surrogates.replace_personal_data(F.col("text"), b"key")
    rows = documents(texts).select(new.alias("n")).collect()
    assert [r["n"]["text"] for r in rows[:3]] == texts[:3] and [len(r["n"]["entities"]) for r in rows] == [0, 0, 0, 1]
    assert "hunter2hunter2" not in rows[3]["n"]["text"]


def test_very_long_secrets_are_replaced_in_parts():
    s = surrogates.Surrogates(b"key")
    value = "aB3" * 333_333  # made up for the test
    text, found = s.replace(f"token={value} and token={value}x and {'m' * 20_000}@example.org")
    new = [text[a:b] for _, a, b in found]
    assert [len(x) for x in new] == [len(value), len(value) + 1, 20_012]
    assert new[0] != value and new[1] != value + "x" and new[0] != new[1]
    other = s.replace(f"token={value[:-1]}4")[0]
    assert other[6:-1][:256] == new[0][:256] and other[6:] != new[0]
