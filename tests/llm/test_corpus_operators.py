"""The corpus operators against plain versions on small, odd rows."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wardflow.llm.archives import read_archives, write_archives
from wardflow.llm.credentials import find_credentials
from wardflow.llm.licenses import find_licenses, notice_templates
from wardflow.llm.mixing import training_positions, word_count
from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.neighbours import nearest_neighbours
from wardflow.llm.pii import redrawn_entities, replace_personal_data
from wardflow.llm.quality import judge_quality
from wardflow.llm.segmentation import decode_segmentations, sample_segmentations
from wardflow.llm.tokens import PieceCounter, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _schedules(spark, weights):
    return spark.createDataFrame([(s, [w, w]) for s, w in weights.items()], "source string, schedule array<double>")


def test_mix_meets_targets_and_repeats_nothing_too_often(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "big").otherwise("small").alias("source"),
                                    (F.col("id") % 7 + 1).alias("words"))
    out = training_positions(rows, _schedules(spark, {"big": 1.0, "small": 3.0}), F.col("words")).collect()
    total = sum(r["size"] for r in out)
    small = [r for r in out if r["document"]["source"] == "small"]
    assert small[0]["target"] == pytest.approx(2 * small[0]["source_size"])  # limited; the other source gets the rest
    big = [r for r in out if r["document"]["source"] == "big"]
    assert big[0]["target"] == pytest.approx(1.5 * total - small[0]["target"])
    for part in (small, big):
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 7
    assert all(r["taken"] <= 2 * r["size"] and len(r["positions"]) * r["size"] == r["taken"] for r in out)


def test_rising_weight_places_documents_late(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    rising = spark.createDataFrame([("s", [0.0, 1.0])], "source string, schedule array<double>")
    out = training_positions(rows, rising, F.lit(1), share=1.0).collect()
    early = sum(r["positions"][0] < 0.5 for r in out if r["positions"])
    assert early == pytest.approx(500, abs=2)  # the integral of t up to a half is a quarter


def test_mix_of_odd_rows(spark, odd):
    schedules = _schedules(spark, {"a": 1.0, "b": 1.0, None: 1.0})
    out = training_positions(odd, schedules, word_count(F.col("text"))).collect()
    assert len(out) == odd.count() and all(r["taken"] == 0 for r in out if r["size"] == 0)
    assert training_positions(odd.limit(0), schedules, F.lit(1)).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(spark, width):
    random.seed(3)
    texts = []
    for _ in range(12):  # edited copies at all distances
        base = [f"w{random.randrange(4000)}" for _ in range(60)]
        texts += [[w if random.random() > rate else f"x{random.random()}" for w in base]
                  for rate in [0, 0, *(random.random() * 0.15 for _ in range(10))]]
    texts = [" ".join(t) for t in texts] + ["", None, "a", "A", "a b"]
    out = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=width).collect()

    def grams(text):
        words = WORD.findall((text or "").lower())
        k = min(width, len(words))
        return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()

    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for _ in range(len(texts)):
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
        if not changed:
            break
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark, odd):
    out = near_duplicates(odd, width=2).collect()
    assert len(out) == odd.count()
    assert {(r["doc_id"], r["component_id"]) for r in out if r["doc_id"] in (1, 2, 3, 4)} == {(1, 1), (2, 1), (3, 3), (4, 4)}
    assert [r["kept"] for r in out if r["doc_id"] is None] == [True]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_surrogates_keep_form_and_identity(spark):
    # Made-up people and numbers.
    rows = spark.createDataFrame([(1, "Mrs. Anna Smith, a.smith7@mail.example.com, +1 (555) 123-4567."), (2, "ask A.Smith7@mail.example.com"),
                                  (3, "card 4539148803436467 or 4539 1488 0343 6467 at 10.20.30.40"), (4, "nothing"), (5, None)],
                                 "doc_id long, text string")
    out = {r["doc_id"]: r for r in replace_personal_data(rows, "key", count_col="n").collect()}
    assert [out[i]["n"] for i in range(1, 6)] == [3, 1, 3, 0, 0] and out[4]["text"] == "nothing" and out[5]["text"] is None
    assert re.fullmatch(r"Mrs\. [A-Z]\w+ [A-Z]\w+, [a-z]\.[a-z]{5}\d@[a-z]{4}\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4}\.", out[1]["text"])
    assert out[2]["text"].lower()[4:] in out[1]["text"].lower()
    plain, spaced = re.match(r"card (\d{16}) or ([\d ]{19}) at", out[3]["text"]).groups()
    assert plain == spaced.replace(" ", "") != "4539148803436467"
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(plain))]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0


def test_surrogates_of_international_forms_and_later_mentions(spark):
    # Made-up people and numbers.
    phones = ["+14155552671", "+49 30 1234567", "+44 20 7946 0958", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "0044 20 7946 0958",
              "01 23 45 67 89", "030/1234567", "4155552671", "612 345 678"]
    rest = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819",
            "Mr. John Smith came. Then Smith left, and Mr. Smith wrote to Smithson.", "Dr. Jane Doe", "Frau Prof. Dr. Weber",
            "on 01.02.2023 10:15"]
    rows = spark.createDataFrame(list(enumerate(phones + rest)), "doc_id long, text string")
    out = [r["text"] for r in replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    form = lambda t: re.sub("[A-Z]", "A", re.sub(r"\d", "0", t))
    for old, new in zip(phones + rest[:4], out):
        assert form(new) == form(old) and new != old and new[-4:] != old[-4:]
    assert out[0][:2] == "+1" and out[1][:3] == "+49" and out[2][4:] == out[4][7:] == out[5][5:]
    accounts = out[len(phones):]
    assert accounts[0].replace(" ", "") == accounts[1] and accounts[2].replace(" ", "") == accounts[3]
    surname = re.fullmatch(r"Mr\. \w+ (\w+) came\. Then \1 left, and Mr\. \1 wrote to Smithson\.", accounts[4])
    assert surname and surname[1] != "Smith"
    assert re.fullmatch(r"Dr\. \w+ \w+", accounts[5]) and not re.search("Jane|Doe", accounts[5])
    assert re.fullmatch(r"Frau Prof\. Dr\. \w+", accounts[6]) and "Weber" not in accounts[6] and accounts[7] == rest[7]


def test_surrogates_that_meet_are_drawn_again(spark):
    names = spark.range(60_000).select(F.concat(F.lit("Mr Q"), F.lower(F.conv("id", 10, 36))).alias("value"))
    names = names.filter(~F.col("value").rlike("[0-9]"))
    redrawn = redrawn_entities(names, "key").collect()
    assert redrawn and all(r["attempt"] > 0 for r in redrawn)
    rows = names.select(F.monotonically_increasing_id().alias("doc_id"), F.initcap("value").alias("text"))
    texts = [r["text"] for r in replace_personal_data(rows, "key").collect()]
    assert len(set(texts)) == len(texts)


def test_surrogates_never_run_out(spark):
    # Made-up people: more surnames than four syllables give, and more short addresses than letters.
    number = F.transform(F.split(F.lpad(F.conv(F.col("id").cast("string"), 10, 26), 4, "0"), ""),
                         lambda d: F.chr((97 + F.conv(d, 36, 10).cast("int")).cast("long")))
    names = spark.range(100_000).select(F.concat(F.lit("Mr. X"), F.array_join(number, "")).alias("value"))
    mails = spark.createDataFrame([(c + "@x.org",) for c in "abcdefghijklmnopqrstuvwxyz0"], "value string")
    redrawn = redrawn_entities(names.unionByName(mails), "key")
    assert redrawn.agg(F.max("attempt")).first()[0] <= 5
    texts = [r["text"] for r in replace_personal_data(mails.select(F.hash("value").alias("doc_id"), F.col("value").alias("text")), "key").collect()]
    assert len(set(texts)) == 27 and not set(texts) & {r[0] for r in mails.collect()}


def test_clean_text_keeps_its_words_and_numbers(spark, odd):
    # Made-up people.
    texts = ["Mrs. May called. In May 2020 she left.", "Dr. House saw the White House.", "version 10.4.2.1 at 1712345678901", "v10.4.2.1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert out[0].endswith(" called. In May 2020 she left.") and not out[0].startswith("Mrs. May")
    assert out[1].endswith(" saw the White House.") and out[2:] == texts[2:]
    kept = replace_personal_data(odd, "key")
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd.collect()))
    assert replace_personal_data(odd.limit(0), "key").count() == 0


def test_archives_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a", long), (2, "http://b", long), (3, "http://c", "short"), (4, None, "short"), (5, "http://e", None),
             (None, "http://f", "x" * 2000)] + [(i, f"http://p/{i}", f"<p>page {i} " + "text " * (i % 50)) for i in range(10, 400)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder, files = write_archives(rows)
    assert sum(r["n_records"] for r in files.collect()) == len(pages)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several archives in spite of few pages
    try:
        several = write_archives(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = read_archives(*several).select(F.spark_partition_id()).distinct().count()
    assert tasks == several[1].count() > 1
    out = {r["page_id"]: tuple(r)[1:] for r in read_archives(folder, files).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = page == 1
        assert out[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None)
    assert read_archives(*write_archives(rows.limit(0))).count() == 0


def test_licences_are_found_in_running_text(spark, odd):
    text = "zum " * 40
    rows = spark.createDataFrame([(1, f"{text}Released under the\nMIT license. {text}"), (2, text + "licensed under CC BY-NC 4.0"),
                                  (3, text), (4, "All rights reserved."), (5, None)], "doc_id long, text string")
    out = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in find_licenses(rows, notice_templates(spark)).collect()}
    assert out == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: ["proprietary"], 5: []}
    assert find_licenses(odd, notice_templates(spark)).count() == odd.count()
    assert find_licenses(rows.limit(0), notice_templates(spark)).count() == 0


def test_licence_notices_equal_a_plain_search(spark):
    random.seed(4)
    read = lambda text: re.findall(r"[^\W_]+", text.lower())
    pairs = lambda words: {*zip(words, words[1:])}
    templates = [(r["license"], r["template"]) for r in notice_templates(spark).collect()]
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
             "files (the \"Software\"), to deal", "// SPDX-License-Identifier: MIT", "Licensed under the MIT License",
             "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n * the Free "
             "Software Foundation, either version 3 of the License"]
    for _, template in templates:
        for edits in (0, 1, 2):
            words = template.split()
            for _ in range(edits):
                words[random.randrange(len(words))] = "zebra"
            texts.append(" ".join([*["of the old"] * random.randrange(9), *words, *["in the new"] * random.randrange(9)]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_licenses(rows, notice_templates(spark)).collect():
        own = pairs(read(texts[r["doc_id"]]))
        share = {}
        for name, template in templates:
            whole = pairs(read(template))
            share[name] = max(share.get(name, 0), len(whole & own) / len(whole))
        best = max(share.values())
        found = {x["license"] for x in r["licenses"]}
        assert found <= {name for name, s in share.items() if s >= 0.8}
        assert (best < 0.8 and not found) or {name for name, s in share.items() if s == best} <= found


def test_token_counts_equal_the_library(spark, odd, vocabulary):
    import sentencepiece

    library, counter = sentencepiece.SentencePieceProcessor(model_file=vocabulary), PieceCounter(vocabulary)
    random.seed(1)
    pool = ["the", "▁", "  ", "ing", "123", "don't", "\n", "\x00", "日本", "😀", "é", "<s>", ".b", "_.", "\t", "’s", "अनु", " a"]
    for _ in range(3000):
        text = "".join(random.choice(pool) for _ in range(random.randrange(20)))
        assert counter.count(text) == len(library.encode(text)), repr(text)
    out = token_counts(odd, vocabulary).collect()
    want = collections.Counter((r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or ""))) for r in odd.collect())
    assert collections.Counter(map(tuple, out)) == want


def test_quality_counts_equal_a_plain_version(spark, odd):
    random.seed(2)
    texts = ["\n".join(" ".join(random.choice("a b cé d# e|f".split()) for _ in range(random.randrange(6)))
                       for _ in range(random.randrange(12))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in judge_quality(rows).collect():
        text, words = texts[r["doc_id"]], WORD.findall(texts[r["doc_id"]])
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert judge_quality(odd).count() == odd.count() and judge_quality(odd.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    # Made-up sources: tables are usual in one and stand out in the other.
    prose, table = " ".join(f"word{i}" for i in range(80)), " | ".join(f"cell{i}" for i in range(80))
    rows = [(i, prose.replace("word", f"p{i}x"), "en", "news") for i in range(300)] + [(1000, table, "en", "news")]
    rows += [(2000 + i, table.replace("cell", f"c{i}x"), "en", "tables") for i in range(300)]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in out.filter("not kept").collect()] == [1000]


def test_quality_limits_of_small_groups_lean_on_their_own_texts(spark):
    # Made-up sources.
    prose, table = " ".join(f"word{i}" for i in range(80)), " | ".join(f"cell{i}" for i in range(80))
    rows = [(i, prose.replace("word", f"p{i}x"), "en", "news") for i in range(3000)]
    rows += [(5000 + i, table.replace("cell", f"c{i}x"), "en", "tables") for i in range(150)]
    rows += [(6000, table, "en", "lone")]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in out.filter("not kept").collect()] == [6000]


def test_neighbours_find_most_true_ones(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 8))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 8)) * 0.2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [1.0, None] * 4), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    found = collections.defaultdict(list)
    for r in sorted(out, key=lambda r: r["rank"]):
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q])
        assert all(score == pytest.approx(distance[i]) for score, i in found[q])
        hits += len({i for _, i in found[q]} & set(true))
    assert set(found) == set(range(0, 3000, 50)) and hits / 600 >= 0.9
    few = nearest_neighbours(table.filter("vec_id < 4 or vec_id >= 5000"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3] and nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_queries_visit_a_smaller_share_of_more_parts(spark):
    import numpy as np

    from wardflow.llm.neighbours import fit_router, part_count

    assert [part_count(n, 8192) for n in (10_000, 65_536, 131_072, 10**6, 10**9)] == [16, 16, 32, 128, 128]
    assert part_count(10**9, 5000) == 64 and part_count(10**9, 1000) == 1
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8))[rng.integers(0, 300, 6000)] + rng.normal(size=(6000, 8)) * 0.1
    shares = [fit_router(vectors, n, 10, 0.95).probes / n for n in (16, 64)]
    assert shares[1] < shares[0] <= 0.5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.col("vec_id") % 60 == 0, n_parts=64).collect()}
    true = set()
    for q in range(0, 6000, 60):
        near = np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1), kind="stable")
        true |= {(q, int(i)) for i in near[near != q][:10]}
    assert len(found) == len(true) == 1000 and len(found & true) >= 900


def test_segmentations_differ_and_decode_to_the_text(spark, odd, vocabulary):
    out = sample_segmentations(odd.withColumn("doc_id", F.monotonically_increasing_id()), vocabulary, k=3)
    texts = {i: r["text"] or "" for i, r in zip([r[0] for r in odd.select(F.monotonically_increasing_id()).collect()], odd.collect())}
    seen = collections.defaultdict(set)
    for r in decode_segmentations(out, vocabulary).collect():
        assert r["text"] == texts[r["doc_id"]] and r["log_inclusion"] <= 0
        seen[r["doc_id"]].add(tuple(r["ids"]))
    assert all(len(seen[i]) == (3 if t.strip() else 1 + bool(t)) for i, t in texts.items())
    assert sorted(out.collect(), key=str) == sorted(out.repartition(3).collect(), key=str)


def test_samples_without_replacement_have_the_right_chances(vocabulary):
    import numpy as np

    from wardflow.llm.segmentation import Lattices, Vocabulary, _segment
    from wardflow.llm.words import mix

    words, n = Vocabulary(vocabulary), 20_000
    text = "nontrivial"
    chance, first, among = {}, collections.Counter(), collections.Counter()
    for row, sample, ids, log_p, _ in _segment(words, mix(np.arange(n).astype(np.uint64)), [text] * n, np.full(n, 2)):
        cut = tuple(ids.tolist())
        chance[cut] = np.exp(log_p)
        first[cut] += sample == 0
        among[cut] += 1
    assert Lattices(words, ["▁" + text]).log_p.max() <= 0
    for cut, p in chance.items():
        if p > 0.01:
            both = p + sum(q * p / (1 - q) for other, q in chance.items() if other != cut)
            assert first[cut] / n == pytest.approx(p, abs=0.015) and among[cut] / n == pytest.approx(both, abs=0.02)


def test_credentials_of_one_owner_are_told_from_examples(spark, odd):
    # Made-up credentials.
    key, copied, lone = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "Zx81-kQpL0_vB7nM2rT5w"
    rows = [(1, f'x password = "hunter22" {key}', "r1", "o1"), (2, f"é {lone} end", "r1", "o1"), (3, None, "r1", None)]
    rows += [(10 + i, f"see {copied} and Tutorial-Key_0000_aBcDeFgH", f"r{i}", f"o{i}") for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, repo string, owner string")
    out = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["found"]]
           for r in find_credentials(table, F.col("repo"), F.col("owner")).collect()}
    assert out[1] == [("assign", 2, 22, True), ("access", 24, 44, True)] and out[3] == []
    assert out[2] == [("random", 2, 2 + len(lone), True)]
    assert all(out[10 + i] == [("hex", 4, 36, False)] for i in range(5))
    assert find_credentials(odd, F.col("source"), F.col("source")).count() == odd.count()


def test_every_place_of_an_assigned_secret_is_reported(spark):
    # A made-up credential.
    secret = "Zx81-kQpL0_vB7nM2rT5w"
    text = f'token: "{secret}" and later {secret} again'
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_credentials(table, F.lit("r"), F.lit("o")).first()["found"]
    later = text.rindex(secret)
    assert [(s["kind"], s["start"], s["end"]) for s in found] == [
        ("assign", 0, text.index(secret) + len(secret)), ("random", later, later + len(secret))]
