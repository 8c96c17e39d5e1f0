"""Text operators against brute force, the tokenizer libraries and held-out labels, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quotelake.llm import (byte_bpe, length_buckets, licenses, line_dedup, simhash, token_files, toxicity, unigram_counts)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Odd texts: missing, empty, white space of all kinds, other scripts, contractions, very long words.
ODD = [None, "", " ", "  ", " a", "a ", "a  b", "\n", "a\n b", "a \n\nb", "\t x", "don't I'll 12ab", "日本語 テスト 😀", "a  b\u0085c",
       "a <|endoftext|> b", "x" * 3000, "ab" * 2000, "lorem ipsum " * 500]


def frame(spark, texts):
    """Documents with further columns whose names clash with common internal ones."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, words string")


def test_licences_in_order_and_wrapped(spark):
    s = licenses.SENTENCES
    mit = "\n".join(["/* Foo", " * " + s["mit-grant"].replace("obtaining", "obtaining\n *"), " *", " * " + s["mit-notice"],
                     " * " + s["mit-asis"] + " " + s["mit-liability"], " */"])
    bsd = "\n".join([s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"], "code"])
    texts = [mit, bsd, "no end\nLicensed under the MIT License\nmore", s["gpl-hope"], "We like licenses.", None, "",
             s["cc-by4"] + "\n" + s["apache2-short"], s["cc-by4"] + "\n" + s["cc-by4"]]
    got = {r.doc_id: (r.licenses, r.unexplained) for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert got == {0: (["MIT"], []), 1: (["BSD-2-Clause"], []), 2: (["MIT"], []), 3: ([], ["gpl-hope"]),
                   7: (["Apache-2.0", "CC-BY-4.0"], []), 8: (["CC-BY-4.0"], [])}


def test_licences_with_any_holder_and_in_short_forms(spark):
    s = licenses.SENTENCES
    bsd = "\n".join([s["bsd-grant"], "   * " + s["bsd-source"], "   * " + s["bsd-binary"], "   * "])
    endorse = s["bsd-endorse"].replace("the copyright holder", "Google Inc.").replace("its contributors", "its\ncontributors")
    advert = s["bsd-advert"][:-1] + ":\nThis product includes software developed by Foo, Inc. and others.\n4. "
    lgpl = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
            "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.\n\n"
            + s["lgpl-hope"] + "  See the GNU\nLesser General Public License for more details.")
    agpl = (s["gpl3-later"].replace("GNU General", "GNU Affero General") + "\n\n" + s["gpl-hope"] + " " + s["agpl-details"])
    cases = {
        bsd + endorse: ["BSD-3-Clause"], bsd + s["bsd-author"].replace("the author", "Foo Ltd. and Bar"): ["BSD-3-Clause"],
        bsd + advert + endorse: ["BSD-4-Clause"], bsd: ["BSD-2-Clause"], lgpl: ["LGPL-2.1-or-later"], agpl: ["AGPL-3.0-or-later"],
        "Foo is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Released under the Apache License, Version 2.0.": ["Apache-2.0"],
        "Foo 1.2\nReleased under the GPLv2+\nMore text": ["GPL-2.0-or-later"],
        "It is distributed under the terms of version 3 of the GNU\nLesser General Public License.": ["LGPL-3.0-only"],
        "// SPDX-License-Identifier: BSD-3-Clause\nint x;": ["BSD-3-Clause"],
        "Available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "This is not licensed under the MIT License, version 2.": None, "This was never released under the GPL v2.": None,
        "We talked under the old tree about version 2.": None,
    }
    got = {r.doc_id: (r.licenses, r.unexplained) for r in licenses.scan_licenses(frame(spark, list(cases))).collect()}
    assert got == {i: (want, []) for i, want in enumerate(cases.values()) if want}


def test_catalogue_sentences_may_wrap_at_any_word(spark):
    cases = [(name, " ".join(words[:i]) + "\n" + " ".join(words[i:]))
             for name, text in licenses.SENTENCES.items() for words in [text.split()] for i in range(1, len(words))]
    found = {r.doc_id: r.sentence_ids for r in licenses.scan_licenses(frame(spark, [t for _, t in cases])).collect()}
    assert [(n, t, found.get(i)) for i, (n, t) in enumerate(cases) if found.get(i) != [n]] == []


def test_every_catalogue_sentence_is_found(spark):
    names = list(licenses.SENTENCES)
    got = {r.doc_id: r.sentence_ids for r in licenses.scan_licenses(frame(spark, list(licenses.SENTENCES.values()))).collect()}
    assert got == {i: [n] for i, n in enumerate(names)}
    assert {n for _, rule in licenses.RULES for n in rule} <= set(names)


def test_severity_on_held_out_documents(spark):
    r = random.Random(1)
    bad = ["zorkish", "vrumpel", "knaffing"]  # made-up insults
    rows = []
    for i in range(600):
        words = [f"w{r.randrange(300)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(40)]
        toxic = int(i % 5 == 0)
        for _ in range(r.choice([2, 8]) if toxic else 0):
            words[r.randrange(40)] = r.choice(bad)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(901, None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {x.doc_id: x for x in toxicity.score_severity(docs, model).collect()}
    assert len(got) == 602 and not got[900].is_toxic and not got[901].is_toxic
    held = [(got[i], t) for i, _, t in rows if i % 3 == 0]
    assert sum(x.is_toxic == bool(t) for x, t in held) >= 0.97 * len(held)
    many = [x.severity for (i, text, t) in rows if t and sum(text.count(b) for b in bad) >= 6 for x in [got[i]]]
    few = [x.severity for (i, text, t) in rows if t and sum(text.count(b) for b in bad) <= 2 for x in [got[i]]]
    assert np.mean(many) > np.mean(few)
    kept = {x.doc_id for x in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, x in got.items() if not x.is_toxic}
    empty = toxicity.fit_severity(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, empty).count() == 602


def test_unigram_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    own = unigram_counts.read_vocabulary(f"{TOKENIZERS}/piece_bpe_32k.model")
    ties = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0)]
    for vocabulary in (own, ties):
        table = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *vocabulary]
        tokenizer = Tokenizer(models.Unigram(table, 0, True))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
        texts = [*ODD, "abababa baba ab", "a▁b"]
        # The unknown score follows from the least score, which for the tokenizer includes the byte pieces.
        got = {r.doc_id: r.n_tokens for r in unigram_counts.count_tokens(frame(spark, texts), vocabulary).collect()}
        assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_byte_bpe_equals_the_library_and_decodes(spark):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.encode_and_decode(frame(spark, ODD), path).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        want = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == want


def test_perfect_hash_fills_every_slot():
    keys = [str(i).encode() for i in range(1000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(1000))
    assert [table.candidate(k) for k in keys] == list(range(1000))


def test_words_encoded_one_by_one_give_the_ids_of_the_whole_text():
    encoder = token_files.WordEncoder(token_files.read_tokenizer(None))
    draw, letters = random.Random(5), "ab'stmdlre  \n\t\r\x0b\x1c\x7f\x0001,.é\u3000\xa0漢"  # made-up odd texts
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(5000)] + ["x" * 5000 + " y", None]
    known = {}
    found = [b"".join(words) for words in encoder.encode(texts, known)]
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == [b"".join(i.to_bytes(4, "little") for i in e.ids) for e in whole]
    assert max(map(len, known)) <= token_files.LONGEST_CACHED + 1


def test_token_files_hold_what_the_library_encodes(spark, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    definition = token_files.read_tokenizer(None)
    token_files.write_token_files(frame(spark, ODD).repartition(5), f"{scratch}/ids", definition)
    rows = {r.doc_id: r for r in token_files.token_file_index(spark, f"{scratch}/ids").collect()}
    at = 0
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_files.read_token_files(spark, f"{scratch}/ids").where("doc_id = 4").first().ids[-1] == 2
    token_files.write_token_files(frame(spark, ODD).limit(0), f"{scratch}/none", definition)
    assert token_files.token_file_index(spark, f"{scratch}/none").count() == 0


def lines_left(docs):
    seen, out = [], {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not words or not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        left = "\n".join(kept)
        out[i] = None if text is None else left if left.strip() else ""
    return out


def test_line_dedup_equals_brute_force(spark):
    r = random.Random(4)
    words = [f"w{int(200 * r.random() ** 2)}" for _ in range(400)]
    pool = [" ".join(r.choice(words) for _ in range(r.choice([1, 2, 3, 5, 8, 10, 20, 30]))) for _ in range(100)]

    def near(line):
        parts = line.split()
        for _ in range(r.choice([0, 0, 1, 2, 3])):
            parts[r.randrange(len(parts))] = r.choice(words)
        return " ".join(parts)

    docs = [(i, "\n".join(near(r.choice(pool)) if r.random() < 0.8 else r.choice(["", " ", "Yes.", "\tx y"])
                          for _ in range(r.choice([1, 3, 8])))) for i in range(120)] + [(-5, pool[-1]), (900, None), (901, ""), (902, " ")]
    r.shuffle(docs)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string")
    want = lines_left(docs)
    assert {x.doc_id: x.text for x in line_dedup.dedupe_lines(df).collect()} == want
    emptied = {i for i, t in docs if (t or "").strip() and not want[i]}
    assert {x.doc_id for x in line_dedup.dedupe_lines(df, keep_emptied=False).collect()} == want.keys() - emptied
    assert line_dedup.dedupe_lines(df.limit(0)).count() == 0


def test_nothing_is_left_of_a_copy_with_short_lines(spark):
    text = "Contents\n\nA line of several words.\nSee below.\nYes."
    df = frame(spark, [text, text, "Yes.\nNo.\nsee  BELOW."])
    assert {x.doc_id: x.text for x in line_dedup.dedupe_lines(df).collect()} == {0: text, 1: "", 2: "No."}
    assert {x.doc_id for x in line_dedup.dedupe_lines(df, keep_emptied=False).collect()} == {0, 2}


def test_different_short_lines_all_stay(spark):
    df = spark.range(300_000).select("id", F.concat(F.lit("item-"), "id").alias("text"), F.lit("kept").alias("_ID"))
    left = line_dedup.dedupe_lines(df, id_col="id", keep_emptied=False)
    assert left.columns == df.columns
    assert left.where("text = concat('item-', id) AND _ID = 'kept'").count() == 300_000


def test_line_dedup_orders_ids_of_any_size(spark):
    line = "one two three four five six seven eight nine ten"
    docs = [(2**62, line), (-2**62, line + " eleven"), (7, line), (2**62 + 1, "another line")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {x.doc_id: x.text for x in line_dedup.dedupe_lines(df).collect()} == lines_left(docs)


def test_long_lines_with_some_common_words_are_not_compared(spark):
    r = random.Random(5)
    docs = [(i, " ".join(r.sample([f"w{k}" for k in range(1000)], 150))) for i in range(60)]
    sets = line_dedup._word_sets(spark.createDataFrame(docs, "id long, text string")).withColumn("id", F.col("first"))
    assert line_dedup._candidates(sets, sets.select("id").limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_brute_force(spark):
    r = random.Random(2)
    base = [" ".join(f"w{r.randrange(500)}" for _ in range(300)) for _ in range(12)]
    texts = [*ODD, "A b", "ÀB c", *base, *base[:4]]
    for b in base:
        for _ in range(6):
            words = b.split()
            words[r.randrange(300)] = "changed"
            texts.append(" ".join(words))
    prints = list(map(plain_fingerprint, texts))
    group = list(range(len(texts)))
    while True:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == group:
            break
        group = new
    got = {x.doc_id: x for x in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert {x.doc_id for x in kept.collect()} == set(group)


def test_one_row_stays_of_repeated_rows_and_of_rows_without_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d), (4, d), (0, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.text, x.doc_id) for x in kept) == [(a, 1), (b, None), (c, 0), (d, 3)]


@pytest.mark.parametrize("i", range(0, 64, 7))
def test_some_mask_misses_any_two_bits(i):
    masks = [m % (1 << 64) for m in simhash.covering_masks()]
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for j in range(64))


def test_boundaries_are_optimal():
    from itertools import combinations

    r = random.Random(3)
    for _ in range(20):
        size = sorted(r.sample(range(1, 60), 8))
        count = [r.randrange(1, 30) for _ in size]
        waste = lambda bounds: sum(c * (min(b for b in bounds if b >= s) - s) for s, c in zip(size, count))
        best = min(waste([*x, size[-1]]) for x in combinations(size[:-1], 2))
        assert waste(length_buckets.best_boundaries(size, count, 3)) == best
    assert length_buckets.best_boundaries([], [], 3) == []
    assert length_buckets.best_boundaries([5], [2], 3) == [5]


def test_packing_counts_the_tokens_of_the_vocabulary(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    rows = length_buckets.pack_documents(frame(spark, ODD)).collect()
    assert {x.doc_id: x.n_tokens for x in rows} == want
    assert all(x.bucket_length >= x.n_tokens for x in rows)


def test_batches_hold_every_document_within_the_budget(spark):
    r = random.Random(5)
    sizes = [0, 0, 40_000, 70_000, *(int(r.lognormvariate(5, 1)) for _ in range(3000))]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    rows = length_buckets.pack(df, n_buckets=6, token_budget=8_192).collect()
    assert sorted(x.doc_id for x in rows) == list(range(len(sizes)))
    batches = {}
    for x in rows:
        assert x.n_tokens <= x.bucket_length
        batches.setdefault(x.batch_id, []).append(x.bucket_length)
    assert all(len(set(b)) == 1 and (len(b) == 1 or sum(b) <= 8_192) for b in batches.values())
    assert length_buckets.pack(df.limit(0)).count() == 0
