"""Operators on texts, compared with plain versions on small made-up documents."""

import hashlib
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
import xxhash

import corpus_pipeline
from airlens.llm import (byte_bpe, common, licences, packing, queries, repeats, sharding, simhash, token_counts,
                         toxicity)
from airlens.llm.common import tokenizer_file
from airlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, part string, score double, kept string, shard int"


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, None, 0.5, "x", 1) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, a shared passage, odd spaces and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(1, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(120)]
    passage = " ".join(rng.choices(words, k=20))
    out += [text + " " + passage + "\n" + text[:50] for text in out[:40]]
    out += [out[0], out[0], None, "", " ", None, "a", "Two  words", "tab\tand\nline  end ", "日本語 😀 ▁ x"]
    return out + [out[1].replace(" ", " \n", 3), " ".join(rng.choices(words, k=9_000))]


def test_fingerprint_groups_equal_all_pairs(spark, texts):
    def plain(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(lower)
        runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    prints = [plain(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 4)
                 for own in prints]
    found = {row.doc_id: (row.fingerprint, row.component_id)
             for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}


def test_crowded_fingerprints_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20)
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2 ** 62, 3)
    points = np.unique([int(c) ^ int(sum(1 << int(b) for b in set(rng.integers(0, 62, 3))))
                        for c in centre for _ in range(150)])
    links = {(i, j) for i in range(len(points)) for j in range(i)
             if (int(points[i]) ^ int(points[j])).bit_count() <= 4}
    leaves = [set(leaf.tolist()) for leaf in simhash._leaves(points.astype(np.uint64), 4)]
    assert all(any({i, j} <= leaf for leaf in leaves) for i, j in links)
    frame = spark.createDataFrame([(int(p), i) for i, p in enumerate(points)], "fingerprint long, id long")
    shards = {}
    for row in simhash._shards(frame, 4).collect():
        shards.setdefault(row.shard, set()).add(row.id)
    assert links <= {(i, j) for members in shards.values() for i in members for j in members}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (200, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == (
        {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 120)})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_equal_plain_removal(spark, texts):
    first, expected = {}, {}
    for doc_id, text in enumerate(texts):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc_id) < doc_id:
                keep[i:i + 13] = [False] * 13
        kept = [word for word, k in zip(words, keep, strict=True) if k]
        expected[doc_id] = (len(words), len(words) - len(kept), " ".join(kept))
    left = repeats.remove_repeats(documents(spark, texts))
    rows = left.select("document.doc_id", "n_words", "n_removed", "kept").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 700
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def plain_removal(rows):
    """Words, removed words and kept text of (doc_id, text) rows, window by window."""
    first, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    for i in order:
        doc_id, words = rows[i][0], WORD.findall(rows[i][1] or "")
        keep = [True] * len(words)
        for start in range(len(words) - 12):
            holder = first.setdefault(tuple(words[start:start + 13]), doc_id)
            if holder is not None and holder != doc_id:
                keep[start:start + 13] = [False] * 13
        kept = [word for word, k in zip(words, keep, strict=True) if k]
        out.append((doc_id, len(words), len(words) - len(kept), " ".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", [1_500, 16 << 20])
@pytest.mark.parametrize("case", ["no repeats", "short texts", "one text", "one copy", "null ids",
                                  "repeated ids"])
def test_repeats_in_unusual_tables(spark, monkeypatch, case, part_bytes):
    rng = random.Random(3)
    long = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(40)]
    rows = {"no repeats": list(enumerate(long)),
            "short texts": [(i, "only a few words") for i in range(30)],
            "one text": [(5, long[0])],
            "one copy": [*enumerate(long), (99, long[7])],
            "null ids": [(None, long[0]), (None, long[0]), (3, long[0]), (4, None), (None, None)],
            "repeated ids": [(1, long[0]), (1, long[0]), (2, long[0]), (2, long[1]), (3, long[1])]}[case]
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeats.remove_repeats(frame).select("document.doc_id", "n_words", "n_removed", "kept")
    assert sorted(map(tuple, left.collect()), key=str) == plain_removal(rows)


def test_windows_with_one_equal_hash_are_told_apart():
    sums = np.array([7, 7, 5, 7, 7, 5], np.uint64)
    checks = np.array([1, 2, 9, 1, 2, 9], np.uint64)
    order, first = repeats._equal_pairs(sums, checks)
    assert [order[a:b].tolist() for a, b in zip(first, [*first[1:], 6], strict=True)] == [
        [2, 5], [0, 3], [1, 4]]


def test_text_around_a_repeated_passage_keeps_its_layout(spark, texts, scratch):
    passage = " ".join(f"word{i}" for i in range(13))
    around = ["def f():\n    return  1\n\n", "\n\tlast é line\n"]
    given = [passage, passage.join(around), f"a  b {passage} c\n  d {passage}", f"{passage} e\n", None]
    kept = corpus_pipeline.drop_repeats(spark, documents(spark, given + texts), scratch).collect()
    assert {r.doc_id: r.text for r in kept if r.doc_id < len(given)} == dict(enumerate(
        [passage, "".join(around), "a  b c\n  d ", "e\n", None]))


def test_token_counts_equal_the_encoder(spark, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(documents(spark, texts), path, limit=500).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        n = len(encoder.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 500)


def test_byte_bpe_equals_the_library_and_decodes(spark, texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, []), path), path).count() == 0
    cut = spark.createDataFrame([([ranks["é".encode()[:1]]],), ([],), (None,)], "ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(cut, path).collect()] == [b"\xc3", b"", b""]


def test_round_trip_digests(spark, texts, scratch):
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    for row in queries.document_round_trip(spark, scratch).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing_holds_every_token_once(spark, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*texts, "before <|endoftext|> after"]
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(sequences.values()) // 1024) + 2
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_shards_fit_and_share_their_bits(spark, texts):
    rows = sharding.assign_shards(documents(spark, texts), limit=6_000).collect()
    assert len(rows) == len(texts)
    shards = {}
    for row in rows:
        shards.setdefault(row.shard, []).append(row.n_bytes)
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
    assert all(sum(sizes) <= 6_000 or len(sizes) == 1 for sizes in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    for name in shards:  # a shard exists only because its parent would be too large
        parent = [n for other, sizes in shards.items() if other.startswith(name[:-1]) for n in sizes]
        assert sum(parent) > 6_000
    assert sharding.assign_shards(documents(spark, [])).count() == 0
    assert {r.shard for r in sharding.assign_shards(documents(spark, ["a", None])).collect()} == {""}


@pytest.mark.parametrize("ids", [[7] * 300, [None] * 150 + list(range(150))])
def test_rows_with_one_key_are_spread_over_shards(spark, ids):
    frame = spark.createDataFrame([(i, "x" * 100) for i in ids], "doc_id long, text string")
    shards = {}
    for row in sharding.assign_shards(frame, limit=2_000).collect():
        shards[row.shard] = shards.get(row.shard, 0) + row.n_bytes
    assert sum(shards.values()) == 30_000 and max(shards.values()) <= 2_000


def test_licences_are_found_and_prose_is_not(spark, texts):
    notices = ["Released under the MIT License.", "Some prose\nLicensed under CC BY-NC 3.0.\nmore",
               "this work is licensed under the GNU General Public License, version 2",
               "He lost his driving license.", "The general public liked version 3 of the work."]
    rows = licences.find_licences(documents(spark, texts + notices)).collect()
    start = len(texts)
    assert {(r.doc_id - start, r.paragraph, r.family) for r in rows} == {
        (0, 0, "MIT"), (1, 1, "CC-BY-NC"), (2, 0, "GPL")}
    assert licences.find_licences(documents(spark, [])).count() == 0


def test_short_and_similar_notices_get_the_right_family(spark, texts):
    notices = {
        "SPDX-License-Identifier: MIT": "MIT", "MIT License": "MIT", "License: GPL-3.0": "GPL",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL", "Apache License 2.0": "Apache",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the BSD license": "BSD", "Licensed under CC BY-ND 4.0.": "CC-BY-ND",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA", "Licensed under CC BY 4.0.": "CC-BY",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
        "License.": "CC-BY-ND", "Licensed under the Eclipse Public License 2.0": "EPL",
        "Licensed under the EUPL-1.2": "EUPL", "Distributed under the Boost Software License, Version 1.0.": "BSL",
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "Licensed under the Apache License, Version 2.0.": "Apache", "All rights reserved.": "All-Rights-Reserved"}
    prose = ["She studied at the institute and got her license.", "The boost came too late for the software firm.",
             "An eclipse is a public event.", "The font was open.", "Rights and duties are listed below."]
    rows = licences.find_licences(documents(spark, [*notices, *prose, *texts])).collect()
    assert {list(notices)[r.doc_id] if r.doc_id < len(notices) else r.doc_id: r.family for r in rows} == notices


def test_reserved_rights_are_a_family_of_their_own(spark, texts):
    notices = ["All rights reserved.", "Some prose\nCopyright (c) 2021 The Authors. All rights reserved.",
               "All the seats were reserved.", "She knows all her rights."]
    rows = licences.find_licences(documents(spark, notices + 20 * notices[:1] + texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {
        (i, int(i == 1), "All-Rights-Reserved") for i in (0, 1, *range(4, 24))}


@pytest.mark.parametrize("width", [40, 80, 120])
def test_wrapped_licences_are_named_once(spark, texts, width):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
           "to whom the Software is furnished to do so, subject to the following conditions:")
    lines = ["Some prose", "", *textwrap.wrap(mit, width), "", "Licensed under CC BY-NC 4.0.", "more"]
    rows = licences.find_licences(documents(spark, ["\n".join(lines), *texts])).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in rows if r.family] == [
        (0, 2, "MIT"), (0, len(lines) - 2, "CC-BY-NC")]


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults mark the toxic texts; half of them end in a form not seen in training."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmn", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(5, 120))
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "zwurk" + rng.choice(["", rng.choice(words)]))
        rows.append(" ".join(text))
        labels.append((i, int(i % 3 == 0)))
    frame = documents(spark, [*rows, None, ""])
    network = toxicity.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score_documents(frame, network).select(
        "document.doc_id", toxicity.is_held_out("document.doc_id").alias("held"), "score", "predicted")
    held = [r for r in scored.collect() if r.held and r.doc_id < 900]
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in held)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.95
    assert [r.score for r in scored.where("doc_id >= 900").collect()] == [0, 0]
    assert toxicity.learn(frame, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert {r.score for r in toxicity.score_documents(frame, None).collect()} == {0}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, texts, scratch):
    frame = documents(spark, texts)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, frame, scratch)
        assert kept.schema.simpleString() == frame.schema.simpleString()
        ids = {r.doc_id for r in kept.collect()}
        assert set(range(2, 40)) <= ids
    assert len({r.doc_id for r in corpus_pipeline.pack(spark, frame, scratch).collect()}) == len(texts)


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_whole_pipeline_on_texts_without_repeats(spark, scratch, partitions):
    """Ordinary made-up prose: nothing to remove, so every document's tokens arrive."""
    rng = random.Random(6)
    rows = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5_000)}" for _ in range(rng.randint(1, 80)))
            for _ in range(60)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        packed = corpus_pipeline.run(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert {r.doc_id: r.ids for r in packed} == {
        i: [*library.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(rows)}


def test_packed_sequences_hold_the_tokens_of_whole_documents(spark, texts, scratch):
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {}
    for row in sorted(corpus_pipeline.pack(spark, documents(spark, texts), scratch).collect(),
                      key=lambda r: r.piece):
        assert len(row.ids) == row.length
        found.setdefault(row.doc_id, []).extend(row.ids)
    assert found == {i: [*library.encode(text or "", add_special_tokens=False).ids, 2]
                     for i, text in enumerate(texts)}


def test_very_long_texts_are_sampled_in_part_but_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(common, "SAMPLED_CHARACTERS", 20)
    frame = spark.createDataFrame([(1, "word " * 5_000), (2, None)], "doc_id long, text string")
    assert max(len(row.text or "") for row in frame.select(common.sampled_text()).collect()) == 20
    encoder = sentencepiece.SentencePieceProcessor(model_file=common.tokenizer_file("piece_bpe_32k.model"))
    found = token_counts.count_tokens(frame, common.tokenizer_file("piece_bpe_32k.model")).collect()
    assert {row.doc_id: row.n_tokens for row in found} == {1: len(encoder.encode("word " * 5_000)), 2: 0}
