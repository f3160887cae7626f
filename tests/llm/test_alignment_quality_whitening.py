"""Token alignment, quality scores and whitening against plain versions on small made-up tables."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers

from airlens.llm import alignment, quality, whitening
from airlens.llm.common import tokenizer_file

BYTES, PIECES = (tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, pairs string, row int, count double, score string, document int"


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1, 0.5, None, 2) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeiouyéñ日🙂-", k=rng.randint(1, 9))) for _ in range(200)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "a", "  two  spaces ", "tab\tand\r\nline\n\n", "low▁line", "<|endoftext|> <s> </s>",
           "<0x41> 🙂🙂", "\u0000 null", "ﬁ ½ Ⅷ", "don't 'll x've", " nbsp　wide"]
    return out + odd + out[:5] + [" ".join(rng.choices(words, k=6_000))]


def plain_alignment(texts):
    """Everything token by token, straight from the libraries."""
    first, second = (tokenizers.Tokenizer.from_file(BYTES),
                     sentencepiece.SentencePieceProcessor(model_file=PIECES))
    first.encode_special_tokens = True
    shown = {c: b for b, c in enumerate(alignment.byte_characters())}
    counts, found = Counter(), []
    for text in texts:
        sides = [], []
        if text:
            for i in first.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(shown[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i)
                                 else piece.replace("▁", " ").encode()))
            if any(b"".join(data for _, data in side) != b" " + text.encode() for side in sides):
                sides = [], []
        spans = []
        for side in sides:
            end, own = 0, []
            for i, data in side:
                own.append((i, end, end + len(data)))
                end += len(data)
            spans.append(own)
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [([], []) for _ in common]
        for side, own in enumerate(spans):
            for i, _, e in own:
                groups[bisect_left(common, e)][side].append(str(i))
        links, start = [], 0
        for i, s, e in spans[0]:
            while start < len(spans[1]) and spans[1][start][2] <= s:
                start += 1
            k = start
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((i, spans[1][k][0]))
                k += 1
        counts.update(links)
        digest = ";".join("|".join(map(",".join, group)) for group in groups)
        found.append((len(spans[0]), len(spans[1]), len(groups), links,
                      hashlib.sha256(digest.encode()).hexdigest() if groups else ""))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {i: (a, b, groups, len(links), sum(counts[x] == best[x[1]] for x in links),
                sum(counts[x] for x in links), digest)
            for i, (a, b, groups, links, digest) in enumerate(found)}


@pytest.mark.parametrize("frequent, block", [(400_000, 1 << 20), (50, 500), (0, 1 << 20)])
def test_alignment_equals_the_plain_one(spark, texts, monkeypatch, frequent, block):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    rows = alignment.align_documents(documents(spark, texts), BYTES, PIECES).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: tuple(row)[1:] for row in rows} == plain_alignment(texts)


def test_alignment_of_repeated_ids_and_nothing(spark):
    frame = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "other")],
                                  "doc_id long, text string")
    rows = alignment.align_documents(frame, BYTES, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in rows) == [(0, 1, 1), (1, 2, 4), (1, 2, 4)]
    assert alignment.align_documents(documents(spark, []), BYTES, PIECES).count() == 0


def made_up_quality(rng, good):
    """Prose of random words, or the same kind of words shouted, in lists or repeated."""
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 150))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)])


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    good = [rng.random() < 0.7 for _ in range(700)]
    frame = documents(spark, [*(made_up_quality(rng, x) for x in good), None, ""])
    taught = [(i, int(x)) for i, x in enumerate(good) if crc32(str(i).encode()) % 5]
    model = quality.learn(frame, spark.createDataFrame(taught, "doc_id long, quality int"))
    scored = quality.score_documents(frame, model).select("document.doc_id", "score", "predicted").collect()
    known = dict(taught)
    held = [r for r in scored if r.doc_id < 700 and r.doc_id not in known]
    assert len(held) > 100 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == good[r.doc_id] for r in held]) > 0.97
    assert len({r.score for r in scored if r.doc_id >= 700}) == 1


def test_quality_without_labels_or_texts(spark, texts):
    frame = documents(spark, texts)
    for labels in ([], [(0, 1), (1, 1)]):
        assert quality.learn(frame, spark.createDataFrame(labels, "doc_id long, quality int")) is None
    assert {r.score for r in quality.score_documents(frame, None).collect()} == {0.5}
    few = quality.learn(frame, spark.createDataFrame([(i, i % 2) for i in range(12)],
                                                     "doc_id long, quality int"))
    assert quality.score_documents(frame, few).count() == len(texts)
    assert quality.score_documents(documents(spark, []), few).count() == 0


ODD = [(9_000, None), (9_001, []), (9_002, [None] * 6), (9_003, [float("nan")] * 6),
       (9_004, [float("inf")] * 6), (9_005, [1.0, 2.0])]


def vectors(spark, points, extra=()):
    return spark.createDataFrame([*((i, [float(x) for x in p], 0, 1.0) for i, p in enumerate(points)),
                                  *((i, p, 0, 1.0) for i, p in extra)],
                                 "vec_id long, embedding array<float>, n int, whitened double")


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(800, 6)) @ rng.normal(size=(6, 6)) + 7).astype(np.float32)
    points[::9] = points[0]  # repeated vectors
    rows = whitening.whiten(vectors(spark, points, ODD), most=4).collect()
    x = np.floor(1024 * points.astype(float)).astype(np.int64) + 100_000
    sums, n = x.sum(axis=0), len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(n) for c in range(1, 5)}
    found, expected = np.zeros((n, 4)), (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
        assert r.identity_error < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-8


def test_whitening_leaves_out_components_without_variance(spark):
    rng = np.random.default_rng(5)
    flat = np.zeros((50, 6))
    flat[:, 1], flat[:, 3] = rng.integers(-9, 9, 50), rng.integers(-9, 9, 50)
    rows = whitening.whiten(vectors(spark, flat)).collect()
    assert {r.component for r in rows} == {1, 2} and len(rows) == 100
    for points in ([], flat[:1], np.ones((5, 6))):
        assert whitening.whiten(vectors(spark, points, ODD[:5])).count() == 0
