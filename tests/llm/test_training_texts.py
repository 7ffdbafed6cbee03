"""Fill-in-the-middle, byte-level BPE and whitening against plain versions, on
rows made for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import bpe, fill_in_middle, queries, whitening
from starmart.llm.vocabulary import tokenizer_path

SCHEMA = "doc_id long, text string, form string, output string, ids string, place string"
TOKENIZER = tokenizer_path("byte_bpe_50k.json")


def invented_texts():
    draw = random.Random(9)
    pick = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    texts = [pick("aé漢😀 \n", n) for n in range(40)] + [pick("abcdefgh  \t\n.,'", 3000) for _ in range(10)]
    texts += [None, "", "a", "has <S> inside", "end <|endoftext|>", "<|endoftext|><|endoftext|> it's", "<", "x<P", "\x00\x7f\x85"]
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i if i % 13 else None, t, "clash", "clash", "clash", "clash") for i, t in enumerate(invented_texts())]
    return made + made[20:23]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_places_of_code_points():
    for text in filter(None, invented_texts()[:50]):
        points = fill_in_middle.CodePoints(text.encode())
        assert len(points) == len(text)
        assert [points.byte_after(k) for k in range(len(text) + 1)] == [len(text[:k].encode()) for k in range(len(text) + 1)]


def plain_fill_in_middle(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text, len(text), None, None
    if h[3] % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", len(text), a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", len(text), a, b - a


def test_fill_in_middle(docs, rows):
    made = fill_in_middle.fill_in_middle(docs)
    found = made.select("*", fill_in_middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    expected = collections.Counter((r[0], *plain_fill_in_middle(r[0], r[1] or ""), r[1] or "") for r in rows)
    assert collections.Counter(map(tuple, found)) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_encoding_equals_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    expected = collections.Counter()
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        expected[r[0], np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.encode_texts(docs, TOKENIZER)
    assert collections.Counter((r.doc_id, bytes(r.ids), r.decoded) for r in found.collect()) == expected
    assert bpe.encode_texts(docs.limit(0), TOKENIZER).count() == 0


def test_long_unsplit_pieces_are_joined_exactly(spark):
    from tokenizers import Tokenizer

    library, draw = Tokenizer.from_file(TOKENIZER), random.Random(3)
    pick = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    runs = ["a" * 70_000, pick("theandofing", 100_000), pick("漢字é", 40_000), " " * 90_000 + "x", pick("=-!", 66_000)]
    texts = [*runs, f"it's here: {runs[1]} <|endoftext|>{runs[3]}, and {runs[4]}\n\nend"]
    found = bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]


def test_forgetting_words_changes_no_tokens(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    draw, own = random.Random(1), bpe.ByteBpe(TOKENIZER)
    bits = ["a", "b'", "'s", " ", "  ", "\n", " \n", "\t", "\x1c", "\x85", "\u3000", "1", "!", "é", "漢", *(f"w{i}" for i in range(20))]
    for _ in range(2000):
        text = "".join(draw.choice(bits) for _ in range(draw.randrange(25)))
        assert own.encode(text).tolist() == own._tokenizer.encode(text, add_special_tokens=False).ids


def test_any_cut_of_a_piece_joins_to_the_same_tokens():
    draw, own = random.Random(2), bpe.byte_bpe(TOKENIZER)
    for letters in ["a", "ab", "theandofington", "é漢", "!?-=", "0123456789"]:
        for _ in range(20):
            (piece,) = own.pieces("".join(draw.choice(letters) for _ in range(draw.randrange(1, 600))))
            size = draw.choice([1, 2, 3, 7, 50])
            parts = [own.encode_bytes(piece[i : i + size]) for i in range(0, len(piece), size)]
            assert own.join_all(parts).tolist() == own.encode_bytes(piece).tolist()


@pytest.mark.parametrize("kind", ["noise", "steep", "few rows", "one direction", "equal variances", "repeated rows"])
def test_components_equal_those_of_the_covariance(kind):
    draw = np.random.default_rng(4)
    rows = {
        "noise": draw.normal(size=(700, 40)),
        "steep": draw.normal(size=(300, 20)) * 10.0 ** (np.arange(20) / 3),
        "few rows": draw.normal(size=(5, 30)),
        "one direction": np.outer(np.arange(40), np.ones(8)),
        "equal variances": np.vstack([np.eye(9), -np.eye(9)]),
        "repeated rows": np.repeat(draw.integers(0, 3, size=(6, 10)), 30, axis=0).astype(float),
    }[kind]
    x = np.floor(1024 * rows).astype("i8") + 100_000
    n, sums = len(x), x.sum(axis=0).astype(object)
    centred = whitening.centred(x, n, sums)
    model = whitening.whitening_of(whitening.triangle(whitening.triangle(centred[: n // 2]), centred[n // 2 :]), n, sums, 8)
    values = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    rank = min(8, np.linalg.matrix_rank(centred))
    assert len(model.explained) == rank
    assert model.explained == pytest.approx(values[:rank] / values.sum(), rel=1e-9)
    white = centred @ model.weights
    assert np.abs(white.T @ white / n - np.eye(rank)).max() < 1e-9


def test_whitened_embeddings_of_a_table(spark, scratch):
    draw = np.random.default_rng(6)
    vectors = [(i, (draw.normal(size=6) * [5, 4, 3, 2, 1, 0.5]).tolist(), 0) for i in range(200)]
    odd = [(900, None, 1), (901, [1.0] * 5 + [None], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), vectors[3]]
    spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>, x int").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, scratch).collect()
    used = np.array([*[v for _, v, _ in vectors], vectors[3][1]], "f4").astype("f8")
    x = np.floor(1024 * used).astype("i8") + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 6 * n
    for r in found:
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs(white[r.vec_id, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    for name, rows in (("none", vectors[:0]), ("same", [vectors[0]] * 3)):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int").write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert queries.whitened_embeddings(spark, f"{scratch}/{name}").count() == 0


def test_queries_return_digests_of_whole_texts(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    made = queries.middles_filled_in(spark, small_dir).collect()
    assert len(made) == len(texts)
    for r in made:
        form, output, n, *lengths = plain_fill_in_middle(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, *lengths, digest(output), digest(texts[r.doc_id]))
    encoded = queries.byte_tokens(spark, small_dir).collect()
    assert {r.doc_id: r.decoded_sha256 for r in encoded} == {i: digest(t) for i, t in texts.items()}
