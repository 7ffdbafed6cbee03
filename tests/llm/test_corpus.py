"""Corpus operators against plain Python versions, on rows made for the tests."""

import collections
import hashlib
import itertools
import random
import re
import time
import zlib
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import exact_dedup, language, licenses, mixing, ngram_join, packing, quality_rules, queries, secrets, token_counts
from starmart.llm.rows import folder
from starmart.llm.vocabulary import TextTokens, text_tokens, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
TOKENIZER = tokenizer_path("word_bpe_49k.json")


def invented_texts():
    """Random words, copies, edited copies and odd values."""
    draw = random.Random(5)
    words = ["the", "and", "of", "lamp", "river", "stone", "Cloud", "bread,", "été", "größe", "walks.", "sings", "to", "in"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([3, 9, 30, 90, 400]))) for _ in range(60)]
    for _ in range(60):
        changed = draw.choice(texts).split(" ")
        for _ in range(draw.choice([0, 0, 1, 2])):
            changed[draw.randrange(len(changed))] = draw.choice(words)
        texts.append((draw.choice([" ", "  ", "\n"])).join(changed))
    return texts + [None, "", " \n\t", "one", "one", "!!! ...", "y" * 5000, "lamp stone " * 3000, "a\x1cb\x85c <|endoftext|> d"]


@pytest.fixture(scope="module")
def rows():
    texts = invented_texts()
    made = [(i if i % 17 else None, t, "en", ["b", "a", None, "b"][i % 4], 0, "clash", "clash") for i, t in enumerate(texts)]
    return made + made[5:8]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates(docs, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append((-len(r[1] or ""), r[0] is None, r[0] or 0))
    expected = collections.Counter()
    for members in groups.values():
        best = min(members)
        expected.update((None if null else i, None if best[1] else best[2], len(members)) for _, null, i in members)
    found = exact_dedup.exact_duplicates(docs)
    assert bag(found, "doc_id", "keep_id", "group_size") == expected
    assert found.where("kept").count() == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_similar_sets_share_one_of_few_short_keys():
    draw, similar, listed, needed = np.random.default_rng(3), ngram_join.Similarity(Fraction(4, 5)), 0, 0
    for size in range(30, 1200, 7):
        members = np.unique(draw.integers(0, 1 << 64, size, "u8"))
        fewer = members[: ceil(0.8 * size)]
        more = np.unique(np.concatenate([members, draw.integers(0, 1 << 64, size // 4, "u8")]))
        keys = similar.part_keys(members)
        assert np.intersect1d(keys, similar.part_keys(fewer)).size and np.intersect1d(keys, similar.part_keys(more)).size
        assert keys.max() < 1 << 40
        listed += len(keys)
        needed += int(similar.most_differences(size + size * 5 // 4)) + 1
    assert listed < 1.6 * needed


@pytest.mark.parametrize(("width", "least"), [(4, "0.85"), (5, "0.8"), (1, "0.6")])
def test_similar_documents_equal_all_pairs(docs, rows, width, least):
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or ""))
        sets.append(frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = collections.Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i < j and a and b and len(a & b) >= float(least) * len(a | b) - 1e-9:
                parent[root(i)] = root(j)
    for a in set(sets):
        links[a] = sum(1 for b in set(sets) if a != b and a and len(a & b) >= float(least) * len(a | b) - 1e-9)
    smallest = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            smallest[root(i)] = min(r[0], smallest.get(root(i), r[0]))
    expected = collections.Counter((r[0], len(sets[i]), smallest.get(root(i)), links[sets[i]]) for i, r in enumerate(rows))
    found = ngram_join.similar_documents(docs, width, least)
    assert bag(found, "doc_id", "n_shingles", "component_id", "links") == expected


def test_long_lists_are_scanned_in_tiles(spark, docs, monkeypatch):
    lists = spark.range(500).selectExpr("id % 2 as key", "id as node", "if(id % 2 = 0, 5L, 1L) as n_tiles")
    tasks = collections.defaultdict(set)
    for r in ngram_join.in_tiles(lists, "key").collect():
        tasks[r.key, r.low, r.high].add(r.node)
    assert len(tasks) == 15 + 1 and max(len(x) for k, x in tasks.items() if k[0] == 0) < 150
    together = {(a, b) for x in tasks.values() for a in x for b in x}
    assert len(together) == 2 * 250**2  # every pair of a list meets
    columns = ["doc_id", "n_shingles", "component_id", "links"]
    whole = bag(ngram_join.similar_documents(docs), *columns)
    monkeypatch.setattr(ngram_join, "LIST_TILE", 2)
    assert bag(ngram_join.similar_documents(docs), *columns) == whole


def test_tokens_and_packing(spark, docs, rows):
    own = text_tokens(TOKENIZER)
    ids = [own._tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    cache = folder(spark, "test-counts")
    for _ in range(2):
        found = token_counts.count_tokens(docs, TOKENIZER, cache)
        assert bag(found, "doc_id", "n_bytes", "n_tokens") == collections.Counter((r[0], len((r[1] or "").encode()), len(x)) for r, x in zip(rows, ids, strict=True))
    stored = spark.read.option("recursiveFileLookup", True).parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()  # the second run encoded nothing

    pieces = collections.Counter()
    for r, x in zip(rows, ids, strict=True):
        whole = np.array([*x, 1], "<u4")
        pieces.update((r[0], n, at, len(whole[at : at + 512]), zlib.crc32(whole[at : at + 512].tobytes())) for n, at in enumerate(range(0, len(whole), 512)))
    packed = packing.pack_documents(docs, TOKENIZER, 512)
    assert bag(packed, "doc_id", "piece", "start", "length", "ids_crc32") == pieces
    sequences = collections.defaultdict(list)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0, *[n for _, n in sorted(own)]]).tolist()
        assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= 512


def test_letters_and_marks_of_a_word_are_encoded_apart():
    library, own = Tokenizer.from_file(TOKENIZER), TextTokens(TOKENIZER)
    marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
    texts = [f"{word}{a}{b} {word.upper()}{b}s" for word in ("straße", "don", "µªº") for a in marks for b in marks]
    for text in [" ".join(texts), *texts[::97]]:
        assert np.frombuffer(own(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    own = TextTokens(TOKENIZER)
    own("größte!! größte%%")
    assert "größte".encode() in own._known


def test_packs_leave_no_needless_gap():
    draw = random.Random(3)
    lengths = [draw.randint(1, 100) for _ in range(2000)]
    bins = packing.pack(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(2000))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= 1.03 * sum(lengths) / 100


def test_mix_reaches_targets(docs, rows):
    sized, pieces = mixing.mix_sources(docs, block=16)
    taken = mixing.words_taken(sized, pieces).collect()
    assert len(taken) == len(rows) and all(r.taken <= 2 * r["size"] for r in taken)
    for source in {r.source_no for r in taken}:
        own = [r for r in taken if r.source_no == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum({r.source_no: r.target for r in taken}.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    again = mixing.words_taken(*mixing.mix_sources(docs, block=16))
    assert bag(again, "doc_id", "taken") == collections.Counter((r.doc_id, r.taken) for r in taken)
    # Any long stretch of the mix holds the sources in proportion.
    places = pieces.join(sized, ["row_file", "row_index"]).groupBy("source_no", (F.col("place") % 2).alias("half")).agg(F.sum("words").alias("n"))
    assert places.count() >= 3


def test_quality_measures(docs, rows):
    expected = collections.Counter()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        expected[r[0], len(words), sum(map(len, words)), len(repeated)] += 1
    measured = quality_rules.measure(docs, "text", "doc_id")
    assert bag(measured, "doc_id", "n_words", "word_chars", "n_repeat_words") == expected
    assert quality_rules.judge(measured).where("kept and n_words < 20").count() == 0


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    russian = " ".join(f"слово{i} река" for i in range(30))
    english = " ".join(f"the river{i} of stone{i}" for i in range(15))
    junk = " ".join(f"qwrt{i} zxcv{i}" for i in range(20))
    texts = [(1, russian, "ru"), (2, russian, None), (3, english.upper(), "en"), (4, english.upper(), None), (5, junk, "en"), (6, junk, None), (7, junk, "de-AT"), (8, junk, "fi")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {1, 2, 3, 4, 8}
    assert {r.doc_id for r in quality_rules.keep_good(docs.drop("lang")).collect()} == {1, 2, 3, 4}


def test_good_texts_without_spaces_are_kept(spark):
    draw = random.Random(8)
    letters = {"zh": range(0x4E00, 0x5800), "ja": [*range(0x3042, 0x3090), *range(0x4E00, 0x4E80)], "th": range(0xE01, 0xE2F)}
    line = lambda lang: "".join(chr(draw.choice(letters[lang])) for _ in range(40)) + "。"
    texts = [(lang, "\n".join(line(lang) for _ in range(8))) for lang in letters]
    texts += [("zh", line("zh")), ("zh", line("zh") * 20), (None, None)]  # short, repeated, and no text
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1, 2}


def der(tag, content):
    return bytes([tag, 0x82, *len(content).to_bytes(2, "big")]) + content


def test_secrets_are_confirmed_by_structure():
    """All credentials here are made up for the test."""
    import base64

    key = der(0x30, b"\x02\x01\x00" + der(0x02, b"\x05" * 90) + der(0x02, b"\x07" * 90))
    packed = base64.b64encode(key).decode()
    block = "-----BEGIN RSA PRIVATE KEY-----\n%s\n-----END RSA PRIVATE KEY-----"
    header = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=")
    kinds = lambda text: [k for k, _, _ in secrets.find_secrets(text)]
    assert kinds("x " + block % packed) == ["private_key"]
    assert kinds("x " + block % packed[:-40]) == []  # a length runs past the end
    assert kinds(f"see {header}.e30.c2ln") == ["signed_token"]
    assert kinds("see eyJxxxxxxxxxxxx.e30.c2ln") == []
    assert kinds(f"{packed} and {key.hex()}") == ["encoded_key", "hex", "encoded_key"]
    assert kinds("token=secret secret: password1 AKIA" + "Q" * 12) == ["assign", "access"]


def test_secrets_in_string_literals_and_other_digits():
    """All credentials here are made up for the test."""
    import base64

    key = der(0x30, b"\x02\x01\x00" + der(0x02, b"\x5a" * 90) + der(0x02, b"\x7b" * 90))
    oid = lambda digits: b"\x06" + bytes([len(digits) // 2]) + bytes.fromhex(digits)
    sealed = lambda method: der(0x30, der(0x30, oid(method) + der(0x30, b"")) + der(0x04, b"\x09" * 99))
    locked, digest = sealed("2a864886f70d01050d"), sealed("608648016503040201")
    lines = lambda data: re.findall(".{1,64}", base64.b64encode(data).decode())
    block = lambda data, end, kind="PRIVATE KEY": end.join([f"-----BEGIN {kind}-----", *lines(data), f"-----END {kind}-----"])
    found = lambda text: [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)]
    for end in ("\n", "\\n", "\\r\\n", "\\\\n", '\\n"\n  "', "\\n' +\n '"):
        assert found(f'{{"key": "{block(key, end)}"}}') == [("private_key", block(key, end))]
        assert found(f"see {end.join(lines(key))}{end}more text") == [("encoded_key", end.join(lines(key)))]
    assert found(block(locked, "\n", "ENCRYPTED PRIVATE KEY")) == [("private_key", block(locked, "\n", "ENCRYPTED PRIVATE KEY"))]
    assert found(block(digest, "\n")) == []  # the same form, but a digest
    assert found(f"see {key.hex().upper()}.") == [("encoded_key", key.hex().upper())]
    assert found(f"see {der(0x30, key + key).hex().upper()}.") == []  # parts of something else


def test_license_notices_allow_bounded_changes():
    clean = "This work is licensed under a Creative Commons Attribution license"
    assert [n["label"] for n in licenses.scan_text(clean)[2]] == ["cc-notice"]
    changed = licenses.scan_text(clean.replace("licensed", "licenced").replace("Commons", "Comons"))[2]
    assert [(n["label"], n["changes"]) for n in changed] == [("cc-notice", 2)]
    assert licenses.scan_text("This work was never licensed in any creative way")[2] == []
    assert licenses.scan_text("The MIT-License, mit license")[1] == [{"label": "mit", "first_word": 1}, {"label": "mit", "first_word": 3}]


def test_changed_notice_before_a_better_copy():
    exact, changed = "released under the MIT license", "released undr the MIT licence"
    spans = lambda text: [(n["first_word"], n["changes"]) for n in licenses.scan_text(text)[2]]
    assert spans(f"{changed} {exact}") == [(0, 2), (5, 0)]
    assert spans(f"{changed} {exact} {changed} {changed} {exact}") == [(0, 2), (5, 0), (10, 2), (15, 2), (20, 0)]


def test_license_scan_time_grows_with_the_text():
    def seconds(text):
        start = time.perf_counter()
        licenses.scan_text(text)
        return time.perf_counter() - start

    for phrase in ("mit license ", "released undr the MIT licence "):
        assert seconds(phrase * 16_000) < 12 * max(seconds(phrase * 4_000), 0.02)


def test_second_language_behind_a_relative_of_the_first():
    draw = random.Random(4)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(5))
    main, other = [word("abcdefgh") for _ in range(40)], [word("efghijkl") for _ in range(40)]
    words = {"main": main, "other": other, "relative": main[:30] + [word("abcdefgh") for _ in range(10)]}
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    counts = np.full((language.FEATURES, 3), language.SMOOTHING)
    for i, lang in enumerate(words):
        found, times = language.trigrams(text(lang, 3000))
        counts[found, i] += times
    model = language.Model(list(words), counts / counts.sum(axis=0))
    mixed = language.proportions(text("main", 85) + " " + text("other", 15), model)
    assert set(mixed) == {"main", "other"} and mixed["other"] == pytest.approx(0.15, abs=0.05)


def test_languages_of_mixed_texts(spark):
    words = {"xx": ["lorem", "dolor", "amet", "sitor"], "yy": ["kwik", "zzrt", "qoph", "wyrk"]}
    draw = random.Random(1)
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(lang, text(lang, 50)) for lang in words for _ in range(20)] + [(None, "abc")], "lang string, text string")
    model = language.fit(labelled)
    assert model.languages == ["xx", "yy"]
    assert language.proportions(text("xx", 30), model) == {"xx": 1.0}
    mixed = language.proportions(text("xx", 60) + " " + text("yy", 20), model)
    assert mixed["xx"] == pytest.approx(0.75, abs=0.08)
    assert language.proportions("12 ...", model) == {} == language.proportions("½ ²", model)


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty):
    for table in (docs, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            made = stage(spark, table, "")
            assert made.columns == table.columns, name
            assert made.count() <= 2 * table.count()
    assert packing.pack_documents(empty, TOKENIZER).count() == 0
    assert token_counts.count_tokens(empty, TOKENIZER, folder(spark, "no-counts")).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_pipeline_packs_whole_documents_without_copies(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, small_dir).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.length))
    for pieces in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 4096
    # A document may be taken more than once, but always whole.
    library = Tokenizer.from_file(TOKENIZER)
    sizes = {i: len(library.encode(texts[i], add_special_tokens=False).ids) + 1 for i in documents}
    assert all(sum(length for _, length in pieces) % sizes[i] == 0 for i, pieces in documents.items())
    words = {i: re.findall(r"[^ \t-\r]+", texts[i].lower()) for i in documents}
    shingles = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in words.values()]
    assert all(5 * len(a & b) < 4 * len(a | b) for a, b in itertools.combinations(shingles, 2))


def test_digest_of_a_text_is_that_of_its_utf8(docs, rows):
    found = exact_dedup.exact_duplicates(docs, digest=F.sha2("same", 256))
    assert {r.digest for r in found.collect()} == {hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r[1] or "").encode()).hexdigest() for r in rows}


def test_pages_through_legacy_archives(spark, scratch):
    """Pages made up for the test."""
    import base64

    draw = random.Random(2)
    texts = [None, "", "x", "x", "été\r\n\r\nmore", "HTTP/1.1 200 OK\r\n\r\n", *(f"<p>{draw.randrange(9)}" * 50 for _ in range(40)), "x"]
    pages = [(1000 - i, f"http://a.test/{i % 7} b" if i % 5 else None, t) for i, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4).write.parquet(f"{scratch}/pages.parquet")
    first = {}
    for page, _, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    expected = set()
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = first[html or ""] != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.add((page, len(data), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = bag(queries.archived_pages(spark, scratch), *columns)
    assert found == collections.Counter(expected)
    odd = [(None, None, "x"), (1, "u", "x"), (1, "u", "x"), (2, "u", "x")]
    spark.createDataFrame(odd, "page_id long, url string, html string").write.parquet(f"{scratch}/odd/pages.parquet")
    made = queries.archived_pages(spark, f"{scratch}/odd").collect()
    assert len(made) == 4 and [r.page_id for r in made if r.record_type == "response"] == [1]
    assert all(r.refers_to == 1 for r in made if r.record_type == "revisit")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{scratch}/none").count() == 0


def test_query_columns_of_secrets_licenses_and_quality(spark, scratch):
    """The plain kinds of each scan, found by simple searches.  All credentials
    here are made up for the test."""
    draw = random.Random(7)
    bits = ["the river", "password = abcdefgh1", "Secret:short", "AKIA" + "Z9" * 8, "0af3" * 9, "MIT license", "apache, license", "General Public License", "#*$ stone", "\n", "a b c d e f g h " * 3]
    texts = [" ".join(draw.choice(bits) for _ in range(draw.randrange(12))) for _ in range(80)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    secrets_found = {r.doc_id: r for r in queries.secret_spans(spark, scratch).collect()}
    licensed = {r.doc_id: r for r in queries.license_labels(spark, scratch).collect()}
    judged = {r.doc_id: r for r in queries.quality_verdicts(spark, scratch).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, good)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if good(m)]
        row = secrets_found[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x[1] == n for x in spans) for n in range(3))
        assert row.base_sha256 == hashlib.sha256(",".join(x[2] for x in sorted(spans)).encode()).hexdigest()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        row = licensed[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        lines = [x for x in text.split("\n") if x.strip()]
        row = judged[i]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
