"""Corpus operators against brute force, exact round trips and odd rows."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from straypoint.llm import bpe, minhash, packing, quality, simhash, substrings, token_counts, toxicity, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print long, id string"
RNG = random.Random(3)
WORDS = [f"word{i}" for i in range(400)] + ["the", "of"] * 40


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


SHARED = prose(60)
#: Made up for the test: nulls, blanks, copies, repeated passages, repeated rows, one long text.
TEXTS = [None, "", " \n\t ", "one", "aaaa " * 300, SHARED, "x " + SHARED + " y", prose(80) + SHARED, prose(200),
         "é" * 150 + SHARED, prose(9000), *[prose(50) for _ in range(8)]]
TEXTS += [TEXTS[8], TEXTS[8][:-1] + "!", TEXTS[8]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), 1, "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id", None, None, None, None, None)], SCHEMA)


def test_quality_counts_equal_brute_force(docs):
    for r in quality.quality_report(docs.where("doc_id is not null").distinct()).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_archives_give_back_every_payload(spark, scratch):
    # Records nested in payloads, made up for the test.
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["x" * 50, None, "", "see WARC/1.0", "a" + inner + "b" + inner, inner, "x" * 50, "zz" + inner[:-4]]
    df = spark.createDataFrame([(i, "http://a/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_warc(df, f"{scratch}/w")
    read = {warc_id(r.header): r for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert len(read) == len(pages)
    assert "WARC-Refers-To: <urn:page:0>" in read[6].header
    assert all(read[i].payload == (p or "") for i, p in enumerate(pages) if i != 6)


@pytest.mark.parametrize("split_bytes", ["128m", "2000"])
def test_magic_letters_in_urls_lose_no_record(spark, scratch, split_bytes):
    # URLs made up for the test; small splits cut files within such headers.
    urls = ["http://a/", "http://a/WARC/1.0/WARC/1.1?q=" + 3000 * "z" + "WARC/1.", "http://b/", "WARC/1.", "http://c/"]
    pages = [(i, u, f"page {i} WARC/1.1" * (i % 3)) for i, u in enumerate(urls * 3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_warc(df, f"{scratch}/w", min_revisit_bytes=10**6)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        read = warc.read_warc(spark, f"{scratch}/w").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = [(warc_id(r.header), re.search("Target-URI: (.*?)\r", r.header)[1], r.payload) for r in read]
    assert sorted(found) == pages


def test_archived_pages_equal_brute_force(spark, scratch):
    # Pages made up for the test: copies, nulls, a nested record, two bytes a letter.
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["é" * 9, None, "", inner + "x", "plain", "é" * 9, inner + "x", "", "plain\r\n"]
    spark.createDataFrame([(i, "http://a/WARC/1.0", p) for i, p in enumerate(pages)],
                          "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {tuple(r) for r in warc.archived_pages(spark, scratch).collect()}
    want = set()
    for i, page in enumerate(pages):
        raw = (page or "").encode()
        first = next(j for j, other in enumerate(pages) if (other or "") == (page or ""))
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.add((i, len(raw), digest, "revisit" if first < i else "response", first if first < i else None))
    assert got == want


def warc_id(header):
    return int(re.search(r"Record-ID: <urn:page:(\d+)>", header)[1])


@pytest.mark.parametrize("part_phrases", [substrings.PART_PHRASES, 2])
def test_repeated_spans_equal_brute_force(docs, monkeypatch, part_phrases):
    # With two phrases a part, nearly every repeated string is met in several parts.
    monkeypatch.setattr(substrings, "PART_PHRASES", part_phrases)
    rows = [r.text.encode() if r.text else b"" for r in docs.select("text").collect()]
    often = Counter(t[i:i + 200] for t in rows for i in range(len(t) - 199))
    want = []
    for t in rows:
        gone = {i + k for i in range(len(t) - 199) if often[t[i:i + 200]] > 1 for k in range(200)}
        want.append((bytes(b for i, b in enumerate(t) if i not in gone), len(gone)))
    got = [(bytes(r.kept), r.n_removed) for r in substrings.cut_repeats(docs).select("cut.*").collect()]
    assert sorted(got) == sorted(want)


def test_simhash_groups_are_the_reachable_prints(docs):
    rows = simhash.near_duplicate_groups(docs).where("id is not null").collect()
    prints = {r.id: r.print for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]) % 2**64 in _near())
    assert {r.id: r.component for r in rows} == group
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def _near(made=[]):
    if not made:
        made.append({0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i in range(64) for j in range(i))})
    return made[0]


def test_bpe_equals_the_tokenizer_library():
    spec = bpe.tokenizer_file("byte_bpe_50k.json")
    own, library = bpe.ByteBpe(spec), Tokenizer.from_str(spec)
    texts = [t or "" for t in TEXTS] + ["a  b\n \nc ", "<|endoftext|> x", "don't 12 日本 😀", "aaaaaaa aaa"]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_packing_ids_equal_the_tokenizer_library():
    # Words made up for the test: letters that lower case or composition turns into letter and mark.
    spec = bpe.tokenizer_file("word_bpe_49k.json")
    own, library = packing.WordTokenizer(spec), Tokenizer.from_str(spec)
    words = ["TEKL\u0130F\u0130", "\u0130stanbul", "\u091c\u095c", "\u0958\u0932\u092e", "e\u0301t\u00e9", "\u0301a", "Stra\u00dfe",
             "\u03a3\u039f\u03a3", "\ufb2a", "plain", "don't", "12", "<|endoftext|>", "a<b", "\u65e5\u672c", ""]
    texts = [t or "" for t in TEXTS] + [w + tail for w in words for tail in ("", ".", ",", "?!", ".x")]
    texts += [" ".join(RNG.choices(texts[-80:], k=30)) for _ in range(20)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs.where("doc_id is not null").distinct(),
                                  bpe.tokenizer_file("word_bpe_49k.json")).toPandas()
    by_doc, by_seq = rows.sort_values(["doc_id", "start"]), rows.sort_values(["sequence_id", "offset"])
    assert (by_doc.start == by_doc.groupby("doc_id").length.cumsum() - by_doc.length).all()
    assert (by_seq.offset == by_seq.groupby("sequence_id").length.cumsum() - by_seq.length).all()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    assert rows.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS


def test_edits_count_like_whole_texts():
    counter = token_counts.PieceCounter(bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    parts = ["a", " ", "\n", "é", "'s", "  ", "12", ", ", "foo bar", "日"]
    for _ in range(300):
        text = "".join(RNG.choices(parts, k=RNG.randint(0, 25)))
        tree = token_counts.EditedText(text, counter)
        for _ in range(4):
            start, removed, new = RNG.randint(0, len(text)), RNG.randint(0, 6), "".join(RNG.choices(parts, k=2))
            tree.edit(start, removed, new)
            text = text[:start] + new + text[start + removed:]
            assert (tree.text, tree.n_tokens) == (text, counter.count(text))


def test_fingerprints_estimate_common_shingles():
    a, b = prose(1000), prose(1000)
    mixed = a[:len(a) // 2] + b[len(b) // 2:]
    assert minhash._agreement(*map(minhash.text_fingerprint, (a, a))) == 1
    assert minhash._agreement(*map(minhash.text_fingerprint, (a, mixed))) == pytest.approx(1 / 3, abs=0.1)
    assert minhash._agreement(*map(minhash.text_fingerprint, (a, None))) < 0.1


def test_best_segment_equals_brute_force():
    for seed in range(50):
        scores = np.random.default_rng(seed).normal(-0.3, 1, 40)
        best = max(scores[i:j].sum() for i in range(40) for j in range(i + 1, 41))
        assert max(s for *_, s in toxicity.maximal_segments(scores)) == pytest.approx(best)


def _split_at_best(scores, at=0):
    """Maximal segments by definition: the best one, then those on either side of it."""
    sums = {(i, j): scores[i:j + 1].sum() for i in range(len(scores)) for j in range(i, len(scores))}
    if not sums or max(sums.values()) <= 0:
        return []
    i, j = max(sums, key=sums.get)
    return [*_split_at_best(scores[:i], at), (at + i, at + j), *_split_at_best(scores[j + 1:], at + j + 1)]


def test_all_segments_equal_brute_force():
    for seed in range(60):
        scores = np.random.default_rng(seed).normal(-0.2, 1, 40)
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == _split_at_best(scores)


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.selectExpr("doc_id", "1 AS toxic")
    model = toxicity.fit_toxicity(none, labels)
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    for out in (toxicity.score_toxicity(none, model), quality.keep_good(none), simhash.drop_near_duplicates(none),
                substrings.remove_repeats(none), packing.pack_documents(none, bpe.tokenizer_file("word_bpe_49k.json"))):
        assert out.count() == 0
