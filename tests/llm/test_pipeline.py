"""The stages from raw documents to packed sequences, as a chain."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from straypoint.llm.bpe import tokenizer_file
from straypoint.llm.toxicity import document_toxicity
from straypoint.session import materialize

PLANTED = 10_000_000


def without_shared_strings(texts, width=200):
    """Brute force: texts without the bytes of any string of ``width`` bytes that starts twice."""
    raws = {key: text.encode() for key, text in texts.items()}
    starts = Counter(hash(raw[i:i + width]) for raw in raws.values() for i in range(len(raw) - width + 1))
    kept = {}
    for key, raw in raws.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if starts[hash(raw[i:i + width])] > 1:
                gone[i:i + width] = b"\1" * width
        kept[key] = bytes(b for b, out in zip(raw, gone) if not out).decode("utf-8", "ignore")
    return kept


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The given tables, with copies of one clean document and odd rows made up for the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    clean = docs.join(labels.where("toxic = 0 and quality = 1"), "doc_id").where("n_chars between 1500 and 6000")
    text = clean.orderBy("doc_id").first()["text"]
    planted = [text, text, text, None, "", "too short"]
    rows = [(PLANTED + i, t, "en", "made-up", len(t or "")) for i, t in enumerate(planted)]
    more = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    more = more.select(*[more[f.name].cast(f.dataType) for f in docs.schema])
    docs.union(more).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_as_a_chain(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, [{r.doc_id: r.text for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert docs.columns == columns
        rows = docs.collect()
        texts.append({r.doc_id: r.text for r in rows})
        assert len(texts[-1]) == len(rows) and texts[-1].keys() <= texts[-2].keys()
    raw, mild, good, single, final = texts

    labels = spark.read.parquet(f"{tables}/labels.parquet").collect()
    toxic, harmless = ({r.doc_id for r in labels if r.toxic == flag} & raw.keys() for flag in (1, 0))
    # Some 40 toxic examples are too few to learn every word from, so most are caught, not all.
    assert len(toxic & mild.keys()) < 0.5 * len(toxic)
    assert len(harmless & mild.keys()) >= 0.95 * len(harmless)
    assert mild.keys() == {r.doc_id for r in document_toxicity(spark, tables).where("predicted = 0").collect()}

    assert all(len(text.split()) >= 10 for text in good.values())
    assert {PLANTED, PLANTED + 1, PLANTED + 2} <= good.keys()

    assert len(set(single.values())) == len(single)
    assert set(single.values()) <= set(good.values())
    copies = {key for key, text in good.items() if text == good[PLANTED]}
    assert len(copies & single.keys()) <= 1

    assert final == without_shared_strings(single)

    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {key: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for key, text in final.items()}
    packed = Counter()
    for piece in corpus_pipeline.run(spark, tables).collect():
        packed[piece.doc_id] += piece.length
        assert piece.offset + piece.length <= 4096
    assert packed == expected
