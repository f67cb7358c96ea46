"""Tokenizer alignment against brute force over the tokenizers' own tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from straypoint.llm import alignment
from straypoint.llm.bpe import _byte_letters, tokenizer_file

RNG = random.Random(8)
#: Made up for the test: nulls, blanks, copies, control strings, byte tokens, the piece tokenizer's space mark.
PARTS = ["the", " house", "  ", "\n", "é", "日本", "😀", "'s", "=" * 90, "<|endoftext|>", "<s>", " 1234", "Straße", ".\t", "aaaa"]
TEXTS = [None, "", " ", "a▁b", "plain words", "plain words", "=" * 3000,
         *["".join(RNG.choices(PARTS, k=RNG.randint(1, 30))) for _ in range(60)]]


def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def library_tokens(text):
    """Tokens of both tokenizers as (id, bytes), from the files of the reference libraries."""
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model_file())
    a = first.encode(" " + text, add_special_tokens=False)
    letters = _byte_letters()
    tokens_a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
    tokens_b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        tokens_b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    return tokens_a, tokens_b


def groups_of(text):
    if not text:
        return []
    a, b = library_tokens(text)
    if b"".join(t for _, t in b) != (" " + text).encode():
        return []
    groups, left, right = [], 0, 0
    part_a, part_b = [], []
    a, b = a[::-1], b[::-1]
    while a or b:
        if left <= right and a:
            i, token = a.pop()
            part_a.append(i)
            left += len(token)
        else:
            i, token = b.pop()
            part_b.append(i)
            right += len(token)
        if left == right:
            groups.append((part_a, part_b))
            part_a, part_b = [], []
    return groups


def brute_force(texts):
    docs = [groups_of(t) for t in texts]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    count = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for i, (groups, own) in enumerate(zip(docs, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for p, n in own.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in own.items()),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("index_pairs", [alignment.INDEX_PAIRS, 60])
def test_alignment_equals_brute_force(spark, index_pairs):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long").repartition(3)
    out = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"), model_file(), index_pairs=index_pairs)
    assert sorted(map(tuple, out.collect())) == list(brute_force(TEXTS))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"), model_file()).count() == 0


def test_index_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**48, 50_000))
    index = alignment.PairIndex(keys)
    assert sorted(index.lookup(keys)) == list(range(len(keys)))
    assert (index.lookup(keys + 2**50) == -1).all()
