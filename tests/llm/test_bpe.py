from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from pagemill.llm.bpe import Vocabulary, default_vocabulary, encode_documents
from pagemill.llm.lexicon import Lexicon, compile_lexicon
from pagemill.llm.token_lengths import length_histogram, limits, quantile
from pagemill.llm.words import TextWords


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_merges_equal_the_library(library):
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    rng = random.Random(1)
    letters = [*map(chr, range(33, 0x250)), *"ΣςİẞﬁⅧ२", "́", "‍", "\x85", "\x1c", "😀", "'s", "<|endoftext|>", "<|"]
    words = ["".join(rng.choices(letters, k=rng.choice((1, 3, 8, 30, 90)))) for _ in range(800)]
    words = [w for w in words if not set(w) & set(" \t\n\r\v\f")]
    ids, begins, ends = vocabulary.encode_words(words)
    for word, begin, end in zip(words, begins, ends, strict=True):
        assert ids[begin:end].tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_round_trip_equals_the_library(make_docs, library):
    texts = ["The quick, brown fox!", "the the the fox", None, "", " \n ", "x<|endoftext|>y", "É" * 300, "ab cd " * 500]
    coded, codec = encode_documents(make_docs(list(enumerate(texts))), default_vocabulary())
    for row in coded.withColumn("decoded", codec.decode(coded["ids"])).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert encode_documents(make_docs([(1, "a")]).limit(0), default_vocabulary())[0].count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    import pyarrow as pa

    outputs = {w.encode(): [i, i + 1] for i, w in enumerate(["car", "cars", "bar", "bars", "a", "é"])}
    path = os.path.join(tmp_path, "lexicon.npy")
    with open(path, "wb") as file:
        file.write(compile_lexicon(outputs))
    lexicon, words = Lexicon(path), TextWords(pa.array(["car ca cars bar barss", None, "é a b"]))
    places = lexicon.find(words.data, words.starts, words.ends)
    found = [lexicon.ids[lexicon.bounds[p] : lexicon.bounds[p + 1]].tolist() if p >= 0 else None for p in places]
    assert found == [[0, 1], None, [1, 2], [2, 3], None, [5, 6], [4, 5], None]


def test_limits_answer_truncated_totals(make_docs, library):
    texts = ["a b c", "a", None, "a b c d e f", "a b"]
    rows = {r.length: r for r in limits(length_histogram(make_docs(list(enumerate(texts))), default_vocabulary())).collect()}
    lengths = [3, 1, 0, 6, 2]
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert row.docs_longer == sum(n > limit for n in lengths)
        assert row.tokens_within == sum(n for n in lengths if n <= limit)
        assert row.tokens_lost == sum(lengths) - row.tokens_truncated
    spanned = limits(length_histogram(make_docs(list(enumerate(texts))), default_vocabulary()))
    assert quantile(spanned, 0.5) == 2
