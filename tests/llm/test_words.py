from __future__ import annotations

import pyarrow as pa

from pagemill.llm.bpe import default_vocabulary, encode_documents
from pagemill.llm.near_duplicates import join_near_duplicates
from pagemill.llm.repeated_passages import remove_repeated_passages
from pagemill.llm.words import TextWords


def thue_morse(a: str, b: str, size: int = 1024) -> list[str]:
    return [(a, b)[i.bit_count() % 2] for i in range(size)]


# Made up: two long words, and two long texts, whose sums of powers are equal.
ONE, OTHER = "".join(thue_morse("a", "b")), "".join(thue_morse("b", "a"))


def test_crafted_words_and_texts_have_hashes_of_their_own():
    words = TextWords(pa.array([f"{ONE} {OTHER} {ONE}", " ".join(thue_morse("x", "y")), " ".join(thue_morse("y", "x"))]))
    for seed in range(3):
        first, second, third = words.hashes(seed)[:3]
        assert first == third != second
    assert len(set(words.text_hashes(range(3)))) == 3


def test_crafted_words_are_told_apart_by_the_jobs(make_docs):
    docs = make_docs([(1, ONE), (2, OTHER), (3, f"{ONE} {OTHER}")])
    coded = encode_documents(docs, default_vocabulary())[0].collect()
    ids = {r.doc_id: r.ids for r in coded}
    assert ids[1] != ids[2]
    assert {r.n_links for r in join_near_duplicates(docs).collect()} == {0}
    passages = make_docs([(1, " ".join([ONE] * 35)), (2, " ".join([OTHER] * 35))])
    assert {r.kept.n_removed for r in remove_repeated_passages(passages).select("kept").collect()} == {0}
