"""Byte-pair encoding of whole texts, and decoding.

Frequent words of the corpus are compiled with their ids into a transducer lexicon that
executors map into memory.  All other words are merged pair by pair, exactly as the
vocabulary's merge list asks.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.lexicon import Lexicon, compile_lexicon
from pagemill.llm.tables import share_file
from pagemill.llm.words import TextWords, pieces

VOCABULARY_FILE = "word_bpe_49k.json"

# Words in the lexicon at most. The rest are merged, so this only sets its memory.
LEXICON_WORDS = 1 << 16

# A word is counted for the lexicon where it makes up this share of a piece of text.
# One with that share of all words has it in at least one piece.
FREQUENT_SHARE = 2e-5

# Longer words are merged one by one with a heap, in time that grows with n log n.
LONG_WORD = 48

_NO_RANK = np.iinfo(np.int64).max


class Vocabulary:
    """Merge rules, ids and token strings of a word-end BPE vocabulary in JSON."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = dict(map(reversed, [*ids.items(), *self.special.items()]))
        self.size = max(self.tokens) + 1
        # Printable stand-ins of the 256 bytes, as byte-level vocabularies write them.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        stand_in = {b: chr(b) for b in shown}
        stand_in |= {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.inner = np.array([ids[stand_in[b]] for b in range(256)])
        self.last = np.array([ids[stand_in[b] + suffix] for b in range(256)])
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in spec["model"]["merges"]], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in spec["model"]["merges"]], dtype=np.int64)
        self.words = regex.compile(r"\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NO_RANK)

    @cached_property
    def byte_ranks(self) -> np.ndarray:
        """The rank of two neighbouring bytes, the second inside (0) or at the end (1) of a word."""
        left = np.repeat(self.inner, 256)
        return np.stack([self.rank(left, np.tile(right, 256)) for right in (self.inner, self.last)])

    @cached_property
    def rules(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of white-space-free words, and where each word's ids begin and end among them."""
        joined = "\n".join(words)
        if not joined.isascii():
            # Lower case goes letter by letter here, so a final sigma is no exception.
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        parts = joined.lower().split("\n") if words else []
        # All words that aren't a single run of letters are cut at once, with a line break between.
        mixed = [i for i, part in enumerate(parts) if not part.isalpha()]
        cut = self.words.findall("\n".join([parts[i] for i in mixed]))
        breaks = np.fromiter((p == "\n" for p in cut), dtype=np.int64, count=len(cut))
        for i in mixed:
            parts[i] = ""
        ids, sizes = self._merge([*map(str.encode, parts), *(b"" if p == "\n" else p.encode() for p in cut)])
        ends = np.cumsum(sizes)[: len(parts)]
        begins = ends - sizes[: len(parts)]
        if mixed:
            lengths = np.bincount(np.cumsum(breaks), weights=sizes[len(parts) :], minlength=len(mixed)).astype(np.int64)
            ends[mixed] = np.cumsum(lengths) + (ends[-1] if len(ends) else 0)
            begins[mixed] = ends[mixed] - lengths
        for i in [i for i in mixed if "<|" in words[i]]:
            pieces_of_word = filter(None, self.specials.split(words[i]))
            found = [[self.special[x]] if x in self.special else self._without_special(x) for x in pieces_of_word]
            begins[i], ends[i] = len(ids), len(ids) + sum(map(len, found))
            ids = np.concatenate([ids, *found]).astype(np.int64)
        return ids, begins, ends

    def _without_special(self, text: str) -> np.ndarray:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._merge([p.encode() for p in self.words.findall(text)])[0]

    def _merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts one after another, and how many each part has."""
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        starts = np.cumsum(lengths) - lengths
        sizes, found = np.zeros(len(parts), dtype=np.int64), []
        for narrower, width in pairwise((0, 4, 8, 16, LONG_WORD)):
            group = np.flatnonzero((lengths > narrower) & (lengths <= width))
            if len(group):
                symbols, sizes[group] = self._merge_short(data, starts[group], lengths[group], width)
                found.append((group, symbols))
        for i in np.flatnonzero(lengths > LONG_WORD).tolist():
            symbols = self._merge_long(parts[i])
            sizes[i] = len(symbols)
            found.append((np.array([i]), symbols[None, :]))
        ends = np.cumsum(sizes)
        ids = np.zeros(int(sizes.sum()), dtype=np.int64)
        for group, symbols in found:
            columns = np.arange(symbols.shape[1])
            used = columns < sizes[group][:, None]
            ids[((ends - sizes)[group][:, None] + columns)[used]] = symbols[used]
        return ids, sizes

    def _merge_short(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int):
        """Merge many words side by side: in each round, every word's first pair of lowest rank."""
        columns = np.arange(width)
        raw = data[np.minimum(starts[:, None] + columns, len(data) - 1)].astype(np.int64)
        rows = np.arange(len(starts))
        symbols = np.full((len(starts), width + 1), -1, dtype=np.int64)
        symbols[:, :-1] = np.where(columns < lengths[:, None], self.inner[raw], -1)
        symbols[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        ranks = np.full((len(starts), width), _NO_RANK, dtype=np.int64)
        ends = (columns[1:] == lengths[:, None] - 1).astype(np.int64)
        pairs = self.byte_ranks[ends, raw[:, :-1] * 256 + raw[:, 1:]]
        ranks[:, :-1] = np.where(columns[1:] < lengths[:, None], pairs, _NO_RANK)
        done, sizes = np.empty_like(symbols), lengths.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            more = best < _NO_RANK
            done[rows[~more]] = symbols[~more]
            rows, symbols, ranks, at, best = rows[more], symbols[more], ranks[more], at[more], best[more]
            each = np.arange(len(rows))
            sizes[rows] -= 1
            after = columns > at[:, None]
            symbols[:, :-1] = np.where(after, symbols[:, 1:], symbols[:, :-1])
            symbols[each, at] = self.merged[best]
            ranks[:, :-1] = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[each, at] = self.rank(symbols[each, at], symbols[each, at + 1])
            each, at = each[at > 0], at[at > 0]
            ranks[each, at - 1] = self.rank(symbols[each, at - 1], symbols[each, at])
        return done, sizes

    def _merge_long(self, part: bytes) -> np.ndarray:
        symbols = [*self.inner[list(part[:-1])].tolist(), int(self.last[part[-1]])]
        following, previous = [*range(1, len(symbols)), -1], [-1, *range(len(symbols) - 1)]

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = following[i] if i >= 0 else -1
            rank = self.rules.get(symbols[i] * self.size + symbols[j]) if j >= 0 else None
            return None if rank is None else (rank, i, symbols[i], symbols[j])

        heap = [x for x in map(pair, range(len(symbols))) if x]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = following[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], following[i] = int(self.merged[rank]), -1, following[j]
            if following[j] >= 0:
                previous[following[j]] = i
            for x in filter(None, (pair(previous[i]), pair(i))):
                heapq.heappush(heap, x)
        return np.array([s for s in symbols if s >= 0])


class Encoder:
    """Encodes arrays of texts with a lexicon and, for words that it lacks, a vocabulary.

    The ids of merged words are kept for the next texts, up to a number of words.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, remembered: int = 1 << 17):
        self.vocabulary, self.lexicon, self.remembered = vocabulary, lexicon, remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = self.ends = np.zeros(0, dtype=np.int64)
        self.ids = self.lexicon.ids.astype(np.int32)

    def _learn(self, hashes: np.ndarray, words: TextWords, at: np.ndarray) -> None:
        """Merge the words at ``at``, whose hashes are given."""
        data = words.data.tobytes()
        new = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        ids, begins, ends = self.vocabulary.encode_words(new)
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])[order]
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = TextWords(texts)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = self.lexicon.find(words.data, words.starts[first], words.ends[first])
        unseen = np.flatnonzero(place < 0)
        if len(self.hashes) > self.remembered:
            self._forget()
        new = unseen[~self._known(hashes[unseen])[1]]
        self._learn(hashes[new], words, first[new])
        begins, ends = np.zeros((2, len(hashes)), dtype=np.int64)
        seen = place >= 0
        begins[seen], ends[seen] = self.lexicon.bounds[place[seen]], self.lexicon.bounds[place[seen] + 1]
        at, _ = self._known(hashes[unseen])
        begins[unseen], ends[unseen] = (self.begins[at], self.ends[at]) if len(at) else (0, 0)
        sizes = (ends - begins)[which]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins[which] - done[:-1], sizes) + np.arange(done[-1])]
        return pa.ListArray.from_arrays(pa.array(done[words.bounds].astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(_vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)))


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = TextWords(piece.column("text"))
            _, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
            frequent = counts >= max(2, FREQUENT_SHARE * len(words.starts))
            at, data = first[frequent], words.data.tobytes()
            found = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(counts[frequent])], names=["word", "n"]
            )


def frequent_words(texts: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The ``most`` most frequent words of a column ``text``, over all rows."""
    counted = texts.select("text").mapInArrow(_count_frequent, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(r.word) for r in top.collect()]


class Codec:
    """Columns that encode and decode with one vocabulary.

    ``vocabulary_file`` is a tokenizer description in JSON.  The lexicon is made from the
    most frequent words of ``texts`` (a DataFrame with a column ``text``).
    """

    def __init__(self, texts: DataFrame, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            content = file.read()
        vocabulary, spark = Vocabulary(content), texts.sparkSession
        words = frequent_words(texts)
        ids, begins, ends = vocabulary.encode_words([w.decode() for w in words])
        outputs = {w: ids[a:b].tolist() for w, a, b in zip(words, begins, ends, strict=True)}
        self.vocabulary = share_file(spark, "vocabulary.json", content.encode())
        self.lexicon = share_file(spark, "lexicon.npy", compile_lexicon(outputs))

    def encode(self, text: Column) -> Column:
        """The token ids of a whole text; none for a null or empty text."""
        # Not to be repeated in each expression that uses the ids.
        return F.arrow_udf(self.encode_function(), "array<int>").asNondeterministic()(text)

    def encode_function(self) -> Callable[[pa.Array], pa.Array]:
        names = (self.vocabulary, self.lexicon)

        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(*names)
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            coded = [encoder.encode(piece.column("text")) for piece in pieces(batch, "text")]
            return pa.concat_arrays(coded) if coded else pa.array([], pa.list_(pa.int32()))

        return encode

    def decode(self, ids: Column) -> Column:
        """The token strings of ids, joined by one space; special tokens are kept."""
        return F.arrow_udf(self.decode_function(), "string")(ids)

    def decode_function(self) -> Callable[[pa.Array], pa.Array]:
        name = self.vocabulary

        def decode(lists: pa.Array) -> pa.Array:
            token = _vocabulary(name).tokens.__getitem__
            # A few hundred texts at a time, so that few Python strings exist at once.
            done = []
            for start in range(0, len(lists), 256):
                part = lists.slice(start, 256)
                texts = [" ".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None for x in part]
                done.append(pa.array(texts, pa.string()))
            return pa.concat_arrays(done) if done else pa.array([], pa.string())

        return decode

    def round_trip(self, text: Column) -> Column:
        """A struct of ids and decoded, from one Python worker per task instead of two."""
        encode, decode = self.encode_function(), self.decode_function()

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], names=["ids", "decoded"])

        return F.arrow_udf(both, "ids array<int>, decoded string").asNondeterministic()(text)


def encode_documents(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> tuple[DataFrame, Codec]:
    """``docs`` with a column ``ids``, and the codec that made it."""
    codec = Codec(docs.select(F.col(text_col).alias("text")), vocabulary_file)
    return docs.withColumn("ids", codec.encode(F.col(text_col))), codec


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as a token count and digests."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    codec = Codec(docs, default_vocabulary())
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
