"""Byte-level BPE token ids for whole texts, and back, by replaying merges over a corpus.

The texts of a batch form a small corpus. Its distinct words are laid out as one long
row of byte tokens. An inverted index keeps, for every mergeable pair, the places where
it occurs. Merges are then applied corpus-wide in rank order, each touching only the
pair's places and their neighbours, whose new pairs enter the index. Ids of known words
are kept from batch to batch, so a frequent word is encoded once per worker.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import prepare_workers, table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How a text is cut into words before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 600_000  # words kept per worker before the store is emptied


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: per line the base64 of a token's bytes and its rank."""
    if "://" in path:
        lines = [r[0] for r in spark.read.text(path).toLocalIterator()]
    else:
        with open(path) as f:
            lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Vocabulary:
    """Tokens by id (their rank), and the id that each pair of tokens merges to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        merge = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merge[left << 32 | right] = rank
        self.pairs = np.array(sorted(merge), dtype=np.int64)
        self.ranks = np.array([merge[p] for p in self.pairs.tolist()] or [-1], dtype=np.int64)
        # Tokens that only merge on at higher ranks than their own: all their places can merge at once.
        onward = np.full(len(self.tokens) + 1, len(self.tokens), dtype=np.int64)
        if merge:
            for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
                np.minimum.at(onward, side, self.ranks)
        self.in_order = onward > np.arange(len(onward))
        self.of_byte = np.array([ranks.get(bytes((b,)), -1) for b in range(256)], dtype=np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges, -1 for never."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.ranks) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.ranks[at], -1) if len(self.pairs) else np.full(len(pair), -1)


class PairIndex:
    """The inverted index: by merge rank, the places in the row where such a pair stands."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.order: list[int] = []

    def add(self, rank: np.ndarray, place: np.ndarray) -> None:
        by_rank = np.argsort(rank, kind="stable")[np.count_nonzero(rank < 0) :]
        if not len(by_rank):
            return
        rank, place = rank[by_rank], place[by_rank]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
        for r, a, b in zip(rank[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if r in self.places:
                self.places[r].append(place[a:b])
            else:
                self.places[r] = [place[a:b]]
                heapq.heappush(self.order, r)

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.order)
        places = self.places.pop(rank)
        return rank, places[0] if len(places) == 1 else np.sort(np.concatenate(places))


def replay(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of each word, as little-endian 32-bit integers in one string.

    A word merges its leftmost place of the lowest rank first. Where the new token only
    merges on at higher ranks, all places of that rank merge at once, of overlapping ones
    every other. Else a word takes one merge at a time and its further places go back to the
    index, as the merge may have opened one of a lower rank beside it.
    """
    if not words:
        return []
    row = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words])  # no token lies between two words
    token = vocabulary.of_byte[row]
    token[0] = token[ends] = -1
    word = np.zeros(len(row), dtype=np.int64)
    word[ends] = 1
    word = np.cumsum(word)
    after, before = np.arange(1, len(row) + 1), np.arange(-1, len(row) - 1)
    index = PairIndex()
    index.add(vocabulary.merged(token[:-1], token[1:]), np.arange(len(row) - 1))
    while index.order:
        rank, i = index.pop()
        j = after[i]
        stands = vocabulary.merged(token[i], token[j]) == rank  # else a neighbour has been merged since
        if not stands.all():
            i, j = i[stands], j[stands]
        if not len(i):
            continue
        if len(i) > 1 and vocabulary.in_order[rank]:
            n = np.arange(len(i))
            apart = np.concatenate(([True], i[1:] != j[:-1]))
            first = np.maximum.accumulate(np.where(apart, n, 0))  # of each run of overlapping places
            taken = (n - first) % 2 == 0
            i, j = i[taken], j[taken]
        elif len(i) > 1:
            of = word[i]
            later = np.concatenate(([False], of[1:] == of[:-1]))
            if later.any():
                index.add(np.full(np.count_nonzero(later), rank), i[later])
                i, j = i[~later], j[~later]
        k = after[j]
        token[i], token[j] = rank, -1
        after[i], before[k] = k, i
        alone = np.concatenate((k[:-1] != i[1:], [True]))  # else the next new token adds the pair between them
        touched = np.concatenate((before[i], i[alone]))
        index.add(vocabulary.merged(token[touched], token[after[touched]]), touched)
    alive = token >= 0
    last = (np.cumsum(alive)[ends] * 4).tolist()
    packed = token[alive].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *last], last)]


class Encoder:
    """Encodes batches of texts; keeps the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers; a null text has none."""
        for portion in _portions(texts):
            words = [self.cut(t or "") for t in portion]
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = list({w for ws in words for w in ws} - self.known.keys())
            for part in _portions(new, 2_000_000):
                self.known.update(zip(part, replay([w.encode("utf-8", "replace") for w in part], self.vocabulary)))
            for ws in words:
                yield b"".join(map(self.known.__getitem__, ws))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _portions(texts: list[str | None], chars: int = 6_000_000) -> Iterator[list[str | None]]:
    """Runs of texts of about ``chars`` characters, which bounds the row of tokens."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > chars:
            yield texts[start:i]
            start, size = i, 0
        size += len(t or "")
    if start < len(texts):
        yield texts[start:]


_encoders: dict[str, Encoder] = {}  # one per worker process and vocabulary, so that words stay known between tasks


def _encoder(name: str, vocabulary) -> Encoder:
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(vocabulary.value)
    return _encoders[name]


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with three more columns: ``token_ids`` (binary, little-endian 32-bit),
    ``n_tokens`` and ``decoded`` (the ids turned back into bytes).

    A null text counts as empty and has no ids. Special-token strings in a text are
    ordinary text. Columns of ``docs`` with one of these names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark, 3000)
    vocabulary, name = spark.sparkContext.broadcast(Vocabulary(read_ranks(spark, ranks_path))), uuid.uuid4().hex

    @F.pandas_udf("struct<token_ids:binary,n_tokens:bigint,decoded:binary>")
    def both(texts: pd.Series) -> pd.DataFrame:
        coder = _encoder(name, vocabulary)
        ids = list(coder.encode(texts.tolist()))
        return pd.DataFrame({"token_ids": ids, "n_tokens": [len(x) // 4 for x in ids], "decoded": list(map(coder.decode, ids))})

    kept = docs.drop("token_ids", "n_tokens", "decoded")
    coded = both(F.col("text"))
    return kept.select(F.struct(*kept.columns).alias("row"), coded.alias("coded")).select("row.*", "coded.*")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, to compare two
    encodings of a corpus without storing them."""
    return encoded(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_digests_job(spark, data_dir, *, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again. ``tokenizer_dir`` holds the rank file and
    defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))
