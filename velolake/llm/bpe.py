"""Byte-level BPE encoding by a lazily built finite-state transducer, and streaming decoding.

The merge rules fix, for each prefix of a piece, one last token.  It is the only
token that ends there and may follow the last token of the shorter prefix before
it.  The transducer therefore reads bytes left to right and carries every start from
which a token may still grow.  Once all of them share the same tokens, those are
emitted.  Each set of such starts is one deterministic state, built when first reached.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.common import read_table

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class State:
    """A set of starts, each with its last token, the bytes read since, and tokens not yet emitted."""

    __slots__ = ("starts", "next")

    def __init__(self, starts: tuple):
        self.starts, self.next = starts, {}


class Transducer:
    """Encodes pieces to little-endian 32-bit token ids, as merging by rank would."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000):
        self.ranks, self.max_states = ranks, max_states
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.start = State(((b"", b"", ()),))
        self.states = {self.start.starts: self.start}
        self.follows.clear()

    def merged_from(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes ``token``; null for single bytes and tokens that merging never reaches."""
        if token not in self.halves:
            parts, pair = [token[i : i + 1] for i in range(len(token))], None
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
                if rank == 1 << 40:
                    pair = None
                    break
                pair = (parts[i], parts[i + 1])
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = pair
        return self.halves[token]

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both gives just these two tokens.

        Undoes their merges from the latest back.  At each moment the two parts that
        meet must not have been a better merge than the one undone.
        """
        rank = self.ranks.get
        if len(token) > 1 and not self.merged_from(token):
            return False
        if not last:
            return True
        before = 1 << 40
        while rank(last + token, 1 << 40) >= before:
            if len(last) == len(token) == 1:
                return True
            if len(token) == 1 or len(last) > 1 and rank(last) > rank(token):
                before, last = rank(last), self.merged_from(last)[1]
            else:  # of equal merges the left one comes first, so here an equal rank would have won as well
                before, token = rank(token) + 1, self.merged_from(token)[0]
        return False

    def step(self, state: State, byte: int) -> tuple[bytes, State]:
        """The ids emitted on reading ``byte``, and the next state."""
        starts, follows, read = [], self.follows, bytes((byte,))
        for last, partial, held in state.starts:
            grown = partial + read
            if grown in self.prefixes:
                starts.append((last, grown, held))
                if grown in self.ranks:
                    pair = (last, grown)
                    if pair not in follows:
                        follows[pair] = self.may_follow(last, grown)
                    if follows[pair]:
                        ended = (grown, b"", (*held, grown))
        starts.append(ended)
        settled = 0
        for tokens in zip(*[held for _, _, held in starts]):
            if tokens.count(tokens[0]) < len(tokens):
                break
            settled += 1
        emitted = self.ids(ended[2][:settled])
        starts = tuple([(last, partial, held[settled:]) for last, partial, held in starts] if settled else starts)
        if starts not in self.states:
            if len(self.states) >= self.max_states:
                self.restart()
            self.states[starts] = State(starts)
        state.next[byte] = found = (emitted, self.states[starts])
        return found

    def ids(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join([self.ranks[t].to_bytes(4, "little") for t in tokens])

    def encode(self, piece: bytes) -> bytes:
        if piece in self.ranks:
            return self.ids((piece,))
        state, out = self.start, b""
        for byte in piece:
            emitted, state = state.next.get(byte) or self.step(state, byte)
            if emitted:
                out += emitted
        return out + self.ids(state.starts[-1][2])


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a dict it remembers the ids of short spans."""

    def __init__(self, vocabulary: bytes, max_spans: int = 600_000, max_states: int = 300_000):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
        self.transducer, self.max_spans = Transducer(ranks, max_states), max_spans
        self.tokens = {r: t for t, r in ranks.items()}
        self.pieces = regex.compile(PATTERN).findall
        # No piece reaches across a space that stands before a visible character.
        self.spans = re.compile(r" (?=\S)").split

    def __missing__(self, span: str) -> bytes:
        """The ids of a space and ``span``."""
        ids = self.encode_span(f" {span}")
        if len(span) <= 64:
            if len(self) >= self.max_spans:
                self.clear()
            self[span] = ids
        return ids

    def encode_span(self, span: str) -> bytes:
        return b"".join([self.transducer.encode(piece.encode()) for piece in self.pieces(span)])

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        first, *rest = self.spans(text or "")
        return self.encode_span(first) + b"".join(map(self.__getitem__, rest))

    def decode(self, ids: bytes, chunk: int = 1 << 16) -> Iterator[str]:
        """Text in chunks; a character cut by a chunk's end waits in the UTF-8 decoder for its last bytes."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * chunk):
            some = array("I", ids[at : at + 4 * chunk])
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, some)))
        yield utf8.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(vocabulary)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names, read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (array of int) of every document; null and empty texts have no ids.

    Each task has a smaller encoder of its own and frees it, as the stages before and after share its worker's memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Codec(vocabulary, max_spans=300_000, max_states=100_000)
        for batch in batches:
            ids = [array("i", coder.encode(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids], "ids": ids})
        del coder
        gc.collect()

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and text from doc_id and ids; null ids give an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = codec(vocabulary).decode
        for batch in batches:
            texts = ["".join(decode(array("I", () if x is None else x).tobytes())) for x in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode and decode every document; return the digests of its ids and of the decoded bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, decoded = coder.encode(text), hashlib.sha256()
                for part in coder.decode(ids):
                    decoded.update(part.encode())
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)


def encoded_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding them."""
    vocabulary = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return round_trip_digests(read_table(spark, data_dir, "documents"), vocabulary)
