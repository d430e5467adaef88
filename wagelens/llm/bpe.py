"""Byte-level BPE: texts to token ids and back, for tokenizers given as a rank file.

Encoding runs a finite-state transducer over the bytes of each piece that the
split pattern cuts. A state holds every way in which the bytes read so far may
still continue as tokens, each with the tokens it has not yet put out. Tokens on
which all of them agree are put out at once, so the lookahead stays bounded.
States are made on first use. The result equals merging pairs by rank.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are cut into pieces before merging; tokens never cross pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Moves between states, and words, beyond about so many are forgotten, and made again when needed.
REMEMBERED = 200_000
LONG_TEXT = 1_000_000
_WORD_BORDER = re.compile(r" (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes pieces of text by ``ranks``, with states made on first use.

    A state is a tuple of ways on: the bytes begun, the tokens held back, and the border,
    which is what the last token before them forbids the next one. Only merges that the
    bytes begun can still take part in count for a border, and a way that no token can
    end is dropped, so that most texts come back to states already known.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.in_order = sorted(ranks)
        self.edges: dict[tuple[int, int], list | None] = {}
        self.merges: dict[bytes, list[tuple[bytes, int]]] = {}
        self.after: dict[int, tuple] = {}
        self._start()

    def _start(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        #: By 256 * state + byte: the next state, and the tokens put out on the way there.
        self.moves: dict[int, tuple[int, tuple]] = {}
        self.borders: dict[tuple[tuple, bytes], tuple] = {}
        self.ends: dict[tuple[tuple, bytes], bool] = {}
        self.followers: dict[tuple[tuple, int], bool] = {}
        self._number(((b"", (), ()),))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _beginning_with(self, begun: bytes) -> Iterator[bytes]:
        at = bisect_left(self.in_order, begun)
        while at < len(self.in_order) and self.in_order[at].startswith(begun):
            yield self.in_order[at]
            at += 1

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``, or None for a single byte."""
        parts = [self.ranks[bytes((byte,))] for byte in self.tokens[token]]
        while len(parts) > 2:
            joined = [self.ranks.get(self.tokens[a] + self.tokens[b], 1 << 60) for a, b in pairwise(parts)]
            i = joined.index(min(joined))
            if joined[i] >= token:
                return parts[0], -1
            parts[i : i + 2] = [joined[i]]
        return tuple(parts) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """What stands at one end of ``token`` while merging makes it, latest first, each with the merge that ends it.

        ``side`` 0 is the left end, 1 the right. None: merging never makes this token.
        """
        if (token, side) not in self.edges:
            found, part, until = [], token, 1 << 60
            while True:
                found.append((self.tokens[part], until))
                halves = self._halves(part)
                if halves is None:
                    break
                if halves[1] < 0:
                    found = None
                    break
                part, until = halves[side], part
            self.edges[token, side] = found
        return self.edges[token, side]

    def _merges_of(self, left: bytes) -> list[tuple[bytes, int]]:
        """What can merge with ``left`` before it, and the ranks of these merges."""
        if left not in self.merges:
            rests = ((token[len(left) :], self.ranks[token]) for token in self._beginning_with(left))
            self.merges[left] = [(rest, rank) for rest, rank in rests if rest in self.ranks]
        return self.merges[left]

    def border(self, ends: Iterable[tuple[bytes, int]], begun: bytes = b"") -> tuple[tuple[bytes, int], ...]:
        """Those of ``ends`` that can merge with a token beginning with ``begun``, each with the last such merge."""
        found = []
        for left, until in ends:
            ranks = [rank for right, rank in self._merges_of(left) if rank <= until and (right.startswith(begun) or begun.startswith(right))]
            if ranks:
                found.append((left, max(ranks)))
        return tuple(found)

    def may_follow(self, border: tuple, token: int) -> bool:
        """Whether merging leaves ``token`` as it is after this border.

        It does not if at some time what stands at both sides of the border could merge
        before either side merges inwards. Of equal merges the leftmost is first.
        """
        right = self.edge(token, 0)
        if right is None:
            return False
        for a, a_until in border:
            for b, b_until in right:
                rank = self.ranks.get(a + b)
                if rank is not None and rank <= a_until and rank <= b_until:
                    return False
        return True

    def _can_end(self, border: tuple, begun: bytes) -> bool:
        """Whether a token that goes on from ``begun`` may follow this border."""
        way = border, begun
        if way not in self.ends:
            self.ends[way] = any(token != begun and self.may_follow(border, self.ranks[token]) for token in self._beginning_with(begun))
        return self.ends[way]

    def _move(self, state: int, byte: int) -> tuple[int, tuple]:
        """The next state and the tokens put out on the way there."""
        ways, ended = [], None
        for begun, held, border in self.states[state]:
            begun += bytes((byte,))
            if border:
                narrowed = self.borders.get((border, begun))
                if narrowed is None:
                    narrowed = self.borders[border, begun] = self.border(border, begun)
                border = narrowed
            token = self.ranks.get(begun)
            if ended is None and token is not None:
                if (border, token) not in self.followers:
                    self.followers[border, token] = self.may_follow(border, token)
                if self.followers[border, token]:
                    ended = (*held, token)
            if self._can_end(border, begun):
                ways.append((begun, held, border))
        last = ended[-1]
        if last not in self.after:
            self.after[last] = self.border([(end, until - 1) for end, until in self.edge(last, 1)])
        ways.append((b"", ended, self.after[last]))
        least = min(len(held) for _, held, _ in ways)
        agreed = next((i for i in range(least) if len({held[i] for _, held, _ in ways}) > 1), least)
        following = self._number(tuple((begun, held[agreed:], border) for begun, held, border in ways))
        self.moves[state << 8 | byte] = move = following, ended[:agreed]
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.moves) > REMEMBERED:
            self._start()
        if len(self.borders) > REMEMBERED // 2:
            self.borders.clear()
        state, out, moves = 0, (), self.moves
        for byte in piece:
            state, tokens = moves.get(state << 8 | byte) or self._move(state, byte)
            if tokens:
                out += tokens
        return out + self.states[state][-1][1]


class Encoded(dict):
    """Ids of the words met so far, encoded when first asked for. The longest unused are forgotten."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode
        self.earlier: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        ids = self[word] = self.earlier.get(word) or self.encode(word)
        return ids


class Tokenizer:
    """Whole texts to ids and back, by a rank file and a split pattern."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(read_ranks(path))
        self.pattern = regex.compile(pattern)
        self.after_space = Encoded(lambda word: self._encode_word(" " + word))

    def _blocks(self, text: str) -> Iterator[str]:
        """``text`` cut at word borders into blocks of bounded size."""
        start = 0
        while start < len(text):
            border = _WORD_BORDER.search(text, start + LONG_TEXT)
            end = border.start() if border else len(text)
            yield text[start:end]
            start = end

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(self.transducer.encode(piece.encode()) for piece in self.pattern.findall(word)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``. Since a piece never runs across a space before a word, words are looked up whole."""
        parts = []
        for block in self._blocks(text):
            first, *words = _WORD_BORDER.split(block)
            parts += [self._encode_word(first), *map(self.after_space.__getitem__, words)]
        return np.fromiter(chain.from_iterable(parts), dtype=np.int32)

    def decode(self, ids: Iterable[int], block: int = 100_000) -> Iterator[str]:
        """The text of ``ids`` in blocks. A character whose bytes lie in several tokens waits for the last of them.

        Bytes that are no UTF-8 come out as the replacement character.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while tokens := list(islice(ids, block)):
            yield decoder.decode(b"".join(map(self.transducer.tokens.__getitem__, tokens)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """One tokenizer for each Python process, so that tasks share what it has learned."""
    return Tokenizer(path, pattern)


def rank_path(path: str | None = None) -> str:
    """``path``, or else the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(documents: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text of ``documents(doc_id, text)``: (doc_id, ids).

    With ``decoded`` there is also ``text``, what the ids decode to.

    A null or empty text has an empty list. Rows are kept as they are, repeated ones
    and those without doc_id included; other columns are not read.
    """

    def run(batches):
        encode, decode = tokenizer(rank_path(path)).encode, tokenizer(rank_path(path)).decode
        for batch in batches:
            ids = [encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
            columns = {"doc_id": batch.column("doc_id"), "ids": lists}
            if decoded:
                columns["text"] = pa.array(["".join(decode(row.tolist())) for row in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + (", text string" if decoded else ""))


def decode_tokens(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """The texts of ``tokens(doc_id, ids)``: (doc_id, text). A null list has an empty text."""

    def run(batches):
        decode = tokenizer(rank_path(path)).decode
        for batch in batches:
            texts = ["".join(decode(ids.values.to_pylist())) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, text string")


def token_digests(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Check sums of ``tokens(doc_id, ids)``: of the ids, and of the text that they decode to. A null list counts as empty."""

    def run(batches):
        decode = tokenizer(rank_path(path)).decode
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                text = hashlib.sha256()
                for part in decode(ids.tolist()):
                    text.update(part.encode())
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                of_texts.append(text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark, folder: str) -> DataFrame:
    """Encode all documents of a data folder, decode them again, and return check sums of both."""
    return token_digests(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")))
