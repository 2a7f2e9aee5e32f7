"""Byte-level BPE: encoding by a lazily built transducer, streaming decoding.

The merge ranks compile into a finite-state transducer that reads pieces of text
byte by byte, many side by side. Its state is the longest end of the bytes read that
begins some token; states and their steps are worked out when first needed, and
there are never more than beginnings of tokens.

For each prefix of a piece exactly one token can come last: the one whose
neighbour before it stays separate when the two are merged by rank. Tokens are
written at the end of the piece, or in a long one as soon as every way in which it
may go on agrees on them.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank file, with white space as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Neighbouring tokens, and words, that a Python process remembers.
MAX_PAIRS = 500_000
MAX_WORDS = 150_000
# Characters of text encoded together, pieces of text read side by side, and the
# most bytes of such a piece.
GROUP_CHARS = 1_000_000
SIDE_BY_SIDE = 8192
SHORT = 64
# Bytes of a longer piece read before its tokens are written.
LOOKAHEAD = 256
# The rank of a merge that is not in the list.
NEVER = 1 << 62
# Stands for the token before the first one.
START = (1 << 31) - 1
# Ids turned back into bytes at once.
DECODE_IDS = 1 << 16

_split = regex.compile(PATTERN).findall
# A space between white space, or between white space and the end: only there
# does cutting a text before each space change its pieces.
_joined_spaces = regex.compile(r"\p{White_Space} (?=\p{White_Space}|\Z)").search


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge neighbours by rank, the lowest and leftmost first."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer:
    """Encodes pieces of text to packed little-endian 32-bit token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, _by_rank(ranks)
        self.size = np.array([len(token) for token in self.tokens])
        # The next shorter token that each token ends with.
        self.shorter = np.array([next((ranks[t[i:]] for i in range(1, len(t)) if t[i:] in ranks), 0) for t in self.tokens])
        self.begun = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        # A state is the longest end of the bytes read that begins some token;
        # ``longest`` is the longest token that ends there.
        self.states = [b""]
        self.numbers = {b"": 0}
        self.steps = np.full((4096, 256), -1, np.int32)
        self.longest = np.zeros(4096, np.int64)
        # Pairs of neighbouring tokens met so far, sorted, and whether they stay
        # separate. The last entry only ends the list.
        self.pairs = np.array([np.iinfo(np.int64).max])
        self.separate = np.array([True])
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}

    def encode(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each of the distinct ``pieces``. Short ones run side by side."""
        if len(self.pairs) > MAX_PAIRS:
            self.pairs, self.separate = self.pairs[-1:], self.separate[-1:]
        data = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(-sizes, kind="stable")
        long = int(np.searchsorted(-sizes[order], -SHORT))
        ids = {pieces[i]: self._encode_long(data[i]) for i in order[:long].tolist()}
        for i in range(long, len(order), SIDE_BY_SIDE):
            own = order[i:i + SIDE_BY_SIDE].tolist()
            ids.update(zip([pieces[i] for i in own], self._encode_short([data[i] for i in own])))
        return ids

    def _encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of ``pieces``, which come the longest first."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(piece) for piece in pieces])
        start, width = np.cumsum(sizes) - sizes, int(sizes[0])
        state = np.zeros(len(pieces), np.int64)
        # For each prefix, by its length, the last token.
        last = np.full((width + 1, len(pieces)), START)
        for at in range(width):
            running = int(np.searchsorted(-sizes, -at))
            state = self._next(state[:running], data[start[:running] + at])
            self._close(last, at + 1, self.longest[state])
        out = np.zeros((len(pieces), width), "<u4")
        rows, end, column = np.arange(len(pieces)), sizes, np.full(len(pieces), width)
        while len(rows):
            column[rows] -= 1
            token = last[end, rows]
            out[rows, column[rows]] = token
            end = end - self.size[token]
            rows, end = rows[end > 0], end[end > 0]
        packed, row = out.tobytes(), 4 * width * np.arange(len(pieces))
        return [packed[a:b] for a, b in zip((row + 4 * column).tolist(), (row + 4 * width).tolist())]

    def _close(self, last: np.ndarray, at: int, token: np.ndarray) -> None:
        """Set the last token of the prefixes of length ``at``: the one that stays
        separate from the token before it, tried from the longest down."""
        left = np.arange(len(token))
        while len(left):
            last[at, left] = token
            merged = ~self._stay_apart(last[at - self.size[token], left], token)
            left, token = left[merged], self.shorter[token[merged]]

    def _encode_long(self, piece: bytes) -> bytes:
        """The ids of a piece of any length, written while it is read."""
        state, at, out = np.zeros(1, np.int64), 0, []
        last = np.full((2 * LOOKAHEAD, 1), START)
        for byte in piece:
            state = self._next(state, byte)
            at += 1
            self._close(last, at, self.longest[state])
            if at == len(last) - 1:
                settled = self._settled(last, at, len(self.states[state[0]]))
                out.append(self._written(last, settled))
                kept = last[settled:at + 1]
                at -= settled
                last = np.full((at + 2 * LOOKAHEAD, 1), START)
                last[:at + 1] = kept
        return b"".join([*out, self._written(last, at)])

    def _settled(self, last: np.ndarray, at: int, begun: int) -> int:
        """The last border that stays, however the piece goes on: a later token
        starts within the ``begun`` last bytes, and all ways there pass that border."""
        ways = set(range(at - begun, at + 1))
        while len(ways) > 1:
            end = max(ways)
            ways.remove(end)
            ways.add(end - int(self.size[last[end, 0]]))
        return ways.pop()

    def _written(self, last: np.ndarray, end: int) -> bytes:
        """The ids of the tokens up to ``end``."""
        ids = []
        while end:
            ids.append(last[end, 0])
            end -= self.size[ids[-1]]
        return np.array(ids[::-1], "<u4").tobytes()

    def _next(self, state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
        """The states after one more byte each."""
        after = self.steps[state, byte]
        if (after < 0).any():
            for step in np.unique((state << 8 | byte)[after < 0]).tolist():
                self._add_step(step >> 8, step & 255)
            after = self.steps[state, byte]
        return after.astype(np.int64)

    def _add_step(self, state: int, byte: int) -> None:
        read = self.states[state] + bytes((byte,))
        while read not in self.begun:
            read = read[1:]
        number = self.numbers.setdefault(read, len(self.states))
        if number == len(self.states):
            if number == len(self.steps):
                self.steps = np.concatenate([self.steps, np.full_like(self.steps, -1)])
                self.longest = np.concatenate([self.longest, np.zeros_like(self.longest)])
            self.states.append(read)
            self.longest[number] = next(self.ranks[read[i:]] for i in range(len(read)) if read[i:] in self.ranks)
        self.steps[state, byte] = number

    def _stay_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Which neighbouring tokens are never merged across their border."""
        pair = before << 32 | token
        at = np.searchsorted(self.pairs, pair)
        apart, new = self.separate[at], self.pairs[at] != pair
        if new.any():
            met, which = np.unique(pair[new], return_inverse=True)
            found = np.array([self._never_merge(p >> 32, p & 0xFFFFFFFF) for p in met.tolist()])
            apart[new] = found[which]
            at = np.searchsorted(self.pairs, met)
            self.pairs, self.separate = np.insert(self.pairs, at, met), np.insert(self.separate, at, found)
        return apart

    def _never_merge(self, before: int, token: int) -> bool:
        """Takes back the merges that made two neighbours, the latest first, and
        looks whether the tokens then at the border would have merged earlier. Of
        equal ranks the leftmost merges first."""
        if before == START:
            return True
        a, b = self.tokens[before], self.tokens[token]
        ranks, limit = self.ranks, NEVER
        while True:
            if ranks.get(a + b, NEVER) < limit:
                return False
            made_a, made_b = ranks[a] if len(a) > 1 else -1, ranks[b] if len(b) > 1 else -1
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                limit, a = made_a, self._halves(a)[1]
            else:
                limit, b = made_b + 1, self._halves(b)[0]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one."""
        known = self.halves.get(token)
        if known is None:
            others = {t: r for i in range(len(token)) for j in range(i + 1, len(token) + 1)
                      if (t := token[i:j]) != token and (r := self.ranks.get(t)) is not None}
            left, right = merge(token, others)
            known = self.halves[token] = left, right
        return known


class Encoder:
    """Encodes whole texts, and remembers the ids of words after a space."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        # Cut before each space, texts fall into words that can be split alone.
        cut = [[text] if _joined_spaces(text) else text.split(" ") for text in texts]
        firsts = [_split(parts.pop(0)) for parts in cut]
        words = set().union(*cut)
        new = words.difference(self.words)
        if len(self.words) + len(new) > MAX_WORDS:
            self.words = {word: self.words[word] for word in words - new}
        pieces = {word: _pieces(word) for word in new}
        ids = self.transducer.encode(list({*chain.from_iterable(pieces.values()), *chain.from_iterable(firsts)}))
        self.words.update((word, b"".join([ids[piece] for piece in own])) for word, own in pieces.items())
        known = self.words.__getitem__
        return [b"".join([*map(ids.__getitem__, first), *map(known, parts)]) for first, parts in zip(firsts, cut)]


def _pieces(word: str) -> list[str]:
    """The pieces of a word after a space; most are letters and a mark."""
    stem = word.rstrip(".,")
    if stem.isalpha():
        return [f" {stem}", word[len(stem):]] if len(stem) < len(word) else [f" {stem}"]
    return _split(f" {word}")


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, about GROUP_CHARS at a time."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held > GROUP_CHARS:
            yield group
            group, held = [], 0
    yield group


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> list[bytes]:
    return _by_rank(parse_ranks(content))


def encode(ranks: bytes, text: Column) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit
    integers; null and empty texts have none. ``ranks``: see ``read_ranks``."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        return pa.array((packed for group in _groups(texts) for packed in encoder.encode(group)), pa.binary())

    return ids.asNondeterministic()(text)


def _text(tokens: list[bytes], packed: bytes) -> str:
    """The text of packed ids, decoded run by run by an incremental UTF-8 reader."""
    numbers = np.frombuffer(packed, "<u4")
    stream = codecs.getincrementaldecoder("utf-8")("replace")
    runs = [stream.decode(b"".join([tokens[i] for i in numbers[at:at + DECODE_IDS].tolist()]))
            for at in range(0, len(numbers), DECODE_IDS)]
    return "".join([*runs, stream.decode(b"", final=True)])


def decode(ranks: bytes, ids: Column) -> Column:
    """The text of packed ids; bytes that are not UTF-8 become U+FFFD, and a null
    or empty sequence an empty text."""
    @F.arrow_udf("string")
    def text(sequences: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        return pa.array((_text(tokens, packed.as_py() or b"") for packed in sequences), pa.string())

    return text.asNondeterministic()(ids)


def round_trip(ranks: bytes, text: Column) -> Column:
    """A struct of a text's ``ids`` (see ``encode``) and the SHA-256 of what they
    decode to, ``decoded_sha256``. One Python process does both, so the vocabulary is held once."""
    @F.arrow_udf("ids binary, decoded_sha256 string")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        ids = [packed for group in _groups(texts) for packed in encoder.encode(group)]
        digests = [sha256(_text(encoder.transducer.tokens, packed).encode()).hexdigest() for packed in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(digests, pa.string())],
                                          ["ids", "decoded_sha256"])

    return both.asNondeterministic()(text)
