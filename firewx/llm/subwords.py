"""Encoding and decoding with the vocabulary of a SentencePiece BPE model, by vectorised merge rounds.

All new words of many texts lie in one flat array of symbols.  In each round every word
finds the best rank among its neighbouring pairs, all pairs of that rank are
merged at once from the left, and the array is compacted; words without a pair
left drop out.  The ids are those of the SentencePiece library.

A merge can create a pair that ranks no worse than the one just merged and so has to go first.
Where that happens, the word's round is walked from left to right instead.

Words are cut further where no piece of the vocabulary holds the two
characters in a row, so even a very long word falls into short parts.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T

#: How SentencePiece writes a space.
SPACE = "▁"
#: Characters that are taken together; a longer text is cut between words.
PART = 1 << 19
#: Documents that are handed back to Spark together.
ROWS = 128
#: Words whose ids a Python worker remembers, and the most characters of them; beyond either it starts anew.
REMEMBERED = 300_000
REMEMBERED_CHARS = 5_000_000

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
_NO_PAIR = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class Table:
    """Numbers by number, looked up for whole arrays at once: keys that meet in a place move on to the next free one."""

    def __init__(self, values: dict[int, int]):
        self.bits = max(4, (4 * len(values)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1), np.full(1 << self.bits, _NO_PAIR)
        keys, found = np.array(list(values), np.int64), np.array(list(values.values()), np.int64)
        at = self._place(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[at] < 0)
            chosen = free[np.unique(at[free], return_index=True)[1]]
            self.keys[at[chosen]], self.values[at[chosen]] = keys[chosen], found[chosen]
            left = np.ones(len(keys), bool)
            left[chosen] = False
            keys, found, at = keys[left], found[left], self._next(at[left])

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & ((1 << self.bits) - 1)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, and the largest number for unknown ones."""
        at = self._place(keys)
        held = self.keys[at]
        out = np.where(held == keys, self.values[at], _NO_PAIR)
        other = np.flatnonzero((held != keys) & (held >= 0))
        at = at[other]
        while len(other):
            at = self._next(at)
            held = self.keys[at]
            same = held == keys[other]
            out[other[same]] = self.values[at[same]]
            on = ~same & (held >= 0)
            other, at = other[on], at[on]
        return out


class Surfaces:
    """The text that each id stands for."""

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        special = {i for i in ids if p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)}
        names = [p.id_to_piece(i) for i in ids]
        self.spaced = {i for i in ids if i not in special and names[i][0] == SPACE}
        self.of_id = [name.replace(SPACE, " ").encode() for name in names]
        for i in special:
            self.of_id[i] = b"" if p.is_control(i) or p.is_unused(i) else p.decode([i]).encode()
        for value, i in enumerate(i for i in ids if p.is_byte(i)):
            self.of_id[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's ids; bytes that are no UTF-8 become U+FFFD, one each."""
        ids = ids.tolist()
        raw = b"".join(map(self.of_id.__getitem__, ids))
        # The space that encoding put before the text goes again.
        first = next((i for i in ids if self.of_id[i]), None)
        return (raw[1:] if first in self.spaced else raw).decode("utf-8", "each_byte")


class Vocabulary:
    """The pieces of a model as tables for merging.

    Symbols are numbered like the pieces.  Characters without a piece of their own come after them.
    """

    def __init__(self, model: bytes):
        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = p.get_piece_size()
        names = [p.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([i for i in range(n) if p.is_byte(i)])
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        special = {i for i in range(n) if p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i)}
        symbols = {name: i for i, name in enumerate(names) if i not in special}
        self.n_pieces = n
        scores = np.array([p.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1].tolist()  # equal scores share a rank
        merged = [name for name in symbols if len(name) > 1]
        for c in sorted(set(chain.from_iterable(merged)) - symbols.keys()):
            symbols[c] = n + len(symbols)
        # The last number stands for characters that no piece holds.
        self.bits = (max(symbols.values()) + 1).bit_length()
        self.of_char = np.full(0x110000, (1 << self.bits) - 1, np.int64)
        for name, i in symbols.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        pairs, inside = {}, set()
        for name in merged:
            i = symbols[name]
            for cut in range(1, len(name)):
                a, b = symbols.get(name[:cut]), symbols.get(name[cut:])
                if a is not None and b is not None:
                    pairs[a << self.bits | b] = rank[i] << self.bits | i
            inside.update(zip(name, name[1:]))
        self.scalar_pairs, self.of_pair = pairs, Table(pairs)
        self.inside = Table({symbols[a] << self.bits | symbols[b]: 1 for a, b in inside})
        self.apart = not any(b == SPACE != a for a, b in inside)
        # Pieces that a longer piece of no worse rank starts or ends with.
        self.eager = np.zeros(1 << self.bits, bool)
        for name in merged:
            for cut in range(2, len(name)):
                for part in (name[:cut], name[-cut:]):
                    if part in symbols and symbols[part] < n and rank[symbols[part]] >= rank[symbols[name]]:
                        self.eager[symbols[part]] = True
        self.remembered: dict[str, bytes] = {}
        self.remembered_chars = 0

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank and result of merging ``a`` and ``b`` in one number, least for the best; a large one where they don't merge."""
        return self.of_pair[a << self.bits | b]

    def walk(self, symbols: list[int], best: int) -> tuple[list[int], list[int]]:
        """One round of a word in single steps: what remains after merging every pair of the rank ``best``
        or better from the left, and where each remaining symbol began."""
        pair, bits, mask = self.scalar_pairs.get, self.bits, (1 << self.bits) - 1
        worst = (best + 1) << bits
        done, begins, i, n = [], [], 0, len(symbols)
        while i < n:
            now, begin = symbols[i], i
            i += 1
            while True:
                left = pair(done[-1] << bits | now, worst) if done else worst
                right = pair(now << bits | symbols[i], worst) if i < n else worst
                if left < worst and left >> bits <= right >> bits:
                    now, begin = left & mask, begins.pop()
                    done.pop()
                elif right < worst:
                    now, i = right & mask, i + 1
                else:
                    break
            done.append(now)
            begins.append(begin)
        return done, begins

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The symbols that words end up with, each where its first character was, and -1 elsewhere.

        ``starts`` marks the first character of every word.
        """
        out = np.full(len(symbols), -1)
        at, first = np.arange(len(symbols)), starts.copy()
        first[1:] |= self.inside[symbols[:-1] << self.bits | symbols[1:]] == _NO_PAIR
        pair = np.full(len(symbols), _NO_PAIR)
        inner = np.flatnonzero(~first[1:])
        pair[inner] = self.pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            begin = np.flatnonzero(first)
            length = np.diff(begin, append=len(symbols))
            best = np.minimum.reduceat(pair, begin)
            open_ = np.repeat(best < _NO_PAIR, length)
            if not open_.all():
                out[at[~open_]] = symbols[~open_]
                symbols, at, first, pair = symbols[open_], at[open_], first[open_], pair[open_]
                length, best = length[best < _NO_PAIR], best[best < _NO_PAIR]
                if not len(symbols):
                    break
                begin = np.cumsum(length) - length
            rank = best >> self.bits
            word = np.repeat(np.arange(len(begin)), length)
            hit = np.flatnonzero(pair >> self.bits == rank[word])
            # Of pairs that overlap the leftmost wins, then the next that is free.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            new = pair[hit] & (1 << self.bits) - 1
            gone, changed = np.zeros(len(symbols), bool), np.zeros(len(symbols) + 1, bool)
            walked = self._creates_better(symbols, first, hit, new, rank[word[hit]])
            if walked.any():
                stepwise = np.unique(word[hit[walked]])
                for w in stepwise.tolist():
                    part = slice(begin[w], begin[w] + length[w])
                    done, begins = self.walk(symbols[part].tolist(), int(rank[w]))
                    gone[part] = changed[part] = True
                    gone[begin[w] + np.array(begins)] = False
                    symbols[begin[w] + np.array(begins)] = done
                together = ~np.isin(word[hit], stepwise)
                hit, new = hit[together], new[together]
            symbols[hit], gone[hit + 1], changed[hit] = new, True, True
            left = ~gone
            symbols, at, first, pair, changed = symbols[left], at[left], first[left], pair[left], changed[:-1][left]
            stale = np.flatnonzero(changed | np.append(changed[1:], False))
            inner = stale[(stale + 1 < len(symbols))]
            inner = inner[~first[inner + 1]]
            pair[stale] = _NO_PAIR
            pair[inner] = self.pairs(symbols[inner], symbols[inner + 1])
        return out

    def _creates_better(self, symbols: np.ndarray, first: np.ndarray, hit: np.ndarray, new: np.ndarray,
                        rank: np.ndarray) -> np.ndarray:
        """Whether a merge makes a pair with a neighbour that ranks no worse than the merge itself."""
        found = np.zeros(len(hit), bool)
        check = np.flatnonzero(self.eager[new])
        if not len(check):
            return found
        h, n = hit[check], new[check]
        before = symbols[np.maximum(h - 1, 0)]
        after_merge = (check > 0) & (hit[check - 1] + 2 == h)
        before = np.where(after_merge, new[check - 1], before)
        left = np.where(first[h], _NO_PAIR, self.pairs(before, n))
        nxt = np.minimum(h + 2, len(symbols) - 1)
        right = np.where((h + 2 < len(symbols)) & ~first[nxt], self.pairs(n, symbols[nxt]), _NO_PAIR)
        found[check] = np.minimum(left, right) >> self.bits <= rank[check]
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        starts = np.zeros(len(points), bool)
        starts[np.append(0, ends[:-1])] = True
        out = self.merge(self.of_char[points], starts)
        kept = out >= 0
        ids, points = out[kept], points[kept]
        # A character without a piece becomes its bytes.
        bare = ids >= self.n_pieces
        width = np.where(bare, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), 1)
        raw = points[bare].tobytes().decode("utf-32-le").encode()
        ids, is_byte = np.repeat(ids, width), np.repeat(bare, width)
        ids[is_byte] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        tokens = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(kept)])[ends]]
        blob, edges = ids.astype("<i4").tobytes(), [0, *(4 * tokens).tolist()]
        return [blob[i:j] for i, j in zip(edges, edges[1:])]

    def words(self, text: str) -> list[str]:
        """A text in words, each with the spaces before it: no piece reaches over their borders."""
        if not self.apart:
            return [text]
        if 2 * SPACE in text:
            return _WORD.findall(text)
        words = text.replace(SPACE, " " + SPACE).split(" ")  # the same, only faster
        return words if words[0] else words[1:]

    def encode(self, texts: Iterator[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        out: list[list[bytes]] = []
        held, chars = [], 0

        def flush() -> None:
            known = self.remembered
            new = list(set().union(*(words for _, words in held)) - known.keys())
            self.remembered_chars += sum(map(len, new))
            if new and (len(known) + len(new) > REMEMBERED or self.remembered_chars > REMEMBERED_CHARS):
                known.clear()
                new = list(set().union(*(words for _, words in held)))
                self.remembered_chars = sum(map(len, new))
            if new:
                known.update(zip(new, self.encode_words(new)))
            for row, words in held:
                out[row].append(b"".join(map(known.__getitem__, words)))
            held.clear()

        for text in texts:
            out.append([])
            text, at = self.library.normalize(text), 0
            while at < len(text):
                cut = _WORD_START.search(text, at + PART) if self.apart else None
                end = cut.start() if cut else len(text)
                part = text[at:end]
                held.append((len(out) - 1, self.words(part)))
                chars, at = chars + len(part), end
                if chars >= PART:
                    flush()
                    chars = 0
        flush()
        return [b"".join(parts) for parts in out]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The tables of a model file's content; built once in each Python worker."""
    return Vocabulary(model)


@lru_cache(maxsize=2)
def surfaces(model: bytes) -> Surfaces:
    return Surfaces(model)


def _content(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, model_at: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its column ``text`` as column ``out`` (``array<int>``, replaced if it is there).

    ``model_at`` names a SentencePiece BPE model with byte fallback, read once where the job is started.  No begin
    or end ids are added.  A null or empty text has no ids.  Every row is encoded on its own, so repeated rows get
    equal ids; other columns stay as they are.
    """
    model = _content(model_at)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (batch[i:i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            rows = vocabulary(model).encode(t.as_py() for t in part)
            edges = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    # Marked so that the optimizer never repeats it for each use of the ids.
    return T.to_python(docs).withColumn(out, ids.asNondeterministic()(T.whole(F.col(text))))


def decode(docs: DataFrame, model_at: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that its column ``ids`` stands for as column ``out``.

    Null or no ids give an empty text.  Ids of control pieces have no text; the unknown one has the library's mark.
    """
    model = _content(model_at)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (batch[i:i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            values, edges = part.values.to_numpy(zero_copy_only=False), part.offsets.to_numpy()
            yield pa.array([surfaces(model).decode(values[i:j]) for i, j in zip(edges, edges[1:])], pa.string())

    given = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    return docs.withColumn(out, texts.asNondeterministic()(given))


def model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number and checksum of every stored document's ids, and a checksum of the text they decode to."""
    at = model_file()
    docs = decode(encode(T.read(spark, base, "documents").select("doc_id", "text"), at), at)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
