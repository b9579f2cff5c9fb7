"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

A text splits into words that no piece can cross. All new words of a batch are
encoded together: their characters lie in one flat array of symbols, every
round finds the best-ranked adjacent pair of each word, merges its places in
all words at once and compacts the array, until no word has a pair left. A
round stops short in a word where a merge makes a pair that comes before the
places to its right. That is the order in which the sentencepiece library
merges, so the ids are the same. Encoded words are remembered, since texts
repeat them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
NO_PAIR = np.iinfo("i8").max
ROWS_AT_ONCE = 256
LONG_WORD = 64  # characters from which a word is split where possible, and merged at many places in a round


class PieceEncoder:
    """Encoder for BPE models with byte fallback and no rewriting of characters."""

    def __init__(self, model: bytes, known_characters: int = 1_000_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        kinds = {p.type for p in spec.pieces}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or spec.trainer_spec.treat_whitespace_as_suffix or kinds & {USER_DEFINED, UNUSED}):
            raise ValueError("only BPE models with byte fallback, identity normalisation and plain pieces are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.end_id = self.library.eos_id()
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self._number_symbols(ids)
        self._rank_pairs(ids, scores)
        self._split_words(ids)
        self.known_characters, self.held, self.cache = known_characters, 0, {}

    def _number_symbols(self, ids: dict[str, int]) -> None:
        """Symbols are piece ids, then characters that occur only inside pieces, then all other characters."""
        self.symbols = dict(ids)
        top = max(ids.values()) + 1
        for character in sorted(set(chain.from_iterable(ids)) - set(ids)):
            self.symbols[character] = top
            top += 1
        self.other = top
        self.of_character = np.arange(0x110000, dtype="i8") + top
        for text, symbol in self.symbols.items():
            if len(text) == 1:
                self.of_character[ord(text)] = symbol
        self.is_piece = np.zeros(top, bool)
        self.is_piece[list(ids.values())] = True
        self.characters = {s: t for t, s in self.symbols.items() if len(t) == 1}

    def _rank_pairs(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        """For each pair of symbols that makes a piece: its key, the piece, and the rank of its score."""
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.width = self.other + 0x110000
        pairs = sorted(
            (self.symbols[piece[:k]] * self.width + self.symbols[piece[k:]], i, rank[scores[piece]])
            for piece, i in ids.items() for k in range(1, len(piece))
            if piece[:k] in self.symbols and piece[k:] in self.symbols)
        self.pair_key, self.pair_piece, self.pair_rank = np.array(pairs, "i8").reshape(-1, 3).T.copy()

    def _split_words(self, ids: dict[str, int]) -> None:
        """A pattern for stretches that no piece crosses."""
        longer = [p for p in ids if len(p) > 1]
        self.neighbours = np.array(sorted({ord(a) * 0x110000 + ord(b) for p in longer for a, b in zip(p, p[1:])}), "i8")
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            self.words = re.compile(".+", re.DOTALL)
            return
        joining = "".join(map(re.escape, sorted(set(chain.from_iterable(longer)) - {SPACE})))
        self.words = re.compile(f"{SPACE}*[{joining}]+|{SPACE}+|.", re.DOTALL)

    def _split_long(self, word: str) -> list[str]:
        """A long word, cut between characters that stand side by side in no piece."""
        points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype("i8")
        beside = points[:-1] * 0x110000 + points[1:]
        at = np.minimum(np.searchsorted(self.neighbours, beside), len(self.neighbours) - 1)
        cuts = [0, *(np.flatnonzero(self.neighbours[at] != beside) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; ``NO_PAIR`` where the two make no piece."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], NO_PAIR), self.pair_piece[at]

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word."""
        done: list[list[int]] = [[]] * len(words)
        size = np.array([len(w) for w in words], "i8")
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbol, word = self.of_character[points], np.repeat(np.arange(len(words)), size)
        rank, piece = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), "i8")
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside], piece[inside] = self._find_pairs(symbol[inside], symbol[inside + 1])
        while len(symbol):
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            count = np.diff(np.append(start, len(word)))
            best = np.minimum.reduceat(rank, start)
            finished = best == NO_PAIR
            if finished.any():
                stay = np.repeat(~finished, count)
                for k, ids in zip(word[start[finished]].tolist(), self._ids(symbol[~stay], count[finished]), strict=True):
                    done[k] = ids
                symbol, word, rank, piece = symbol[stay], word[stay], rank[stay], piece[stay]
                start, count, best = None, count[~finished], best[~finished]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, count))
            if size.max() < LONG_WORD:  # one place a round is enough for short words
                merged = hits[np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])]
            else:
                merged = self._places_in_order(hits, symbol, word, rank, piece)
            symbol[merged] = piece[merged]
            stay = np.ones(len(symbol), bool)
            stay[merged + 1] = False
            symbol, word, rank, piece = symbol[stay], word[stay], rank[stay], piece[stay]
            merged -= np.arange(len(merged))
            rank[merged] = NO_PAIR
            changed = np.concatenate([merged, merged - 1])
            changed = changed[(changed >= 0) & (changed < len(word) - 1)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], piece[changed] = self._find_pairs(symbol[changed], symbol[changed + 1])
        return done

    def _places_in_order(self, hits: np.ndarray, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray,
                         piece: np.ndarray) -> np.ndarray:
        """Which of the best pairs, at ``hits``, can merge at once with the result of merging them from left to right."""
        if len(hits) == 1:
            return hits
        every = np.arange(len(hits))
        opens = np.concatenate([[True], np.diff(hits) > 1])
        hits = hits[(every - np.maximum.accumulate(np.where(opens, every, 0))) % 2 == 0]  # of overlapping pairs, every other
        first = np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])
        if first.all():
            return hits
        last = len(symbol) - 1
        new, before, after = piece[hits], np.maximum(hits - 1, 0), np.minimum(hits + 2, last)
        left = symbol[before]
        touching = np.flatnonzero(np.diff(hits) == 2) + 1
        left[touching] = new[touching - 1]
        sooner = (self._find_pairs(left, new)[0] <= rank[hits]) & (hits > 0) & (word[before] == word[hits])
        sooner |= (self._find_pairs(new, symbol[after])[0] <= rank[hits]) & (hits + 2 <= last) & (word[after] == word[hits])
        passed = np.cumsum(sooner) - sooner
        return hits[passed == np.maximum.accumulate(np.where(first, passed, 0))]

    def _ids(self, symbols: np.ndarray, count: np.ndarray) -> Iterator[list[int]]:
        """Ids of words of ``count`` symbols each; symbols that are no pieces become the pieces of their UTF-8 bytes."""
        plain = self.is_piece[np.minimum(symbols, self.other - 1)] & (symbols < self.other)
        ends, ids = np.cumsum(count), symbols.tolist()
        for a, b, whole in zip((ends - count).tolist(), ends.tolist(), np.logical_and.reduceat(plain, ends - count).tolist(),
                               strict=True):
            yield ids[a:b] if whole else [i for s in ids[a:b] for i in self._bytes_or_piece(s)]

    def _bytes_or_piece(self, symbol: int) -> list[int]:
        if symbol < self.other and self.is_piece[symbol]:
            return [symbol]
        character = self.characters[symbol] if symbol < self.other else chr(symbol - self.other)
        return [self.bytes[b] for b in character.encode("utf-8", "surrogatepass")]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, closed by the end id; null counts as empty."""
        split = [self.words.findall((self.prefix + t).replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > self.known_characters:
            self.cache.clear()
            self.held = 0
        new = list(set(chain.from_iterable(split)) - self.cache.keys())
        self.held += sum(map(len, new))
        long = {w: self._split_long(w) for w in new if len(w) >= LONG_WORD}
        new = [w for w in new if w not in long] + list(set(chain.from_iterable(long.values()))) if long else new
        for k in range(0, len(new), 100_000):
            self.cache.update(zip(new[k:k + 100_000], self.merge_words(new[k:k + 100_000]), strict=True))
        ids = self.cache.__getitem__
        self.cache.update({w: [*chain.from_iterable(map(ids, parts))] for w, parts in long.items()})
        return [np.array([*chain.from_iterable(map(ids, words)), self.end_id], "i4") for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        return self.library.decode([i.tolist() for i in ids])


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python process and model."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids`` (closed by the end id) and ``decoded``, the text that they decode to.

    ``model_path`` names a sentencepiece model file that the driver can read;
    its content, about half a megabyte, is sent to the executors. Null and
    empty texts have the end id alone; repeated rows and null ids are rows like
    any other. Other columns stay as they are, except columns already named
    ``ids`` or ``decoded``, which are replaced. Rows are passed on a few hundred at a
    time, so a worker holds few ids and texts besides its input.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    others = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")])
    place = [c.lower() for c in others.columns].index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model.value)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                ids = encoder.encode(part.column(place).to_pylist())
                ends = np.append(0, np.cumsum([len(i) for i in ids])).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(encoder.decode(ids), "string")],
                    [*part.schema.names, "ids", "decoded"])

    return others.mapInArrow(encode, StructType([
        *others.schema, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))


def ids_digest(ids: Column) -> Column:
    """Lower-case hex SHA-256 of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
