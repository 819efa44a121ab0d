"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text is cut into words, each with the spaces before it; no piece of the
vocabulary holds a space after another character, so merges never cross a cut.
New words of a batch are encoded together on flat symbol arrays: every round
finds the best pair of each word, merges its occurrences from the left and
closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.iinfo(np.int32).max
CACHED_WORDS = 400_000
NEW_WORDS = 20_000  # encoded together at most
TEXTS = 200
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A BPE vocabulary as merge tables; symbols past the vocabulary are single characters without a piece."""

    def __init__(self, model_file: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = sp.get_piece_size()
        probe = "".join(sp.id_to_piece(i) for i in sp.encode(" a  b ", out_type=int))
        if probe != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}" or sp.bos_id() < 0 or sp.eos_id() < 0:
            raise ValueError("only models that keep white space, add a leading space and have text marks are supported")
        names = [sp.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in plain):
            raise ValueError("pieces with a space after another character are not supported")
        self.symbols = {names[i]: i for i in plain}
        for i in plain:
            for ch in names[i]:
                self.symbols.setdefault(ch, size + len(self.symbols))
        self.bos, self.eos, self.unknown, self.vocabulary = sp.bos_id(), sp.eos_id(), sp.unk_id(), size
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.uint32)
        scores = np.array([sp.get_score(i) for i in plain])
        rank = np.zeros(size, np.int32)
        rank[plain] = np.unique(-scores, return_inverse=True)[1]
        self.width = max(self.symbols.values()) + 2
        self.of_char = np.full(0x110000, self.width - 1, dtype=np.int32)
        for name, i in self.symbols.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        pairs = {}
        for i in plain:
            for at in range(1, len(names[i])):
                left, right = self.symbols.get(names[i][:at]), self.symbols.get(names[i][at:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = i
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)
        self.rank = rank
        self.texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i)
                      else bytes([int(names[i][3:5], 16)]) if sp.is_byte(i)
                      else names[i].replace(SPACE, " ").encode() for i in range(size)]

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into, or -1."""
        want = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.merged[at], -1)

    def ranks(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(pieces >= 0, self.rank[pieces], NONE)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed unsigned 32-bit ids of each word."""
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        word, origin = np.repeat(np.arange(len(words)), sizes), np.arange(len(symbols))
        pair = np.full(len(symbols), -1, np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self.joined(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            ranks = self.ranks(pair)
            best = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            done = np.repeat(best == NONE, lengths)
            if done.any():
                self._store(out, symbols[done], word[done], origin[done], chars)
                live = ~done
                symbols, word, origin, pair, ranks = (x[live] for x in (symbols, word, origin, pair, ranks))
                best, lengths = best[best != NONE], lengths[best != NONE]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(best, lengths))
            run = np.concatenate(([True], hits[1:] != hits[:-1] + 1))
            hits = hits[(hits - np.maximum.accumulate(np.where(run, hits, 0))) % 2 == 0]
            hits = self._in_order(hits, symbols, word, pair, ranks)
            symbols[hits] = pair[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            near = np.zeros(len(symbols), bool)
            at = hits - np.arange(len(hits))
            symbols, word, origin, pair = (x[keep] for x in (symbols, word, origin, pair))
            near = near[:len(symbols)]
            near[at] = near[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(near)
            last = np.append(word[1:] != word[:-1], True)[changed]
            pair[changed[last]] = -1
            changed = changed[~last]
            pair[changed] = self.joined(symbols[changed], symbols[changed + 1])
        return out

    def _in_order(self, hits, symbols, word, pair, ranks):
        """Keep only a word's first merge where it makes a pair that goes before the word's other merges."""
        several = np.concatenate(([False], word[hits[1:]] == word[hits[:-1]]))
        several[:-1] |= several[1:]
        if not several.any():
            return hits
        some = hits[several]
        new, after, before = pair[some].astype(np.int32), np.minimum(some + 2, len(symbols) - 1), np.maximum(some - 1, 0)
        left = symbols[before].copy()
        chained = np.flatnonzero(np.concatenate(([False], some[1:] == some[:-1] + 2)))
        left[chained] = new[chained - 1]
        better = ((self.ranks(self.joined(new, symbols[after])) < ranks[some]) & (some + 2 < len(symbols))
                  & (word[after] == word[some]))
        better |= (self.ranks(self.joined(left, new)) < ranks[some]) & (some > 0) & (word[before] == word[some])
        careful = np.isin(word[hits], word[some[better]])
        return hits[~careful | np.concatenate(([True], word[hits[1:]] != word[hits[:-1]]))]

    def _store(self, out, symbols, word, origin, chars):
        ids, owner = symbols.astype(np.uint32), word
        odd = np.flatnonzero(symbols >= self.vocabulary)
        if len(odd):
            coded = [self.bytes[np.frombuffer(chr(c).encode(), np.uint8)] for c in chars[origin[odd]].tolist()]
            extra = np.array([len(c) for c in coded])
            repeat = np.ones(len(ids), np.int64)
            repeat[odd] = extra
            owner, odd_rows = np.repeat(word, repeat), np.repeat(symbols >= self.vocabulary, repeat)
            ids = np.repeat(ids, repeat)
            ids[odd_rows] = np.concatenate(coded)
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        packed, ends = ids.astype("<u4").tobytes(), np.append(starts[1:], len(ids))
        for w, a, b in zip(owner[starts].tolist(), (4 * starts).tolist(), (4 * ends).tolist()):
            out[w] = packed[a:b]


class Encoder:
    """Encodes texts, remembering the ids of recent words."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (pieces.bos, pieces.eos))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, with begin and end marks."""
        words = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws if w not in self.known})
        for at in range(0, len(new), NEW_WORDS):
            some = new[at:at + NEW_WORDS]
            self.known.update(zip(some, self.pieces.encode_words(some)))
        return [b"".join([self.begin, *map(self.known.__getitem__, ws), self.end]) for ws in words]


def decode_ids(pieces: Pieces, packed: bytes) -> str:
    """The text of packed ids; a byte that is not part of a character becomes U+FFFD."""
    ids = np.frombuffer(packed, "<u4").tolist()
    text = b"".join(map(pieces.texts.__getitem__, ids))
    if next((i for i in ids if pieces.texts[i]), None) != pieces.unknown:
        text = text.removeprefix(b" ")
    return text.decode("utf-8", "each_byte")


def _some_at_a_time(convert, values: pa.Array, kind: pa.DataType) -> pa.Array:
    """Converts ``TEXTS`` values at a time, so that few of them are Python objects at once, and gives back what earlier batches took."""
    out = pa.concat_arrays([pa.array(convert(values.slice(at, TEXTS)), kind) for at in range(0, max(len(values), 1), TEXTS)])
    pa.default_memory_pool().release_unused()
    return out


def encode(docs: DataFrame, text_col: str = "text", out_col: str = "token_ids", model_file: str | None = None) -> DataFrame:
    """Adds ``out_col``: the ids of each whole text as packed little-endian unsigned 32-bit integers.

    Ids equal those of the sentencepiece library, with begin and end marks and
    without sampling. Null and empty texts have the two marks only. A column
    named ``out_col`` is replaced; others stay.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))
    state = []

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(Encoder(pieces.value))
        return _some_at_a_time(lambda some: state[0](some.to_pylist()), texts, pa.binary())

    return docs.withColumn(out_col, ids(F.col(text_col).cast("string")))


def decode(tokens: DataFrame, ids_col: str = "token_ids", out_col: str = "decoded", model_file: str | None = None) -> DataFrame:
    """Adds ``out_col``: the text of packed ids, as the sentencepiece library decodes them; null stays null."""
    pieces = tokens.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return _some_at_a_time(lambda some: [decode_ids(pieces.value, x.as_py()) if x.is_valid else None for x in some], ids, pa.string())

    return tokens.withColumn(out_col, texts(F.col(ids_col)))
