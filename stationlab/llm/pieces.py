"""Encoding texts into vocabulary pieces with repeatable merge dropout, and decoding them.

Byte-pair merges are applied best first from each word's agenda of candidates. A candidate
is skipped with a given probability, decided by a hash and not by a random state: a hash of
the seed, the text, the word's place in it, and the merge. A word is thus segmented anew
wherever it occurs, yet the same text gets the same pieces under the same seed, on any
machine and after any retry. Every segmentation decodes to the text it came from.

Only the merges of a word without dropout are remembered. Where none of them is skipped,
they are the result; the other occurrences are merged again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.texts import as_bytes, chunks, kept, text_udf
from stationlab.llm.token_counts import BLANK, LITERAL_BLANK, default_vocabulary, pre_tokens

#: Most words whose pieces a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000
#: Bytes of texts encoded together, or a single longer text.
CHUNK = 2_000_000
#: Characters of words merged together; bounds the working arrays.
TOGETHER = 500_000
#: Words of more characters, such as texts in scripts without blanks, have a heap as agenda.
LONG_WORD = 64
_NONE = np.int32(2**31 - 1)


def mixed(x):
    """Spread 32-bit values evenly; for integers or uint32 arrays."""
    x = ((x ^ (x >> 15)) * 0x2C1B3C6D) & 0xFFFFFFFF
    x = ((x ^ (x >> 12)) * 0x297A2D39) & 0xFFFFFFFF
    return x ^ (x >> 15)


def turn(rank, place):
    """A code for the merge into ``rank`` at ``place``; for integers or uint32 arrays."""
    return (rank * 0x1E3779B1 + place * 0x05EBCA6B) & 0xFFFFFFFF


def skipped(key, code, limit: int):
    """Whether the merge of a code is dropped under a key; for integers or uint32 arrays."""
    return mixed(key ^ code) < limit


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Pieces:
    """A byte-pair vocabulary with byte fallback.

    Inside, a piece is known by its rank, the place of its merge in the merge order. A
    character outside the vocabulary is known by -1 less its code point.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = [0] * 256
        self.spelled = [b""] * size
        plain = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.spelled[i] = bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                plain.append((-model.get_score(i), i, piece))
                self.spelled[i] = piece.replace(BLANK, " ").encode()
        plain.sort()
        rank = {piece: r for r, (_, _, piece) in enumerate(plain)}
        self.id_of_rank = np.array([i for _, i, _ in plain], dtype=np.int32)
        self.size = len(plain)
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)
        self.merge_of = merges = {}
        for piece, r in rank.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = r
            for cut in range(1, len(piece)):
                left, right = rank.get(piece[:cut]), rank.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = r
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], dtype=np.int32)
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words: for each its number, ids, and codes of its merges."""
        self.words: dict[str, int] = {}
        self.ids: list[bytes] = []
        self.turns = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of neighbours makes, or _NONE."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        fits = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(fits, self.merged[at], _NONE)

    def merge(
        self, words: list[str], keys: int | np.ndarray, dropout: float, done: list | None = None
    ) -> np.ndarray:
        """Merge words of about one length together; a row of ranks for each, gaps are _NONE.

        A piece stays in the column of its first character, and ``after`` and ``before`` lead
        to its neighbours. ``agenda[w, i]`` is the candidate merge of the piece at i of word w
        with the next one. Each turn takes the best candidate of every word, leftmost first.
        It is skipped for good if the hash of (the word's key, place, piece) falls below
        ``dropout``. The words and codes of the merges made are added to ``done``.
        """
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max()) + 1
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        filled = np.arange(width) < lengths[:, None]
        ranks = np.full(filled.shape, _NONE, dtype=np.int32)
        ranks[filled] = self.symbol[codes]
        agenda = np.full(filled.shape, _NONE, dtype=np.int32)
        joined = np.flatnonzero(filled[:, 1:].ravel())
        joined += joined // (width - 1)
        parts = ranks.ravel()
        agenda.ravel()[joined] = self.merges_of(parts[joined], parts[joined + 1])
        after = np.arange(1, len(parts) + 1, dtype=np.int32)
        before = np.arange(-1, len(parts) - 1, dtype=np.int32)
        limit = int(dropout * 2**32)
        keys = np.broadcast_to(np.asarray(keys, dtype=np.uint32), len(words))
        rows = np.arange(len(words))
        while len(rows):
            todo = agenda.ravel()
            place = agenda.argmin(axis=1)
            at = np.arange(len(rows)) * width + place
            best = todo[at]
            open_ = np.flatnonzero(best != _NONE)
            if 2 * len(open_) <= len(rows):
                rows, agenda = rows[open_], agenda[open_]
                continue
            row, place, at, best = rows[open_], place[open_], at[open_], best[open_]
            todo[at] = _NONE
            if limit or done is not None:
                code = turn(best.astype(np.uint32), place.astype(np.uint32))
            if limit:
                taken = ~skipped(keys[row], code, limit)
                row, place, at, best = row[taken], place[taken], at[taken], best[taken]
                code = code[taken]
            if done is not None:
                done.append((row, code))
            here = row * width + place
            shift = at - here
            gone = after[here]
            following = after[gone]
            parts[here], parts[gone], todo[gone + shift] = best, _NONE, _NONE
            after[here], before[following] = following, here
            right = np.flatnonzero(parts[following] != _NONE)
            todo[at[right]] = self.merges_of(best[right], parts[following[right]])
            left = np.flatnonzero(place > 0)
            previous = before[here[left]]
            todo[previous + shift[left]] = self.merges_of(parts[previous], best[left])
        return ranks

    def merge_long(
        self, word: str, key: int, dropout: float, done: list | None = None
    ) -> np.ndarray:
        """The same merges of one long word, in time that hardly grows faster than its length."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)
        parts: list[int | None] = self.symbol[codes].tolist()
        n, size, merge_of = len(parts), self.size, self.merge_of
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        limit = int(dropout * 2**32)

        def candidate(i: int, j: int) -> tuple[int, int, int, int] | None:
            a, b = parts[i], parts[j]
            made = merge_of.get(a * size + b) if a >= 0 and b >= 0 else None
            return None if made is None else (made, i, a, b)

        agenda = [c for i in range(n - 1) if (c := candidate(i, i + 1))]
        heapify(agenda)
        while agenda:
            made, i, a, b = heappop(agenda)
            j = after[i]
            if j >= n or parts[i] != a or parts[j] != b:
                continue
            code = turn(made, i)
            if limit and skipped(key, code, limit):
                continue
            if done is not None:
                done.append(code)
            parts[i], parts[j] = made, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((i, k), (before[i], i)):
                if left >= 0 and right < n and (c := candidate(left, right)):
                    heappush(agenda, c)
        return np.array([r for r in parts if r is not None], dtype=np.int32)

    def ids_of(
        self, words: list[str], keys: np.ndarray, dropout: float, codes: list | None = None
    ) -> list[bytes]:
        """The ids of each word under its own key, merging words of similar length together.

        The codes of each word's merges are put into ``codes``, a list as long as ``words``.
        """
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(sizes, kind="stable")
        short = int(np.searchsorted(sizes[order], LONG_WORD, "right"))
        for i in order[short:].tolist():
            done = None if codes is None else []
            out[i] = self._with_bytes(self.merge_long(words[i], int(keys[i]), dropout, done))
            if codes is not None:
                codes[i] = np.array(done, dtype=np.uint32)
        start = 0
        while start < short:
            least = int(sizes[order[start]])
            longer = int(np.searchsorted(sizes[order[:short]], least + least // 4, "right"))
            places = order[start : min(longer, start + max(1, TOGETHER // (least + 8)))]
            group = [words[i] for i in places.tolist()]
            done = None if codes is None else []
            ranks = self.merge(group, keys[places], dropout, done)
            used = ranks != _NONE
            flat = ranks[used]
            ids = self.id_of_rank[np.maximum(flat, 0)]
            ends = np.cumsum(used.sum(axis=1)).tolist()
            unknown = np.add.reduceat(flat < 0, [0, *ends[:-1]]).tolist()
            data, a = ids.tobytes(), 0
            for i, b, strange in zip(places.tolist(), ends, unknown, strict=True):
                out[i] = self._with_bytes(flat[a:b]) if strange else data[4 * a : 4 * b]
                a = b
            if codes is not None:
                none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)
                row, code = map(np.concatenate, zip(none, *done, strict=True))
                cuts = np.cumsum(np.bincount(row, minlength=len(group)))[:-1]
                parts = np.split(code[np.argsort(row, kind="stable")], cuts)
                for i, part in zip(places.tolist(), parts, strict=True):
                    codes[i] = part
            start += len(group)
        return out

    def learn(self, words: list[str]) -> None:
        """Remember the ids and merges of new words without dropout."""
        if not words:
            return
        codes = [None] * len(words)
        self.ids += self.ids_of(words, np.zeros(len(words), dtype=np.uint32), 0.0, codes)
        self.words.update(zip(words, range(len(self.words), len(self.ids)), strict=True))
        self.turns = np.concatenate([self.turns, *codes])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(c) for c in codes]))

    def _with_bytes(self, ranks: np.ndarray) -> bytes:
        out = []
        for r in ranks.tolist():
            if r >= 0:
                out.append(int(self.id_of_rank[r]))
            else:
                char = chr(-1 - r)
                char = BLANK if char == LITERAL_BLANK else char
                out += [self.byte_ids[b] for b in char.encode()]
        return np.array(out, dtype=np.int32).tobytes()

    def encode(self, texts: list[str], seed: int = 0, dropout: float = 0.0) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        data = as_bytes(texts)
        out = []
        for part in chunks(data, CHUNK):
            out += self._encode(texts[part], [crc32(d, seed) for d in data[part]], dropout)
        return out

    def _encode(self, texts: list[str], keys: list[int], dropout: float) -> list[np.ndarray]:
        split = [pre_tokens(t) for t in texts]
        if len(self.words) > REMEMBERED:
            self.forget()
        self.learn(list(set().union(*split).difference(self.words)))
        words = list(chain.from_iterable(split))
        known = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
        ids = list(map(self.ids.__getitem__, known.tolist()))
        counts = np.array([len(w) for w in split], dtype=np.int64)
        ends = np.cumsum(counts)
        limit = int(dropout * 2**32)
        if limit:
            places = runs(np.zeros(len(counts), dtype=np.int64), counts).astype(np.uint32)
            own = mixed(np.repeat(np.array(keys, dtype=np.uint32), counts) + places * 0x9E3779B1)
            starts = self.ends[known]
            lengths = self.ends[known + 1] - starts
            hit = skipped(np.repeat(own, lengths), self.turns[runs(starts, lengths)], limit)
            again = np.unique(np.searchsorted(np.cumsum(lengths), np.flatnonzero(hit), "right"))
            chosen = again.tolist()
            varied = self.ids_of([words[i] for i in chosen], own[again], dropout)
            for i, code in zip(chosen, varied, strict=True):
                ids[i] = code
        return [
            np.frombuffer(b"".join(ids[b - n : b]), dtype=np.int32)
            for n, b in zip(counts.tolist(), ends.tolist(), strict=True)
        ]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids were made from."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode()


def _pieces(path: str) -> Pieces:
    return kept(("pieces", path), lambda: Pieces(path))


def encode_pieces(dropout: float = 0.1, seed: int = 0, vocabulary: str | None = None):
    """A column function of a text: ``ids``, their number ``n_tokens``, and ``lossless``.

    Merges are skipped by a hash of the seed, the text and the word's place. ``lossless`` says that decoding the ids gave back the very text. A null text
    is encoded as the empty one: no ids, lossless.
    """
    path = vocabulary or default_vocabulary()

    @text_udf("ids array<int>, n_tokens int, lossless boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(path)
        for batch in batches:
            texts = [t or "" for t in batch]
            ids = pieces.encode(texts, seed, dropout)
            yield pd.DataFrame(
                {
                    "ids": ids,
                    "n_tokens": [len(a) for a in ids],
                    "lossless": [
                        pieces.decode(a.tolist()) == t for a, t in zip(ids, texts, strict=True)
                    ],
                }
            )

    return encode


def decode_pieces(vocabulary: str | None = None):
    """A column function: the text that an array of ids stands for; null for a null array."""
    path = vocabulary or default_vocabulary()

    @text_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _pieces(path)
        for arrays in batches:
            yield pd.Series([None if a is None else pieces.decode(a.tolist()) for a in arrays])

    return decode


def encoded_documents(documents: DataFrame, dropout: float = 0.1) -> DataFrame:
    """Each document's id with its piece ids, their number, and whether they decode to its text."""
    coded = documents.select("doc_id", encode_pieces(dropout)("text").alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", "coded.lossless", "coded.ids")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with one merge in ten skipped."""
    return encoded_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
