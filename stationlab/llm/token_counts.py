"""Token counts of texts under a unigram vocabulary.

A text is cut into pre-tokens (a word with the blanks before it). The best segmentation of
a pre-token is found by dynamic programming over its prefixes. Distinct pre-tokens are
walked as a trie, branch by branch: prefixes that several share are scored once, and each
pre-token's count is stored where it ends.

A vocabulary file lists pieces from frequent to rare and holds no probabilities of a
unigram model, so a piece at rank r gets the Zipf probability proportional to 1 / r.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.texts import text_udf

BLANK = "▁"
#: Stands for the character BLANK itself in a text; a lone surrogate, so no text holds it.
LITERAL_BLANK = "\udc81"
#: A line break, or blanks with the word after them, or blanks alone.
PRE_TOKEN = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")

#: Most pre-tokens a task remembers; beyond that it starts afresh, with the same results.
REMEMBERED = 1_500_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pre_tokens(text: str) -> list[str]:
    """The text, led by a blank, in parts that no piece reaches across; none if it is empty."""
    marked = text.replace(BLANK, LITERAL_BLANK).replace(" ", BLANK)
    return PRE_TOKEN.findall(BLANK + marked) if text else []


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file, by its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranked = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(ranked, 1)}


class PrefixTrie:
    """Best unigram segmentations of many pre-tokens, sharing the work on equal prefixes.

    A character that no piece covers costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def insert(self, words: Iterable[str]) -> None:
        """Store the token count of each word.

        In sorted order the words are a depth-first walk of their trie, so only the branch
        from the root to the current word is held: per node, the best score of its prefix
        and the number of tokens in it.
        """
        get, longest, counts = self.scores.get, self.longest, self.counts
        best, tokens, branch = [0.0], [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(branch, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, n = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(n)
            counts[word] = tokens[-1]
            branch = word

    def count(self, texts: Iterable[str | None]) -> list[int]:
        out = []
        for text in texts:
            words = pre_tokens(text or "")
            new = set(words).difference(self.counts)
            if new:
                if len(self.counts) > REMEMBERED:
                    self.counts.clear()
                    new = set(words)
                self.insert(new)
            out.append(sum(map(self.counts.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def _trie(path: str) -> PrefixTrie:
    return PrefixTrie(piece_scores(path))


def token_count(vocabulary: str | None = None):
    """A column function: the number of tokens of a text; 0 for a null or empty one."""
    path = vocabulary or default_vocabulary()

    @text_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_trie(path).count(texts), dtype="int64")

    return count


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's id and its number of tokens (repeated rows stay repeated)."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return documents.select("doc_id", token_count()("text").alias("n_tokens"))
