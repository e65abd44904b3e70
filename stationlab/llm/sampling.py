"""Bounded, repeatable samples of labelled texts for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(
    documents: DataFrame, labels: DataFrame, rows: int, max_chars: int = 60_000
) -> pd.DataFrame:
    """At most ``rows`` label rows with their documents' texts, on the driver.

    ``labels`` has doc_id and label columns without nulls. Its rows are taken in the order of
    a hash of the id, so the sample is random, bounded and the same on every run. Texts of
    over ``max_chars`` characters are left out of the fit (never out of the scoring), which
    bounds the sample's bytes.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id", F.lit(1)), *labels.columns).limit(rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    drawn = texts.join(F.broadcast(chosen), "doc_id").limit(2 * rows)
    return drawn.toPandas().sort_values(["doc_id", "text"], ignore_index=True)
