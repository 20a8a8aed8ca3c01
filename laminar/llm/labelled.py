"""Bounded samples of labelled documents that the text classifiers are fitted on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.llm.tokens import mix, shingles, slices

# Most documents that one classifier is fitted on, and the longest text among them. Both bound
# what reaches the driver; scoring has no such bounds.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 20_000


def without_copies(rows: pa.Table) -> pa.Table:
    """Rows whose text shares none of four least shingle hashes with the text of an earlier row.

    Near copies share one almost surely, other texts hardly ever; a text copied many times would
    otherwise teach a classifier its own words.
    """
    seen: list[set[int]] = [set() for _ in range(4)]
    keep: list[bool] = []
    for batch in rows.to_batches():
        for part in slices(batch):
            values, bounds = shingles(part.column(part.schema.get_field_index("text")))
            orders = [mix(values + np.uint64(k << 52)) for k in range(4)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                least = [int(order[start:end].min()) if end > start else 0 for order in orders]
                keep.append(not any(x in s for x, s in zip(least, seen, strict=True)))
                for x, s in zip(least, seen, strict=True):
                    s.add(x)
    return rows.filter(pa.array(keep, pa.bool_()))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS
) -> tuple[pa.Array, list]:
    """Texts and labels of up to `most` labelled documents, drawn by the hash of their doc_id.

    `labels` has the columns doc_id and label; rows without a doc_id or label, and those that
    `usable` (a condition on doc_id) excludes, are never drawn. Of repeated doc_ids and of copied
    texts one row is used. The draw depends on the ids only, so reruns agree.
    """
    drawn = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & usable)
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(2 * most)
    )
    rows = (
        docs.select("doc_id", "text")
        .filter(F.length("text").between(1, SAMPLE_CHARS))
        .join(F.broadcast(drawn), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label", "text")
        .limit(most)
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return pa.array([], pa.string()), []
    _, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
    rows = without_copies(rows.take(pa.array(np.sort(first))))
    return rows["text"].combine_chunks(), rows["label"].to_pylist()


def platt(margins: np.ndarray, positive: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Slopes and offset (last) of a logistic curve through 0/1 outcomes, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    n, k = int(positive.sum()), int(len(positive) - positive.sum())
    target = np.where(positive, (n + 1) / (n + 2), 1 / (k + 2))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - target) + 1e-3 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), gradient)
        w -= step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
