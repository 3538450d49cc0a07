"""Bounded samples of labelled texts, for models that are fitted in one process."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, texts: int, chars: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts of up to ``chars`` characters and their labels (0 or 1), at most ``texts`` of each label.

    Ids are drawn by hash from narrow columns; only the drawn texts are then moved.
    Ids that are null or labelled both ways are left out, as are null and empty texts.
    Of several texts with one id, the first in order is taken.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .drop("other")
    )
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text").between(1, chars))
    present = usable.select("id").distinct().join(known, "id")
    drawn = [row for label in (0, 1) for row in present.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(texts).collect()]
    chosen = docs.sparkSession.createDataFrame(drawn, present.schema)
    rows = usable.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id").collect()
    return [row["text"] for row in rows], np.array([row["label"] for row in rows], np.int64)
