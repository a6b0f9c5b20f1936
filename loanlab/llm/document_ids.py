"""One id for every document, as operators that join on ``doc_id`` need it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.operators.ordering import checkpoint_frame, positions


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """``docs`` (integer ``doc_id``, ``text``) with one row per document and an id in each.

    Rows with the same id and text are one document delivered several times; one row stays. Rows
    without an id, and further texts under an id in use, are documents of their own and get new ids
    above the largest one. A table whose ids are unique already comes back as it is.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs
    rows = checkpoint_frame(docs.withColumn("_digest", F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit("")))
                            .dropDuplicates(["doc_id", "_digest"]))
    first = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("_digest").alias("_digest"))
    named = rows.join(first, ["doc_id", "_digest"], "left_semi")
    others = positions(rows.join(first, ["doc_id", "_digest"], "left_anti"), [F.col("_digest"), F.col("doc_id")], "_position")
    largest = rows.agg(F.max("doc_id")).first()[0] or 0
    new = (F.col("_position") + largest).cast(docs.schema["doc_id"].dataType)
    return named.select(*docs.columns).unionByName(others.withColumn("doc_id", new).select(*docs.columns))
