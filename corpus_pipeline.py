"""Prepare a training corpus: from raw documents to a mix of clean, distinct ones.

Every stage takes (spark, docs, data_dir), works on all that the stage before it kept, and
returns a DataFrame. ``docs`` has the columns of the table ``documents``; all stages but the last
return these columns, and the last adds ``copies``, the times each document is trained on. Further columns
pass through, null ids are kept, and an empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.llm.decontamination import drop_contaminated
from lendscope.llm.jaccard_join import keep_one_per_class
from lendscope.llm.mixing import take_mix
from lendscope.llm.quality import REJECT_BELOW, fit_quality, score_quality
from lendscope.llm.secrets import mask_secrets
from lendscope.session import output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the line field, fitted on the table ``labels``, doesn't reject.

    Null and empty texts are judged as one empty line, and repeated rows each. Without labels, or with labels of one
    kind only, all documents stay.
    """
    field = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, field, score="_quality")
    return scored.where(scored["_quality"] >= REJECT_BELOW).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts, that of the least id.

    Null and empty texts are one group, and so are repeated rows, of which one stays.
    """
    return keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the table ``benchmark``.

    Null and empty texts hold none. Of repeated rows all stay or none. Without benchmark texts nothing is dropped.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew; no document goes.

    Null texts stay null with the count they had. Repeated rows are all masked.
    """
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that each source comes near its share of words.

    A null source is a source of its own. Null and empty texts have no words and may be taken or left out.
    Repeated rows come back as one, with their copies added up. A column ``copies`` is replaced.
    """
    return take_mix(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again.

    The folder below the session's output folder is new for each run and holds every stage's result.
    """
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
