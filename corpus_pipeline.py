"""Turn a table of raw documents into packed training sequences.

``STAGES`` names the steps in order. Each step takes the session, the documents
that the one before it kept, and the folder of the source tables; all but the
last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from gaugeflow.llm.line_dedup import drop_repeated_lines
from gaugeflow.llm.queries import tokenizer_file
from gaugeflow.llm.simhash import near_duplicate_documents
from gaugeflow.llm.token_packing import pack_documents
from gaugeflow.workspace import checkpoint_folder

#: How far the probability of the best language must lie from a blind guess (0) to certainty (1),
#: whatever the number of languages. A document below that is no prose of a known language.
MIN_LANGUAGE_CERTAINTY = 1 / 15


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit no language the labels name.

    Without any labels, or with a single one, all documents that have a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = 1 / len(model.languages)
    least = guess + (1 - guess) * MIN_LANGUAGE_CERTAINTY - 1e-9
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    known = predict_language(row, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
    return known.select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first of all lines that are equal or nearly so; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that share an id, or have none, stay once for each different text.
    """
    found = near_duplicate_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    kept = docs.select(F.struct(*docs.columns).alias("row")).join(first, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    repeated = kept.where("n > 1").select("row.*").dropDuplicates(["doc_id", "text"])
    return kept.where("n = 1").select("row.*").unionByName(repeated)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into full windows with an even mixture of sources."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
