"""Results over the delivered tables: each function takes ``(spark, data_dir)``.

The operators of this package do the work with their default parameters; these
functions choose the rows and reduce texts, spans and ids to digests that can
be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.collocations import mine_collocations
from gaugeflow.llm.cover_tree_search import top_inner_products
from gaugeflow.llm.embedding_dedup import near_duplicate_vectors
from gaugeflow.llm.language_id import fit_language_model, predict_language
from gaugeflow.llm.line_dedup import drop_repeated_lines
from gaugeflow.llm.piece_encoding import decode_pieces, encode_pieces
from gaugeflow.llm.sharding import assign_shards, rendezvous_shard
from gaugeflow.llm.simhash import fingerprint_hex, near_duplicate_documents
from gaugeflow.llm.token_packing import pack_documents
from gaugeflow.llm.url_filter import UrlRule, judge_urls
from gaugeflow.sources.tables import read_source

SHARDS = 24
URL_RULES = (
    UrlRule("org", "/", True),
    UrlRule("example.org", "/es/", False),
    UrlRule("example.org", "/en/1", False),
    UrlRule("com", "/fr/", True),
    UrlRule("com", "/de/", False),
)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, else in the one that ``TOKENIZER_DIR`` names.

    It is read where the job starts and travels to the tasks, which need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products, over all embeddings, of every hundredth one, in units of 1/1024."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_source(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    found = top_inner_products(rows.where("vec_id % 100 = 0"), rows)
    return found.withColumn("score", F.col("score").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed."""
    return judge_urls(read_source(spark, data_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_source(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = assign_shards(docs, "doc_id", [1.0] * SHARDS, ["size", "text_crc32"])
    grown = rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(read_source(spark, data_dir, "documents"), model)
    covered = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes")
    decoded = decode_pieces(encoded.select("doc_id", "ids", covered), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes",
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    found = near_duplicate_documents(read_source(spark, data_dir, "documents"))
    return found.select("doc_id", fingerprint_hex("fingerprint").alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the lines that repeat an earlier one exactly or nearly."""
    return drop_repeated_lines(read_source(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in windows of 2,048 tokens."""
    pieces = pack_documents(read_source(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the fit."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, among those with its label."""
    return near_duplicate_vectors(read_source(spark, data_dir, "embeddings"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_collocations(read_source(spark, data_dir, "documents"))
