"""Jobs that run each operator on the tables in a data directory, with production settings.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``embeddings (vec_id, embedding)`` and ``conversations (conv_id, turn, role, text)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from reelkin.llm.jaccard import jaccard_components
from reelkin.llm.language import fit_language_model
from reelkin.llm.licenses import scan_licenses
from reelkin.llm.mixing import cyclic_weights, mix_sources, word_count
from reelkin.llm.packing import tokenize_into_pieces, pack_pieces
from reelkin.llm.quality import resample_like_labelled
from reelkin.llm.rows import in_fold
from reelkin.llm.top_k import quantize, top_k
from reelkin.llm.toxicity import fit_toxicity

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)``, with 1 of 5 folds held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top 5 matches of every 50th embedding.

    Components are quantized to steps of 1/256, so that scores and ties are exact.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(queries, vectors, 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, held_out, lang_pred, score)``, with 1 of 4 folds held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mix usage: ``(doc_id, size, source_size, target, taken, source)``."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(doc_sizes, cyclic_weights(docs, SOURCE_WEIGHTS), size=col("size"))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in 2048-token sequences, with a checksum replacing its ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target and ``keep`` flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_like_labelled(docs, labels).decisions()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the licenses detected in its text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` at 85% 4-word shingle similarity."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
