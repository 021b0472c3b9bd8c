"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.embedding_dedup import with_embedding_groups
from duebook.llm.extraction import with_main_text
from duebook.llm.jaccard import find_near_duplicate_groups
from duebook.llm.language import fit_language_model, with_language
from duebook.llm.mixing import assign_cyclic_weights, compute_mix, with_size_and_quality
from duebook.llm.neighbours import nearest_neighbours
from duebook.llm.packing import pack
from duebook.llm.quality import fit_quality_model, text_statistics
from duebook.llm.shingles import Similarity
from duebook.llm.tokens import tokenize_documents
from duebook.sources.tables import table_path
from duebook.sources.workspace import materialize

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the production tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id, as a string, maps to ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to a corpus-sized mix of at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    doc_stats = materialize(with_size_and_quality(docs).drop("text"))
    return compute_mix(
        doc_stats, assign_cyclic_weights(doc_stats, SOURCE_WEIGHT_CYCLE)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a fifth of the labels held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return features.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return with_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_documents(docs, tokenizer_file or default_tokenizer_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.9 and flag one per group to keep."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return with_embedding_groups(embeddings).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, Similarity(width=4, threshold=0.85))
