"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input columns. Empty input produces empty output, and a null in lang, source
or any extra column never causes a document to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import jobs
from duebook.llm.jaccard import remove_near_duplicates
from duebook.llm.language import fit_language_model, with_language
from duebook.llm.mixing import (
    assign_cyclic_weights,
    compute_mix,
    explode_copies,
    with_size_and_quality,
)
from duebook.llm.packing import pack
from duebook.llm.quality import fit_quality_model, text_statistics
from duebook.llm.shingles import Similarity
from duebook.llm.tokens import tokenize_documents
from duebook.sources.workspace import new_folder_path

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE = Similarity(width=5, threshold=0.8)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score, treating null text as empty.

    The classifier is trained on the labelled documents in ``sf_dir``. Without labels, all rows pass.
    """
    statistics = text_statistics("text")
    training_docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    labels = jobs.read_corpus_table(spark, sf_dir, "labels")
    model = fit_quality_model(
        training_docs.select("doc_id", statistics.alias("statistics")), labels
    )
    return docs.filter(model.score(statistics) >= jobs.MIN_QUALITY_SCORE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language probability below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the input's ``lang`` column. Without labels, all documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    scored_df = with_language(_with_document_struct(docs, "text"), model)
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words are never clustered."""
    return remove_near_duplicates(docs, NEAR_DUPLICATE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    scored_df = with_size_and_quality(
        _with_document_struct(docs, "doc_id", "source", "text")
    )
    mixed_df = compute_mix(
        scored_df, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE)
    )
    return explode_copies(mixed_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, treating null text as empty, and pack them into 2048-token sequences.

    Returns one row per chunk with its token ids. Use ``packing.sequences`` to concatenate them.
    """
    chunks_df = tokenize_documents(docs, jobs.default_tokenizer_file())
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each output as Parquet to the shared workspace."""
    output_dir = new_folder_path(spark)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and a ``document`` struct that protects the row from overwrites."""
    return docs.select(F.struct("*").alias("document"), *input_cols)
