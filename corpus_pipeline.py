"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
it kept.  ``run`` writes every stage's result under the shared checkpoint folder and
reads it back for the next, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.byte_bpe import decode_tokens, encode_texts
from courierflow.llm.decontamination import remove_benchmark_passages
from courierflow.llm.language import UNDETERMINED, fit_languages, predict_language
from courierflow.llm.ngram_join import similar_document_groups
from courierflow.llm.personal_data import mask_personal_data
from courierflow.session import checkpoint_root, job_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language.

    Where no document is labelled, none can be told apart, and every text with a letter stays.
    """
    checkpoint_root(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = similar_document_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _counted(remove_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders where personal data stood."""
    return _counted(mask_personal_data(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as token ids, with the text decoded from them."""
    coded = decode_tokens(encode_texts(docs))
    return coded.select("doc_id", "lang", "source", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens",
                        F.col("decoded").cast("string").alias("text"))


def _counted(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_identifiers),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
