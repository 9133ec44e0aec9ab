"""The operators applied to the tables of a data folder, one function per job.

Each function takes ``(spark, data_dir)`` and returns one row per row of its table,
with digests in place of long results, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.llm.byte_bpe import decode_tokens, encode_texts
from courierflow.llm.decontamination import find_contamination
from courierflow.llm.language import fit_languages, predict_language
from courierflow.llm.ngram_join import similar_document_groups
from courierflow.llm.personal_data import KINDS, find_personal_data
from courierflow.llm.repeated_passages import remove_repeated_passages
from courierflow.llm.shuffle_shards import assign_shards
from courierflow.llm.site_templates import extract_main_text
from courierflow.llm.vector_index import similar_vectors
from courierflow.session import checkpoint_root, table_path

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in how many items' passages."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between texts that share three quarters of their word shingles."""
    return similar_document_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document; counts and digest are of plainly written data."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("bigint").alias("n_disguised"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of the documents into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    coded = decode_tokens(encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text")))
    return coded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from fitting: a third of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the long passages that an earlier one holds."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
