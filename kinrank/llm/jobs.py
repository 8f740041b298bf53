"""Jobs over a folder of tables: each takes ``(spark, tables)`` and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinrank.llm.embedding_dedup import near_vectors
from kinrank.llm.language_id import fit_languages, held_out, predict_languages
from kinrank.llm.licences import find_licences
from kinrank.llm.mixing import source_mix
from kinrank.llm.passage_dedup import without_repeats
from kinrank.llm.piece_encoding import encode_documents, load_pieces
from kinrank.llm.quality import fit_quality, judge_quality
from kinrank.llm.sanitize import span_report
from kinrank.llm.resampling import resample
from kinrank.llm.simhash import near_duplicates
from kinrank.llm.token_counts import count_tokens
from kinrank.llm.url_filter import judge_urls
from kinrank.session import scratch_path


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to fetch or keep, judged by their address alone."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like prose and are worth training on."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with the documents that the network never saw marked as held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return predict_languages(docs, fit_languages(docs), ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data, and which words give it away."""
    return span_report(spark.read.parquet(f"{tables}/documents.parquet"))


def mix_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How often a training mix takes each document, so that sources reach their target shares."""
    return source_mix(spark.read.parquet(f"{tables}/documents.parquet"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The piece ids of every document, ready for training, each checked by decoding it again."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), load_pieces(), ["doc_id"])


def embedding_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors that point almost the same way, with the one of each group to keep."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, with the text that is left of them."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents carry which licence notice, and where."""
    return find_licences(spark.read.parquet(f"{tables}/documents.parquet"))


def token_counts(spark: SparkSession, tables: str, model_file: str | None = None, counts_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, and which ones exceed a context of 1,024 tokens.

    By default with ``byte_bpe_50k.json`` of the folder that TOKENIZER_DIR names, and
    with a table of counts that begins empty. Name a ``counts_dir`` to keep the table.
    """
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"),
                        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        counts_dir or scratch_path(spark, "token-counts"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark texts."""
    return resample(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")))
