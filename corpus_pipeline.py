"""From raw documents to training sequences: five stages, each written out before the next one reads it.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrank.llm.frames import column, free_name
from kinrank.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from kinrank.llm.mixing import mix_sources, word_count
from kinrank.llm.piece_encoding import encode_documents, load_pieces
from kinrank.llm.sanitize import find_personal_data, masked
from kinrank.llm.simhash import keep_one_of_each
from kinrank.session import scratch_path


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is in one of the collection's languages; texts without letters go.

    If no language can be learned, as in a collection without labels, every
    document that has a letter stays.
    """
    labeller = fit_languages(docs)
    if labeller is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = predict_languages(docs, labeller, docs.columns, names=names)
    return found.where(column(names[0]) != UNDETERMINED).drop(*names)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies. All texts without words, null ones included, are one group."""
    return keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it masked in their texts; null texts stay null."""
    spans = free_name(docs, "spans")
    clean = find_personal_data(docs, spans).withColumn("text", masked(F.col("text"), column(spans))).drop(spans)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them, so that every source comes near its target share; null texts and others without words go."""
    mix = free_name(docs, "mix")
    mixed, _ = mix_sources(docs, F.array("source"), word_count(F.col("text")), into=mix)
    again = free_name(mixed, "again")
    return mixed.withColumn(again, F.explode(F.array_repeat(F.lit(1), column(mix)["times"].cast("int")))).drop(mix, again)


def as_piece_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of every document, with its id, language and source; a null text has none."""
    return encode_documents(docs, load_pieces(), ["doc_id", "lang", "source"])


STAGES = [
    ("language ID", in_a_known_language),
    ("SimHash near-dedup", without_near_copies),
    ("PII", without_personal_data),
    ("mixing sources to target weights", mixed_by_source),
    ("SentencePiece encoding and decoding", as_piece_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``tables``; what each stage keeps lies in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
