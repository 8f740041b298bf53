"""The stages in a row: columns kept, decisions in effect, odd rows survived."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, in_a_known_language, run


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stages(request, spark, data_root, tmp_path_factory):
    tables = f"{data_root}/{request.param}"
    out, path = [spark.read.parquet(f"{tables}/documents.parquet")], tmp_path_factory.mktemp("stages")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, out[-1], tables).write.parquet(f"{path}/{number}")
        out.append(spark.read.parquet(f"{path}/{number}"))
    return out


def test_every_stage_takes_effect(stages):
    docs, known, single, clean, mixed, encoded = stages
    assert all(s.columns == docs.columns for s in (known, single, clean, mixed))
    assert 0.9 * docs.count() <= known.count() <= docs.count()
    assert known.where("text is null").isEmpty()
    assert single.count() == single.select("text").distinct().count() < known.count()
    assert clean.count() == single.count() and clean.where("text like '%[EMAIL]%'").count() == single.where("text like '%@%.%'").count()
    assert set(mixed.distinct().collect()) <= set(clean.collect())
    assert encoded.count() == mixed.count() and encoded.where("not round_trip").isEmpty()


def test_documents_without_any_label_stay(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = in_a_known_language(spark, docs, tables)
    assert kept.columns == docs.columns
    assert kept.count() == sum(any(c.isalpha() for c in r["text"] or "") for r in docs.collect()) > 0


def test_any_extra_column_is_carried_along(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60).withColumns({
        "spans_email": F.lit("x"), "maps": F.array(F.create_map(F.lit("a"), "doc_id")), "within": F.struct(F.create_map(F.lit("a"), "doc_id").alias("m"))})
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns and out.where("maps[0]['a'] = doc_id AND within.m['a'] = doc_id").count() > 20


def test_whole_run_without_rows(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
