"""The stages of the corpus pipeline on small tables with odd rows, all made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visage.llm.language import UNKNOWN, identify, train

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
STAGES = dict(corpus_pipeline.STAGES)
EN = "the house on the hill was old and the people of the town knew its story well"
DE = "das alte haus auf dem berg war leer und die leute in der stadt kannten seine geschichte"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def texts(found):
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


@pytest.mark.parametrize("name", ["language", "near_duplicates", "decontamination", "secrets"])
def test_stages_keep_columns_and_take_empty_tables(spark, test_data_dir, name):
    docs = documents(spark, [(1, EN, "en"), (2, DE, "de"), (None, None, None)])
    tables = f"{test_data_dir}/sf0.001"
    assert STAGES[name](spark, docs, tables).schema.names == docs.schema.names
    assert STAGES[name](spark, docs.limit(0), tables).count() == 0


def test_language_stage(spark):
    rows = [(1, EN, "en"), (2, DE, "de"), (3, EN[:40], None), (3, DE[9:], None), (4, "½ ² ① 12 _", "en"), (5, None, "en"), (None, EN, "de"), (1, EN, "en")]
    found = STAGES["language"](spark, documents(spark, rows), "")
    langs = {(r["text"], r["lang"]) for r in found.collect()}
    assert found.count() == 6 and (EN[:40], "en") in langs and (DE[9:], "de") in langs
    assert {lang for text, lang in langs if text == EN} == {"en"}  # a wrong label is put right
    unlabelled = documents(spark, [(1, EN, None), (2, "12", None)])
    assert texts(STAGES["language"](spark, unlabelled, "")) == [(1, EN)]


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [(1, EN, "en"), (2, DE, "de")])
    odd = documents(spark, [(3, "½ ² ①", None), (4, "٣ 4", None), (5, "é", None)])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(odd, train(docs)).collect()}
    assert found[3] == found[4] == (UNKNOWN, 0.0) and found[5][0] != UNKNOWN


def test_one_document_of_each_group_stays(spark):
    rows = [(1, EN, "en"), (2, EN, "en"), (3, DE, "de"), (3, DE, "de"), (None, DE, "de"), (None, None, None), (None, None, None), (7, "other words", "en")]
    found = texts(STAGES["near_duplicates"](spark, documents(spark, rows), ""))
    assert sorted(str(text) for _, text in found) == sorted([EN, DE, "None", "other words"])


def test_packing_covers_all_documents(spark):
    docs = documents(spark, [(1, EN, "en"), (2, None, "en"), (3, "", None), (4, DE * 300, "de")])
    pieces = STAGES["packing"](spark, docs, "")
    lengths = {r["doc_id"]: (r["n"], r["tokens"]) for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()}
    assert set(lengths) == {1, 2, 3, 4} and all(n == tokens for n, tokens in lengths.values())
    assert STAGES["packing"](spark, docs.limit(0), "").count() == 0
