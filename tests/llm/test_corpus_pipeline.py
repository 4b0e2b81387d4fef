"""The pipeline's stages on small invented tables whose ids are null or occur more than once."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(6)
GOOD, OTHER, BAD, ITEM = (" ".join(RNG.choices(words.split(), k=60)) for words in ("the river was calm and wide", "a small town on its hill", "$$$ BUY!! ### NOW!!", "q w e r t y u i o p"))


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(i, i % 2) for i in range(100, 180)]
    words = {1: "the river was calm and wide a small town on its hill q w e r t y u i o p".split(), 0: "$$$ BUY!! ### NOW!!".split()}
    texts = [(i, " ".join(RNG.choices(words[q], k=60)), "en", "c", 1) for i, q in labels]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts


def ids_and_texts(rows):
    return sorted(((r[0], r[1]) for r in rows if (r[0] or 0) < 100), key=str)


def test_stages_with_null_and_repeated_ids(spark, tables):
    folder, labelled = tables
    rows = [(None, GOOD, None, None, None), (1, OTHER, "en", "a", 1), (1, OTHER, "en", "a", 1), (1, BAD, "en", "a", 1), (None, BAD, "en", "b", 1), (2, ITEM, "en", "b", 1), (None, ITEM, "en", "b", 1)]
    docs = spark.createDataFrame(rows + labelled, SCHEMA)
    few = spark.createDataFrame(rows, SCHEMA)
    assert ids_and_texts(corpus_pipeline.mix_sources(spark, few, folder).collect()) == ids_and_texts(rows)
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder).collect()
    assert ids_and_texts(kept) == ids_and_texts([r for r in rows if r[1] != BAD])
    kept = corpus_pipeline.keep_one_of_similar(spark, few, folder).collect()
    assert ids_and_texts(kept) == ids_and_texts([rows[0], rows[1], rows[3], rows[5]])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, few, folder).collect()
    assert ids_and_texts(kept) == ids_and_texts([r for r in rows if r[1] != ITEM])
    assert len(corpus_pipeline.cut_shards(spark, few, folder).collect()) == len(rows)
