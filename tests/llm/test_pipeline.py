import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, words

# Made-up labelled texts: running words are good, rows of symbols bad.
GOOD = [(k, " ".join(words(k, 80)), "ab"[k % 2]) for k in range(40)]
BAD = [(100 + k, " ".join(f"$%{k * j % 7}#|" for j in range(80)), "a") for k in range(40)]
ODD = [(200 + k, text, None) for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", "b"), (3, GOOD[3][1], "b")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, 0) for i, *_ in GOOD] + [(i, 0, 0) for i, *_ in BAD] + [(999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name, stage):
    docs = documents(spark, GOOD + BAD + ODD)
    kept = stage(spark, docs, folder)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert last or kept.columns == docs.columns
    assert {i for i, *_ in GOOD} <= {r.doc_id for r in kept.collect()}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_decide_as_stated(spark, folder):
    docs = documents(spark, GOOD + BAD + ODD)
    good = {r.doc_id for r in corpus_pipeline.drop_poor_text(spark, docs, folder).collect()}
    assert not good & {i for i, *_ in BAD}
    distinct = corpus_pipeline.drop_exact_copies(spark, docs, folder).collect()
    assert len(distinct) == len({r[1] or "" for r in GOOD + BAD + ODD})
    near = documents(spark, [(1, " ".join(words(1, 99))), (2, " ".join([*words(1, 99), "end"])), (3, None), (4, "")])
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, near, folder).collect()} == {1, 3, 4}
    mixed = {r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, folder).collect()}
    assert not mixed & {200, 201, 202}
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).where("piece = 0")
    assert packed.count() == len(GOOD + BAD + ODD)
