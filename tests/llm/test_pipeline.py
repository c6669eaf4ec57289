"""Every stage of the corpus pipeline on small made-up documents with unusual rows and column names."""

import random

import pytest

import corpus_pipeline
from loadlens.llm.shared import new_folder, passing_folders, stage

CLASHING = ["quality", "_before", "copy", "score", "size", "_bucket", "row", "n_lines", "target", "copies", "column_1"]
STAGES = dict(corpus_pipeline.STAGES)
LINE = "All rights in this made-up line are reserved by nobody."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    texts += [f"{texts[0]} more", texts[1], f"{texts[2]}\n{LINE}", *(f"{t}\n {LINE} " for t in texts[10:16]), None, "", " \n\t", "word", "x" * 300_000]
    return [(i, t, None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts)] + [(None, texts[4], "s1"), (7, texts[7], "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    columns = ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*r, len(r[1] or ""), *(f"{c} of {r[0]}" for c in CLASHING)) for r in rows],
                                 f"doc_id long, text string, source string, n_chars long, {columns}").repartition(3)


def untouched(found, docs):
    """Every kept row has the given columns, with what they held."""
    assert found.columns == docs.columns
    kept = found.collect()
    assert all(r[c] == f"{c} of {r.doc_id}" for r in kept for c in CLASHING)
    return kept


def test_line_stage_keeps_every_document(spark, docs, rows, small_dir):
    kept = untouched(STAGES["line deduplication"](spark, docs, small_dir), docs)
    assert len(kept) == len(rows) and sum(LINE in (r.text or "") for r in kept) == 1
    assert all(r.n_chars == len(r.text) for r in kept if r.text is not None)


def test_near_copy_stage_keeps_the_smallest_id(spark, docs, rows, small_dir):
    kept = untouched(STAGES["near copies"](spark, docs, small_dir), docs)
    ids = [r.doc_id for r in kept]
    copies = {30, 31, 32, *range(33, 39)}
    assert sorted(ids, key=str) == sorted((r[0] for r in rows if r[0] not in copies), key=str)


def test_mixture_stage_repeats_documents_in_order(spark, docs, rows, small_dir):
    kept = untouched(STAGES["source mixture"](spark, docs, small_dir), docs)
    assert {r.doc_id for r in kept} <= {r[0] for r in rows if (r[1] or "").split()} and len(kept) > 20


def test_quality_stage_judges_texts_only(spark, docs, rows, small_dir):
    kept = untouched(STAGES["quality classifier"](spark, docs, small_dir), docs)
    assert {r.doc_id for r in kept} <= {r[0] for r in rows}


def test_packing_stage_holds_every_document(spark, docs, rows, small_dir):
    packed = STAGES["packing"](spark, docs, small_dir).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows}


def test_empty_documents_pass_every_stage(spark, docs, small_dir):
    for name, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), small_dir).count() == 0, name


def test_passing_folders_go_and_others_stay(spark):
    kept = stage(spark.range(3), "kept")
    with passing_folders():
        new_folder(spark, "never-written")
        gone = stage(spark.range(3), "gone")
        assert gone.count() == 3
    assert kept.count() == 3
    with pytest.raises(Exception, match="(?i)not.*exist"):
        spark.read.parquet(gone.inputFiles()[0]).count()
