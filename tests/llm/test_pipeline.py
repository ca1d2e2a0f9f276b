import random

import numpy as np

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.corpus import reference_token_ids, random_text, with_conflicting_columns
from tests.support import create_df, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, question):
    rows = [
        (doc_id, text, None, "site" if doc_id % 2 else None, None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    question = random_text(rng, 15)
    footer = "\nAll rights reserved."
    bodies = [random_text(rng, 120) for _ in range(7)]
    texts = [(n, body + footer) for n, body in enumerate(bodies[:6])] + [
        (6, bodies[6]),
        (6, bodies[6]),
    ]
    texts += [(10, None), (11, ""), (12, "spam " * 80)]
    texts += [
        (20, f"{bodies[6]} again"),
        (30, f"{random_text(rng, 60)} {question.title()}!"),
        (40, random_text(rng, 3000)),
    ]
    data_dir = write_corpus(spark, tmp_path, texts, question.title())

    docs_df, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir), "stage"
        )
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect())[6:])
    assert doc_ids_by_stage == [
        [6, 6, 20, 30, 40],
        [6, 6, 20, 30, 40],
        [6, 30, 40],
        [6, 40],
    ]
    expected = {
        0: bodies[0] + footer,
        **dict(enumerate(bodies[1:], 1)),
        40: texts[-1][1],
    }
    assert sorted(collect_tuples(docs_df.select("doc_id", "text", "n_chars"))) == [
        (n, t, len(t)) for n, t in expected.items()
    ]

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    expected_token_ids = [
        token for text in expected.values() for token in (*reference_token_ids(text), 1)
    ]
    assert (
        b"".join(piece.ids for piece in pieces)
        == np.array(expected_token_ids, "<u4").tobytes()
    )


def test_packs_shared_passages_once_and_fully_removes_duplicate_documents(
    spark, tmp_path
):
    rng = random.Random(2)
    shared_by_two = random_text(rng, 60)
    shared_by_three = random_text(rng, 60)
    bodies = [random_text(rng, 120) for _ in range(5)]
    original = f"{random_text(rng, 100)}\n{random_text(rng, 30)}"
    texts = [
        (n, f"{bodies[n]}\n{passage}")
        for n, passage in enumerate([shared_by_two] * 2 + [shared_by_three] * 3)
    ]
    texts += [(5, original), (6, original), (7, f"{original} again")]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, random_text(rng, 15))
    ).collect()
    expected = [
        texts[0],
        (1, bodies[1]),
        texts[2],
        (3, bodies[3]),
        (4, bodies[4]),
        texts[5],
    ]
    token_ids_by_doc = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        n: [*reference_token_ids(text), 1] for n, text in expected
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], "question")
    )
    assert packed_df.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
