"""End-to-end pipeline tests on a synthetic corpus. The toxic words and the password are fake."""

import corpus_pipeline
from tagtide.sources.workspace import materialize
from tests.llm.samples import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted


def test_each_stage_removes_only_the_expected_content(spark, tmp_path):
    clean_docs = [(n, generate_text(n)) for n in range(100, 250)]
    toxic_docs = [(n, f"{generate_text(n)} grumpf blarg") for n in range(300, 350)]
    original = generate_text(1, words=3000, vocabulary=50)
    duplicate_docs = [(400, original), (401, original), (402, f"{original} w2x")]
    secret_doc = (500, "Log in with password = 'correct-horse' today.")
    labels = [
        *((n, 0) for n, _ in clean_docs[:-20]),
        *((n, 1) for n, _ in toxic_docs[:-10]),
    ]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    results = [
        create_documents_df(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                *clean_docs,
                *toxic_docs,
                *duplicate_docs,
                secret_doc,
            ],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    ids = [
        {doc_id for (doc_id,) in collect_sorted(result, "doc_id")} for result in results
    ]

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert ids[0] - ids[1] == {n for n, _ in toxic_docs}
    assert ids[1] - ids[2] == {2, 3, 6, 401, 402}
    assert ids[2] == ids[3] == ids[4]
    redacted = "Log in with password = '[REDACTED]' today."
    changed_rows = collect_sorted(
        results[3].exceptAll(results[2]), "doc_id", "text", "n_chars"
    )
    assert changed_rows == [(500, redacted, len(redacted))]


def test_empty_corpus_produces_empty_output(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
