import hashlib

import pytest
import tiktoken

import corpus_pipeline
from emberline.llm import bpe
from tests.compare import index_by_key
from tests.llm.corpus import changed, prose, table, add_colliding_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(50, 30)


def write_tables(spark, directory, rows):
    docs = add_colliding_columns(
        table(
            spark,
            [(doc_id, text, None, "web", None) for doc_id, text in rows],
            DOCUMENT_SCHEMA,
        )
    )
    docs.write.parquet(str(directory / "documents.parquet"))
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        str(directory / "benchmark.parquet")
    )
    return docs.dtypes


def test_each_stage_removes_expected_documents(spark, tmp_path, out):
    clean_text = prose(1, 100)
    footer = prose(2, 30)
    article = prose(3, 200)
    rewrapped = "\n".join(
        " ".join(article.split()[start : start + 10]) for start in range(0, 200, 10)
    )
    rows = [
        (1, f"{clean_text}\n{footer}"),
        (2, "too short"),
        (3, None),
        (4, f"{prose(4, 20_000)}\n{footer}!"),
        (5, clean_text),
        (6, article),
        (7, rewrapped),
        (8, f"{prose(8, 60)} {changed(QUESTION, 8, 19)}"),
        (None, prose(9, 60)),
        (None, prose(9, 60)),
    ]
    input_dtypes = write_tables(spark, tmp_path, rows)
    encoded = index_by_key(corpus_pipeline.run(spark, str(tmp_path), out), "doc_id")

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    ids_by_stage = [sorted(row.doc_id or 0 for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [
        [0, 0, 1, 4, 5, 6, 7, 8],
        [0, 0, 1, 4, 6, 7, 8],
        [0, 1, 4, 6, 8],
        [0, 1, 4, 6],
    ]
    final_docs = index_by_key(stage_dfs[-1], "doc_id")
    assert final_docs[4]["text"] == prose(4, 20_000)
    assert final_docs.keys() == encoded.keys()
    ranks = {token: rank for rank, token in enumerate(bpe.Vocabulary.load().tokens)}
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, row in final_docs.items():
        assert encoded[doc_id]["token_ids"] == reference_encoding.encode_ordinary(
            row["text"]
        )
        assert row["n_chars"] == len(row["text"])
        assert (
            encoded[doc_id]["decoded_sha256"]
            == hashlib.sha256(row["text"].encode()).hexdigest()
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, out, monkeypatch
):
    def make_stage(name, expression):
        def apply(spark, docs, location):
            started_stages.append(name)
            return docs.selectExpr(f"{expression} AS doc_id")

        return name, apply

    write_tables(spark, tmp_path, [(1, "a"), (2, "b")])
    started_stages = []
    passing_stages = [
        make_stage("first", "doc_id + 1"),
        make_stage("second", "doc_id * 10"),
    ]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*passing_stages, make_stage("third", "doc_id DIV 0")],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, str(tmp_path), out)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*passing_stages, make_stage("third", "doc_id DIV 2")],
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path), out).collect()) == [
        (10,),
        (15,),
    ]
    assert started_stages == ["first", "second", "third", "third"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"file://{tmp_path}", out)
