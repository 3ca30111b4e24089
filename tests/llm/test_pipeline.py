import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from valuesieve.sources.table_folder import TableFolder


def run_pipeline_stages(spark, docs, folder):
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    docs.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    stage_paths = {
        name: next(folder.glob(f"out/{name}-*")) for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: TableFolder(spark, str(path)).read() for name, path in stage_paths.items()
    }


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {i: generate_text(i, 400) for i in range(60)}
    passage = " ".join(texts[1].split()[100:160])
    texts |= {
        60: "12345 !!!",
        61: texts[0].upper(),
        62: f"{generate_text(62, 50)} {passage}",
        63: passage,
    }
    rows = [
        (i, text, "en" if i else None, f"s{i % 3}", len(text))
        for i, text in texts.items()
    ]
    stage_outputs = run_pipeline_stages(
        spark, make_df(spark, rows, DOCUMENT_SCHEMA), tmp_path
    )
    *filtered_dfs, packed_df = stage_outputs.values()
    assert all(
        df.schema == make_df(spark, [], DOCUMENT_SCHEMA).schema for df in filtered_dfs
    )

    lang_filtered, near_deduped, substring_deduped, sampled = map(by_id, filtered_dfs)
    assert set(texts) - set(lang_filtered) == {60}
    assert lang_filtered[0].lang == "en"
    assert set(lang_filtered) - set(near_deduped) == {61}
    assert {i: row.text for i, row in substring_deduped.items()} == {
        **{i: texts[i] for i in range(60)},
        62: generate_text(62, 50),
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped.values())
    assert 15 < len(sampled) < 45
    assert sampled.items() <= substring_deduped.items()
    assert {chunk.doc_id for chunk in packed_df.collect()} == set(sampled)


@pytest.mark.parametrize("docs", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, request, docs):
    docs = request.getfixturevalue(docs)
    conflicting_df = with_conflicting_columns(
        docs.union(docs), "lang_score", "selected", "n_words", "start"
    )
    stage_outputs = run_pipeline_stages(spark, conflicting_df, tmp_path).values()
    ids = [{row.doc_id for row in df.collect()} for df in (docs, *stage_outputs)]
    assert all(output_ids <= input_ids for input_ids, output_ids in zip(ids, ids[1:]))
    assert ids[-1] == ids[-2]


@pytest.mark.parametrize(
    ("name", "kept"),
    {
        "language_id": [3, 4, 6, 7, 8, 9, 10] * 2,
        "simhash_near_dedup": [0, 3, 4, 5, 6, 7, 8, 9, 10] * 2,
        "substring_dedup": [0, 1, 2, 3, 4, 5, 6, 7, 10] * 2 + [8, 9],
    }.items(),
)
def test_each_filter_keeps_expected_edge_case_rows(spark, odd_docs, name, kept):
    docs = with_conflicting_columns(
        odd_docs.union(odd_docs), "lang_score", "component_id", "n_words"
    )
    expected_texts = dict(enumerate(EDGE_CASE_TEXTS)) | (
        {8: "again"} if name == "substring_dedup" else {}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert result_df.columns == odd_docs.columns
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == sorted(kept)
    assert all(
        (row.text or "").split() == (expected_texts[row.doc_id] or "").split()
        for row in rows
    )


def test_sampling_and_packing_preserve_duplicate_edge_case_rows(spark, odd_docs):
    docs = with_conflicting_columns(odd_docs.union(odd_docs), "selected", "start")
    selected_ids = [
        row.doc_id
        for row in corpus_pipeline.build_document_mixture(docs).collect()
        if row.selected
    ]
    sampled = corpus_pipeline.draw_balanced_mix(spark, docs, "unused").collect()
    assert (
        sorted(row.doc_id for row in sampled)
        == sorted(selected_ids)
        == sorted([*set(selected_ids)] * 2)
        != []
    )
    first_chunks = (
        corpus_pipeline.pack_sequences(spark, docs, "unused")
        .filter("start = 0")
        .collect()
    )
    assert sorted(chunk.doc_id for chunk in first_chunks) == sorted([*range(11)] * 2)


def test_resumed_run_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            injected_failure = assert_true(
                lit(len(stage_calls) != 3) | (col("doc_id") < 8)
            )
            return docs.filter((col("doc_id") != doc_id) & injected_failure.isNull())

        return f"drop_{doc_id}", stage

    def run():
        return sorted(
            by_id(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
        )

    stage_calls = []
    documents_path = f"{tmp_path}/documents.parquet"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_drop_stage, range(1, 6)))
    )
    make_df(spark, [(i, "") for i in range(9)]).write.parquet(documents_path)
    with pytest.raises(PySparkException):
        run()
    assert run() == [0, 6, 7, 8] and stage_calls == [1, 2, 3, 3, 4, 5]
    make_df(spark, [(9, "")]).write.parquet(documents_path, "append")
    assert run() == [0, 6, 7, 8, 9]
