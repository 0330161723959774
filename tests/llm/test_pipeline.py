import re

import corpus_pipeline
from quayside.llm import queries
from tests.llm import by_hand
from tests.tables import assert_rows, read_rows, collect_tuples


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    documents = set(collect_tuples(queries.table(spark, corpus_dir, "documents")))
    assert all(set(collect_tuples(df)) < documents for df in stage_dfs)
    filtered, exact_deduped, near_deduped, decontaminated = (
        dict(sorted(collect_tuples(df.select("doc_id", "text")))) for df in stage_dfs
    )

    assert_rows(
        queries.quality_classifier(spark, corpus_dir).filter("keep").select("doc_id"),
        zip(filtered),
    )
    assert set(exact_deduped) == set(
        {
            re.sub(r"[ \t-\r]+", " ", filtered[doc_id]): doc_id
            for doc_id in reversed(filtered)
        }.values()
    )
    assert set(near_deduped) == set(
        by_hand.component_ids(
            {n: by_hand.simhash(text) for n, text in exact_deduped.items()}
        ).values()
    )
    contaminated = dict(
        collect_tuples(
            queries.benchmark_decontamination(spark, corpus_dir).select(
                "doc_id", "contaminated"
            )
        )
    )
    assert list(decontaminated) == [
        doc_id for doc_id in near_deduped if not contaminated[doc_id]
    ]
    assert (
        len(filtered)
        > len(exact_deduped)
        >= len(near_deduped)
        > len(decontaminated)
        > 0.6 * len(documents)
    )
    assert_rows(
        encoded_df.filter("n_tokens = size(ids) and n_tokens > 0").select("doc_id"),
        zip(decontaminated),
    )


def test_all_stages_handle_edge_case_rows(spark, corpus_dir, table):
    prose = "The cat sat on the mat and was glad of it."
    benchmark_text = read_rows(corpus_dir, "benchmark")[0]["text"]
    docs_df = table(
        [
            (2, prose),
            (2, prose),
            (3, prose.lower()),
            (None, "It is a day of rest."),
            (4, None),
            (5, ""),
            (6, benchmark_text),
        ]
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(spark, docs_df, corpus_dir).checkpoint()
    assert_rows(docs_df.select("doc_id", "n_tokens"), [(2, 12), (None, 7)])


def test_all_stages_handle_empty_input(spark, corpus_dir, table):
    for _, stage in corpus_pipeline.STAGES:
        assert_rows(stage(spark, table([]), corpus_dir), [])
