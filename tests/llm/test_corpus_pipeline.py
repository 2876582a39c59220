from collections import Counter

import pytest

import corpus_pipeline
from footfall.llm.queries import TOKEN_FOLDER_SETTING
from footfall.runtime import create_local_df
from tests.llm import corpus

BENCHMARK_TEXT = corpus.generate_sentences(5_000, 3)


def clean(seed):
    return corpus.generate_sentences(seed, 8 + seed % 13, 8 + seed % 5)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus with source skew, corrupt text, duplicates and benchmark leakage."""
    rows = [
        (i, clean(i), "en", "web" if i < 192 else "abcde"[i % 5]) for i in range(432)
    ]
    rows += [
        (i, clean(i).upper().replace(" ", "!! "), "en", "a") for i in range(500, 560)
    ]
    rows += [
        (600, clean(1)),
        (601, clean(12) + " Fin."),
        (700, f"{clean(700)} {BENCHMARK_TEXT}"),
    ]
    return corpus.write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=corpus.add_conflicting_columns(corpus.documents(spark, rows)),
        labels=create_local_df(
            spark, [(i, 1) for i in range(432)], "doc_id bigint, quality int"
        ),
        benchmark=create_local_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    )


def test_each_stage_removes_only_expected_documents(spark, planted, tmp_path):
    docs_df, removed = spark.read.parquet(f"{planted}/documents.parquet"), {}
    before = {row.doc_id: row for row in docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        after = {row.doc_id: row for row in docs_df.collect()}
        assert all(
            row.asDict() == before[doc_id].asDict() for doc_id, row in after.items()
        )
        removed[name], before = {
            doc_id: before[doc_id].source for doc_id in before.keys() - after
        }, after

    assert set(removed["quality_classifier"]) == set(range(500, 560))
    assert set(removed["near_duplicates"]) == {600, 601}
    assert set(removed["decontamination"]) == {700}
    assert Counter(removed["mixing"].values()) == {"web": pytest.approx(96, abs=8)}

    written_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, planted).orderBy("start").collect()
    ]
    assert sorted(written_ids) == sorted(before)
    prefix_source_counts = Counter(before[doc_id].source for doc_id in written_ids[:56])
    assert prefix_source_counts == {"web": 16, **dict.fromkeys("abcde", 8)}


def test_token_files_follow_numeric_part_order_beyond_five_digits(spark, tmp_path):
    for doc_id, part in enumerate([100_000, 99_999]):
        corpus.write_tables(
            tmp_path, **{f"part-{part}": corpus.documents(spark, [(doc_id, "text")])}
        )
    result_df = corpus_pipeline.encode_tokens(
        spark, spark.read.parquet(str(tmp_path)), ""
    )
    assert [row.doc_id for row in result_df.orderBy("start").collect()] == [1, 0]


def test_rerun_skips_up_to_date_stages(
    spark, workspace, tmp_path, monkeypatch, settings
):
    names = [name for name, _ in corpus_pipeline.STAGES]
    executed = []
    failing = {"mixing"}

    def make_stub_stage(index):
        def stage(spark, docs_df, data_dir):
            if names[index] in failing:
                raise InterruptedError
            executed.append(names[index])
            return docs_df.filter(docs_df.id != index)

        return names[index], stage

    def run_pipeline(tokens_dir="first"):
        executed.clear()
        paths = {
            "data": tmp_path,
            "workspace": workspace.root.path,
            "tokens": tmp_path / tokens_dir,
        }
        corpus_pipeline.main(
            [f"--{name}={path}" for name, path in paths.items()], spark
        )
        return executed

    settings(TOKEN_FOLDER_SETTING, "")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, range(len(names))))
    )
    ids_df = spark.range(0, 9, numPartitions=1)
    corpus.write_tables(tmp_path, documents=ids_df, labels=ids_df, benchmark=ids_df)
    with pytest.raises(InterruptedError):
        run_pipeline()
    failing.clear()
    assert run_pipeline() == names[3:]
    assert run_pipeline() == []
    assert run_pipeline("second") == names[4:]
    corpus.write_tables(tmp_path, benchmark=spark.range(99))
    assert run_pipeline("third") == names[2:]
    assert list(workspace.read_report("corpus").values()) == [9, 8, 7, 6, 5, 4]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    result_df = stage(spark, docs_df, planted)
    input_counts = Counter(docs_df.collect())
    output_rows = result_df.collect()
    if name == "token_output":
        blank_flags = Counter(
            (row.doc_id, not (row.text or "").strip())
            for row in input_counts.elements()
        )
        assert (
            Counter((row.doc_id, row.n_tokens == 1) for row in output_rows)
            == blank_flags
        )
    else:
        assert Counter(output_rows) == (
            Counter(set(input_counts)) if name == "near_duplicates" else input_counts
        )
        assert result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), planted).collect() == []
