"""Test the pipeline on a corpus with known cases. Toxic texts and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import make_documents_df, generate_text
from tests.tables import values

BENCHMARK_ITEM = generate_text(-1, 30)
CLEAN = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 250)}
CLEAN |= {300: generate_text(300, 5000), 301: None}
TOXIC = {
    doc_id: f"{generate_text(doc_id, 70)} idiot {generate_text(doc_id + 50, 70)}"
    for doc_id in range(10, 30)
}
# The lowest ID in this duplicate group is toxic, so deduplication must keep the next lowest.
TOXIC[1] = f"{CLEAN[300]} i.d.i.o.t"
DUPLICATES = {400: CLEAN[100], 401: f"{CLEAN[300]} more", 402: ""}
CONTAMINATED = {
    500: f"{generate_text(500, 100)} {BENCHMARK_ITEM}",
    501: BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], "changed", 1),
}


def write_corpus(spark, output_dir, texts):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 4 != 1]
    tables = {
        "documents": make_documents_df(spark, texts.items()),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN | TOXIC | DUPLICATES | CONTAMINATED)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    remaining_ids = set(values(docs_df, "doc_id"))
    removed_by_stage = TOXIC, DUPLICATES, CONTAMINATED, {}
    for (name, stage), removed in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=True
    ):
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids = remaining_ids - set(removed)
        assert values(docs_df, "doc_id") == sorted(remaining_ids)
    assert docs_df.columns == [
        *columns,
        "packed_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert dict(values(docs_df, "doc_id", "text")) == CLEAN


@pytest.mark.parametrize(
    "texts, kept", [({}, []), ({2: "Hello world", 3: "hello  WORLD"}, [(2, 2)])]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, kept):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert values(result_df, "doc_id", "n_tokens") == kept
