"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    ZipfTextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    generator = ZipfTextGenerator()
    prose = [generator.text(200) for _ in range(90)]
    # Fake password, used only for this test.
    prose += [f"{generator.text(300)} password=correct.horse", generator.text(20_000)]
    texts_to_drop = [
        prose[1],
        prose[2],
        generator.edit(prose[3], 1),
        None,
        "",
        ZipfTextGenerator(lang="de").text(200),
    ]
    ids = [None, *range(1, 92), 1, *range(100, 105)]
    sources = [["web", "books", None][n % 3] for n in range(len(ids))]
    docs = documents(spark, prose + texts_to_drop, ids, sources=sources)

    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        result_df = stage(
            spark, with_clashing_columns(docs, "kept", "size", "row"), str(tmp_path)
        )
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.collect()

    def count_doc_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_doc_ids("quality_rules") == Counter(ids[:-3])
    assert (
        count_doc_ids("near_dedup") == count_doc_ids("secret_scan") == Counter(ids[:92])
    )
    redacted = {text.replace("correct.horse", "[REDACTED]") for text in prose}
    assert {row.text for row in results["secret_scan"]} == redacted
    assert all(row.n_chars == len(row.text) for row in results["secret_scan"])
    assert 1 < max(count_doc_ids("source_mixing").values()) <= 3
    n_words = sum(
        len(words_of(row.text)) for row in results["source_mixing"] if not row.source
    )
    assert abs(n_words - sum(len(words_of(text)) for text in redacted) / 8) <= 200
    n_tokens = sum(len(encode(row.text)) + 1 for row in results["source_mixing"])
    assert sum(row.length for row in results["packing"]) == n_tokens


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
