"""Test the pipeline on synthetic data with spam, near-duplicates, contamination and source skew."""

from collections import Counter
from unittest.mock import patch

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text, results
from tests.support import assert_scalable, written_plans

BENCHMARK_ITEM = generate_text("item", 25)


def _write_corpus(spark, output_dir, rows):
    docs = make_corpus(
        spark, rows, ["topic", "quality", "weight", "component_id", "contaminated"]
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    benchmark = make_corpus(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 600), "en", "web" if n < 160 else f"site{n % 4}")
        for n in range(200)
    ]
    bad_rows = [
        (300, "buy### " * 40),
        (301, generate_text(7, 610)),
        (302, f"{generate_text(302, 50)} {BENCHMARK_ITEM}"),
    ]
    removed_ids = {}

    def instrument_stage(name, stage):
        def run_stage(spark, docs, data_dir):
            output_df = stage(spark, docs, data_dir)
            assert output_df.columns == docs.columns + ["shard_id"] * (
                name == "sharding"
            )
            input_ids, output_ids = (
                Counter(n for (n,) in results(df, "doc_id")) for df in (docs, output_df)
            )
            assert output_ids <= input_ids
            removed_ids[name] = input_ids - output_ids
            return output_df

        return name, run_stage

    data_dir = _write_corpus(spark, tmp_path, [*clean_rows, *bad_rows, *EDGE_CASE_ROWS])
    stages = [instrument_stage(*stage) for stage in corpus_pipeline.STAGES]
    with patch.object(corpus_pipeline, "STAGES", stages), written_plans() as plans:
        assert_scalable(corpus_pipeline.run(spark, data_dir), *plans)
    assert removed_ids["quality_rules"] == Counter([300, -5, 9001, 9002, 9003, None])
    assert removed_ids["ngram_jaccard_join"] == Counter([301, 9005, 9006])
    assert removed_ids["benchmark_decontamination"] == Counter([302])
    n_web_removed = sum(removed_ids["source_mixing"][doc_id] for doc_id in range(160))
    assert (
        60 < n_web_removed < 140
        and n_web_removed > 0.8 * removed_ids["source_mixing"].total()
    )
    assert not removed_ids["sharding"]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [])).isEmpty()
