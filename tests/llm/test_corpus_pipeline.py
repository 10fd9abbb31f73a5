import random
from pathlib import Path

import corpus_pipeline
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import materialize, scratch_root
from tests.llm.corpora import documents

COLUMNS = "doc_id long, text string, lang string, score string, contaminated string"


def synthetic_text(seed, num_words=150):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    syllables = ["ka", "ri", "mo", "tu", "sen", "la"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def write_tables(spark, folder, texts):
    rows = [
        (doc_id, text, None if doc_id == 3 else "ka", "own", "own")
        for doc_id, text in texts
    ]
    documents(spark, rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, synthetic_text(99, 30)), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [(doc_id, synthetic_text(doc_id)) for doc_id in range(10)]
    clean_rows += [
        (None, synthetic_text(50)),
        (51, f"{synthetic_text(51, 20_000)} {synthetic_text(99, 30)}"),
    ]
    dropped_by_stage = {
        "language_id": [
            (20, None),
            (21, ""),
            (22, "12 34"),
            (3, "言語モデルの訓練データ"),
        ],
        "exact_dedup": [(-1, synthetic_text(1).upper()), (2, synthetic_text(2))],
        "ngram_jaccard_join": [
            (30, synthetic_text(4) + " kari"),
            (31, synthetic_text(4, 140)),
        ],
        "benchmark_decontamination": [
            (40, f"{synthetic_text(40)} {synthetic_text(99, 30)}")
        ],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    docs = input_df = write_tables(spark, tmp_path, remaining_rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        actual = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert sorted((row[:2] for row in actual), key=str) == sorted(
            remaining_rows, key=str
        )
        assert all(row.score == row.contaminated == "own" for row in actual)
    token_rows = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in token_rows} == dict(clean_rows).keys()
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in token_rows)


def test_empty_input_writes_empty_output_and_cleans_up_scratch(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    scratch_dir = Path(scratch_root(spark))
    paths_before = set(scratch_dir.glob("*"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == 0
    assert set(scratch_dir.glob("*")) == paths_before
