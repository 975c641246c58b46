"""The insult, password and benchmark item in these tests are synthetic."""

import pytest

import corpus_pipeline
from tabvote.session import stage_to_parquet
from tabvote.sources.tables import read_table, table_path
from tests.llm.support import replace_random_words, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_folder(table, tmp_path):
    def write_tables(texts, labels, benchmark_items):
        data = [
            (n, text, None, f"s{(n or 0) % 2}", len(text or "")) for n, text in texts
        ]
        tables = {
            "documents": table(data, SCHEMA),
            "labels": table(labels, "doc_id long, toxic int"),
            "benchmark": table(enumerate(benchmark_items), "item_id long, text string"),
        }
        for name, data in tables.items():
            data.write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables


def test_each_stage_affects_only_matching_documents(spark, write_folder, rng):
    texts = {n: prose(rng, 150) + " quorch" * (n < 12) for n in range(60)}
    benchmark_item = prose(rng, 20)
    texts |= {
        60: texts[20],
        61: replace_random_words(rng, texts[21], 1),
        62: f"{prose(rng, 30_000)} {benchmark_item}",
    }
    texts |= {63: "use password=made-up now", 64: None, 65: "", None: "no id"}
    labels = [(n, int(n < 12)) for n in range(2, 50)]
    data_dir = write_folder([*texts.items(), (30, texts[30])], labels, [benchmark_item])

    docs_df = source_df = read_table(spark, data_dir, "documents")
    dropped_by_stage = [set(range(12)), {60, 61}, {62}, set()]
    remaining_ids = set(texts)
    for (name, transform), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df, remaining_ids = (
            stage_to_parquet(transform(spark, docs_df, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == source_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    assert docs_df.count() == len(remaining_ids)
    assert docs_df.filter("doc_id = 63").first()[1:5:3] == (
        "use password=[SECRET] now",
        25,
    )

    def count_words(df):
        return sum(len((row.text or "").split()) for row in df.collect())

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    assert mixed_df.columns == [*source_df.columns, "epoch"]
    assert count_words(mixed_df) == pytest.approx(1.5 * count_words(docs_df), abs=150)


def test_empty_tables_pass_through_all_stages(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([], [], [])).isEmpty()
