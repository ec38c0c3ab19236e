"""End-to-end tests that each stage removes its target documents and the rest are tokenized."""

from random import Random

import corpus_pipeline
from reviewlens.llm import bpe, jobs
from reviewlens.llm.corpus import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    ids,
    generate_words,
    with_extra_columns,
)
from tests.support.tables import make_dataframe

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_inputs(spark, data_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": with_extra_columns(
            make_dataframe(spark, DOCS_SCHEMA, docs), "score", "kept", "n_words"
        ),
        "labels": make_dataframe(
            spark, "doc_id BIGINT, quality INT, toxic INT", labels
        ),
        "benchmark": make_dataframe(
            spark, "item_id BIGINT, text STRING", benchmark_items
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_documents(spark, tmp_path, monkeypatch):
    rng = Random(0)

    def make_random_text(n_words: int = 60, ending: str = "") -> str:
        return " ".join(word + ending for word in generate_words(rng, n_words))

    # All texts are synthetic, including the toxic examples.
    clean_texts = [make_random_text() for _ in range(200)]
    question = make_random_text(12)
    targets_by_stage = {
        "quality_rules": [
            *EDGE_CASE_TEXTS,
            *(make_random_text(ending="$$$") for _ in range(30)),
        ],
        "toxicity": [
            f"{make_random_text(20)} blockhead. {make_random_text(20)} numbskull."
            for _ in range(30)
        ],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[0],
            f"{clean_texts[1]} also",
            clean_texts[2].replace(" ", "\t"),
        ],
        "decontamination": [
            f"{make_random_text()} {question}",
            f"{question} {make_random_text()}",
        ],
        "byte_pair_encoding": [],
    }
    tagged_texts = [(None, text) for text in clean_texts] + [
        (name, text) for name in targets_by_stage for text in targets_by_stage[name]
    ]
    docs = [(doc_id, text, "en") for doc_id, (_, text) in enumerate(tagged_texts)]
    labels = [
        (doc_id, int(stage_name != "quality_rules"), int(stage_name == "toxicity"))
        for doc_id, (stage_name, _) in enumerate(tagged_texts)
    ]
    data_dir = write_inputs(spark, tmp_path, docs, labels, [(1, question)])
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            stage_inputs[name] = (
                docs.dtypes,
                {tagged_texts[doc_id][0] for doc_id in ids(docs)},
                docs.count(),
            )
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, data_dir)

    assert list(stage_inputs) == list(targets_by_stage)
    for index, name in enumerate(targets_by_stage):
        remaining_stages = list(targets_by_stage)[index:]
        expected_count = len(clean_texts) + sum(
            len(targets_by_stage[stage_name]) for stage_name in remaining_stages
        )
        assert stage_inputs[name] == (
            stage_inputs["quality_rules"][0],
            {None, *remaining_stages[:-1]},
            expected_count,
        )
    decoded_df = bpe.decode(
        result_df, bpe.load_vocabulary(get_tokenizer_path(jobs.BYTE_PAIR_RANKS))
    )
    assert collect_column(decoded_df, "decoded") == [
        text.encode() for text in clean_texts
    ]


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]
