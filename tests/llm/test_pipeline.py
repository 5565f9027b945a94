from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from dimloom.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import arrow_table


def write_corpus(output_dir, docs, labels, items):
    tables = {
        "documents": arrow_table(DOCUMENTS_SCHEMA, docs),
        "labels": arrow_table("doc_id bigint, toxic bigint", labels),
        "benchmark": arrow_table("item_id bigint, text string", items),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, tmp_path):
    random = Random(1)
    clean = [
        (n, prose(random, 90, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    # The toxic term and the benchmark item are synthetic.
    toxic = [
        (
            300 + n,
            f"{prose(random, 40)} grobnik {prose(random, 40)} grobnik",
            "aa",
            "s0",
        )
        for n in range(40)
    ]
    item = f"{prose(random, 25)}? {prose(random, 6)}."
    duplicates = [(400, *clean[0][1:]), (401, f"{clean[2][1]} on he", "aa", "s1")]
    rows = [
        *clean,
        *toxic,
        *duplicates,
        (500, f"{prose(random, 200)} {item}", "aa", "s2"),
        *edge_case_rows()[:-1],
    ]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, item)])
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected_ids = {row[0] for row in rows}
    dropped_ids_by_stage = [
        {901, 902, 903, 904},
        set(range(300, 340)),
        {400, 401},
        {500},
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df, expected_ids = (
            materialize(stage(spark, docs, data_dir), name),
            expected_ids - dropped_ids,
        )
        assert (
            filtered_df.columns == docs.columns
            and {row.doc_id for row in filtered_df.collect()} == expected_ids
        ), name
        docs = filtered_df
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == expected_ids


def test_empty_corpus_writes_empty_table_for_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], [], []), f"{tmp_path}/out"
        ).collect()
        == []
    )
    assert {stage_dir.name for stage_dir in (tmp_path / "out").iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
