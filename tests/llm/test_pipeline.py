from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    documents,
    generate_prose,
    token_ids,
    write_corpus,
)
from tillcast.llm import plans
from tillcast.sources.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(i, generate_prose(120, i), "en", "ab"[i % 2], None) for i in range(40)]
    # Deliberately corrupted texts and a fake secret key.
    rows += [
        (100 + i, generate_prose(120, 100 + i).replace(" ", "$$$ "), "en", "a", 0)
        for i in range(16)
    ]
    rows += [
        (200, apply_random_edits(rows[0][1], 1, seed=1), "en", "a", 0),
        rows[1],
        (201, None, None, None, None),
    ]
    rows += [
        (None, generate_prose(90, seed=300), None, "b", 0),
        (202, generate_prose(90, 202) + " token=" + "5e" * 12, "en", "b", 0),
    ]
    tables_dir = write_corpus(
        tmp_path,
        [],
        [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 112)]],
    )
    docs, results = documents(spark, rows), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, tables_dir), name)
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(40), 1, 200, 202, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(40), 202, None]
    )
    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        generate_prose(90, 202) + " token=[SECRET]"
    }
    assert all(row.n_chars == len(row.text) for row in redacted)
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_per_source["b"] / words_per_source["a"] == pytest.approx(2, rel=0.1)
    num_tokens = sum(len(token_ids("word_bpe_49k.json", row.text)) + 1 for row in mixed)
    assert sum(piece.length for piece in pieces) == num_tokens


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, tmp_path, monkeypatch, capsys
):
    tables_dir = write_corpus(
        tmp_path, [(i, "one two", "en", "a", 7) for i in range(5)]
    )
    argv = ["--tables", tables_dir, "--output", str(tmp_path / "prepared")]

    def keep_three_docs(spark, docs, sf_dir):
        return docs.filter("doc_id < 3")

    def fail(spark, docs, sf_dir):
        raise ConnectionError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("filter", keep_three_docs), ("packing", fail)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("filter", fail), ("packing", corpus_pipeline.pack)]
    )
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out == "Packed 9 tokens into 1 windows\n"


@pytest.mark.parametrize(
    "plan",
    [
        corpus_pipeline.run,
        plans.shuffled_shards,
        plans.near_duplicates,
        plans.quality_scores,
        plans.repeated_passages,
        plans.packed_pieces,
        plans.rule_verdicts,
        plans.stored_tokens,
        plans.source_mix,
        plans.secret_spans,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path, [])).collect() == []
