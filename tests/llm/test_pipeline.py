from __future__ import annotations

import runpy
import struct

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from starloom.llm.queries import TOKENIZER
from starloom.llm.tables import DOCUMENTS, LABELS
from starloom.llm.tokenizer import resolve_vocabulary_path
from starloom.storage.work import stage
from tests.awkward_data import write_tables
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import get_data_dir, make_df, collect_sorted_rows

# The toxic text, low-quality text and email address are synthetic.
TEXTS = {
    **{n: generate_text(n) for n in range(80)},
    **{n: f"{generate_text(n)} You numbskull." for n in range(100, 120)},
    **{
        n: " ".join(f"{word}###" for word in generate_text(n).split())
        for n in range(200, 210)
    },
    210: None,
    211: "",
    300: generate_text(3),
    301: generate_text(3).lower().replace(" ", "\n"),
    400: f"{generate_text(400)} Write to kim@example.com today.",
}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in TEXTS.items()
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in TEXTS if doc_id < 115]
    write_tables(tmp_path, {DOCUMENTS: rows, LABELS: labels})
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[0]], DOCUMENTS.columns)
    )
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []

    for _, transform in STAGES[:-1]:
        input_ids = set(collect_sorted_rows(docs_df.select("doc_id")))
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        dropped_ids_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in input_ids.difference(
                    collect_sorted_rows(docs_df.select("doc_id"))
                )
            )
        )
    assert dropped_ids_by_stage == [
        list(range(100, 120)),
        list(range(200, 212)),
        [300, 301],
        [],
    ]
    assert docs_df.count() == 81

    chunks_df = STAGES[-1][1](spark, docs_df, str(tmp_path)).filter("doc_id = 400")
    packed = b"".join(
        ids for _, ids in collect_sorted_rows(chunks_df.select("start", "ids"))
    )
    *ids, eos_id = struct.unpack(f"<{len(packed) // 4}I", packed)
    text = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER)).decode(ids)
    assert (text, eos_id) == (f"{generate_text(400)} Write to [EMAIL] today.", 1)


def test_retains_clean_sample_documents(spark):
    data_dir = get_data_dir("sf0.01")
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(run(spark, data_dir).select("doc_id"))
    }
    labels = pq.read_table(LABELS.path(data_dir)).to_pylist()
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels} - clean_ids
    assert len(retained_ids & clean_ids) > 0.85 * len(clean_ids) and len(
        retained_ids & flagged_ids
    ) < 0.05 * len(flagged_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(tmp_path, {DOCUMENTS: [], LABELS: []})
    assert collect_sorted_rows(run(spark, str(tmp_path))) == []


def test_query_runs_from_cli(spark, tmp_path, monkeypatch):
    options = [
        "--data-dir",
        get_data_dir("sf0.001"),
        "--save-to",
        str(tmp_path),
        "--k",
        "3",
    ]
    monkeypatch.setattr("sys.argv", ["llm", "nearest_embeddings", *options])
    runpy.run_module("starloom.llm", run_name="__main__")
    assert set(pq.read_table(tmp_path)["rank"].to_pylist()) == {1, 2, 3}
