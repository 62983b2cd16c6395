import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from ledgerloom.sources.tables import table_path
from ledgerloom.storage import store
from tests.llm.corpus import documents, generate_words
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    make_df(
        spark, [(1, generate_text(900, 12))], "item_id long, text string"
    ).write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, folder, tmp_path):
    # The toxic words are synthetic.
    texts = {
        doc_id: generate_text(doc_id) + " zorxy quuzz zorxy" * (doc_id % 4 == 0)
        for doc_id in range(120)
    }
    passage = generate_text(901, 51)
    long_text = generate_text(902, 30_000)
    texts |= {
        200: f"{generate_text(200)} quuzz zorxy quuzz",
        201: texts[1],
        202: f"{texts[2]} and more",
    }
    texts |= {
        203: f"{generate_text(203)} {passage}",
        204: f"{passage}|{generate_text(204)}",
        205: f"{generate_text(205)} {generate_text(900, 12)}",
    }
    texts |= {206: None, 207: "", 208: long_text, None: generate_text(209)}
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text) or 0,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[3]], SCHEMA).withColumnsRenamed(
        {"scan": "toxicity", "found": "n_removed"}
    )

    dropped_ids_by_stage = {
        "toxicity": {*range(0, 120, 4), 200},
        "ngram_jaccard_join": {201, 202},
        "benchmark_decontamination": {205},
    }
    for stage_name, stage in STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, folder), f"{tmp_path}/{stage_name}")
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids_by_stage.get(stage_name, ())
        }
        if stage_name == "suffix_array_dedup":
            texts[204] = f"|{generate_text(204)}"
        output_rows = docs_df.collect()
        assert (docs_df.dtypes, {row.doc_id: row.text for row in output_rows}) == (
            input_dtypes,
            texts,
        )
        assert all(
            row.n_chars == len(row.text or "") and row.n_removed == "found"
            for row in output_rows
        )
    assert len(output_rows) == len(texts)

    mix_rows = STAGES[-1][1](spark, docs_df, folder).collect()
    repeat_counts = Counter(row.doc_id for row in mix_rows)
    assert {
        repeat_counts[row.doc_id]
        for row in output_rows
        if row.source != "a" and row.text
    } == {3}
    assert (
        max(repeat_counts[row.doc_id] for row in output_rows if row.source == "a") == 1
    )
    assert all(
        row.size == "size" and 1 <= row.epoch <= repeat_counts[row.doc_id]
        for row in mix_rows
    )


def test_empty_corpus_returns_empty_mix(spark, folder):
    make_df(spark, [], SCHEMA).write.parquet(table_path(folder, "documents"))
    mix_df = run(spark, folder)
    assert (mix_df.collect(), mix_df.columns) == (
        [],
        ["doc_id", "text", "lang", "source", "n_chars", "epoch"],
    )
