import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sparedock.runtime.scratch import materialize
from tests.builders import make_arrow_table, assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.llm.test_language_id import generate_language_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_its_target_rows(spark):
    passage = generate_language_text("aa", 150, "passage")
    long_text = generate_language_text("bb", 20_000, "long")
    clean_rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean_rows += [
        (60, long_text, "bb"),
        (None, generate_language_text("aa", 80, "no id"), None),
    ]
    unidentified_rows = [(100, None, "aa"), (101, "", None), (102, "1234 !!", "bb")]
    duplicates = [(110, clean_rows[0][1].replace(" ", "\n "), "aa"), clean_rows[1]]
    near_duplicates = [(120, long_text.upper() + " ka", "bb")]
    shared_passage_rows = [
        (130, f"mora{passage}.", "aa"),
        (131, f"suti{passage}!", "aa"),
    ]
    fully_repeated_rows = [(132, generate_language_text("aa", 150, "echo") * 2, "aa")]

    rows = (
        clean_rows
        + unidentified_rows
        + duplicates
        + near_duplicates
        + fully_repeated_rows
    )
    rows += [
        (doc_id, f"{text} {generate_language_text('aa', 300, doc_id)}", lang)
        for doc_id, text, lang in shared_passage_rows
    ]
    docs_df = documents(
        spark, [(*row, None, len(row[1] or "")) for row in rows], SCHEMA
    )
    remaining_ids = [row[0] for row in rows]
    for (name, stage), removed_rows in zip(
        corpus_pipeline.STAGES,
        (unidentified_rows, duplicates, near_duplicates, fully_repeated_rows),
    ):
        result_df = materialize(stage(spark, docs_df, ""))
        for doc_id, _, _ in removed_rows:
            remaining_ids.remove(doc_id)
        assert result_df.dtypes == docs_df.dtypes, name
        assert_extra_columns_preserved(actual := result_df.collect())
        assert_same_rows(
            [row[:1] for row in actual], [(doc_id,) for doc_id in remaining_ids]
        )
        docs_df = result_df

    trimmed_rows = [
        (
            doc_id,
            f"{text.replace(passage, '')} {generate_language_text('aa', 300, doc_id)}",
        )
        for doc_id, text, _ in shared_passage_rows
    ]
    expected = [
        (doc_id, text, len(text)) for doc_id, text, *_ in clean_rows + trimmed_rows
    ]
    assert_same_rows([(row.doc_id, row.text, row.n_chars) for row in actual], expected)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in remaining_ids],
    )


def test_removes_repeated_passage_of_55_short_words_without_adding_columns(spark):
    passage = " ".join(f"w{n:02}" for n in range(55))
    docs_df = documents(
        spark,
        [(1, f"One:{passage}."), (2, f"Two;{passage}!"), (3, passage[:100]), (4, None)],
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert len(passage) < 400 and result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, "One:."), (2, "Two;!"), (3, passage[:100]), (4, None)],
    )


def test_preserves_repeated_sentence_of_30_long_words(spark):
    rows = [
        (doc_id, f"{doc_id} " + " ".join(f"longword{n}" for n in range(30)))
        for doc_id in (1, 2)
    ]
    assert_same_rows(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), "")[
            "doc_id", "text"
        ],
        rows,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "some text", None, None, None), (2, "some  text", None, None, None)]],
)
def test_pipeline_runs_end_to_end_on_empty_and_unlabelled_tables(spark, tmp_path, rows):
    pq.write_table(make_arrow_table(rows, SCHEMA), tmp_path / "documents.parquet")
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [row[0] for row in rows[:1]]
