"""End-to-end tests that the token ids reflect all five pipeline stages. All contact details are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from martsmith.llm import queries, tokenization
from martsmith.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import junk, prose, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_cleans_injected_bad_records_and_retains_valid_documents(
    spark, frame, folder_of
):
    texts = {
        doc_id: (prose if doc_id % 3 else junk)(doc_id, 100 + doc_id)
        for doc_id in range(240)
    }
    injected_texts = {
        300: prose(300, 200),
        301: prose(300, 200),
        302: prose(300, 200).replace(" ", "\n", 1).capitalize(),
        303: f"{prose(303, 200)} ann@example.org",
        304: junk(304, 200),
        305: None,
        306: "",
    }
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()]
    rows += [
        (doc_id, text, None, "books", None)
        for doc_id, text in [*injected_texts.items(), (300, injected_texts[300])]
    ]
    labels = frame(LABELS_SCHEMA, *((doc_id, int(doc_id % 3 > 0)) for doc_id in texts))

    encoded = corpus_pipeline.run(
        spark, folder_of(documents=frame(DOCUMENTS_SCHEMA, *rows), labels=labels)
    )
    books = tokenization.decode(
        encoded.filter("source = 'books'"), tokenization.load_model()
    )
    assert Counter(collect_sorted_rows(books, "doc_id", "text")) == {
        (300, injected_texts[300]): 3,
        (303, f"{prose(303, 200)} <EMAIL>"): 3,
    }


def test_stages_before_tokenization_preserve_input_schema(spark, small_data):
    docs = with_clashing_columns(
        queries.read_table(spark, small_data, "documents"),
        "row",
        "quality",
        "copies",
        "ids",
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_data))
        assert docs.dtypes == input_dtypes and not docs.isEmpty()
    assert docs.filter("n_chars <> length(text) OR copies <> 'copies'").isEmpty()
    assert (
        corpus_pipeline.tokenize(spark, docs, small_data).filter("round_trip").count()
        == docs.count()
    )


def test_empty_corpus_returns_no_rows(spark, frame, folder_of):
    assert corpus_pipeline.run(
        spark, folder_of(documents=frame(DOCUMENTS_SCHEMA), labels=frame(LABELS_SCHEMA))
    ).isEmpty()
