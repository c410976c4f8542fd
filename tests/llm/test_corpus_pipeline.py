"""End-to-end tests for the corpus pipeline stages. The injected documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadledger.llm.tables import read_documents
from roadledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support.tables import read_table

CARD_NUMBER = "4111111111111111"


def test_pipeline_filters_and_redacts_injected_documents(
    spark, city, tmp_path, vocabulary
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table(city, "labels")
    }
    documents = read_table(city, "documents")
    high_quality_words = [
        row["text"].split() for row in documents if quality_by_id.get(row["doc_id"])
    ]
    reversed_texts = [
        " ".join(reversed(words)) for words in high_quality_words if len(words) > 300
    ]
    injected_docs = {
        -1: reversed_texts[0].upper().replace(" ", "!! "),
        -2: reversed_texts[1],
        -3: reversed_texts[1] + " the end",
        -4: f"{reversed_texts[2]} {read_table(city, 'benchmark')[0]['text']}",
        -5: f"{reversed_texts[3]} {CARD_NUMBER}",
    }
    documents += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{city}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    decoded = vocabulary.decode(result["token_ids"].combine_chunks()).cast(
        pa.large_string()
    )
    texts = dict(zip(result["doc_id"].to_pylist(), decoded.to_pylist()))
    assert texts.keys() & injected_docs.keys() == {-3, -5}
    assert len(texts[-5]) == len(injected_docs[-5]) and CARD_NUMBER not in texts[-5]
    assert len(texts) > 0.65 * len(documents)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, ()], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, city, texts):
    corpus_df = create_corpus_df(
        spark, [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    )
    docs_df = (
        read_documents(spark, city)
        .limit(0)
        .unionByName(corpus_df, allowMissingColumns=True)
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "findings", "item_id", "n_tokens"
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert materialize(stage(spark, docs_df, city)).dtypes == docs_df.dtypes
    assert materialize(tokenize(spark, docs_df, city)).count() == 3 * len(texts)
