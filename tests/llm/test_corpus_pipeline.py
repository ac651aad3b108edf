from __future__ import annotations

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from seismicspark.llm import tables
from seismicspark.session import materialize
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    generate_prose,
    table,
    count_rows_by,
    split_into_words,
    write_tables,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_docs = [
        make_document(n, generate_prose(n + 2), ["books", "news"][n % 2])
        for n in range(150)
    ]
    # The insult is made up for the test.
    toxic_docs = [
        make_document(n, f"{generate_prose(n)} zorgwit") for n in range(200, 250)
    ]
    exact_duplicates = [
        make_document(300, generate_prose(2).replace(" ", "\t ")),
        make_document(301, generate_prose(3)),
    ]
    near_duplicates = [
        make_document(400, generate_prose(4).replace("a", "A")),
        make_document(2_000, f"{generate_prose(1_007, 40_000)} The end."),
    ]
    rows = [
        *clean_docs,
        *toxic_docs,
        *exact_duplicates,
        *near_duplicates,
        *edge_case_documents(),
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in toxic_docs)}
        for row in clean_docs[:100] + toxic_docs[:40]
    ]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)

    outputs = [table(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    input_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids = [
        Counter(row.doc_id for row in output.collect()) for output in outputs[:4]
    ]
    assert input_ids - non_toxic_ids == Counter(range(200, 250))
    assert non_toxic_ids - exact_deduped_ids == Counter(
        [300, 301, 1_001, 1_005, 1_009, 1_009, None, None, None]
    )
    assert exact_deduped_ids - near_deduped_ids == Counter([400, 2_000, 1_002])

    mixed_rows = outputs[4].collect()
    assert (
        sum(
            len(split_into_words(row.text))
            for row in mixed_rows
            if row.source == "books"
        )
        > 2 * 75 * 80
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=tables.resolve_tokenizer_path(tables.PIECE_MODEL)
    )
    assert Counter((row.doc_id, *row.ids) for row in outputs[5].collect()) == Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text or "", add_eos=True))
        for row in mixed_rows
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert not count_rows_by(
        corpus_pipeline.run(spark, write_tables(tmp_path)), "doc_id", "n_tokens"
    )
