"""End-to-end tests that the packed sequences reflect every stage. The texts and the password are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import encode_with_eos, build_document_table, generate_words
from tests.support import collect_rows


def run_pipeline(
    spark, data_dir, rows: list[tuple], labels: dict[int, int]
) -> list[dict]:
    pq.write_table(build_document_table(rows), data_dir / "documents.parquet")
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return collect_rows(corpus_pipeline.run(spark, str(data_dir)))


def test_packs_only_filtered_deduplicated_and_redacted_text(spark, tmp_path, library):
    clean_docs = {
        doc_id: " ".join(generate_words(doc_id, 100)) for doc_id in range(40)
    } | {40: None, 41: " ".join(generate_words(41, 3000))}
    spam_docs = {doc_id: "buy " * 2000 for doc_id in range(100, 140)}
    duplicate_docs = {
        50: clean_docs[0].replace(" ", "", 1),
        51: clean_docs[1] + " more",
    }
    secret_template = " ".join(generate_words(60, 100)) + " %s"
    rows = [
        *clean_docs.items(),
        *spam_docs.items(),
        *duplicate_docs.items(),
        (2, clean_docs[2]),
        (None, secret_template % "password=made-up-1"),
    ]
    labels = dict.fromkeys([*clean_docs, *duplicate_docs], 1) | dict.fromkeys(
        spam_docs, 0
    )
    tokens_by_doc = {}
    for piece in sorted(
        run_pipeline(spark, tmp_path, rows, labels), key=lambda piece: piece["start"]
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    expected = clean_docs | {None: secret_template % "[REDACTED]"}
    assert tokens_by_doc == {
        doc_id: encode_with_eos(library, text) for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_pieces(spark, tmp_path, tokenizer_dir):
    assert run_pipeline(spark, tmp_path, [], {}) == []
