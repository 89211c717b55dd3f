"""End-to-end pipeline tests on a corpus with a test case for each stage. The email address is fictitious."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reelwise.llm.inputs import PACKING_TOKENIZER, resolve_tokenizer_path
from reelwise.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    boilerplate = "A notice that three documents share."
    output_dir = str(tmp_path / "out")
    clean = [(n, prose(n)) for n in range(40)]
    clean += [
        (40, prose(40, 60_000)),
        (None, prose(41)),
        (53, f"{boilerplate}\n{prose(53)}"),
    ]
    *older_duplicates, latest_duplicate = (
        (n, f"{prose(80)}\nShort line.\n{prose(81)}") for n in (80, 81, 82)
    )
    clean.append(latest_duplicate)
    low_quality = [*enumerate([*EDGE_CASE_TEXTS, prose(42).upper()], start=100)]
    with_boilerplate = [(n, f"{prose(n)}\n{boilerplate}") for n in (51, 52)]
    without_boilerplate = [(n, prose(n)) for n in (51, 52)]
    duplicates = [(60, prose(1) + " More."), (61, prose(2)), clean[3]]
    with_pii, redacted = (
        [(70, f"{prose(70)} Write to {address} soon.")]
        for address in ("jo@example.org", "[EMAIL]")
    )
    expected = {
        "quality_rules": clean
        + with_boilerplate
        + duplicates
        + with_pii
        + older_duplicates,
        "line_dedup": clean + without_boilerplate + duplicates + with_pii,
        "jaccard_join": clean + without_boilerplate + with_pii,
        "pii": clean + without_boilerplate + redacted,
    }
    docs = with_clashing_columns(
        documents(spark, expected["quality_rules"] + low_quality)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sequences = sorted(corpus_pipeline.run(spark, str(tmp_path), output_dir).collect())

    for stage_name, rows in expected.items():
        stage_df = read_table(spark, output_dir, stage_name)
        actual = map(tuple, stage_df.select("doc_id", "text", "n_chars").collect())
        assert sorted(actual, key=str) == sorted(
            ((doc_id, text, len(text)) for doc_id, text in rows), key=str
        )
        assert stage_df.dtypes == docs.dtypes
        assert_clashing_columns_preserved(stage_df)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    ids = np.concatenate(
        [
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
            for sequence in sequences
        ]
    )
    texts = [
        tokenizer.decode(tokens[:-1].tolist())
        for tokens in np.split(ids, np.flatnonzero(ids == 0)[:-1] + 1)
    ]
    assert sorted(texts) == sorted(text for _, text in expected["pii"])


def test_downstream_stages_handle_edge_cases_without_quality_filter(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    *filters, (_, pack) = corpus_pipeline.STAGES[1:]
    for _, stage in filters:
        assert collect_sorted_rows(
            stage(spark, docs, "").select("doc_id", "text")
        ) == list(enumerate(EDGE_CASE_TEXTS))
    assert len(pack(spark, docs, "").first().boundaries) == len(EDGE_CASE_TEXTS)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
