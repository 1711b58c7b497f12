from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

import corpus_pipeline
from tenderlake.cli import main
from tenderlake.llm import corpus, queries
from tenderlake.llm.batches import spread, store
from tenderlake.llm.vocabulary import tokenizer_file
from tests.llm.made_up import EDGE_CASE_ROWS, documents, replace_words, generate_text


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, sample_dir, monkeypatch
):
    stage_outputs = []

    def spy_store(df):
        stage_outputs.append(store(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", spy_store)
    pieces_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    input_df = corpus.read_table(spark, sample_dir, "documents")
    assert all(df.dtypes == input_df.dtypes for df in stage_outputs[:-1])
    non_toxic_pdf, high_quality_pdf, line_deduped_pdf, doc_deduped_pdf = (
        df.toPandas() for df in stage_outputs[:-1]
    )

    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    is_retained = labels_pdf.doc_id.isin(non_toxic_pdf.doc_id)
    assert (
        is_retained[labels_pdf.toxic == 0].mean() > 0.98
        and is_retained[labels_pdf.toxic == 1].mean() < 0.15
    )
    labels_pdf, is_retained = labels_pdf[is_retained], labels_pdf[
        is_retained
    ].doc_id.isin(high_quality_pdf.doc_id)
    assert (
        is_retained[labels_pdf.quality == 1].mean() > 0.98
        and is_retained[labels_pdf.quality == 0].mean() < 0.05
    )

    lines = line_deduped_pdf.text.str.split("\n").explode()
    assert lines[lines.str.strip() != ""].is_unique and len(
        line_deduped_pdf
    ) > 0.85 * len(high_quality_pdf)
    assert (line_deduped_pdf.n_chars == line_deduped_pdf.text.str.len()).all()
    assert (
        set(pieces_pdf.doc_id)
        == set(doc_deduped_pdf.doc_id)
        <= set(line_deduped_pdf.doc_id)
    )


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    # The insult is synthetic. The rewrapped copy shares no lines with the original,
    # so only the Jaccard join can detect it.
    original = generate_text("copied", 300)
    rewrapped = replace_words(original, 1, 2).replace("e ", "e\n")
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (10, "You idiot."), (11, original), (12, rewrapped)]
    )
    columns = docs_df.columns
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10}, {2, 3}, set(), {12}, set()]
    ):
        assert docs_df.columns == columns
        docs_df, expected_ids = (
            store(stage(spark, docs_df, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert docs_df.where("doc_id = 5").count() == 1


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, no_documents, small_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, no_documents, small_dir).collect()
        == []
    )


def test_corpus_token_counts_and_digests_match_reference_tokenizer(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    byte_tokenizer = Tokenizer.from_file(tokenizer_file(corpus.BYTE_TOKENIZER))
    counts = [
        (len(encoded), len(encoded) > 512)
        for encoded in byte_tokenizer.encode_batch(texts)
    ]
    assert [
        row[2:] for row in sorted(queries.token_counts(spark, small_dir).collect())
    ] == counts

    word_tokenizer = Tokenizer.from_file(tokenizer_file(corpus.WORD_TOKENIZER))
    rows = sorted(queries.bpe_round_trip(spark, small_dir).collect())
    for row, encoding in zip(rows, word_tokenizer.encode_batch(texts), strict=True):
        digest_inputs = " ".join(map(str, encoding.ids)), word_tokenizer.decode(
            encoding.ids, False
        )
        assert row[1:] == (
            len(encoding),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        )


def test_cli_runs_operator(spark, small_dir, capsys):
    main(["token_counts", small_dir, "--show", "1"], packages=["llm"])
    assert "n_tokens" in capsys.readouterr().out


def test_spread_repartitions_only_tables_with_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism

    def create_parquet_df(name, n_files):
        spark.range(0, 100 * parallelism, numPartitions=n_files).write.parquet(
            str(tmp_path / name)
        )
        return spark.read.parquet(str(tmp_path / name))

    partition_counts_df = (
        spread(create_parquet_df("one", 1)).groupBy(spark_partition_id()).count()
    )
    assert [n_rows for _, n_rows in partition_counts_df.collect()] == [
        100
    ] * parallelism
    multi_file_df = create_parquet_df("many", parallelism)
    assert spread(multi_file_df) is multi_file_df
