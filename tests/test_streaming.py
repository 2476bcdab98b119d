"""Tests that streaming jobs match their batch equivalents, with a crash after each micro-batch."""

import os
import time
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import assert_same_rows
from worklens.operators.chunks import packed_chunks
from worklens.operators.classification import flag_by_threshold, summarise
from worklens.operators.features import chunk_counts
from worklens.operators.vocabulary import learn_terms
from worklens.queries.tables import Tables
from worklens.settings import SMALL_INPUT_RULES, ThresholdRules
from worklens.sources.adverts import filter_by_years
from worklens.sources.schema import ADVERT_SCHEMA, PACKED_SCHEMA
from worklens.streaming import extraction, summaries, vocabulary
from worklens.streaming.runner import Inbox
from worklens.streaming.sinks import BatchTable


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a generator function that feeds a streaming job one file at a time.

    It yields the cumulative input and the output path after each file is processed. Each file's
    mtime is a month earlier than the previous one. Each micro-batch fails after publishing its
    output, which makes Spark replay it on restart.
    """
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    publish = BatchTable.publish

    def publish_and_crash(*args, **kwargs):
        publish(*args, **kwargs)
        raise RuntimeError("This crash is part of the test")

    def run(start, batches):
        for index, batch in enumerate(batches):
            pq.write_table(batch, input_dir / f"{index}.parquet")
            mtime = time.time() - timedelta(days=30 * index).total_seconds()
            os.utime(input_dir / f"{index}.parquet", (mtime, mtime))
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="part of the test"
            ):
                patch.setattr(BatchTable, "publish", publish_and_crash)
                with start(spark, Inbox(str(input_dir)), output_dir) as job:
                    job.catch_up()
            with start(spark, Inbox(str(input_dir)), output_dir) as job:
                job.catch_up()
            yield spark.read.parquet(str(input_dir)), output_dir

    return run


def split_with_duplicate_file(folder, name):
    """Split a Parquet table into two batches and append a duplicate of the first."""
    rows = pq.read_table(f"{folder}/{name}.parquet")
    return [rows[::2], rows[1::2], rows[::2]]


def test_extraction_writes_each_input_advert_exactly_once(spark, odd_tables, deliver):
    extractor = Tables(spark, odd_tables).extractor()
    start = partial(extraction.start_extraction, extractor=extractor)
    for cumulative_df, output_dir in deliver(
        start, split_with_duplicate_file(odd_tables, "adverts")
    ):
        expected = packed_chunks(filter_by_years(cumulative_df), extractor)
        assert_same_rows(extraction.read_extracted(spark, output_dir), expected)


def test_advert_chunk_counts_accumulate_across_batches(spark, odd_tables, deliver):
    batches = split_with_duplicate_file(odd_tables, "archive_chunks")
    for cumulative_df, output_dir in deliver(
        summaries.start_occupation_summary, batches
    ):
        stored_df = summaries.read_summary(spark, output_dir)
        expected = summarise(
            flag_by_threshold(chunk_counts(cumulative_df, 0.45), ThresholdRules())
        )
        assert_same_rows(stored_df, expected.select(*stored_df.columns))


def test_streaming_vocabulary_matches_batch_on_cumulative_input(
    spark, odd_tables, deliver
):
    start = partial(vocabulary.start_vocabulary_upkeep, rules=SMALL_INPUT_RULES)
    for cumulative_df, output_dir in deliver(
        start, split_with_duplicate_file(odd_tables, "archive_packed")
    ):
        expected = learn_terms(cumulative_df, SMALL_INPUT_RULES)
        assert_same_rows(vocabulary.read_vocabulary(spark, output_dir), expected)


def test_indicator_deduplicates_adverts_and_counts_terms_per_row(
    spark, table, tiny_tables, deliver
):
    def make_batch(*rows):
        columns = ("job_id", "soc_2020", "full_text")
        records = [dict(zip(columns, row), date=date(2020, 3, 1)) for row in rows]
        return pa.Table.from_pylist(records, to_arrow_schema(ADVERT_SCHEMA))

    vocabularies = [
        table("noun_chunk string", [("data",), ("data data",), ("data data data",)])
    ]
    start = partial(
        summaries.start_monthly_indicator,
        extractor=Tables(spark, tiny_tables).extractor(),
        learn=vocabularies.pop,
    )
    all_terms = "data, data data, data data data"
    batches = [
        make_batch(
            (None, "2433", "data, data data, data"), (None, "2433", "data data data")
        ),
        make_batch(
            (None, "2433", all_terms), ("1", "2433", None), ("2", "n/a", all_terms)
        ),
        make_batch(
            (None, "2433", all_terms), (None, "2433", ""), ("1", "SOC 2433", all_terms)
        ),
    ]
    expected = [(1, 0, 0.0), (2, 1, 50.0), (3, 2, 200 / 3)]
    for (_, output_dir), metrics in zip(deliver(start, batches), expected, strict=True):
        assert_same_rows(
            summaries.read_summary(spark, output_dir), [(2020, 3, *metrics)]
        )


@pytest.mark.parametrize(
    "start, rules",
    [
        (summaries.start_occupation_summary, ThresholdRules()),
        (vocabulary.start_vocabulary_upkeep, SMALL_INPUT_RULES),
    ],
)
def test_restart_with_different_threshold_is_rejected(spark, tmp_path, start, rules):
    (tmp_path / "inbox").mkdir()
    source = Inbox(str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "output")
    with start(spark, source, output_dir, rules) as job:
        job.catch_up()
    with pytest.raises(
        ValueError, match=f"started with {{'min_sim': {rules.min_sim}}}"
    ):
        start(spark, source, output_dir, replace(rules, min_sim=0.9))


@pytest.mark.parametrize("stream", ["extraction", "indicator"])
def test_restart_with_different_target_or_model_is_rejected(
    spark, tiny_tables, tmp_path, stream
):
    (tmp_path / "inbox").mkdir()
    tables = Tables(spark, tiny_tables)
    source = Inbox(str(tmp_path / "inbox"))
    get_terms = partial(spark.sql, "SELECT 'data' AS noun_chunk")
    start_fns = {
        "extraction": extraction.start_extraction,
        "indicator": partial(summaries.start_monthly_indicator, learn=get_terms),
    }
    start = partial(start_fns[stream], spark, source, str(tmp_path / "output"))
    with start(tables.extractor()) as job:
        job.catch_up()
    with pytest.raises(ValueError, match="started with {'target': 'data'}"):
        start(replace(tables.extractor(), target="safety"))
    with pytest.raises(ValueError, match="started with {'model'"):
        start(replace(tables.extractor(), model=tables.polish_model))


def test_small_batch_does_not_rewrite_unaffected_term_counts(spark, deliver):
    def make_batch(*rows):
        rows = [(job_id, code, 2024, 1, [term], [0.5]) for job_id, code, term in rows]
        records = [dict(zip(PACKED_SCHEMA.names, row)) for row in rows]
        return pa.Table.from_pylist(records, to_arrow_schema(PACKED_SCHEMA))

    rare_terms = make_batch(*((str(n), "6135", f"term {n % 100}") for n in range(400)))
    start = partial(vocabulary.start_vocabulary_upkeep, rules=SMALL_INPUT_RULES)
    *_, (_, output_dir) = deliver(
        start, [rare_terms, make_batch(("new", "2433", "term 7"))]
    )
    for name in ("term_counts", "anchor_term_totals"):
        assert BatchTable(spark, f"{output_dir}/{name}").latest().rows_written == 2
    assert_same_rows(
        vocabulary.read_vocabulary(spark, output_dir), [("term 7", 401 / 5, 0.5, 5)]
    )


def test_sink_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    sink = BatchTable(spark, tmp_path)
    sink.append(spark.range(1), batch_id=5)
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        sink.append(spark.range(1), batch_id=0)
