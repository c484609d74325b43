"""Tests for the helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylift.llm.__main__ import main
from skylift.llm.components import connected_components
from skylift.llm.corpus import bounded_sample
from skylift.llm.learning import fit_temperature, sigmoid
from skylift.llm.tasks import aggregate_to_array
from skylift.llm.texts import NON_SPACE, TextBuffer
from tests.support.compare import values


@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40)))
def test_words_match_python_split_and_are_hashed_by_content(texts):
    buffer = TextBuffer.of(pa.array(texts, pa.string()))
    words = buffer.words(NON_SPACE)
    actual = [buffer.data[start:end] for start, end in zip(words.starts, words.ends)]
    expected = [(text or "").encode().split() for text in texts]
    assert [actual[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == expected
    hashes = buffer.hashes(words).tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(5000, numPartitions=n), 40, "id") for n in (1, 7)
    )
    assert values(single_partition, "id") == values(multi_partition, "id")
    assert single_partition.count() == 40
    assert bounded_sample(spark.range(30), 40, "id").count() == 30


def test_arrays_are_summed_across_tasks(spark):
    def update_counts(counts, batches):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % 5000, 1)

    assert (
        aggregate_to_array(
            spark.range(15_000, numPartitions=4), update_counts, (5000,)
        ).tolist()
        == [3] * 5000
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_finds_connected_components_across_tasks(spark):
    chain = np.random.default_rng(0).permutation(30).tolist()
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=50
    )
    expected = [*((n, 0) for n in range(1, 30)), *((n, 100) for n in range(101, 200))]
    assert sorted(values(components, "node", "root")) == expected


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["benchmark_contamination", small_dir, str(tmp_path / "report")])
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "report")).count() == documents.count()
