"""Test that streaming output matches batch output regardless of micro-batching, row order, replays or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.presets import SHOP
from holdfast.queries import scoring, table, table_path
from holdfast.stages.recipe import Recipe
from holdfast.streaming.files import FileStream
from holdfast.streaming.scoring import (
    answer_stream,
    transform_feature_stream,
    feed_schema,
    request_schema,
)
from tests.helpers import rows


class FileArrivalSimulator:
    """Write a table to a stream's source directory as three randomly ordered files to simulate late-arriving rows."""

    def __init__(self, data_dir, name, schema, base_dir):
        source = pq.read_table(table_path(data_dir, name))
        self.parts = [
            source.take(idx)
            for idx in np.array_split(
                np.random.default_rng(3).permutation(len(source)), 3
            )
        ]
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.inbox.mkdir()
        self.stream = FileStream(
            str(self.inbox), schema, str(base_dir / "progress"), files_per_batch=1
        )

    def deliver(self, num_files):
        for _ in range(num_files):
            pq.write_table(
                self.parts.pop(), self.inbox / f"part-{len(self.parts)}.parquet"
            )


def test_requests_are_scored_exactly_once_across_restarts(spark, tiny_dir, tmp_path):
    simulator = FileArrivalSimulator(
        tiny_dir, "score_requests", request_schema(SHOP), tmp_path
    )
    for num_files in (2, 0, 1):
        simulator.deliver(num_files)
        streamed_df = answer_stream(
            spark,
            simulator.stream,
            table_path(tiny_dir, "tree_nodes"),
            simulator.output,
            SHOP,
        )
    batch_df = scoring.score_json_requests(spark, tiny_dir)
    assert rows(streamed_df.select(*batch_df.columns)) == rows(batch_df)


def test_scoring_stream_raises_if_model_is_missing(spark, tmp_path):
    stream = FileStream(str(tmp_path), request_schema(SHOP), str(tmp_path / "progress"))
    with pytest.raises(FileNotFoundError):
        answer_stream(
            spark, stream, str(tmp_path / "absent"), str(tmp_path / "output"), SHOP
        )


def test_full_feature_recipe_on_stream_matches_batch(spark, tiny_dir, tmp_path):
    recipe = Recipe.from_config({**SHOP.repairs, **SHOP.features}).fit(
        table(spark, tiny_dir, "shoppers")
    )
    recipe.save(str(tmp_path / "recipe"))
    simulator = FileArrivalSimulator(
        tiny_dir, "shopper_feed", feed_schema(SHOP), tmp_path
    )
    for num_files in (1, 2):
        simulator.deliver(num_files)
        streamed_df = transform_feature_stream(
            spark, simulator.stream, str(tmp_path / "recipe"), simulator.output
        )
    assert rows(streamed_df) == rows(
        recipe.transform(table(spark, tiny_dir, "shopper_feed")).select(
            *streamed_df.columns
        )
    )


def test_streaming_percentile_ranks_with_high_cardinality(spark, tmp_path):
    train_df = spark.range(260_000).selectExpr("double(id) AS x")
    Recipe.from_config({"percentile_ranks": {"columns": ["x"]}}).fit(train_df).save(
        f"{tmp_path}/recipe"
    )
    train_df.filter("x % 50000 = 0").write.parquet(f"{tmp_path}/inbox")
    stream = FileStream(f"{tmp_path}/inbox", "x double", f"{tmp_path}/progress")
    streamed_df = transform_feature_stream(
        spark, stream, f"{tmp_path}/recipe", f"{tmp_path}/output"
    )
    assert sorted(streamed_df.collect()) == [
        (x, (x + 1) / 260_000) for x in range(0, 260_000, 50_000)
    ]
