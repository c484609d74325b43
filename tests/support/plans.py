"""Helpers for inspecting physical plans and overriding the Spark settings that affect them."""

from __future__ import annotations

import contextlib
import io
import re
from collections.abc import Callable, Iterator, Mapping
from unittest import mock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from skylift.session import materialize

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, without truncating filters."""
    full_metadata_conf = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with full_metadata_conf, contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def _sum_shuffle_bytes(plan: JavaObject) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _sum_shuffle_bytes(plan.plan())
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        _sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written to compute ``build_df()``, including all its checkpoints."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        materialize(build_df())
    checkpointed_dfs = (call.args[0] for call in checkpoint_spy.call_args_list)
    return sum(
        _sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        for df in checkpointed_dfs
    )


@contextlib.contextmanager
def written_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that are written within the block."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def record_write(df: DataFrame) -> object:
        written_dfs.append(df)
        return get_writer(df)

    with mock.patch.object(df_class, "write", property(record_write)):
        yield written_dfs


@contextlib.contextmanager
def only_scalable_writes(spark: SparkSession) -> Iterator[None]:
    """Fail any write or checkpoint using a Cartesian product, nested loop join or row-wise Python UDF."""
    df_class = type(spark.range(0))

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            assert not UNSCALABLE_OPERATORS.search(
                df._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df)

        return wrapper

    with (
        mock.patch.object(df_class, "checkpoint", with_plan_check(df_class.checkpoint)),
        mock.patch.object(
            df_class, "write", property(with_plan_check(df_class.write.fget))
        ),
    ):
        yield
