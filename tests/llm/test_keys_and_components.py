import random

from pyspark.sql.functions import expr, spark_partition_id

from fleetprint.llm import components
from fleetprint.llm.keys import deduplicate_by_id, salted_join
from fleetprint.sources.tables import create_local_df
from tests.llm.support import create_documents_df, summarize_components
from tests.support import collect_sorted_rows, session_settings


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "30"}
    ):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count", "id"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2_500


def test_components_converge_quickly_on_long_path_and_random_graph(spark, monkeypatch):
    rng = random.Random(0)
    pairs = [(k, k + 1) for k in range(-200, 0)]
    pairs += [tuple(rng.sample(range(1, 300), 2)) for _ in range(220)]
    calls, original_nodes = [], components._nodes
    monkeypatch.setattr(
        components, "_nodes", lambda edges: calls.append(1) or original_nodes(edges)
    )

    result_df = components.connected_components(
        create_local_df(spark, pairs, "a bigint, b bigint")
    )
    summary = summarize_components(range(-200, 300), pairs)
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, _, root, is_kept in summary if not is_kept
    ]
    assert len(calls) <= 12


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]
