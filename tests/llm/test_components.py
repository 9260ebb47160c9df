import random

from claimtide.llm.components import connected_components
from claimtide.operators.joins import BROADCAST_LIMIT_CONF_KEY
from claimtide.sources.tables import create_local_table


def test_iterative_shuffle_joins_do_not_inflate_plan_size_estimate(spark, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, 0)
    chain = random.Random(5).sample(range(300), 300)
    edges_df = create_local_table(spark, list(zip(chain, chain[1:])), "a int, b int")
    components_df = connected_components(edges_df, "a", "b")
    assert sorted(components_df.collect()) == [(vertex, 0) for vertex in range(1, 300)]
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 100_000
    )
