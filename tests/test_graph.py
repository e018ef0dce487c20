from arlake.operators.graph import connected_components


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 30)] + [(2000, 2000)]
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {row.node: row.component for row in found} == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1030), 1000), 2000: 2000}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
