"""Test graph algorithms against brute force on hubs, long chains, self-loops and sinks."""

import heapq
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support import measured_work, collect_sorted_rows, table
from tripflow.graph import community_search, loops, messages, property_graph
from tripflow.graph.communities import find_communities, modularity
from tripflow.graph.components import (
    label_connected_components,
    find_strongly_connected_components,
)
from tripflow.graph.messages import Network
from tripflow.graph.pagerank import pagerank
from tripflow.graph.paths import (
    compute_hop_distances,
    compute_landmark_distances,
    compute_shortest_path_lengths,
    with_distance_map,
)
from tripflow.graph.patterns import count_three_cycles, find_two_hop_pairs
from tripflow.graph.property_graph import EdgeAudit, Graph, number_vertices

# Vertex 4 is a sink, 1 -> 2 is a parallel edge and 2 has a self-loop.
SMALL_GRAPH_EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (2, 2)]


def make_graph(spark, ids, edges):
    vertices = table(spark, "id bigint", [(vertex,) for vertex in ids])
    return Graph(vertices, table(spark, "src bigint, dst bigint", edges))


def generate_random_edges(num_vertices, num_edges):
    """Generate skewed random edges, about a third of which have vertex 0 as their source."""
    rng = random.Random(num_vertices)
    return [
        (
            max(0, rng.randrange(-num_vertices // 2, num_vertices)),
            rng.randrange(num_vertices),
        )
        for _ in range(num_edges)
    ]


def reference_shortest_paths(target, lengths):
    """Return the minimum (length, hops) of each vertex that reaches `target`, using Dijkstra."""
    in_edges = defaultdict(list)
    distances = {}
    queue = [(0, 0, target)]
    for (src, dst), length in lengths.items():
        in_edges[dst].append((src, length))
    while queue:
        total, hops, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = total, hops
            for src, length in in_edges[vertex]:
                heapq.heappush(queue, (total + length, hops + 1, src))
    return distances


def reference_pagerank(ids, edges, reset_probability, tolerance):
    out_degree = Counter(src for src, _ in edges)
    rank = Counter()
    delta = Counter(dict.fromkeys(ids, reset_probability))
    while delta:
        rank.update(delta)
        previous_delta, delta = delta, Counter()
        for src, dst in edges:
            if previous_delta[src] > tolerance:
                delta[dst] += (
                    (1 - reset_probability) * previous_delta[src] / out_degree[src]
                )
    return {vertex: rank[vertex] * len(ids) / rank.total() for vertex in ids}


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower task sizes so a few hundred links use many tasks, adaptive execution and salting."""
    monkeypatch.setattr(loops, "FEWEST_ROWS_PER_TASK", 50)
    monkeypatch.setattr(loops, "MOST_ROWS_PER_TASK", 100)


@pytest.fixture
def setting_aside_early(monkeypatch):
    """Evict inactive rows from the state every second superstep, even if there are only a few."""
    monkeypatch.setattr(messages, "LARGE_STATE_ROWS", 1)
    monkeypatch.setattr(messages, "FEWEST_ROWS_SET_ASIDE", 1)


@pytest.fixture
def steps(monkeypatch):
    """Record one entry per message-passing superstep."""
    calls, deliver = [], Network.deliver
    monkeypatch.setattr(
        Network, "deliver", lambda *args: calls.append(1) or deliver(*args)
    )
    return calls


def test_edges_require_both_endpoints(spark, tmp_path):
    graph = make_graph(
        spark, [1, 2], [(1, 2), (1, 2), (2, 2), (1, 3), (None, 1), (9, None)]
    )
    edges, audit = graph.write_edges(str(tmp_path / "edges"))

    assert audit == EdgeAudit(accepted=3, null_end=2, unknown_end=1)
    assert collect_sorted_rows(edges) == [(1, 2), (1, 2), (2, 2)]
    assert collect_sorted_rows(
        graph.triplets(), "src.id", "dst.id"
    ) == collect_sorted_rows(edges)
    assert collect_sorted_rows(graph.pairs_where("a.id = b.id"), "edge.src") == [(2,)]
    assert collect_sorted_rows(graph.with_degrees()) == [
        (1, 2, 0, 1, 0),
        (2, 1, 3, 1, 2),
    ]


def test_pagerank_on_small_graph(spark):
    graph = make_graph(spark, range(1, 6), SMALL_GRAPH_EDGES)
    original_conf = spark.conf.getAll
    ranks = pagerank(graph.vertices, graph.links)

    expected = {1: 0.994869, 2: 1.881707, 3: 1.076966, 4: 0.742998, 5: 0.303460}
    assert dict(collect_sorted_rows(ranks)) == pytest.approx(expected, abs=1e-6)
    assert ranks.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_pagerank_with_salted_hub(spark, as_if_large, setting_aside_early):
    ids = range(150)
    edges = generate_random_edges(150, 450)
    graph = make_graph(spark, ids, edges)
    ranks = pagerank(graph.vertices, graph.links, reset_probability=0.5, tolerance=0.03)
    assert dict(collect_sorted_rows(ranks)) == pytest.approx(
        reference_pagerank(ids, edges, 0.5, 0.03)
    )


def test_pagerank_rejects_zero_tolerance(spark):
    graph = make_graph(spark, [1], [(1, 1)])
    with pytest.raises(ValueError):
        pagerank(graph.vertices, graph.candidates, tolerance=0)


def test_hub_messages_are_spread_across_partitions(spark, as_if_large):
    graph = make_graph(spark, range(400), [(0, leaf) for leaf in range(1, 400)])
    with Network(graph.vertices, graph.links) as network:
        messages = network.deliver(graph.vertices.where("id = 0"), sends=lit(True))
        partition_sizes = collect_sorted_rows(
            messages.groupBy(spark_partition_id()).count(), "count"
        )

    assert sum(count for (count,) in partition_sizes) == 400
    assert max(partition_sizes) < (150,)


def test_distance_map_with_multiple_landmarks(spark):
    graph = make_graph(spark, range(1, 7), SMALL_GRAPH_EDGES)
    result = with_distance_map(graph.vertices, graph.links, [1, 4, 99])
    assert dict(result.collect()) == {
        1: {1: 0, 4: 3},
        2: {1: 2, 4: 2},
        3: {1: 1, 4: 1},
        4: {4: 0},
        5: {1: 1, 4: 4},
        6: {},
    }


def test_landmark_distances_on_long_chain(spark):
    edges = [(n + 1, n) for n in range(120)] + [(90, 60), (0, 120), (50, 50), (7, 121)]
    graph = make_graph(spark, range(122), edges)
    result = compute_landmark_distances(
        graph.vertices, graph.links, graph.vertices.where("id IN (0, 40)")
    )
    assert collect_sorted_rows(result) == sorted(
        (vertex, landmark, hops)
        for landmark in (0, 40)
        for vertex, (_, hops) in reference_shortest_paths(
            landmark, dict.fromkeys(edges, 1)
        ).items()
    )


def test_bidirectional_chain_converges_in_few_supersteps(spark, steps):
    directed_edges = [(n + 1, n) for n in range(200)] + [
        (150, 100),
        (30, 201),
        (201, 202),
        (202, 30),
    ]
    edges = directed_edges + [(dst, src) for src, dst in directed_edges]
    graph = make_graph(spark, range(203), edges)
    result = compute_hop_distances(
        graph.vertices, graph.links, graph.vertices.where("id = 0")
    )

    expected = reference_shortest_paths(0, dict.fromkeys(edges, 1))
    assert dict(collect_sorted_rows(result)) == {
        vertex: hops for vertex, (_, hops) in expected.items()
    }
    assert len(steps) <= 42


def test_converged_vertices_are_not_shuffled_every_superstep(spark, steps, monkeypatch):
    monkeypatch.setattr(messages, "LARGE_STATE_ROWS", 1_000)
    monkeypatch.setattr(loops, "FEWEST_ROWS_PER_TASK", 10_000)
    edges = [(0, leaf) for leaf in range(1, 10_000)] + [(-n, -n - 1) for n in range(20)]
    graph = make_graph(spark, range(-20, 10_000), [*edges, (-15, 0)])
    seeds = spark.range(1).withColumn("value", lit(0))
    with Network(graph.vertices, graph.links) as network, measured_work(
        spark
    ) as metrics:
        result, _ = network.spread_minimum(seeds, col("value") + 1)

    assert dict(collect_sorted_rows(result)) == {
        n: min(n, 1) if n > 0 else -n for n in range(-20, 10_000)
    }
    assert len(steps) > 20 and metrics["shuffled"] < len(steps) * 10_000 / 4


def test_shortest_paths_break_ties_by_fewest_hops(spark, setting_aside_early):
    rng = random.Random(3)
    lengths = {
        edge: Decimal(rng.choice([10, 20, 30])) / 100
        for edge in generate_random_edges(30, 130)
    }
    schema = "src bigint, dst bigint, length decimal(12,2)"
    links = table(spark, schema, [(*edge, length) for edge, length in lengths.items()])
    result = compute_shortest_path_lengths(spark.range(30), links, spark.range(1, 2))
    expected = sorted(
        (vertex, *distance)
        for vertex, distance in reference_shortest_paths(1, lengths).items()
    )
    assert collect_sorted_rows(result, "id", "length", "hops") == expected


def test_long_chains_form_one_component_each(spark):
    edges = [(n, n + 1) for n in range(1_000) if n != 599] + [(-1, -1)]
    graph = make_graph(spark, range(-2, 1_001), edges)
    components = label_connected_components(graph.vertices, graph.links).groupBy(
        "label"
    )
    id_ranges = components.agg(F.min("id"), F.max("id"), F.count("*")).drop("label")
    assert collect_sorted_rows(id_ranges) == [
        (-2, -2, 1),
        (-1, -1, 1),
        (0, 599, 600),
        (600, 1_000, 401),
    ]


def test_strongly_connected_components_match_mutual_reachability(spark):
    rings = [
        (base + n, base + (n + 1) % 3) for base in range(0, 12, 3) for n in range(3)
    ]
    ids = range(14)
    edges = [*rings, (0, 3), (3, 6), (6, 4), (7, 9), (9, 12), (12, 12)]
    distances_to = {
        vertex: reference_shortest_paths(vertex, dict.fromkeys(edges, 1))
        for vertex in ids
    }
    components = {
        v: [other for other in distances_to[v] if v in distances_to[other]] for v in ids
    }

    graph = make_graph(spark, ids, edges)
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]
    assert (
        collect_sorted_rows(
            find_strongly_connected_components(graph.vertices, graph.links)
        )
        == expected
    )


def test_components_reject_ids_whose_hashes_could_collide(spark):
    string_ids = table(spark, "id string, src string, dst string", [])
    with pytest.raises(TypeError, match="number_vertices"):
        label_connected_components(string_ids, string_ids)


def test_names_get_distinct_ids_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        property_graph.F, "xxhash64", lambda name: F.length(name).cast("bigint")
    )
    pairs = [("ab", "cd"), ("cd", "efg")]
    names, edges = number_vertices(table(spark, "src string, dst string", pairs))

    name_by_id = dict(collect_sorted_rows(names))
    assert (
        sorted(
            (name_by_id[src], name_by_id[dst])
            for src, dst in collect_sorted_rows(edges)
        )
        == pairs
    )


def test_three_cycle_counts_are_exact_with_hub(spark):
    edges = generate_random_edges(25, 250) + [(leaf, 0) for leaf in range(25)]
    links = set(edges)
    cycles = (
        a for a, b, c in permutations(range(25), 3) if {(a, b), (b, c), (c, a)} <= links
    )
    result = count_three_cycles(make_graph(spark, range(25), edges).links)
    assert dict(collect_sorted_rows(result)) == Counter(cycles)


def test_two_hop_pairs_pick_intermediate_by_weight_then_lowest_id(spark):
    edges = (
        [(1, 2)] * 9
        + [(2, 5)]
        + [(1, 3), (3, 5), (1, 4), (4, 5)] * 2
        + [(3, 4), (1, 1)]
    )
    assert collect_sorted_rows(
        find_two_hop_pairs(make_graph(spark, range(1, 6), edges).links)
    ) == [(1, 5, 3, 3, 2)]


@pytest.mark.parametrize("most_searched", [512, 6, 1])
def test_loosely_connected_cliques_form_communities(spark, monkeypatch, most_searched):
    monkeypatch.setattr(community_search, "MOST_VERTICES", most_searched)
    cliques = [
        pair for base in (0, 5, 10) for pair in combinations(range(base, base + 5), 2)
    ]
    graph = make_graph(spark, range(16), [*cliques, (0, 5), (6, 10), (11, 1)])
    result = find_communities(graph.vertices, graph.links)

    assert collect_sorted_rows(result, "id", "community") == [
        (n, n // 5 * 5) for n in range(16)
    ]
    assert modularity(result, graph.links, "community") == pytest.approx(
        30 / 33 - 1 / 3
    )


def generate_grid_edges(side):
    horizontal_edges = [(n, n + 1) for n in range(side**2) if (n + 1) % side]
    return horizontal_edges + [(n, n + side) for n in range(side**2 - side)]


@pytest.mark.parametrize(
    "edges, district",
    [
        ([(n, (n + 1) % 36) for n in range(36)], "id div 6"),
        (generate_grid_edges(6), "array(id div 18, id % 6 div 3)"),
        (generate_grid_edges(12), "array(id div 48, id % 12 div 4)"),
    ],
    ids=["ring", "small grid", "large grid"],
)
def test_community_modularity_meets_uniform_district_baseline(spark, edges, district):
    graph = make_graph(spark, {vertex for edge in edges for vertex in edge}, edges)
    result = find_communities(graph.vertices, graph.links).withColumn(
        "district", expr(district)
    )
    actual, baseline = (
        modularity(result, graph.links, name) for name in ("community", "district")
    )
    assert actual >= baseline - 1e-12
