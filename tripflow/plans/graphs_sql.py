"""DuckDB reference SQL for the queries in `plans.graphs`."""

from tripflow.plans.common_sql import LEDGER, ROUTED_TRIPS

_ZONE_GRAPH = """
vertices AS (SELECT locationid AS id, borough, zone_name, service_zone, 0 AS graph FROM taxi_zones),
edges AS (
    SELECT row_id, pulocationid AS src, dolocationid AS dst, 0 AS graph FROM green_trips
    WHERE pulocationid IN (SELECT id FROM vertices) AND dolocationid IN (SELECT id FROM vertices)
)"""

_PAYMENT_GRAPH = f"""{LEDGER},
edges AS (
    SELECT from_address AS src, to_address AS dst, 0 AS graph FROM confirmed
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL
),
vertices AS (SELECT src AS id, graph FROM edges UNION SELECT dst, graph FROM edges)"""

# Requires `vertices` and `edges` CTEs, whose `graph` column identifies each row's graph.
_PAGERANK = """
shares AS MATERIALIZED (
    SELECT graph, src, dst, count(*) / sum(count(*)) OVER (PARTITION BY graph, src) AS share
    FROM edges GROUP BY graph, src, dst
),
changes(graph, id, change) AS (
    SELECT graph, id, 0.17::DOUBLE FROM vertices
    UNION ALL
    SELECT s.graph, s.dst, sum(0.83 * c.change * s.share)
    FROM changes c JOIN shares s ON s.graph = c.graph AND s.src = c.id
    WHERE c.change > 0.01 GROUP BY s.graph, s.dst
),
ranks AS (
    SELECT graph, id, sum(change) / avg(sum(change)) OVER (PARTITION BY graph) AS pagerank
    FROM changes GROUP BY graph, id
)"""

# Requires `edges` and `landmarks` CTEs.
_HOPS = """
hops(id, landmark, distance) USING KEY (id, landmark) AS (
    SELECT id, id, 0 FROM landmarks
    UNION ALL
    SELECT DISTINCT e.src, h.landmark, h.distance + 1
    FROM hops h JOIN edges e ON e.dst = h.id
    ANTI JOIN recurring.hops seen ON seen.id = e.src AND seen.landmark = h.landmark
)"""

# Requires `vertices` and `edges` CTEs. Labels each connected component with its smallest id.
_COMPONENT_LABELS = """
ties AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT t.dst, min(l.label)
    FROM labels l JOIN ties t ON t.src = l.id JOIN recurring.labels held ON held.id = t.dst
    WHERE l.label < held.label GROUP BY t.dst
)"""

GRAPH_VERTICES = f"""
WITH {_ZONE_GRAPH}
SELECT id, borough, zone_name, service_zone,
       (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
       (SELECT count(DISTINCT dst) FROM edges WHERE src = id) AS out_neighbours,
       (SELECT count(DISTINCT src) FROM edges WHERE dst = id) AS in_neighbours
FROM vertices
"""

GRAPH_EDGES = f"""
WITH {_ZONE_GRAPH}
SELECT row_id, src, dst FROM edges
"""

GRAPH_TRIPLETS = f"""
WITH {_ZONE_GRAPH}
SELECT row_id, src AS src_id, a.borough AS src_borough, a.zone_name AS src_zone,
       a.service_zone AS src_service_zone, dst AS dst_id, b.borough AS dst_borough,
       b.zone_name AS dst_zone, b.service_zone AS dst_service_zone
FROM edges JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst
"""

SAME_ZONE_PAIRS = f"""
WITH {_ZONE_GRAPH}
SELECT row_id, src AS a_id, dst AS b_id, a.borough, a.service_zone
FROM edges JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst
WHERE a.borough = b.borough AND a.service_zone = b.service_zone
"""

SAME_ZONE_COUNT = f"""
SELECT borough, service_zone, count(*) AS edge_count FROM ({SAME_ZONE_PAIRS}) GROUP BY ALL
"""

SHORTEST_PATHS = f"""
WITH RECURSIVE {_ZONE_GRAPH},
landmarks AS (SELECT id FROM vertices WHERE id = 1),
{_HOPS}
SELECT id, id || '->1' AS id_to_1, distance AS shortest_distance
FROM vertices LEFT JOIN hops USING (id)
"""

LANDMARK_DISTANCES = f"""
WITH RECURSIVE {_ZONE_GRAPH},
landmarks AS (
    SELECT first(id ORDER BY arrivals DESC, id) AS id
    FROM (SELECT *, (SELECT count(*) FROM edges WHERE dst = id) AS arrivals FROM vertices)
    WHERE borough IS NOT NULL GROUP BY borough
),
{_HOPS}
SELECT id, landmark, distance FROM hops
"""

ZONE_SHORTEST_MILES = f"""
WITH RECURSIVE {ROUTED_TRIPS},
links AS (
    SELECT pulocationid AS src, dolocationid AS dst,
           list_sort(list(trip_distance))[(count(*) + 1) // 2] AS miles
    FROM routed WHERE fleet = 'green' AND trip_distance > 0 GROUP BY src, dst
),
best(id, miles, hops) USING KEY (id) AS (
    SELECT locationid, 0::DECIMAL(22,2), 0 FROM taxi_zones WHERE locationid = 1
    UNION ALL
    SELECT way.id, way.miles, way.hops
    FROM (
        SELECT l.src AS id, (b.miles + l.miles)::DECIMAL(22,2) AS miles, b.hops + 1 AS hops
        FROM best b JOIN links l ON l.dst = b.id
    ) way
    LEFT JOIN recurring.best known ON known.id = way.id
    WHERE known.id IS NULL OR (way.miles, way.hops) < (known.miles, known.hops)
    QUALIFY row_number() OVER (PARTITION BY way.id ORDER BY way.miles, way.hops) = 1
)
SELECT locationid AS id, miles, hops FROM taxi_zones LEFT JOIN best ON best.id = locationid
"""

ZONE_PAGERANK = f"""
WITH RECURSIVE {_ZONE_GRAPH}, {_PAGERANK}
SELECT id, pagerank, CASE WHEN place <= 5 THEN place::INTEGER END AS top_rank
FROM (SELECT *, row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) AS place FROM ranks)
"""

ZONE_MONTHLY_PAGERANK = f"""
WITH RECURSIVE {ROUTED_TRIPS},
edges AS (
    SELECT month AS graph, pulocationid AS src, dolocationid AS dst
    FROM routed WHERE year(pickup_at) = 2023
),
vertices AS (
    SELECT locationid AS id, unnest((SELECT list(DISTINCT graph) FROM edges)) AS graph
    FROM taxi_zones
),
{_PAGERANK}
SELECT graph AS month, id, pagerank FROM ranks
"""

ZONE_TWO_LEG_LINKS = f"""
WITH {_ZONE_GRAPH},
links AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL),
ways AS (
    SELECT a.src AS a_id, a.dst AS via, b.dst AS c_id, least(a.n, b.n) AS strength
    FROM links a JOIN links b ON b.src = a.dst
)
SELECT a_id, c_id, count(*) AS via_count, first(via ORDER BY strength DESC, via) AS best_via,
       max(strength) AS best_strength
FROM ways ANTI JOIN links ON src = a_id AND dst = c_id WHERE a_id <> c_id GROUP BY ALL
"""

ZONE_STRONG_COMPONENTS = f"""
WITH RECURSIVE {_ZONE_GRAPH},
links AS (SELECT DISTINCT src, dst FROM edges),
reach(id, other) AS (
    SELECT id, id FROM vertices UNION SELECT id, dst FROM reach JOIN links ON src = other
)
SELECT there.id, min(there.other) AS component, count(*) AS component_size
FROM reach there JOIN reach back ON back.id = there.other AND back.other = there.id
GROUP BY there.id
"""

ADDRESS_PAGERANK = f"""
WITH RECURSIVE {_PAYMENT_GRAPH}, {_PAGERANK}
SELECT id AS address, pagerank FROM ranks
"""

ADDRESS_HOPS_TO_TOP_MINER = f"""
WITH RECURSIVE {_PAYMENT_GRAPH},
landmarks AS (
    SELECT miner AS id FROM one_block WHERE miner IS NOT NULL
    GROUP BY miner ORDER BY count(*) DESC, miner LIMIT 1
),
{_HOPS}
SELECT id AS address, distance FROM vertices LEFT JOIN hops USING (id)
"""

ADDRESS_COMPONENTS = f"""
WITH RECURSIVE {_PAYMENT_GRAPH},
{_COMPONENT_LABELS}
SELECT id AS address, label AS component, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

ADDRESS_THREE_CYCLES = f"""
WITH {_PAYMENT_GRAPH},
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT a.src AS address, count(*) AS cycle_count
FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = b.dst AND c.dst = a.src
GROUP BY a.src
"""

BLOCK_CHAIN_SEGMENTS = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT block_hash AS src, coalesce(parent_hash, block_hash) AS dst, block_number
    FROM ledger_blocks
),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
{_COMPONENT_LABELS}
SELECT min(block_number) AS first_number, max(block_number) AS last_number,
       count(src) AS block_count, min(id) FILTER (src IS NULL) AS missing_parent
FROM labels LEFT JOIN edges ON src = id GROUP BY label
"""
