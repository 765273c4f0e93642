"""Common table expressions for the DuckDB statements of the jobs.

They deliberately use other methods than the jobs do: windows over the whole table instead of
blocks, Vincenty's iteration instead of chords, and integer arithmetic for the cap.
"""

FEATURES = (
    "longitude, latitude, status, distance, speed, total_distance, average_speed, "
    "sin_time, cos_time"
)
SCALED_FEATURES = (
    "longitude",
    "latitude",
    "distance",
    "speed",
    "total_distance",
    "average_speed",
)

_FLATTENING = "(1 / 298.257223563::DOUBLE)"
_SEMI_MINOR_AXIS = f"(6378137 * (1 - {_FLATTENING}))"
_SECOND_E2 = f"(1 / (1 - {_FLATTENING}) ** 2 - 1)"


def build_query(*parts: str) -> str:
    """A query from some common table expressions and, last, its SELECT."""
    *tables, select = parts
    return f"WITH RECURSIVE {', '.join(tables)}\n{select}"


def parse_time_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {parsed}::VARCHAR = {text} THEN {parsed} END"


def cleaning_ctes(source: str) -> str:
    """``usable`` and ``clean``: the kept rows of ``source`` before and after zeroing."""
    return f"""
usable AS (
    SELECT *, fix_time::DATE AS fix_date
    FROM (SELECT * REPLACE ({parse_time_sql("fix_time::VARCHAR")} AS fix_time) FROM {source})
    WHERE plate IS NOT NULL AND fix_time IS NOT NULL AND latitude <> 0
      AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT isnan(status)
), clean AS (
    SELECT * REPLACE (if(abs(longitude) > 180, 0, longitude) AS longitude,
                      if(abs(latitude) > 90, 0, latitude) AS latitude),
           abs(usable.longitude) > 180 OR abs(usable.latitude) > 90 AS zeroed
    FROM usable
)"""


def segmentation_ctes(track: str) -> str:
    """``segmented``: ``clean`` with trajectories that end at a change of status or of ``track``."""
    return f"""
lagged AS (
    SELECT *, lag(longitude) OVER w AS lon0, lag(latitude) OVER w AS lat0,
           lag(fix_time) OVER w AS time0, lag(point_id) OVER w AS point0,
           lag(zeroed) OVER w AS zeroed0, status IS DISTINCT FROM lag(status) OVER w AS starts
    FROM clean WINDOW w AS (PARTITION BY {track} ORDER BY plate, fix_time, point_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (ORDER BY plate, fix_time, point_id))::BIGINT AS trajectory_id
    FROM lagged
), segmented AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY trajectory_id
                                  ORDER BY plate, fix_time, point_id) - 1)::INT AS step
    FROM numbered
), lengths AS (
    SELECT trajectory_id, min(plate) AS plate, min(status) AS status, min(fix_date) AS fix_date,
           count(*) AS length
    FROM segmented GROUP BY ALL
)"""


def _integrate_arc_sql(integrand: str) -> str:
    """Simpson's rule over ``t`` from ``arc1`` to ``arc2``."""
    nodes = "[arc1 + (arc2 - arc1) * i / 400 FOR i IN range(401)]"
    weights = "[if(i IN (0, 400), 1, 2 + i % 2 * 2) FOR i IN range(401)]"
    return f"list_dot_product([{integrand} FOR t IN {nodes}], {weights}) * (arc2 - arc1) / 1200"


_ARC_LENGTH_INTEGRAND = f"sqrt(1 + {_SECOND_E2} * (1 - east * east) * sin(t) ** 2)"

# Where Vincenty's iteration does not settle, near antipodes, the azimuth is found by bisection.
MOTION = f"""
legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS leg,
           atan((1 - {_FLATTENING}) * tan(radians(lat0))) AS u1,
           atan((1 - {_FLATTENING}) * tan(radians(latitude))) AS u2,
           radians(least(abs(longitude - lon0), 360 - abs(longitude - lon0))) AS gap
    FROM (SELECT DISTINCT lon0, lat0, longitude, latitude FROM segmented WHERE NOT starts)
), vincenty AS (
    SELECT leg, u1, u2, gap, gap AS lam, 0 AS pass, false AS settled, 0::DOUBLE AS metres
    FROM legs
    UNION ALL
    SELECT leg, u1, u2, gap, next_lam, pass + 1, abs(next_lam - lam) <= 1e-14 * gap AND lam < 3.14,
           {_SEMI_MINOR_AXIS} * a * (arc - b * s * (m + b / 4 * (c * (2 * m * m - 1)
               - b / 6 * m * (4 * s * s - 3) * (4 * m * m - 3))))
    FROM (
        SELECT *, if(cos2 < 1e-30, 0, c - 2 * sin(u1) * sin(u2) / cos2) AS m,
               {_FLATTENING} / 16 * cos2 * (4 + {_FLATTENING} * (4 - 3 * cos2)) AS k,
               gap + (1 - k) * {_FLATTENING} * east * (arc + k * s * (m + k * c * (2 * m * m - 1)))
                   AS next_lam,
               cos2 * {_SECOND_E2} AS q,
               1 + q / 16384 * (4096 + q * (-768 + q * (320 - 175 * q))) AS a,
               q / 1024 * (256 + q * (-128 + q * (74 - 47 * q))) AS b
        FROM (
            SELECT *, sqrt((cos(u2) * sin(lam)) ** 2
                       + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ** 2) AS s,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS c,
                   atan2(s, c) AS arc,
                   if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / s) AS east,
                   1 - east * east AS cos2
            FROM vincenty WHERE NOT settled AND pass < 20
        )
    )
), bisection AS (
    SELECT leg, -greatest(abs(u1), abs(u2), 1e-12) AS b1,
           -sign(u1 * u2) * least(abs(u1), abs(u2)) AS b2, gap, pi() / 2 AS azimuth, 0 AS pass,
           0::DOUBLE AS metres
    FROM vincenty WHERE pass = 20 AND NOT settled
    UNION ALL
    SELECT leg, b1, b2, gap,
           azimuth + pi() / 2 ** (pass + 2) * sign(gap - sweep
               + {_FLATTENING} * east * {_integrate_arc_sql(f"(2 - {_FLATTENING}) / (1 + (1 - {_FLATTENING}) * {_ARC_LENGTH_INTEGRAND})")}),
           pass + 1, {_SEMI_MINOR_AXIS} * {_integrate_arc_sql(_ARC_LENGTH_INTEGRAND)}
    FROM (
        SELECT *, sin(azimuth) * cos(b1) AS east, cos(azimuth) * cos(b1) AS north1,
               sqrt(north1 ** 2 + abs(cos(b2) ** 2 - cos(b1) ** 2)) AS north2,
               atan2(sin(b1), north1) AS arc1, atan2(sin(b2), north2) AS arc2,
               atan2(east * sin(b2), north2) - atan2(east * sin(b1), north1) AS sweep
        FROM bisection WHERE pass < 50
    )
), solved AS (
    SELECT leg, metres FROM vincenty WHERE settled
    UNION ALL SELECT leg, metres FROM bisection WHERE pass = 50
), motion AS MATERIALIZED (
    SELECT segmented.*, if(starts, 0, metres) AS distance,
           coalesce(epoch(fix_time) - epoch(time0), 0) AS time_diff,
           if(time_diff > 0, distance / time_diff, 0) AS speed
    FROM segmented
    LEFT JOIN (FROM legs JOIN solved USING (leg)) USING (lon0, lat0, longitude, latitude)
), trips AS (
    SELECT trajectory_id, min(plate) AS plate, min(status) AS status, min(fix_time) AS start_time,
           max(fix_time) AS end_time, count(*) AS n_points, sum(distance) AS total_distance,
           avg(speed) AS average_speed, arg_min(point_id, step) AS first_point_id
    FROM motion GROUP BY ALL
), unscaled AS (
    SELECT *, sum(distance) OVER w AS total_distance, avg(speed) OVER w AS average_speed,
           sin(2 * pi() * epoch(fix_time::TIME) / 86400) AS sin_time,
           cos(2 * pi() * epoch(fix_time::TIME) / 86400) AS cos_time
    FROM motion WINDOW w AS (PARTITION BY trajectory_id)
)"""


def _scaling_cte(bounds: dict[str, tuple[str, str]], source: str) -> str:
    columns = (
        f"if({high} > {low}, ({name} - {low}) / ({high} - {low}), 0) AS {name}"
        for name, (low, high) in bounds.items()
    )
    return f"scaled AS (SELECT unscaled.* REPLACE ({', '.join(columns)}) FROM {source})"


def self_scaled(group: str = "true") -> str:
    """``scaled``: ``unscaled`` by the ranges within each value of ``group``."""
    over = f"OVER (PARTITION BY {group})"
    return _scaling_cte(
        {x: (f"min({x}) {over}", f"max({x}) {over}") for x in SCALED_FEATURES},
        "unscaled",
    )


def model_scaling_ctes(model_name: str) -> str:
    """``model``, a row of ``saved_models``, and ``scaled``: ``unscaled`` by its ranges."""
    bounds = {
        name: (
            f"(SELECT range_min[{k}] FROM model)",
            f"(SELECT range_max[{k}] FROM model)",
        )
        for k, name in enumerate(SCALED_FEATURES, 1)
    }
    model = f"model AS (FROM saved_models WHERE model_name = '{model_name}')"
    return f"{model}, {_scaling_cte(bounds, 'unscaled')}"


def length_cap_ctes(group_by: str = "") -> str:
    """``caps``: the 95th percentile of ``lengths`` and its floor, overall or for each group."""
    return f"""
caps AS (
    SELECT * EXCLUDE (sorted), 19 * (len(sorted) - 1) AS place,
           sorted[place // 20 + 1] * (20 - place % 20)
               + coalesce(sorted[place // 20 + 2], 0) * (place % 20) AS twentieths,
           twentieths / 20 AS p95, twentieths // 20 AS cap
    FROM (SELECT list(length ORDER BY length) AS sorted, {group_by} FROM lengths GROUP BY ALL)
)"""


def scoring_ctes(cap: str = "(SELECT length_cap FROM model)") -> str:
    """``scored``: ``lengths`` with the logits and prediction of ``model`` on ``scaled``.

    The recursion takes one layer of one step at a time, rotating the list of the layers' states.
    """

    def gate(block: int) -> str:
        return f"(1 / (1 + exp(least(-u[{block} * size + j] - v[{block} * size + j], 700))))"

    def tensor(name: str) -> str:
        return f"first(matrix) FILTER (tensor_name LIKE '%{name}%') AS {name}"

    zeros = "(SELECT repeat([repeat([0::DOUBLE], hidden_size)], num_layers) FROM model)"
    units = "FOR j IN generate_series(1, size)"
    gru_candidate = f"tanh(u[2 * size + j] + {gate(0)} * v[2 * size + j])"
    return f"""
tensors AS MATERIALIZED (
    SELECT tensor_name, cell, hidden_size AS size, num_layers,
           [weights[r * len(weights) // shape[1] + 1 : (r + 1) * len(weights) // shape[1]]
            FOR r IN range(shape[1])] AS matrix
    FROM model JOIN model_weights USING (model_name)
), layers AS MATERIALIZED (
    SELECT regexp_extract(tensor_name, '\\d+$')::INT AS layer, cell, size,
           {", ".join(map(tensor, ["weight_ih", "weight_hh", "bias_ih", "bias_hh"]))}
    FROM tensors WHERE tensor_name NOT LIKE 'fc.%' GROUP BY ALL
), inputs AS MATERIALIZED (
    SELECT trajectory_id, step, [{FEATURES}] AS x FROM scaled WHERE step < {cap}
), ticks AS (
    SELECT trajectory_id, 0 AS tick, {zeros} AS hs, {zeros} AS cs FROM inputs WHERE step = 0
    UNION ALL
    SELECT trajectory_id, tick + 1,
           hs[2:] || [if(cell = 'gru',
               [(1 - {gate(1)}) * {gru_candidate} + {gate(1)} * hs[1][j] {units}],
               [{gate(3)} * tanh(memory[j]) {units}])],
           cs[2:] || [memory]
    FROM (
        SELECT *, [{gate(1)} * cs[1][j] + {gate(0)} * tanh(u[2 * size + j] + v[2 * size + j])
                   {units}] AS memory
        FROM (
            SELECT ticks.*, cell, size,
                   [list_dot_product(w, if(layer = 0, x, hs[-1])) + bias_ih[r][1]
                    FOR w, r IN weight_ih] AS u,
                   [list_dot_product(w, hs[1]) + bias_hh[r][1] FOR w, r IN weight_hh] AS v
            FROM ticks
            JOIN inputs ON inputs.trajectory_id = ticks.trajectory_id AND step = tick // len(hs)
            JOIN layers ON layer = tick % len(hs)
        )
    )
), outputs AS (
    SELECT trajectory_id, (tick // len(hs))::INT AS n_steps, hs[-1] AS top,
           (SELECT matrix FROM tensors WHERE tensor_name = 'fc.weight') AS head,
           (SELECT matrix FROM tensors WHERE tensor_name = 'fc.bias') AS head_bias
    FROM ticks QUALIFY tick = max(tick) OVER (PARTITION BY trajectory_id)
), scored AS MATERIALIZED (
    SELECT *, (list_position(logits, list_max(logits)) - 1)::BIGINT AS prediction
    FROM lengths JOIN (
        SELECT trajectory_id, n_steps,
               [list_dot_product(w, top) + head_bias[r][1] FOR w, r IN head] AS logits
        FROM outputs
    ) USING (trajectory_id)
)"""


POINTS = cleaning_ctes("gps_points")
PLATE_DAYS = f"{POINTS}, {segmentation_ctes('plate, fix_date')}"
STATUS_ONLY = f"{POINTS}, {segmentation_ctes('true')}"
CLASSES = "classes AS (FROM plate_labels WHERE label BETWEEN 0 AND 4)"
