WITH RECURSIVE {{links}},
walks AS (
    SELECT user_id, 0::BIGINT AS hops, user_id AS source_user_id FROM user_verdicts WHERE is_automated
    UNION
    SELECT neighbour, hops + 1, min(source_user_id)
    FROM walks JOIN arcs USING (user_id)
    WHERE hops < (SELECT count(DISTINCT user_id) FROM arcs)
    GROUP BY neighbour, hops
)
FROM walks QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hops, source_user_id) = 1
