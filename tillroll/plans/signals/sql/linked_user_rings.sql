WITH RECURSIVE {{links}},
reached AS (
    SELECT user_id, user_id AS origin FROM arcs
    UNION
    SELECT neighbour, origin FROM reached JOIN arcs USING (user_id)
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, links
FROM (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS links FROM arcs GROUP BY user_id) USING (user_id)
