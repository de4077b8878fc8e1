-- uses: topic_events, payload_members
WITH RECURSIVE logs AS (
    SELECT route, holder, position,
           max(value ->> '$') FILTER (key = 'log_type') AS log_type,
           max(value ->> 'target') FILTER (key = 'log_params' AND kind = 'OBJECT') AS target
    FROM payload_members
    GROUP BY ALL
),
moves AS (
    SELECT DISTINCT domain, title, event_time AS moved_at, target
    FROM topic_events
    JOIN logs USING (route, holder, position)
    WHERE type = 'log' AND log_type = 'move' AND has_page AND event_time IS NOT NULL AND target IS NOT NULL
),
chains AS (
    SELECT *, target AS final_title, moved_at AS final_time, 1 AS hops FROM moves
    UNION ALL
    SELECT DISTINCT ON (chains.domain, chains.title, chains.moved_at, chains.target)
           chains.domain, chains.title, chains.moved_at, chains.target,
           first_value(later.target) OVER earliest, first_value(later.moved_at) OVER earliest, hops + 1
    FROM chains
    JOIN moves AS later
      ON later.domain = chains.domain AND later.title = final_title AND later.moved_at > final_time
    WINDOW earliest AS (PARTITION BY chains.domain, chains.title, chains.moved_at, chains.target
                        ORDER BY later.moved_at, later.target)
)
SELECT domain, title, moved_at, target, arg_max(final_title, hops) AS final_title, max(hops) AS hops
FROM chains
GROUP BY ALL
