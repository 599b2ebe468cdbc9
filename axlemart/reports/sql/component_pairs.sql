WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY component) AS n
    FROM (SELECT DISTINCT complaint_id, component FROM stage_complaints)
    WHERE complaint_id IS NOT NULL AND component IS NOT NULL
)
SELECT a.component AS component_a, b.component AS component_b, count(*) AS pair_count,
       a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT complaint_id) FROM mentions) / (a.n * b.n) AS lift
FROM mentions a JOIN mentions b ON a.complaint_id = b.complaint_id AND a.component < b.component
GROUP BY a.component, b.component, a.n, b.n
