WITH counted AS (
    SELECT table_name, column_name, ordinal, data_type,
           count(*) FILTER (present) - count(value) AS missing_count, count(value) AS filled_count
    FROM raw_cells
    GROUP BY ALL
)
SELECT counted.*,
       CASE WHEN row_number() OVER emptiest <= 10 THEN row_number() OVER emptiest END::INT AS missing_rank,
       missing_count + filled_count AS row_count,
       count(*) OVER (PARTITION BY table_name)::INT AS column_count,
       duplicate_rows
FROM counted JOIN profile_duplicates USING (table_name)
WINDOW emptiest AS (PARTITION BY table_name ORDER BY missing_count DESC, ordinal)
