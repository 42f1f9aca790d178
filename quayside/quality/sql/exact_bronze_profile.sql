SELECT feed, column_name, date_trunc('month', landed_at)::DATE AS month_start, count(*) AS row_count,
    count(*) - count(value) AS null_count, min(length(value)) AS min_length, max(length(value)) AS max_length,
    count(DISTINCT value) AS distinct_values
FROM raw_cells
GROUP BY ALL
