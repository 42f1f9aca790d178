-- What bronze holds once the raw feeds have come through CSV files, in which empty text is null.
SELECT feed, column_name, count(*) AS row_count, count(nullif(value, '')) AS filled_count,
    count(DISTINCT nullif(value, '')) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM raw_cells
GROUP BY ALL
