-- The loads of the default replay, each with the landing period that it is the first to see.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2018-01-01', TIMESTAMP '-infinity', TIMESTAMP '2018-01-01'),
    (2, TIMESTAMP '2019-01-01', TIMESTAMP '2018-01-01', TIMESTAMP '2019-01-01'),
    (3, TIMESTAMP '2020-07-01', TIMESTAMP '2019-01-01', TIMESTAMP 'infinity')
) AS runs(run_no, run_time, landed_from, landed_before)
