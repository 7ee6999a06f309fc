-- One row per archive member with its year, size, areas, time range and null loads.
SELECT source_file,
       CAST(nullif(regexp_extract(source_file, 'hrl_load_metered_([0-9]{4})', 1), '') AS INTEGER) AS year,
       count(*) AS lines,
       count(DISTINCT load_area) AS areas,
       min(try_strptime(datetime_beginning_ept, '%m/%d/%Y %I:%M:%S %p')) AS first_ept,
       max(try_strptime(datetime_beginning_ept, '%m/%d/%Y %I:%M:%S %p')) AS last_ept,
       count(*) FILTER (WHERE mw IS NULL) AS null_mw
FROM load_archive
GROUP BY source_file
