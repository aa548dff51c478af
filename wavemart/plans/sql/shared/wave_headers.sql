-- The delivered files with their column names; age counts the later files of the same month.
SELECT file_id, ano_mes,
       [lower(trim(name, '"')) FOR name IN string_split(ltrim(header, chr(65279)), ',')] AS names,
       row_number() OVER (PARTITION BY ano_mes ORDER BY file_id DESC) - 1 AS age
FROM wave_files WHERE header IS NOT NULL
