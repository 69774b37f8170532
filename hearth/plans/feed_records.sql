-- Records of the delivered CSV files, also where a quoted field runs over several lines.
WITH counted AS (
  SELECT *, length(line) - length(replace(line, '"', '')) AS own FROM feed_lines),
parity AS (
  SELECT *, sum(own) OVER (PARTITION BY feed_file ORDER BY line_no) AS quotes FROM counted),
begun AS (
  SELECT *, (quotes - own) % 2 = 0 AS begins,
         (quotes - own) % 2 = 0 AND line NOT IN ('', chr(13)) AS starts FROM parity),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY feed_file ORDER BY line_no) AS record_no FROM begun),
records AS (
  SELECT feed_file, record_no, min(line_no) AS first_line, max(line_no) AS last_line,
         regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r\z', '') AS record
  FROM numbered WHERE starts OR NOT begins GROUP BY feed_file, record_no)
SELECT feed_file, record_no::BIGINT AS record_no, first_line, last_line,
       list_transform(regexp_extract_all(',' || record, ',((?:[^",]|"[^"]*(?:"|\z))*)', 1),
         lambda f: NULLIF(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                               THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
FROM records
