WITH p AS (
  SELECT topic, "partition", "offset", string_split(decode(value), '], [') AS parts FROM result_messages),
q AS (
  SELECT *, len(parts) = 3 AS ok,
         CASE WHEN starts_with(parts[1], '[[') THEN substr(parts[1], 3) ELSE parts[1] END AS first_part,
         replace(replace(parts[3], ' ', ''), ']]', '') AS fastest_text
  FROM p)
SELECT topic, "partition", "offset", NOT ok AS is_malformed,
       CASE WHEN ok AND first_part <> '' THEN
            CASE WHEN strpos(first_part, '}, {') > 0 THEN left(first_part, strpos(first_part, '}, {')) ELSE first_part END
       END AS first_flight,
       CASE WHEN ok THEN TRY_CAST(parts[2] AS BIGINT) END AS flight_count,
       CASE WHEN ok THEN fastest_text END AS fastest,
       CASE WHEN ok THEN 'number of planes: ' || parts[2] END AS count_line,
       CASE WHEN ok THEN 'fastest plane: ' || fastest_text END AS fastest_line
FROM q
