WITH a AS (
  SELECT *, regexp_replace(regexp_replace(names, '^\{', ''), '\}$', '') AS inner_names FROM planes_archive),
p AS (
  SELECT row_key, number, names,
         CASE WHEN names IS NULL THEN NULL WHEN inner_names = '' THEN 0
              ELSE CAST(len(string_split(inner_names, ',')) AS INTEGER) END AS name_count,
         CASE WHEN regexp_full_match(number, '[0-9]+') THEN TRY_CAST(number AS BIGINT) END AS number_value
  FROM a)
SELECT row_key, name_count, number,
       CASE WHEN names IS NULL THEN 'missing_names' WHEN number_value IS NULL THEN 'bad_number' ELSE 'count_differs' END AS reason
FROM p
WHERE number_value IS NULL OR name_count IS NULL OR number_value <> name_count
