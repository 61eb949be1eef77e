WITH a AS (
  SELECT *, regexp_replace(regexp_replace(names, '^\{', ''), '\}$', '') AS inner_names FROM planes_archive)
SELECT row_key,
       CASE WHEN names IS NULL THEN NULL
            WHEN inner_names = '' THEN CAST([] AS VARCHAR[])
            ELSE list_transform(string_split(inner_names, ','), lambda x: CASE WHEN x = 'null' THEN NULL ELSE x END)
       END AS names_list,
       CASE WHEN names IS NULL THEN NULL WHEN inner_names = '' THEN 0
            ELSE CAST(len(string_split(inner_names, ',')) AS INTEGER) END AS name_count,
       CASE WHEN regexp_full_match(number, '[0-9]+') THEN TRY_CAST(number AS BIGINT) END AS number_value,
       CASE WHEN highest = 'null' THEN NULL ELSE highest END AS highest
FROM a
