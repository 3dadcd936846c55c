WITH hdr AS (SELECT lower(line) AS h FROM survey_lines ORDER BY line_no LIMIT 1),
sp AS (SELECT line_no, string_split(line, ',') AS f FROM survey_lines WHERE lower(line) <> (SELECT h FROM hdr)),
sv AS (SELECT line_no, f[1] AS v0, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v1, f[3] AS v2, f[4] AS v3, f[5] AS v4, CASE WHEN regexp_full_match(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v5, CASE WHEN regexp_full_match(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v6, CASE WHEN regexp_full_match(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v7, CASE WHEN regexp_full_match(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v8, CASE WHEN regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v9, CASE WHEN regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v10, CASE WHEN regexp_full_match(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v11, CASE WHEN regexp_full_match(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v12, CASE WHEN regexp_full_match(regexp_replace(f[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v13, CASE WHEN regexp_full_match(regexp_replace(f[15], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[15], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v14, CASE WHEN regexp_full_match(regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v15, CASE WHEN regexp_full_match(regexp_replace(f[17], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[17], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v16, CASE WHEN regexp_full_match(regexp_replace(f[18], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[18], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v17, CASE WHEN regexp_full_match(regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v18, CASE WHEN regexp_full_match(regexp_replace(f[20], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[20], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v19, CASE WHEN regexp_full_match(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[21], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v20, CASE WHEN regexp_full_match(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v21, CASE WHEN regexp_full_match(regexp_replace(f[23], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[23], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS v22 FROM sp),
sf AS (SELECT *, CAST(CASE WHEN v0 IS NULL THEN 0 WHEN v1 IS NULL THEN 1 WHEN v2 IS NULL THEN 2 WHEN v3 IS NULL THEN 3 WHEN v4 IS NULL THEN 4 WHEN v5 IS NULL THEN 5 WHEN v6 IS NULL THEN 6 WHEN v7 IS NULL THEN 7 WHEN v8 IS NULL THEN 8 WHEN v9 IS NULL THEN 9 WHEN v10 IS NULL THEN 10 WHEN v11 IS NULL THEN 11 WHEN v12 IS NULL THEN 12 WHEN v13 IS NULL THEN 13 WHEN v14 IS NULL THEN 14 WHEN v15 IS NULL THEN 15 WHEN v16 IS NULL THEN 16 WHEN v17 IS NULL THEN 17 WHEN v18 IS NULL THEN 18 WHEN v19 IS NULL THEN 19 WHEN v20 IS NULL THEN 20 WHEN v21 IS NULL THEN 21 WHEN v22 IS NULL THEN 22 END AS INTEGER) AS fail_pos FROM sv),
parsed AS (SELECT line_no, CASE WHEN fail_pos IS NULL OR fail_pos > 0 THEN v0 ELSE NULL END AS educationLevel, CASE WHEN fail_pos IS NULL OR fail_pos > 1 THEN v1 ELSE 0 END AS age, CASE WHEN fail_pos IS NULL OR fail_pos > 2 THEN v2 ELSE NULL END AS ageRange, CASE WHEN fail_pos IS NULL OR fail_pos > 3 THEN v3 ELSE NULL END AS employmentStatus, CASE WHEN fail_pos IS NULL OR fail_pos > 4 THEN v4 ELSE NULL END AS gender, CASE WHEN fail_pos IS NULL OR fail_pos > 5 THEN v5 ELSE 0 END AS children, CASE WHEN fail_pos IS NULL OR fail_pos > 6 THEN v6 ELSE 0 END AS weeklyEarnings, CASE WHEN fail_pos IS NULL OR fail_pos > 7 THEN v7 ELSE 0 END AS year, CASE WHEN fail_pos IS NULL OR fail_pos > 8 THEN v8 ELSE 0 END AS weeklyHoursWorked, CASE WHEN fail_pos IS NULL OR fail_pos > 9 THEN v9 ELSE 0 END AS sleeping, CASE WHEN fail_pos IS NULL OR fail_pos > 10 THEN v10 ELSE 0 END AS grooming, CASE WHEN fail_pos IS NULL OR fail_pos > 11 THEN v11 ELSE 0 END AS housework, CASE WHEN fail_pos IS NULL OR fail_pos > 12 THEN v12 ELSE 0 END AS foodDrinkPrep, CASE WHEN fail_pos IS NULL OR fail_pos > 13 THEN v13 ELSE 0 END AS caringforChildren, CASE WHEN fail_pos IS NULL OR fail_pos > 14 THEN v14 ELSE 0 END AS playingwithChildren, CASE WHEN fail_pos IS NULL OR fail_pos > 15 THEN v15 ELSE 0 END AS jobSearching, CASE WHEN fail_pos IS NULL OR fail_pos > 16 THEN v16 ELSE 0 END AS shopping, CASE WHEN fail_pos IS NULL OR fail_pos > 17 THEN v17 ELSE 0 END AS eatingandDrinking, CASE WHEN fail_pos IS NULL OR fail_pos > 18 THEN v18 ELSE 0 END AS socializingRelaxing, CASE WHEN fail_pos IS NULL OR fail_pos > 19 THEN v19 ELSE 0 END AS television, CASE WHEN fail_pos IS NULL OR fail_pos > 20 THEN v20 ELSE 0 END AS golfing, CASE WHEN fail_pos IS NULL OR fail_pos > 21 THEN v21 ELSE 0 END AS running, CASE WHEN fail_pos IS NULL OR fail_pos > 22 THEN v22 ELSE 0 END AS volunteering, fail_pos FROM sf)
SELECT year, CASE lower(trim(regexp_replace(gender, '^\s+|\s+$', '', 'g'))) WHEN 'male' THEN 'male' WHEN 'female' THEN 'female' ELSE 'other' END AS sex,
  count(*) AS respondents, avg(sleeping) AS avg_sleeping, avg(television) AS avg_television, avg(golfing) AS avg_golfing, avg(volunteering) AS avg_volunteering
FROM parsed WHERE fail_pos IS NULL GROUP BY ALL
