-- Typed water-tube lines, repeats kept.
SELECT file_name, line_no,
    f[1] AS experiment,
    CASE WHEN regexp_full_match(f[2], '\d{1,2}-[A-Za-z]{3}-\d{2}')
              AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                split_part(f[2], '-', 2)) IS NOT NULL
         THEN try_strptime(split_part(f[2], '-', 1) || '-' ||
                  list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                split_part(f[2], '-', 2)) || '-' ||
                  (2000 + CAST(split_part(f[2], '-', 3) AS INTEGER)), '%d-%m-%Y')::DATE END AS date,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?\d+') THEN try_cast(trim(f[3]) AS INTEGER) END AS batch,
    f[4] AS bird,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?\d+') THEN try_cast(trim(f[5]) AS INTEGER) END AS trial,
    CASE WHEN regexp_full_match(trim(f[6]), '[+-]?\d+') THEN try_cast(trim(f[6]) AS INTEGER) END AS choice_number,
    f[7] = 'Yes' AS choice_correct, f[8] AS choice, f[9] = 'Yes' AS extracted_food,
    try_cast(f[10] AS DOUBLE) AS water_level, f[11] AS tube_on_left,
    f[7] AS choice_correct_text, f[9] AS extracted_food_text
FROM {{_water_tube_fields}}
